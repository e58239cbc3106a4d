"""Command-line interface. Run `python -m cardloom --help` for usage."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardloom.jobs import (
    access_layouts,
    dashboards,
    importing,
    loading,
    merging,
    publishing,
    rehearsals,
    summaries,
)
from cardloom.jobs.zip_rebuild import rebuild_zipcode_table
from cardloom.model import CARDS, MONEY_FIELDS, TRANSACTIONS
from cardloom.operators.sampling import systematic_sample
from cardloom.plans import (
    audits,
    estimates,
    lifecycle,
    models,
    profiles,
    screens,
    spending,
    trends,
    views,
)
from cardloom.plans.warehouse import Warehouse
from cardloom.session import start_session
from cardloom.sources.database import Database
from cardloom.sources.files import StoragePath
from cardloom.sources.jdbc import JdbcDatabase
from cardloom.sources.tables import Table
from cardloom.streaming.alerts import CardVelocity, RapidAlerts, SpikeAlerts
from cardloom.streaming.ingest import TransactionIngest
from cardloom.streaming.job import StreamJob, read_file_stream
from cardloom.streaming.running_totals import ClientActivity, MonthlyTotals

PASSWORD_VARIABLE = "CARDLOOM_JDBC_PASSWORD"

_REPORT_FUNCTIONS = [
    function
    for module in (
        profiles,
        spending,
        screens,
        trends,
        lifecycle,
        estimates,
        models,
        audits,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]
_JOB_FUNCTIONS = [
    publishing.publish_analysis_reports,
    dashboards.combined_dashboard,
    dashboards.insights_dashboard,
    dashboards.spenders_dashboard,
    access_layouts.write_access_layouts,
    importing.import_and_derive_zipcodes,
    importing.load_categories_json,
    loading.feed_to_top_spenders,
    rehearsals.append_new_transactions,
    rehearsals.merge_zip_codes,
    rehearsals.upsert_users,
    summaries.refresh_monthly_summaries,
]
JOB_REGISTRY: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for job in _REPORT_FUNCTIONS + _JOB_FUNCTIONS
}

STREAMS: dict[str, Callable[[SparkSession, str, Database], StreamJob]] = {
    "ingest": lambda spark, job_dir, database: TransactionIngest(
        spark, job_dir, database.table_to_extend(TRANSACTIONS)
    ),
    "rapid-alerts": lambda spark, job_dir, _: RapidAlerts(spark, job_dir),
    "spike-alerts": lambda spark, job_dir, database: SpikeAlerts(
        spark, job_dir, database.read(TRANSACTIONS), database.read(CARDS)
    ),
    "velocity": lambda spark, job_dir, _: CardVelocity(spark, job_dir),
    "months": lambda spark, job_dir, database: MonthlyTotals(
        spark, job_dir, database.read(CARDS)
    ),
    "clients": lambda spark, job_dir, database: ClientActivity(
        spark, job_dir, database.read(CARDS)
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOB_REGISTRY.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardloom").setLevel(logging.INFO)
    spark = start_session(args.master)
    result_df = args.handle(spark, args)
    if result_df is None:
        return
    if getattr(args, "save", None):
        row_count = Table(spark, args.save, args.format).replace(result_df)
        print(f"Saved {row_count} rows to {args.save}")
    else:
        result_df.show(args.rows, truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job, source = JOB_REGISTRY[args.name], args.source
    if args.sample:
        if "source" not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.name} works on a delivery, which has no sample")
        warehouse = Warehouse(spark, source)
        source = warehouse.with_transactions(systematic_sample(warehouse.transactions))
    return job(spark, source, **dict(args.options))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return views.run_sql(spark, args.database, args.statement, dict(args.parameters))


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = merging.merge_delivery if args.command == "merge" else loading.load_database
    return job(spark, args.delivery, args.database, args.namespace, args.multiline)


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    table = Table(spark, args.table)
    read_options = {"multiline": args.multiline}
    if args.records_per_chunk:
        files = StoragePath(spark, args.files).files()
        importing.import_in_chunks(
            files, table, args.money, args.records_per_chunk, **read_options
        )
    elif args.files_per_chunk:
        importing.import_csv_resumably(
            args.files, table, args.money, args.files_per_chunk, **read_options
        )
    else:
        importing.import_csv(args.files, table, args.money, **read_options)


def _rebuild_zips(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    database = JdbcDatabase(args.url, args.user, os.environ.get(PASSWORD_VARIABLE))
    table_names = args.transactions_table, args.zipcode_table
    return rebuild_zipcode_table(spark, database, *table_names, args.order_by)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = STREAMS[args.job](spark, args.folder, Database(spark, args.database))
    stream_df = read_file_stream(
        spark, args.inbox, job.reads, file_format=args.inbox_format
    )
    if args.compact:
        job.start(stream_df).awaitTermination()
        job.compact()
    job.start(stream_df, args.interval).awaitTermination()
    return job.result()


def _assignment(text: str) -> tuple[str, object]:
    """Parse `name=value`, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cardloom", description="Payment-card analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, summary: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(handle=handler)
        return command_parser

    add_command("list", None, "list the reports and jobs that `run` knows")

    run_parser = add_command("run", _run, "run a report or job")
    run_parser.add_argument("name", choices=JOB_REGISTRY, metavar="name")
    run_parser.add_argument(
        "source", help="the database folder, or the delivery for what reads feeds"
    )
    run_parser.add_argument(
        "options", nargs="*", type=_assignment, metavar="option=value"
    )
    run_parser.add_argument(
        "--sample", action="store_true", help="use only the transaction sample"
    )

    sql_parser = add_command("sql", _sql, "run Spark SQL over the tables and views")
    sql_parser.add_argument("database")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "parameters", nargs="*", type=_assignment, metavar="parameter=value"
    )

    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--save", metavar="TABLE", help="store the whole result in this folder"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "json"), default="parquet"
        )

    load_parser = add_command(
        "load", _load, "load a delivery into a database, replacing its tables"
    )
    merge_parser = add_command(
        "merge", _load, "merge a delivery into a loaded database"
    )
    for subparser in (load_parser, merge_parser):
        subparser.add_argument("delivery")
        subparser.add_argument("database")
        subparser.add_argument(
            "--namespace", default="cardloom", help="its name in Spark's catalog"
        )

    import_parser = add_command(
        "import", _import, "append CSV files to a table by header name"
    )
    import_parser.add_argument("files")
    import_parser.add_argument("table")
    import_parser.add_argument(
        "--money", nargs="*", default=MONEY_FIELDS, metavar="COLUMN"
    )
    chunk_group = import_parser.add_mutually_exclusive_group()
    chunk_group.add_argument(
        "--files-per-chunk", type=int, help="import in chunks, and resume"
    )
    chunk_group.add_argument(
        "--records-per-chunk", type=int, help="the same, also inside one file"
    )

    for subparser in (load_parser, merge_parser, import_parser):
        subparser.add_argument(
            "--multiline",
            action=argparse.BooleanOptionalAction,
            help="whether fields hold line breaks; saves checking the files for them",
        )

    zips_parser = add_command(
        "rebuild-zips", _rebuild_zips, "rebuild the zip table of a relational database"
    )
    zips_parser.add_argument(
        "url", help=f"JDBC address; the password is taken from {PASSWORD_VARIABLE}"
    )
    zips_parser.add_argument("--user")
    zips_parser.add_argument("--transactions-table", default=TRANSACTIONS.name)
    zips_parser.add_argument("--zipcode-table", default="zipcode")
    zips_parser.add_argument(
        "--order-by", default="id", help="the integer column that orders the records"
    )

    stream_parser = add_command(
        "stream", _stream, "keep a table current from arriving files"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("database")
    stream_parser.add_argument("inbox", help="where the files arrive")
    stream_parser.add_argument(
        "folder", help="where the job keeps its tables and its checkpoint"
    )
    stream_parser.add_argument(
        "--inbox-format", choices=("parquet", "csv"), default="parquet"
    )
    stream_parser.add_argument(
        "--interval", help="keep running, and look this often, e.g. '1 minute'"
    )
    stream_parser.add_argument(
        "--compact", action="store_true", help="catch up and tidy the tables first"
    )
    return parser
