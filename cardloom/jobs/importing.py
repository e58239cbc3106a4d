"""Raw imports that append files to a table, cleaning only the money columns."""

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from cardloom import model
from cardloom.functions import ROW_NUMBER_BITS, quote_identifier
from cardloom.functions.money import sum_money
from cardloom.functions.parsing import parse_zip
from cardloom.jobs import report
from cardloom.jobs.merging import insert_missing
from cardloom.model import CATEGORY_FILES, MERCHANT_CATEGORIES, MONEY_FIELDS
from cardloom.operators.normalize import (
    build_merchant_categories,
    clean_money,
    derive_zipcodes,
)
from cardloom.session import run_concurrently
from cardloom.sources import category_files, csv_files
from cardloom.sources.database import Database
from cardloom.sources.delivery import list_delivered_files, read_delivered_feed
from cardloom.sources.files import StoragePath
from cardloom.sources.tables import MetadataFactory, Table

# Enough files to keep a large cluster busy, but few enough to limit rework after an interruption.
FILES_PER_CHUNK = 5000
# Sized for a single machine. On a cluster, use millions of records per core in each chunk.
RECORDS_PER_CHUNK = 50_000

_RECORD_NUMBER_COLUMN = "_record_number"


def import_csv(
    path: str, table: Table, money_columns: Iterable[str] = MONEY_FIELDS, **read_options
) -> int:
    """Append a CSV file or directory, matching columns by header name, and return the row count.

    `read_options` are passed to `csv_files.read_by_header`. Missing money columns are ignored.
    """
    files = StoragePath(table.spark, path).files()
    raw_df = csv_files.read_by_header(table.spark, files, **read_options)
    if raw_df is None:
        return 0
    return table.append(
        clean_money(raw_df, money_columns),
        note=lambda row_count: report(table.name, appended=row_count),
    )


def import_csv_resumably(
    path: str,
    table: Table,
    money_columns: Sequence[str] = MONEY_FIELDS,
    files_per_chunk: int = FILES_PER_CHUNK,
    max_chunks: int | None = None,
    **read_options,
) -> int:
    """Import like `import_csv`, but in chunks of files, skipping files already imported.

    Each chunk's rows, file list and cumulative row count are committed atomically, so a run can be
    interrupted at any point or paused after `max_chunks`. Returns the cumulative row count.
    """
    checkpoints = [metadata for metadata in table.notes() if "files" in metadata]
    imported_files = {file for metadata in checkpoints for file in metadata["files"]}
    imported_count = sum(metadata["appended"] for metadata in checkpoints)
    pending_files = [
        file
        for file in StoragePath(table.spark, path).files()
        if str(file) not in imported_files
    ]

    batch_id = max(table.batches(), default=0)
    for files in islice(batched(pending_files, files_per_chunk), max_chunks):
        raw_df = csv_files.read_by_header(table.spark, files, **read_options)
        if raw_df is not None:
            batch_id += 1
            cleaned_df = clean_money(raw_df, money_columns)
            build_metadata = _make_progress_note(
                table, imported_count, files=list(map(str, files))
            )
            imported_count += table.append(cleaned_df, batch_id, build_metadata)
    return imported_count


def import_in_chunks(
    files: Sequence[StoragePath],
    table: Table,
    money_columns: Sequence[str] = MONEY_FIELDS,
    records_per_chunk: int = RECORDS_PER_CHUNK,
    max_chunks: int | None = None,
    **read_options,
) -> bool:
    """Import files in chunks of records, so that a run can stop and resume within a single file.

    The files are parsed once into a staging table with record IDs, and each chunk reads only its ID
    range. The chunk size may change between runs. Returns whether all records have been imported.
    """
    source_hash = hashlib.sha256("\n".join(map(str, files)).encode()).hexdigest()[:32]
    staging_table = Table(table.spark, f"{table.folder}/staged-{source_hash}")
    if not staging_table.exists():
        if (df := csv_files.read_by_header(table.spark, files, **read_options)) is None:
            return True
        staging_table.replace(
            df.withColumn(_RECORD_NUMBER_COLUMN, monotonically_increasing_id())
        )

    df = clean_money(staging_table.read(), money_columns)
    table.create(df.drop(_RECORD_NUMBER_COLUMN).schema)
    imported_count = sum(
        metadata["appended"]
        for metadata in table.notes()
        if metadata.get("source") == source_hash
    )
    total_count, get_record_id = _index_staged_records(df)
    for batch_id, first_offset in enumerate(
        range(imported_count, total_count, records_per_chunk)[:max_chunks],
        max(table.batches(), default=0) + 1,
    ):
        last_offset = min(first_offset + records_per_chunk, total_count) - 1
        chunk_df = df.filter(
            col(_RECORD_NUMBER_COLUMN).between(
                get_record_id(first_offset), get_record_id(last_offset)
            )
        )
        imported_count += table.append(
            chunk_df.drop(_RECORD_NUMBER_COLUMN),
            batch_id,
            _make_progress_note(table, first_offset, source=source_hash),
        )
    return imported_count == total_count


def _index_staged_records(staged_df: DataFrame) -> tuple[int, Callable[[int], int]]:
    """Return the staged record count and a function that maps a row offset to its record ID.

    IDs are consecutive within each original partition, so per-partition counts are sufficient.
    """
    partition_counts = sorted(
        staged_df.groupBy(shiftright(_RECORD_NUMBER_COLUMN, ROW_NUMBER_BITS))
        .count()
        .collect()
    )
    start_offsets = list(
        accumulate((row_count for _, row_count in partition_counts), initial=0)
    )

    def get_record_id(offset: int) -> int:
        index = bisect_right(start_offsets, offset) - 1
        return (
            (partition_counts[index][0] << ROW_NUMBER_BITS)
            + offset
            - start_offsets[index]
        )

    return start_offsets[-1], get_record_id


def _make_progress_note(
    table: Table, previous_count: int, **source_metadata
) -> MetadataFactory:
    return (
        lambda row_count: report(
            table.name, appended=row_count, imported_so_far=previous_count + row_count
        )
        | source_metadata
    )


def money_column_totals(
    table: Table, money_columns: Iterable[str] = MONEY_FIELDS
) -> DataFrame:
    """Return the row count, null count and sum for each money column of an imported table."""
    df = table.read()
    summary_exprs = [
        struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("rows_appended"),
            count_if(isnull(quote_identifier(name))).alias("null_values"),
            sum_money(quote_identifier(name)).alias("total"),
        )
        for name in money_columns
        if name in df.columns
    ]
    return df.agg(array(*summary_exprs).alias("columns")).select(inline("columns"))


def import_json_categories(files: DataFrame, database: Database) -> int:
    """Add the new codes in JSON category files to `merchant_categories`; return their number.

    Files that can't be read add nothing, and are listed in the table `unreadable_category_files`.
    """
    malformed_count = database.table("unreadable_category_files").replace(
        category_files.find_malformed_json_files(files)
    )
    table = database.table(MERCHANT_CATEGORIES.name)
    return insert_missing(
        table,
        build_merchant_categories(category_files.parse_json_entries(files)),
        MERCHANT_CATEGORIES.key,
        note=lambda row_count: report(
            table.name, imported=row_count, unreadable_files=malformed_count
        ),
    )


def load_categories_json(
    spark: SparkSession, delivery: str, database: str | None = None
) -> DataFrame:
    """Import the delivery's JSON category files and return the category table."""
    target_db = Database.at(spark, database)
    import_json_categories(
        read_delivered_feed(spark, delivery, CATEGORY_FILES), target_db
    )
    return target_db.read(MERCHANT_CATEGORIES)


def import_and_derive_zipcodes(
    spark: SparkSession,
    delivery: str,
    database: str,
    records_per_chunk: int = RECORDS_PER_CHUNK,
    order_by: str = "id",
    max_chunks: int | None = None,
) -> DataFrame | None:
    """Run a raw import of a delivery, then rebuild `zipcode` from the imported transactions.

    Returns each ZIP code with its `record_count` and `total_amount`, plus a row for any records
    without one. Returns None if paused after `max_chunks` transaction chunks; rerun to resume.
    """
    target_db = Database(spark, database)

    def import_feed(
        feed: model.Relation,
        target_relation: model.Relation,
        chunk_limit: int | None = None,
    ) -> bool:
        files = list_delivered_files(spark, delivery, feed)
        table = target_db.table(target_relation.name)
        is_complete = import_in_chunks(
            files, table, MONEY_FIELDS, records_per_chunk, chunk_limit
        )
        if (
            not table.exists()
        ):  # The files have no header, so fall back to the feed schema.
            empty_df = spark.read.schema(feed.without(model.LINE_NO).ddl).csv([])
            table.create(clean_money(empty_df, MONEY_FIELDS).schema)
        return is_complete

    import_args = (
        (model.USER_FEED, model.USERS),
        (model.CARD_FEED, model.CARDS),
        (model.TRANSACTION_FEED, model.TRANSACTIONS, max_chunks),
    )
    if not all(run_concurrently(spark, lambda args: import_feed(*args), import_args)):
        return None
    import_json_categories(
        read_delivered_feed(spark, delivery, CATEGORY_FILES), target_db
    )

    def build_metadata(zipcode_count: int) -> dict:
        imported_tables = (
            model.USERS,
            model.CARDS,
            MERCHANT_CATEGORIES,
            model.TRANSACTIONS,
        )
        return report(
            "rows",
            **{t.name: target_db.read(t).count() for t in imported_tables},
            zipcode=zipcode_count,
        )

    transactions_df = target_db.read(model.TRANSACTIONS)
    zipcode_table = target_db.table("zipcode")
    zipcode_table.replace(
        derive_zipcodes(transactions_df, order_by), note=build_metadata
    )
    totals_df = transactions_df.groupBy(parse_zip("zip").alias("zipcode")).agg(
        count("*").alias("record_count"), sum_money("amount").alias("total_amount")
    )
    return zipcode_table.read().join(totals_df, "zipcode", "right")
