"""Tests for load, import and merge jobs, including idempotency and recovery from interruption."""

from decimal import Decimal

import pytest

from cardloom import model
from cardloom.jobs import importing, loading, loading_sql, merging, summaries
from cardloom.operators import normalize
from cardloom.plans import audits, spending
from cardloom.sources.csv_files import write_csv
from cardloom.sources.database import Database
from cardloom.sources.files import StoragePath
from cardloom.sources.tables import Table
from tests.odd_tables import CATEGORY_FILES
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    make_df,
    collect_rows,
    spark_settings,
    collect_values,
    write_tables,
)

LOADED_TABLES = {
    "users": loading_sql.LOAD_USERS,
    "user_locations": loading_sql.LOAD_USER_LOCATIONS,
    "cards": loading_sql.LOAD_CARDS,
    "merchant_categories": loading_sql.LOAD_CATEGORIES_CSV,
    "zip_codes": loading_sql.LOAD_ZIP_CODES,
    "card_transactions": loading_sql.LOAD_TRANSACTIONS,
    "transaction_errors": loading_sql.LOAD_TRANSACTION_ERRORS,
}


def write_delivery(
    spark, tables_dir: str, output_dir, numbered: bool = True, lines: str = "true"
) -> str:
    """Write feed rows matching the `lines` predicate, plus category files, as a CSV delivery."""
    for feed in model.FEEDS:
        df = Database(spark, tables_dir).read(feed).filter(lines).orderBy(model.LINE_NO)
        name = feed.name.removeprefix("raw_")
        write_csv(
            df if numbered else df.drop(model.LINE_NO), f"{output_dir}/{name}_data"
        )
    for name, content in CATEGORY_FILES.items():
        (output_dir / f"mcc_{name}").write_bytes(content.encode())
    return str(output_dir)


@pytest.mark.parametrize("numbered", [True, False])
def test_loads_csv_files_into_queryable_database(spark, odd_tables, tmp_path, numbered):
    delivery_dir = write_delivery(spark, odd_tables, tmp_path / "in", numbered)
    db_path = f"{tmp_path}/db"
    namespace = f"loaded_{numbered}"
    totals = loading.load_database(spark, delivery_dir, db_path, namespace)

    row_counts = dict(collect_rows(totals, "table_name", "row_count"))
    for name, statement in LOADED_TABLES.items():
        assert_matches_sql(spark.table(f"{namespace}.{name}"), statement, odd_tables)
        assert row_counts[name] == len(
            connect_duckdb(odd_tables).execute(statement).fetchall()
        )
    top_spenders = spending.top_spenders_by_segment(spark, db_path)
    assert_matches_sql(top_spenders, loading_sql.FEED_TO_TOP_SPENDERS, odd_tables)

    (metadata,) = Database(spark, db_path).table("cards").notes()
    violations = audits.validate_feeds(spark, delivery_dir).filter("feed = 'raw_cards'")
    assert metadata["problems"] == dict(violations.groupBy("problem").count().collect())
    input_count = Database(spark, odd_tables).read(model.CARD_FEED).count()
    assert metadata["lines_skipped"] == input_count - row_counts["cards"]


def test_interrupted_load_preserves_catalog_and_completes_on_rerun(
    spark, odd_tables, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    partial_dir = write_delivery(
        spark, odd_tables, tmp_path / "first", lines="line_no < 50"
    )
    full_dir = write_delivery(spark, odd_tables, tmp_path / "second")
    db_path = f"{tmp_path}/db"
    loading.load_database(spark, partial_dir, db_path, "stopped")
    initial_count = spark.table("stopped.card_transactions").count()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loading, "_fill_categories", interrupt)
        loading.load_database(spark, full_dir, db_path, "stopped")
    assert spark.table("stopped.card_transactions").count() == initial_count

    loading.load_database(spark, full_dir, db_path, "stopped")
    for name, statement in LOADED_TABLES.items():
        assert_matches_sql(spark.table(f"stopped.{name}"), statement, odd_tables)


def test_incomplete_delivery_is_rejected_before_any_write(spark, tmp_path):
    (tmp_path / "users.csv").write_text(",".join(model.USER_FEED.columns))
    with pytest.raises(FileNotFoundError, match="cards"):
        loading.load_database(spark, str(tmp_path), f"{tmp_path}/db")
    assert not (tmp_path / "db").exists()


def test_incremental_merge_matches_full_load(spark, odd_tables, tmp_path):
    initial_dir = write_delivery(
        spark, odd_tables, tmp_path / "start", lines="line_no < 150"
    )
    incremental_dir = write_delivery(
        spark, odd_tables, tmp_path / "rest", lines="line_no >= 150"
    )
    loading.load_database(spark, initial_dir, f"{tmp_path}/db", "merged")
    assert not spark.table("merged.card_transactions").isEmpty()
    for _ in range(2):
        merging.merge_delivery(spark, incremental_dir, f"{tmp_path}/db", "merged")

    for name, statement in LOADED_TABLES.items():
        # Later deliveries upsert users and cards, so only their IDs match a full load.
        projection = "id" if name in ("users", "cards") else "*"
        merged_df = spark.table(f"merged.{name}").select(projection)
        assert_matches_sql(
            merged_df, f"SELECT {projection} FROM ({statement})", odd_tables
        )


def test_merge_into_plain_parquet_exports_preserves_existing_rows(spark, tmp_path):
    db_path = write_tables(
        tmp_path / "db", cards=[{}, {}], merchant_categories=[{"mcc_code": 1}]
    )
    cards = [{"id": 2, "credit_limit": "$5"}, {"id": 2}, {"id": 3, "cvv": "x"}]
    delivery_dir = write_tables(tmp_path / "in", raw_cards=cards)
    for inserted, updated in ((1, 1), (0, 2)):
        totals = collect_rows(
            merging.merge_delivery(spark, delivery_dir, db_path, "exported")
        )
        assert ("cards", 3, inserted, updated, 5) in totals
        assert ("merchant_categories", 1, 0, 0, None) in totals
    (metadata,) = Database(spark, db_path).table("cards").notes()
    assert (metadata["lines_skipped"], metadata["problems"]["unreadable"]) == (1, 1)


def test_merge_metrics_cover_missing_ids_duplicate_ids_and_empty_feed(spark, tmp_path):
    # Synthetic records, some deliberately malformed.
    db_path = write_tables(
        tmp_path / "db",
        users=[{"id": 1}],
        card_transactions=[{"id": 1, "amount": 1}, {"id": 9, "amount": 1}],
        transaction_errors=[{"transaction_id": 1, "error": "Bad PIN"}],
    )
    records = [
        {"id": 1, "amount": "$7", "errors": "Bad PIN,Bad CVV"},
        {"id": 5, "amount": "$3", "errors": "Bad PIN,Other"},
        {"id": 5, "amount": "x", "errors": "Bad PIN"},
        {"id": 9},
        {"errors": "Bad PIN"},
    ]
    delivery_dir = write_tables(
        tmp_path / "in", raw_cards=[{}, {}], raw_transactions=records
    )
    totals = collect_rows(
        merging.merge_delivery(spark, delivery_dir, db_path, "accounted")
    )
    assert ("users", 1, 0, 0, None) in totals
    assert ("cards", 0, 0, 0, None) in totals
    assert ("card_transactions", 3, 1, 0, 5) in totals
    assert ("transaction_errors", 3, 2, 0, None) in totals

    def get_merge_metrics(table_name: str) -> tuple:
        (metadata,) = Database(spark, db_path).table(table_name).notes()
        problems = {
            problem: count for problem, count in metadata["problems"].items() if count
        }
        return metadata["taken"], metadata["lines_skipped"], problems

    assert get_merge_metrics("users") == (0, 0, {})
    assert get_merge_metrics("cards") == (0, 2, {"missing_key": 2})
    expected_problems = {"missing_key": 1, "unreadable": 1, "not_listed": 1}
    assert get_merge_metrics("card_transactions") == (1, 4, expected_problems)


def test_append_does_not_update_existing_transactions(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(make_df(spark, model.TRANSACTIONS, [{"amount": 1}]))
    records = [(1, "$9"), (2, "unreadable"), (2, "$2"), (None, "$3")]
    feed = make_df(
        spark,
        model.TRANSACTION_FEED,
        [{"id": n, "amount": text} for n, text in records],
    )
    assert [merging.append_new_transactions(feed, table) for _ in range(2)] == [1, 0]
    assert sorted(collect_rows(table.read(), "id", "amount")) == [(1, 1), (2, None)]
    assert sorted(metadata["lines_skipped"] for metadata in table.notes()) == [3, 4]


def test_upsert_overwrites_existing_user_even_with_nulls(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(
        make_df(spark, model.USERS, [{"current_age": 30}, {"current_age": 40}])
    )
    feed = make_df(spark, model.USER_FEED, [{"id": 2}, {"id": 3, "current_age": "50"}])
    assert [merging.upsert_users(feed, table) for _ in range(2)] == [3, 3]
    assert sorted(collect_rows(table.read(), "id", "current_age")) == [
        (1, 30),
        (2, None),
        (3, 50),
    ]


def test_ends_only_keeps_first_and_last_error(spark):
    record = {"id": 1, "errors": "Bad PIN,Bad CVV, bad zipcode"}
    feed = make_df(spark, model.TRANSACTION_FEED, [record])
    assert normalize.build_transaction_errors(feed).count() == 3
    errors_df = normalize.build_transaction_errors(feed, ends_only=True)
    assert sorted(collect_values(errors_df, "error")) == ["Bad PIN", "Bad Zipcode"]


def test_audits_write_invalid_and_deduplicated_rows(spark, odd_tables, tmp_path):
    audits.validate_feeds(spark, odd_tables, str(tmp_path))
    audits.enforce_primary_keys(spark, odd_tables, str(tmp_path))
    feed = Database(spark, odd_tables).read(model.CARD_FEED)
    output_db = Database(spark, str(tmp_path))

    invalid_df = output_db.table("raw_cards_faulty").read().drop("problems")
    assert not invalid_df.isEmpty()
    assert invalid_df.exceptAll(feed).isEmpty()
    dedup_sql = (
        "SELECT DISTINCT ON (id) * FROM raw_cards WHERE id IS NOT NULL ORDER BY line_no"
    )
    assert_matches_sql(output_db.table("raw_cards").read(), dedup_sql, odd_tables)


def test_import_appends_by_column_name_and_parses_only_money_columns(spark, tmp_path):
    (tmp_path / "1.csv").write_text('zip,amount\n611.0,"($1,000.00)"\n')
    (tmp_path / "2.csv").write_text("amount,zip\nn/a,00612\n")
    table = Table(spark, f"{tmp_path}/table")
    for name in ("1.csv", "2.csv"):
        assert (
            importing.import_csv(f"{tmp_path}/{name}", table, ["amount", "absent"]) == 1
        )
    assert sorted(collect_rows(table.read())) == [
        ("00612", None),
        ("611.0", Decimal(-1000)),
    ]
    with pytest.raises(FileNotFoundError):
        importing.import_csv(f"{tmp_path}/3.csv", table)


def test_chunked_import_resumes_with_different_chunk_size(spark, tmp_path):
    input_dir = tmp_path / "in"
    table = Table(spark, f"{tmp_path}/table")
    input_dir.mkdir()
    for number in range(1, 6):
        (input_dir / f"{number}.csv").write_text(f"amount\n${number}\n${number}\n")

    assert (
        importing.import_csv_resumably(
            str(input_dir), table, files_per_chunk=1, max_chunks=2
        )
        == 4
    )
    (input_dir / "0.csv").write_text("amount\n$0\n$0\n")
    for _ in range(2):
        assert (
            importing.import_csv_resumably(str(input_dir), table, files_per_chunk=3)
            == 12
        )
    assert sorted(collect_values(table.read(), "amount")) == sorted([*range(6)] * 2)
    assert [metadata["imported_so_far"] for metadata in table.notes()] == [2, 4, 10, 12]


def test_malformed_category_files_are_reported(spark, odd_tables, tmp_path):
    for _ in range(2):
        assert (
            importing.load_categories_json(spark, odd_tables, str(tmp_path)).count()
            == 6
        )
    malformed_files = (
        Database(spark, str(tmp_path)).table("unreadable_category_files").read()
    )
    assert sorted(collect_values(malformed_files, "file_name")) == [
        "cut.json",
        "list.json",
    ]


def test_import_resumes_mid_file_without_rereading_source(spark, tmp_path):
    csv_path = tmp_path / "large.csv"
    table = Table(spark, f"{tmp_path}/table")
    csv_path.write_text(
        "amount,note\n" + "".join(f'${n},"line\nbreak"\n' for n in range(100))
    )
    files = StoragePath(spark, str(csv_path)).files()
    settings = {
        "spark.sql.files.maxPartitionBytes": 300,
        "spark.sql.files.openCostInBytes": 300,
    }
    with spark_settings(spark, settings):
        assert not importing.import_in_chunks(
            files, table, records_per_chunk=30, max_chunks=1
        )

    csv_path.write_text("what a second reading would find\n")
    for _ in range(2):
        assert importing.import_in_chunks(files, table, records_per_chunk=45)
    assert sorted(collect_rows(table.read())) == [
        (n, "line\nbreak") for n in range(100)
    ]
    assert [metadata["imported_so_far"] for metadata in table.notes()] == [30, 75, 100]


def test_refresh_recomputes_only_affected_months_after_interruption(spark, tmp_path):
    existing = [
        {"card_id": 1, "date": f"2019-0{month}-05", "amount": 1} for month in (1, 2)
    ]
    timestamps = {
        1: "2019-02-06 00:00:00",
        3: "2019-01-31 23:59:59",
        4: None,
        5: "0001-01-01 00:00:00",
    }
    incoming = [
        {"id": n, "card_id": 1, "date": ts, "amount": "$2"}
        for n, ts in timestamps.items()
    ]
    tables = {"users": [{}], "cards": [{"client_id": 1}], "card_transactions": existing}
    database = Database(
        spark, write_tables(tmp_path, raw_transactions=incoming, **tables)
    )
    monthly_summaries = summaries.MonthlySummaries(database)
    monthly_summaries.refresh()
    # Simulate an interruption between appending transactions and refreshing the summaries.
    merging.append_new_transactions(
        database.read(model.TRANSACTION_FEED), monthly_summaries.transactions
    )

    result = summaries.refresh_monthly_summaries(
        spark, database.path, output=database.path
    )
    assert sorted(collect_rows(result)) == [
        (1, "0001-01", 1, 2, True),
        (1, "2019-01", 2, 3, True),
        (1, "2019-02", 1, 1, False),
    ]
    assert [metadata["months"] for metadata in monthly_summaries.table.notes()] == [
        [],
        ["0001-01-01", "2019-01-01"],
        [],
    ]
