"""Tests for CSV, category files, JDBC and storage layouts. All malformed input is synthetic."""

import csv
import gzip
import random
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, count_distinct

from cardloom.jobs.access_layouts import write_layouts
from cardloom.model import CATEGORY_FILES, TRANSACTION_FEED, Relation
from cardloom.operators.normalize import (
    build_merchant_categories,
    build_zip_codes,
    conform,
)
from cardloom.plans.warehouse import Warehouse
from cardloom.sources import category_files, csv_files, layouts
from cardloom.sources.csv_records import read_records
from cardloom.sources.database import Database
from cardloom.sources.files import StoragePath
from tests.support import (
    columns,
    executed_plan,
    make_df,
    collect_rows,
    same_rows,
    spark_settings,
    collect_values,
)

NOTES = Relation(
    "notes", ("line_no",), {"line_no": "bigint", "a": "string", "b": "string"}
)


def list_files(spark, directory) -> list[StoragePath]:
    return StoragePath(spark, str(directory)).children()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip(spark, tmp_path, line_end):
    texts = [
        " x ",
        "\t",
        '"',
        '""',
        "a\\",
        '\\"',
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "\n",
        "#",
        "é😀",
        None,
    ]
    texts += ["null", "\\N", " ", "\ufeffx", "x" * 100_000]
    df = columns(spark, line_no=list(range(len(texts))), a=texts, b=texts[::-1])
    csv_files.write_csv(
        df.toDF("other", "header", "names").coalesce(2), str(tmp_path), line_end
    )
    assert same_rows(csv_files.read_by_position(spark, str(tmp_path), NOTES), df)


def test_malformed_csv_records_are_not_dropped(spark, tmp_path):
    (tmp_path / "a.csv").write_text('h\n1\n2,"",b,surplus\nx,a,b\n')
    df = csv_files.read_by_position(spark, str(tmp_path), NOTES)
    assert collect_rows(df) == [(1, None, None), (2, None, "b"), (None, "a", "b")]


@pytest.mark.parametrize("multiline", [True, False])
def test_records_without_line_numbers_are_ordered_by_file_and_position(
    spark, tmp_path, multiline
):
    (tmp_path / "b.csv").write_text("a,b\n" + "".join(f"{n},\n" for n in range(2, 500)))
    (tmp_path / "a [x].csv").write_text("a,b\n0,\n1,\n")
    feed_df = csv_files.read_feed(spark, list_files(spark, tmp_path), NOTES, multiline)
    assert collect_values(feed_df.repartition(3).orderBy("line_no"), "a") == list(
        map(str, range(500))
    )


def override_split_size(spark, size: int):
    settings = {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.files.openCostInBytes": size,
    }
    return spark_settings(spark, settings)


@pytest.mark.parametrize("split_bytes", [23, 1 << 27])
def test_csv_parsing_is_independent_of_split_size(spark, tmp_path, split_bytes):
    single_line_csv = (
        '\n \r\nn,a,b\r\n1,lf,x\n2,crlf,x\r\n\n   \n3,bare\rcr,12" disc\n4,"a,""b""",x'
    )
    multiline_csv = 'n,a,b\n5,"two\nlines","and\r\n\nthree"\r\n6,5" tall,"\n"\n7,"'
    multiline_csv += '8,"""",z\n' * 9 + '",x\n'
    (tmp_path / "plain.csv").write_bytes(single_line_csv.encode())
    (tmp_path / "broken [1].csv").write_bytes(multiline_csv.encode())
    with override_split_size(spark, split_bytes):
        assert sorted(
            collect_rows(csv_files.read_by_position(spark, str(tmp_path), NOTES))
        ) == [
            *[
                (1, "lf", "x"),
                (2, "crlf", "x"),
                (3, "bare\rcr", '12" disc'),
                (4, 'a,"b"', "x"),
            ],
            *[
                (5, "two\nlines", "and\r\n\nthree"),
                (6, '5" tall', "\n"),
                (7, '8,"",z\n' * 9, "x"),
            ],
        ]


def test_random_fields_round_trip_in_order_across_splits(spark, tmp_path):
    rng = random.Random(0)
    fields = ["".join(rng.choices('a",\n\r ', k=rng.randint(1, 6))) for _ in range(600)]
    records = list(zip(fields[::2], fields[1::2]))
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([("first", "second"), *records])
    with override_split_size(spark, 200):
        feed_df = csv_files.read_feed(spark, list_files(spark, tmp_path), NOTES)
        assert collect_rows(feed_df.orderBy("line_no"), "a", "b") == records


def test_multiline_field_does_not_disable_file_splitting(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a,b\n" * 999)
    (tmp_path / "broken.csv").write_text("a,b\n" * 998 + '"a\nb",c')
    with override_split_size(spark, 1000):
        per_file = read_records(spark, [str(tmp_path)]).groupBy("file")
        counts_df = per_file.agg(
            count("*").alias("n"), count_distinct("split").alias("splits")
        )
        assert collect_rows(counts_df, "n", "splits") == [(999, 4)] * 2


def test_read_feed_resolves_columns_per_file_and_rejects_incompatible_headers(
    spark, tmp_path
):
    def read_rows(**options):
        feed_df = csv_files.read_feed(
            spark, list_files(spark, tmp_path), NOTES, **options
        )
        return collect_rows(feed_df.orderBy("line_no"), "a", "b")

    assert read_rows() == []
    (tmp_path / "1.csv").write_text("LINE_NO,a,b\n9,a9,b9\n8,a8,b8\n")
    assert read_rows() == [("a8", "b8"), ("a9", "b9")]
    (tmp_path / "2.csv").write_text("b,a\nx,y\n")
    assert read_rows() == [("a9", "b9"), ("a8", "b8"), ("x", "y")]
    assert read_rows(by_header=True)[-1] == ("y", "x")
    (tmp_path / "3.csv").write_text("row,a,c\n1,2,3\n")
    for by_header in (False, True):
        with pytest.raises(ValueError, match="The header"):
            read_rows(by_header=by_header)


def test_read_by_header_maps_columns_per_file(spark, tmp_path):
    (tmp_path / "1.csv").write_text("\ufeffa,b\n1,2\n")
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(b'\r\nb,"a",c\r\n4,3,5\r\n'))
    (tmp_path / "empty.csv").write_text("")
    df = csv_files.read_by_header(spark, list_files(spark, tmp_path))
    assert collect_rows(df, "a", "b", "c") == [("1", "2", None), ("3", "4", "5")]
    typed_df = csv_files.read_by_header(
        spark, list_files(spark, tmp_path), infer_types=True
    )
    assert collect_values(typed_df, "a") == [1, 3]


def test_only_well_formed_json_objects_are_parsed(spark):
    malformed = [
        '{"1": "a"',
        '{"1": "a"} x',
        '{"1": "a"}]',
        '{"1": "a"},{}',
        "{'1': 'a'}",
        "null",
        "",
    ]
    malformed += [
        '{"1":"a"}] junk }',
        '{"1":"a"},{}] }',
        '{1: "a"}',
        '{"1": 01}',
        '{"1": 1.}',
    ]
    contents = [*malformed, '{"2": "old", "2": "new"}\n', "{}"]
    file_rows = [
        {"file_name": f"{n}.json", "content": text} for n, text in enumerate(contents)
    ]
    files_df = make_df(spark, CATEGORY_FILES, file_rows)
    assert collect_rows(
        build_merchant_categories(category_files.parse_json_entries(files_df))
    ) == [(2, "new")]
    assert category_files.find_malformed_json_files(files_df).count() == len(malformed)


def test_json_numbers_are_preserved_verbatim(spark):
    content = (
        r'{"1": 12345678901234567890.123, "2": [1.50, {"a": -1e3}], "3": "no. \"5\" 6"}'
    )
    files_df = make_df(
        spark, CATEGORY_FILES, [{"file_name": "a.json", "content": content}]
    )
    descriptions = collect_values(
        category_files.parse_json_entries(files_df), "description"
    )
    assert descriptions == [
        "12345678901234567890.123",
        '[1.50,{"a":-1e3}]',
        'no. "5" 6',
    ]


def test_quote_in_unquoted_category_field_does_not_merge_records(spark, tmp_path):
    (tmp_path / "mcc.csv").write_bytes(
        b'h,h\r\n1,12" records\r\n2,"a\r\nb"\r\n3,7" singles'
    )
    entries_df = category_files.parse_csv_entries(
        category_files.read_category_files(spark, str(tmp_path))
    )
    assert collect_values(entries_df, "description") == [
        '12" records',
        "a\r\nb",
        '7" singles',
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_layouts_contain_all_rows_sorted_by_lookup_key(spark, odd_tables, tmp_path):
    warehouse = Warehouse(spark, odd_tables)
    target = Database(spark, str(tmp_path))
    write_layouts(warehouse, target)
    for name in ("by_date", "by_amount", "by_card"):
        layout_df = target.table(name).read()
        assert same_rows(
            layout_df.select(warehouse.transactions.columns), warehouse.transactions
        )
    assert same_rows(target.table("by_client").read(), warehouse.cards)

    files = sorted(tmp_path.glob("by_card/*/part-*"))
    stored_ids = [
        value for file in files for value in pq.read_table(file)["id"].to_pylist()
    ]
    assert len(files) > 1
    assert stored_ids == collect_values(
        warehouse.transactions.orderBy("card_id", "date", "id"), "id"
    )

    single_day_df = layouts.filter_by_period(
        target.table("by_date").read(), "2018-07-12", "2018-07-13"
    )
    assert "PartitionFilters: [isnotnull(txn_month" in executed_plan(single_day_df)


@pytest.mark.usefixtures("as_if_huge")
def test_bucketed_table_aggregates_without_shuffle(spark, odd_tables, tmp_path):
    cards_df = Warehouse(spark, odd_tables).cards
    layouts.write_bucketed(
        cards_df, "bucketed_cards", f"{tmp_path}/cards", "client_id", 4, ["id"]
    )
    counts_df = spark.table("bucketed_cards").groupBy("client_id").agg(count("*"))
    assert same_rows(counts_df, cards_df.groupBy("client_id").count())
    assert "Exchange" not in executed_plan(counts_df)
