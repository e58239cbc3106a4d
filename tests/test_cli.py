"""End-to-end CLI tests, from CSV files to reports. All personal data is synthetic."""

import pytest

from cardloom.cli import main
from cardloom.model import CARD_FEED, TRANSACTION_FEED, USER_FEED
from cardloom.sources.tables import Table
from tests.support import collect_rows

USER_RECORD = '1,34,67,1985,4,Female,"1 Test Road, Unit 2",34.15,-118.25,$29000,$59000,$12000,712,2'
CARD_RECORD = (
    "10,1,Visa,Debit,1000000000000010,12/2022,123,YES,1,$24000,09/2012,2016,No"
)


def make_csv(feed, *records: str, numbered: bool = False) -> str:
    return "\n".join([",".join(list(feed.columns)[0 if numbered else 1 :]), *records])


def make_transaction_record(transaction_id: int, amount: str) -> str:
    return f"{transaction_id},2019-01-05 10:00:00,1,10,{amount},Chip Transaction,7,Town,QK,611,54,"


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr("cardloom.cli.start_session", lambda master: spark)

    def run_command(*arguments) -> str:
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


def test_list_describes_each_report(run):
    assert "rfm_segments                Every client's recency" in run("list")


def test_load_stream_and_report(spark, run, tmp_path):
    delivery_dir, inbox_dir, db_path = (
        tmp_path / name for name in ("delivery", "inbox", "db")
    )
    delivery_dir.mkdir()
    (delivery_dir / "users.csv").write_text(make_csv(USER_FEED, USER_RECORD))
    (delivery_dir / "cards.csv").write_text(make_csv(CARD_FEED, CARD_RECORD))
    transactions = make_transaction_record(133, "($77.00)"), "1,,,abc,,,3x,,,,N/A,"
    (delivery_dir / "transactions.csv").write_text(
        make_csv(TRANSACTION_FEED, *transactions)
    )
    (delivery_dir / "mcc.csv").write_text("code,text\n54,Groceries\n")
    assert "-77.00" in run("load", delivery_dir, db_path, "--namespace", "from_cli")
    (metadata,) = Table(spark, f"{db_path}/card_transactions").notes()
    assert metadata["problems"]["unreadable"] == 3

    inbox_dir.mkdir()
    stream_records = (
        f"1,{make_transaction_record(133, '$1')}",
        f"2,{make_transaction_record(134, '$60')}",
    )
    (inbox_dir / "1.csv").write_text(
        make_csv(TRANSACTION_FEED, *stream_records, numbered=True)
    )
    (inbox_dir / "2 [a].csv").write_text(
        make_csv(TRANSACTION_FEED, make_transaction_record(135, "$40"), ",no id")
    )
    run(
        "stream",
        "ingest",
        db_path,
        inbox_dir,
        tmp_path / "ingest",
        "--inbox-format",
        "csv",
    )

    run("run", "top_categories_gross", db_path, "k=1", "--save", tmp_path / "top")
    assert collect_rows(Table(spark, f"{tmp_path}/top").read()) == [("Groceries", 177)]
    assert "$-77.00" in run("run", "top_zips", db_path, "--sample")
    statement = "SELECT total_spent FROM user_period_summary WHERE id = :id"
    assert "23.00" in run("sql", db_path, statement, "id=1")


def test_import(spark, run, tmp_path):
    (tmp_path / "in.csv").write_text("price,amount\n$5,$6\n")
    run("import", tmp_path / "in.csv", tmp_path / "table", "--money", "price")
    assert collect_rows(Table(spark, f"{tmp_path}/table").read()) == [(5, "$6")]
