from cardloom.llm import __main__ as command_line
from cardloom.llm import queries
from tests.support import same_rows


def test_runs_query_by_name_and_writes_output(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "start_session", lambda master: spark)
    command_line.main(["url_verdicts", small_tables, f"{tmp_path}/verdicts"])
    output_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert same_rows(output_df, queries.url_verdicts(spark, small_tables))
    assert len(command_line.QUERIES) == 10
