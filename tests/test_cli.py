"""The command line lists and runs queries."""

from strata.__main__ import available, main


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    names = available()
    assert len(names) >= 80
    for name in ("gold_location_counts", "bronze_history_load", "medallion_daily_refresh", "latest_run_status"):
        assert f"{name}:" in out


def test_query_writes_its_result(spark, tiny, tmp_path):
    out = str(tmp_path / "catalog")
    assert main(["query", "dag_catalog", tiny, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["dag_id", "is_active", "owners", "last_parsed_time"]
