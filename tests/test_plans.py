"""Physical plans: pruning, pushdown, partial aggregation, no Python in the
hot path, and the same answers with ANSI mode off."""

import pytest
from pyspark.sql import functions as F

from strata.functions import normalize_phone, to_coordinate, trim_spaces
from strata.plans import bronze, feed, gold, runlog


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_reads_four_columns_and_aggregates_partially(spark, small):
    from strata.operators.aggregate import count_by
    from strata.sources.tables import read_table
    p = plan(count_by(read_table(spark, small, "brewery_current")))
    assert "ReadSchema: struct<brewery_type:string,city:string,state:string,country:string>" in p
    assert p.count("HashAggregate") >= 2


def test_point_in_time_filter_reaches_the_scan(spark, small):
    p = plan(bronze.history_as_of(spark, small))
    assert "PushedFilters: [IsNotNull(start_timestamp), LessThanOrEqual(start_timestamp" in p


def test_history_replay_shuffles_once_on_id(spark, tiny):
    from strata.operators.runs import landing_runs, staged_records
    from strata.operators.scd2 import scd2_replay
    from strata.sources.tables import read_table
    f = read_table(spark, tiny, "feed_records")
    staged = spark.createDataFrame(staged_records(f, landing_runs(f)).collect(),
                                   staged_records(f, landing_runs(f)).schema)
    p = plan(scd2_replay(bronze._history(spark, tiny), staged))
    assert "Join" not in p
    assert p.count("Exchange hashpartitioning(id") == 1


@pytest.mark.parametrize("query", [
    gold.gold_drill_rollup, gold.nearby_brewery_pairs, bronze.change_detection,
    bronze.attribute_change_log, feed.column_null_profile, feed.spurious_version_changes,
    runlog.failure_streaks, runlog.run_concurrency_peak, runlog.latest_run_status,
])
def test_no_python_evaluation(spark, tiny, query):
    p = plan(query(spark, tiny))
    assert "EvalPython" not in p and "PythonUDF" not in p and "CartesianProduct" not in p


def test_scalars_agree_with_ansi_off(spark):
    values = [" 1.5 ", "abc", "1,5", "NaN", "1e2", "", None, "(405) 555-0100", "  x "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    exprs = [to_coordinate(F.col("v")).alias("c"), normalize_phone(F.col("v")).alias("p"),
             trim_spaces(F.col("v")).alias("t")]
    on = [tuple(r) for r in df.select(*exprs).collect()]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = [tuple(r) for r in df.select(*exprs).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert repr(on) == repr(off)
