"""Run-log queries over ``dag_runs`` and ``dags``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import monitoring as mon
from strata.sources.tables import read_table

# Newest execution times kept by the failure panel, and catalogue rows listed.
PANEL_LIMIT = 50
# Chosen range of the run-history view, both ends inclusive.
RANGE_START, RANGE_END = "2026-06-10 00:00:00", "2026-06-12 00:00:00"
# Reference time of the staleness alert and how far back a success must lie.
STALE_AT, STALE_HOURS = "2026-06-29 00:00:00", 48
# Queueing delay after the logical time that marks a late run.
LATE_DAYS = 2

RUN_SLOWDOWNS_SQL = """
WITH d AS (SELECT id, dag_id, state, start_date, date_diff('microsecond', start_date, end_date) / 1e6 AS s
           FROM dag_runs WHERE start_date IS NOT NULL AND end_date IS NOT NULL)
SELECT r.id, r.dag_id, r.state, r.start_date, r.s AS duration_seconds, count(*) AS baseline_runs, avg(b.s) AS baseline_seconds
FROM d r JOIN d b ON r.dag_id = b.dag_id AND b.state = 'success' AND b.start_date >= r.start_date - INTERVAL 7 DAY AND b.start_date < r.start_date
GROUP BY ALL HAVING count(*) >= 5 AND r.s > 3 * avg(b.s)
"""

# DuckDB statements of the dashboard queries, over views named as the tables.
LATEST_RUN_STATUS_SQL = """
SELECT dag_id, execution_date, state FROM dag_runs r
WHERE dag_id IS NOT NULL AND execution_date IS NOT NULL
  AND execution_date = (SELECT max(execution_date) FROM dag_runs x WHERE x.dag_id = r.dag_id)
"""
FAILED_RUNS_BY_DATE_SQL = """
SELECT execution_date, count(id)::BIGINT AS fail FROM dag_runs WHERE state = 'failed'
GROUP BY execution_date ORDER BY execution_date DESC NULLS LAST LIMIT 50
"""
SUCCESSFUL_RUNS_BY_DATE_SQL = """
SELECT execution_date, count(id)::BIGINT AS success FROM dag_runs WHERE state = 'success'
GROUP BY execution_date
"""
RUN_OUTCOME_TREND_SQL = """
SELECT execution_date,
       CASE WHEN count(*) FILTER (WHERE state = 'success') > 0
            THEN count(id) FILTER (WHERE state = 'success') END::BIGINT AS success,
       CASE WHEN count(*) FILTER (WHERE state = 'failed') > 0
            THEN count(id) FILTER (WHERE state = 'failed') END::BIGINT AS fail
FROM dag_runs WHERE state IN ('success', 'failed') GROUP BY execution_date
"""
DAG_CATALOG_SQL = """
SELECT dag_id, is_active, owners, last_parsed_time FROM dags ORDER BY dag_id LIMIT 50
"""
RUN_HISTORY_RANGE_SQL = """
SELECT * FROM dag_runs
WHERE execution_date BETWEEN TIMESTAMP '2026-06-10 00:00:00' AND TIMESTAMP '2026-06-12 00:00:00'
"""
RUN_DURATION_STATS_SQL = """
SELECT dag_id, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE state = 'failed')::BIGINT AS failed,
       avg(epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS mean_seconds,
       max(epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS max_seconds
FROM dag_runs WHERE start_date IS NOT NULL AND end_date IS NOT NULL GROUP BY dag_id
"""
QUEUE_DELAY_STATS_SQL = """
SELECT dag_id, count(*)::BIGINT AS runs,
       avg(epoch_us(start_date) - epoch_us(queued_at)) / 1e6 AS mean_delay,
       max(epoch_us(start_date) - epoch_us(queued_at)) / 1e6 AS max_delay
FROM dag_runs WHERE queued_at IS NOT NULL AND start_date IS NOT NULL GROUP BY dag_id
"""
RUN_VOLUME_BY_HOUR_SQL = """
SELECT hour(queued_at)::INT AS hour, state, count(*)::BIGINT AS runs
FROM dag_runs WHERE queued_at IS NOT NULL GROUP BY ALL
"""
ORPHAN_RUNS_SQL = """
SELECT dag_id, count(*)::BIGINT AS runs, max(execution_date) AS last_execution
FROM dag_runs WHERE dag_id NOT IN (SELECT dag_id FROM dags) GROUP BY dag_id
"""
LATE_RUNS_SQL = """
SELECT id, dag_id, run_type, execution_date, queued_at,
       (epoch_us(queued_at) - epoch_us(execution_date)) / 3.6e9 AS lag_hours
FROM dag_runs
WHERE queued_at IS NOT NULL AND execution_date IS NOT NULL
  AND epoch_us(queued_at) - epoch_us(execution_date) > 172800000000
"""

DAG_DAILY_SUCCESS_RATE_SQL = """
SELECT dag_id, CAST(execution_date AS DATE) AS day,
       count(*) FILTER (WHERE state = 'success')::BIGINT AS success,
       count(*) FILTER (WHERE state = 'failed')::BIGINT AS failed,
       count(*) FILTER (WHERE state IS NULL OR state NOT IN ('success', 'failed'))::BIGINT AS other,
       CASE WHEN success + failed > 0 THEN success / (success + failed) END AS success_rate
FROM dag_runs WHERE execution_date IS NOT NULL GROUP BY dag_id, day
"""
FAILING_DAGS_NOW_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY execution_date DESC, id DESC) AS rn
           FROM dag_runs WHERE execution_date IS NOT NULL)
SELECT r.dag_id, r.id, r.execution_date, d.is_paused, d.owners
FROM r LEFT JOIN dags d USING (dag_id) WHERE rn = 1 AND r.state = 'failed'
"""
STALE_DAGS_SQL = """
WITH s AS (SELECT dag_id, max(end_date) AS last_success_end FROM dag_runs
           WHERE state = 'success' AND end_date IS NOT NULL GROUP BY dag_id)
SELECT d.dag_id, s.last_success_end, d.schedule_interval FROM dags d LEFT JOIN s USING (dag_id)
WHERE d.is_active AND NOT d.is_paused
  AND (s.last_success_end IS NULL OR s.last_success_end < TIMESTAMP '2026-06-29 00:00:00' - INTERVAL 48 HOUR)
"""
OWNER_FAILURE_SUMMARY_SQL = """
WITH parts AS (SELECT dag_id, is_active, unnest(string_split(owners, ',')) AS p FROM dags WHERE owners IS NOT NULL),
t AS (SELECT DISTINCT dag_id, is_active, regexp_replace(p, '^\\s+|\\s+$', '', 'g') AS team FROM parts),
r AS (SELECT dag_id, count(*) AS runs, count(*) FILTER (WHERE state = 'failed') AS failed FROM dag_runs GROUP BY dag_id)
SELECT team, count(DISTINCT dag_id)::BIGINT AS dags,
       count(DISTINCT dag_id) FILTER (WHERE is_active)::BIGINT AS active_dags,
       coalesce(sum(runs), 0)::BIGINT AS runs, coalesce(sum(failed), 0)::BIGINT AS failed_runs
FROM t LEFT JOIN r USING (dag_id) WHERE team <> '' GROUP BY team
"""
FAILURE_STREAKS_SQL = """
WITH o AS (SELECT dag_id, execution_date, coalesce(state = 'failed', false) AS f,
                  sum(CASE WHEN coalesce(state = 'failed', false) THEN 0 ELSE 1 END)
                    OVER (PARTITION BY dag_id ORDER BY execution_date, id ROWS UNBOUNDED PRECEDING) AS g
           FROM dag_runs WHERE execution_date IS NOT NULL),
s AS (SELECT dag_id, g, count(*) AS len, min(execution_date) AS a, max(execution_date) AS b
      FROM o WHERE f GROUP BY dag_id, g),
r AS (SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY len DESC, g) AS rn FROM s)
SELECT dag_id, len::BIGINT AS longest_streak, a AS streak_start, b AS streak_end FROM r WHERE rn = 1
"""
# Peak concurrency by counting, at every start, the runs that occupy it.
RUN_CONCURRENCY_PEAK_SQL = """
WITH d AS (SELECT dag_id, start_date, end_date FROM dag_runs WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
c AS (SELECT a.dag_id, a.start_date AS t, count(b.dag_id) AS n
      FROM d a LEFT JOIN d b ON a.dag_id = b.dag_id AND b.start_date <= a.start_date AND a.start_date < b.end_date
      GROUP BY a.dag_id, a.start_date),
r AS (SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY n DESC, t) AS rn FROM c)
SELECT dag_id, n::BIGINT AS peak, t AS peak_at FROM r WHERE rn = 1
"""


def _runs(spark, d):
    return read_table(spark, d, "dag_runs")


def _dags(spark, d):
    return read_table(spark, d, "dags")


def latest_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest execution of every pipeline with its state, newest first, ties kept."""
    return mon.latest_per_key(_runs(spark, tables_dir))


def failed_runs_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed runs per execution time, newest 50 times (``PANEL_LIMIT``)."""
    return mon.runs_by_state(_runs(spark, tables_dir), "failed", "fail", PANEL_LIMIT)


def successful_runs_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful runs per execution time."""
    return mon.runs_by_state(_runs(spark, tables_dir), "success", "success")


def run_outcome_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful and failed runs side by side per execution time."""
    return mon.outcome_trend(_runs(spark, tables_dir))


def dag_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 pipelines by dag_id (``PANEL_LIMIT``)."""
    return mon.list_pipelines(_dags(spark, tables_dir), PANEL_LIMIT)


def run_history_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with execution time in the chosen range."""
    return mon.runs_between(_runs(spark, tables_dir), RANGE_START, RANGE_END)


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run count, failures and duration per pipeline."""
    return mon.duration_stats(_runs(spark, tables_dir))


def approx_run_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of run duration per pipeline."""
    return mon.duration_quantiles(_runs(spark, tables_dir))


def dag_daily_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily success rate per pipeline."""
    return mon.daily_success_rate(_runs(spark, tables_dir))


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive failures per pipeline."""
    return mon.failure_streaks(_runs(spark, tables_dir))


def failing_dags_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipelines whose latest run failed, with catalogue details."""
    return mon.failing_now(_runs(spark, tables_dir), _dags(spark, tables_dir))


def stale_dags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, unpaused pipelines without a recent success."""
    return mon.stale_pipelines(_runs(spark, tables_dir), _dags(spark, tables_dir), STALE_AT, STALE_HOURS)


def late_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs queued long after their logical time."""
    return mon.late_runs(_runs(spark, tables_dir), LATE_DAYS)


def run_concurrency_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most simultaneous runs per pipeline and when that first happened."""
    return mon.concurrency_peak(_runs(spark, tables_dir))


def queue_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait between queueing and start per pipeline."""
    return mon.queue_delay(_runs(spark, tables_dir))


def run_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per hour of day and state."""
    return mon.volume_by_hour(_runs(spark, tables_dir))


def owner_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipelines, runs and failures per owning team."""
    return mon.owner_failures(_dags(spark, tables_dir), _runs(spark, tables_dir))


def orphan_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of pipelines missing from the catalogue."""
    return mon.orphan_runs(_runs(spark, tables_dir), _dags(spark, tables_dir))


def run_slowdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that took over three times as long as their pipeline did in the week before."""
    return mon.slowdowns(_runs(spark, tables_dir))
