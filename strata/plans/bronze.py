"""Bronze (type 2 history) queries over the source tables.

Tables: ``feed_records`` (landed feed runs) and ``brewery_history`` (stored
bronze). The first landing run is the one with the smallest (loaded_at,
run_id), the latest the one with the largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import spec
from strata.operators import history as hist
from strata.operators.runs import (
    STAMP, distinct_records, landing_runs, pick_run, require_unique_keys, run_rows, staged_records,
)
from strata.operators.scd2 import (
    changed_flags, open_versions, run_changes, scd2_close, scd2_init, scd2_open, scd2_replay, take_back,
)
from strata.operators.scd2 import scd2_merge as merge
from strata.plans.jobs import bronze_load, country_updates, directory_sync, rebuild, stage
from strata.sources.layers import check_layer, new_scratch_path, read_layer, write_layer
from strata.sources.tables import read_table

# Moment of the point-in-time view.
AS_OF = "2026-01-01 00:00:00"
# Feed runs loaded after this moment are taken back.
UNDO_AFTER = "2026-05-01 00:00:00"


# DuckDB statements of the history views, over views named as the tables.
CURRENT_VERSIONS_SQL = "SELECT * FROM brewery_history WHERE end_timestamp IS NULL"
HISTORY_AS_OF_SQL = """
SELECT * FROM brewery_history
WHERE start_timestamp <= TIMESTAMP '2026-01-01 00:00:00'
  AND (end_timestamp IS NULL OR end_timestamp > TIMESTAMP '2026-01-01 00:00:00')
"""
VERSION_COUNTS_SQL = """
SELECT id, count(*)::BIGINT AS versions,
       count(*) FILTER (WHERE end_timestamp IS NULL)::BIGINT AS open_versions,
       min(start_timestamp) AS first_start, max(start_timestamp) AS last_start
FROM brewery_history WHERE id IS NOT NULL GROUP BY id
"""
# Invariant breaches, overlaps found by comparing every pair of an id's rows.
BRONZE_INTEGRITY_CHECK_SQL = """
WITH h AS (SELECT id, start_timestamp AS s, end_timestamp AS e, row_number() OVER () AS k
           FROM brewery_history WHERE id IS NOT NULL)
SELECT id, 'no_open' AS issue FROM h GROUP BY id HAVING count(*) FILTER (WHERE e IS NULL) = 0
UNION ALL
SELECT id, 'many_open' FROM h GROUP BY id HAVING count(*) FILTER (WHERE e IS NULL) > 1
UNION ALL
SELECT DISTINCT id, 'bad_interval' FROM h WHERE e IS NOT NULL AND e <= s
UNION ALL
SELECT DISTINCT a.id, 'overlap' FROM h a JOIN h b ON a.id = b.id AND a.k < b.k
WHERE (a.e IS NULL OR a.e > a.s) AND (b.e IS NULL OR b.e > b.s)
  AND a.s < coalesce(b.e, TIMESTAMP '9999-12-31') AND b.s < coalesce(a.e, TIMESTAMP '9999-12-31')
"""
# Attribute changes between consecutive distinct versions of each id.
ATTRIBUTE_CHANGE_LOG_SQL = """
WITH d AS (SELECT DISTINCT * FROM brewery_history WHERE id IS NOT NULL),
amb AS (SELECT DISTINCT id FROM d GROUP BY id, start_timestamp HAVING count(*) > 1),
p AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_timestamp) AS n
      FROM d WHERE id NOT IN (SELECT id FROM amb)),
x AS (SELECT b.id, b.start_timestamp AS changed_at, unnest([
    {'attribute': 'name', 'old_value': a.name, 'new_value': b.name},
    {'attribute': 'brewery_type', 'old_value': a.brewery_type, 'new_value': b.brewery_type},
    {'attribute': 'address_1', 'old_value': a.address_1, 'new_value': b.address_1},
    {'attribute': 'address_2', 'old_value': a.address_2, 'new_value': b.address_2},
    {'attribute': 'address_3', 'old_value': a.address_3, 'new_value': b.address_3},
    {'attribute': 'city', 'old_value': a.city, 'new_value': b.city},
    {'attribute': 'state_province', 'old_value': a.state_province, 'new_value': b.state_province},
    {'attribute': 'postal_code', 'old_value': a.postal_code, 'new_value': b.postal_code},
    {'attribute': 'country', 'old_value': a.country, 'new_value': b.country},
    {'attribute': 'longitude', 'old_value': a.longitude, 'new_value': b.longitude},
    {'attribute': 'latitude', 'old_value': a.latitude, 'new_value': b.latitude},
    {'attribute': 'phone', 'old_value': a.phone, 'new_value': b.phone},
    {'attribute': 'website_url', 'old_value': a.website_url, 'new_value': b.website_url},
    {'attribute': 'state', 'old_value': a.state, 'new_value': b.state},
    {'attribute': 'street', 'old_value': a.street, 'new_value': b.street}
  ], recursive := true) FROM p a JOIN p b ON a.id = b.id AND b.n = a.n + 1)
SELECT id, changed_at, attribute, old_value, new_value FROM x
WHERE old_value IS DISTINCT FROM new_value
"""

VERSION_DURATIONS_SQL = """
SELECT id, count(*)::BIGINT AS versions,
       count(*) FILTER (WHERE end_timestamp > start_timestamp)::BIGINT AS closed_versions,
       avg(epoch_us(end_timestamp) - epoch_us(start_timestamp)) FILTER (WHERE end_timestamp > start_timestamp) / 3.6e9
         AS mean_hours,
       max(epoch_us(end_timestamp) - epoch_us(start_timestamp)) FILTER (WHERE end_timestamp > start_timestamp) / 3.6e9
         AS max_hours,
       max(start_timestamp) FILTER (WHERE end_timestamp IS NULL) AS open_since
FROM brewery_history WHERE id IS NOT NULL GROUP BY id
"""
ATTRIBUTE_CHANGE_COUNTS_SQL = f"""
SELECT CAST(changed_at AS DATE) AS day, attribute, count(*)::BIGINT AS changes
FROM ({ATTRIBUTE_CHANGE_LOG_SQL}) GROUP BY ALL
"""


def _feed(spark, d):
    return read_table(spark, d, "feed_records")


def _history(spark, d):
    return read_table(spark, d, "brewery_history").select(*spec.BRONZE_SCHEMA.fieldNames())


def _first_run_records(spark: SparkSession, d: str, last: bool = False) -> DataFrame:
    rows = run_rows(_feed(spark, d), pick_run(_feed(spark, d), last=last))
    return distinct_records(rows)


def change_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the first landing run brings a different record for each open version."""
    return changed_flags(_history(spark, tables_dir), _first_run_records(spark, tables_dir))


def scd2_initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First bronze load from the first landing run, written partitioned by country."""
    feed = _feed(spark, tables_dir)
    rows = run_rows(feed, pick_run(feed))
    bronze = scd2_init(rows, F.col(STAMP))
    write_layer(bronze, new_scratch_path(spark, "bronze-initial"), spec.PARTITION)
    return bronze


def _checked_first_run(spark: SparkSession, d: str) -> DataFrame:
    rec = _first_run_records(spark, d)
    require_unique_keys(rec)
    return rec


def scd2_close_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history after the closing half of merging the first landing run."""
    rec = _checked_first_run(spark, tables_dir)
    return scd2_close(_history(spark, tables_dir), rec, F.lit(rec.select(F.max(STAMP)).scalar()))


def scd2_insert_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions merging the first landing run appends to the stored history."""
    rec = _checked_first_run(spark, tables_dir)
    return scd2_open(_history(spark, tables_dir), rec, F.lit(rec.select(F.max(STAMP)).scalar()))


def scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history after one full merge of the first landing run,
    closing changed versions and appending new ones with two joins on id."""
    rec = _checked_first_run(spark, tables_dir)
    stamp = rec.select(F.max(STAMP)).scalar()
    return merge(_history(spark, tables_dir), rec, stamp)


def layer_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history written as a bronze layer and scanned back by path
    with the bronze schema, partition column included."""
    path = new_scratch_path(spark, "bronze-scan")
    write_layer(_history(spark, tables_dir), path, spec.PARTITION)
    return read_layer(spark, path, spec.BRONZE_SCHEMA)


def current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open rows of the stored history."""
    return open_versions(_history(spark, tables_dir))


def history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored versions valid at the fixed moment 2026-01-01 00:00:00 (``AS_OF``)."""
    return hist.as_of(_history(spark, tables_dir), AS_OF)


def version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions, open versions and first/last start per id."""
    return hist.version_counts(_history(spark, tables_dir))


def attribute_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute-level changes between consecutive stored versions."""
    return hist.change_log(_history(spark, tables_dir))


def attribute_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute changes per day in the stored history."""
    return hist.change_counts(_history(spark, tables_dir))


def bronze_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ids breaking the type 2 invariants."""
    return hist.integrity_issues(_history(spark, tables_dir))


def version_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each brewery's stored versions stayed current."""
    return hist.version_durations(_history(spark, tables_dir))


def bronze_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing run applied in order to the stored history; bronze is
    written partitioned by country to a fresh folder."""
    return bronze_load(spark, _feed(spark, tables_dir), _history(spark, tables_dir),
                       new_scratch_path(spark, "bronze"))


def bronze_daily_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the latest landing run merged into the stored history."""
    feed = _feed(spark, tables_dir)
    last = [r for r in landing_runs(feed).orderBy(F.col("run_seq").desc()).limit(1).collect()]
    bronze = scd2_replay(_history(spark, tables_dir), stage(feed, last))
    write_layer(bronze, new_scratch_path(spark, "bronze-daily"), spec.PARTITION)
    return bronze


def daily_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing run: new, changed, reopened, unchanged and absent ids and
    null-id records, against bronze as it stood just before the run."""
    feed = _feed(spark, tables_dir)
    runs = landing_runs(feed)
    staged = staged_records(feed, runs)
    require_unique_keys(staged)
    return run_changes(_history(spark, tables_dir), staged, runs).drop("run_seq")


def upstream_exists_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the silver step does for three states of storage: no bronze
    (stop), bronze without silver (first load), both present (merge).
    Bronze is the stored history written as a table; rows is its size."""
    root = new_scratch_path(spark, "gate")
    bronze_path, silver_path = f"{root}/bronze", f"{root}/silver"
    missing = check_layer(spark, bronze_path)
    write_layer(_history(spark, tables_dir), bronze_path, spec.PARTITION)
    present = check_layer(spark, bronze_path)
    no_silver = check_layer(spark, silver_path)
    rows = spark.read.parquet(bronze_path).count()
    write_layer(read_table(spark, tables_dir, "brewery_current"), silver_path, spec.PARTITION)
    with_silver = check_layer(spark, silver_path)

    def action(bronze_ok: bool, silver_ok: bool) -> str:
        return "stop" if not bronze_ok else ("merge" if silver_ok else "first_load")

    probes = [
        ("no_bronze", missing, False, action(missing, False), None),
        ("bronze_only", present, no_silver, action(present, no_silver), rows),
        ("bronze_and_silver", present, with_silver, action(present, with_silver), rows),
    ]
    return spark.createDataFrame(
        probes, "probe string, bronze_exists boolean, silver_exists boolean, action string, bronze_rows long")


def bronze_partition_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every landing run ended and appended in each country, as the runs
    are merged into a bronze table of which only changed countries are rewritten."""
    return country_updates(spark, _feed(spark, tables_dir), _history(spark, tables_dir), new_scratch_path(spark, "bronze-countries"))


def bronze_deletion_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with every landing run taken as the full directory: breweries
    that disappear from the feed end in bronze and leave silver and gold."""
    return directory_sync(spark, _feed(spark, tables_dir), _history(spark, tables_dir), new_scratch_path(spark, "directory"))


def undo_feed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history without the runs loaded after ``UNDO_AFTER``; silver
    and gold are rebuilt from it."""
    restored = take_back(_history(spark, tables_dir), UNDO_AFTER)
    return rebuild(spark, restored, UNDO_AFTER, new_scratch_path(spark, "undone"))


def bronze_history_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history with one open version for each brewery and no overlaps,
    written partitioned by country; ids without a clear order are listed apart."""
    root, history = new_scratch_path(spark, "repaired"), _history(spark, tables_dir)
    _, apart = hist.split_by_order(history)
    apart.where(F.col("id").isNotNull()).select("id").distinct().write.parquet(f"{root}/unordered")
    fixed = hist.repaired(history)
    write_layer(fixed, f"{root}/bronze", spec.PARTITION)
    return fixed


def brewery_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of time in which a brewery's cleansed attributes stay the same. The
    stored rows of breweries without a clear order are written apart."""
    ordered, apart = hist.split_by_order(_history(spark, tables_dir))
    apart.where(F.col("id").isNotNull()).write.parquet(f"{new_scratch_path(spark, 'dimension')}/unordered")
    return hist.clean_spans(ordered)
