"""Feed queries over ``feed_records`` and ``feed_attempts``: landing,
scanning, validation and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import spec
from strata.operators import feed as fd
from strata.operators.quality import split_valid
from strata.operators.runs import RUN, SEQ, distinct_records, landing_runs, pick_run, run_rows
from strata.plans.silver import coordinate_sql
from strata.sources.landing import land_json, read_snapshot
from strata.sources.layers import new_scratch_path
from strata.sources.tables import read_table
from strata.sources.web_feed import page_records

# DuckDB statements of the feed diagnostics, over views named as the tables.
_RUNS = """runs AS (SELECT run_id, min(loaded_at) AS stamp,
                      row_number() OVER (ORDER BY min(loaded_at), run_id) AS seq
               FROM feed_records GROUP BY run_id)"""
FEED_RETRY_STATS_SQL = """
SELECT run_id, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE NOT (coalesce(http_status = 200, false) AND rows_returned IS NOT NULL))::BIGINT AS failures,
       count(*) FILTER (WHERE http_status IS NULL)::BIGINT AS timeouts,
       count(DISTINCT page) FILTER (WHERE attempt > 1)::BIGINT AS retried_pages,
       max(attempt)::INT AS max_attempt, min(requested_at) AS first_request, max(requested_at) AS last_request
FROM feed_attempts GROUP BY run_id
"""
FEED_PAGE_RECONCILIATION_SQL = """
WITH r AS (SELECT run_id, page,
                  sum(rows_returned) FILTER (WHERE http_status = 200 AND rows_returned IS NOT NULL)::BIGINT AS returned
           FROM feed_attempts GROUP BY run_id, page),
l AS (SELECT run_id, page, count(*)::BIGINT AS landed FROM feed_records GROUP BY run_id, page),
j AS (SELECT coalesce(r.run_id, l.run_id) AS run_id, coalesce(r.page, l.page) AS page, returned,
             coalesce(landed, 0)::BIGINT AS landed
      FROM r FULL OUTER JOIN l ON r.run_id = l.run_id AND r.page = l.page)
SELECT * FROM j WHERE (returned IS NULL AND landed > 0) OR (returned IS NOT NULL AND returned <> landed)
"""
RUN_FEED_RECONCILIATION_SQL = """
WITH a AS (SELECT run_id, count(*) AS requests FROM feed_attempts GROUP BY run_id),
f AS (SELECT run_id, count(*) AS landed_rows FROM feed_records GROUP BY run_id),
ids AS (SELECT run_id FROM a UNION SELECT run_id FROM f)
SELECT d.id, d.dag_id, d.run_type, d.state, coalesce(a.requests, 0)::BIGINT AS requests,
       coalesce(f.landed_rows, 0)::BIGINT AS landed_rows,
       coalesce(d.state = 'success', false) = (coalesce(f.landed_rows, 0) > 0) AS consistent
FROM dag_runs d JOIN ids ON d.id = ids.run_id
LEFT JOIN a ON a.run_id = d.id LEFT JOIN f ON f.run_id = d.id
"""
FEED_VOLUME_BY_RUN_SQL = f"""
WITH {_RUNS},
per AS (SELECT run_id, count(*) AS n, count(DISTINCT id) AS ids,
               count(*) FILTER (WHERE id IS NULL) AS nulls FROM feed_records GROUP BY run_id),
d AS (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT * FROM feed_records) GROUP BY run_id)
SELECT runs.run_id, runs.stamp AS loaded_at, per.n::BIGINT AS rows, per.ids::BIGINT AS distinct_ids,
       per.nulls::BIGINT AS null_id_rows, (per.n - d.n)::BIGINT AS repeated_rows,
       (per.ids - lag(per.ids) OVER (ORDER BY runs.seq))::BIGINT AS id_delta
FROM runs JOIN per USING (run_id) JOIN d USING (run_id)
"""
COLUMN_NULL_PROFILE_SQL = """
WITH f AS (SELECT run_id, id, name, brewery_type, address_1, address_2, address_3, city, state_province,
                  postal_code, country, longitude, latitude, phone, website_url, state, street FROM feed_records)
SELECT run_id, column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE trim(value, ' ') = '')::BIGINT AS blanks,
       count(DISTINCT value)::BIGINT AS distinct_values
FROM f UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
    longitude, latitude, phone, website_url, state, street))
GROUP BY run_id, column_name
"""
DUPLICATE_KEY_REPORT_SQL = """
SELECT run_id, id, count(*)::BIGINT AS copies,
       count(DISTINCT (name, brewery_type, address_1, address_2, address_3, city, state_province,
                       postal_code, country, longitude, latitude, phone, website_url, state, street))::BIGINT AS variants,
       list_sort(list(DISTINCT page)) AS pages
FROM feed_records WHERE id IS NOT NULL GROUP BY run_id, id HAVING count(*) > 1
"""
FEED_VALIDATION_QUARANTINE_SQL = """
SELECT run_id, page, id, name,
       concat_ws(',', CASE WHEN id IS NULL THEN 'id' END, CASE WHEN country IS NULL THEN 'country' END,
                 CASE WHEN state IS NULL THEN 'state' END, CASE WHEN city IS NULL THEN 'city' END,
                 CASE WHEN brewery_type IS NULL THEN 'brewery_type' END) AS reason
FROM feed_records
WHERE id IS NULL OR country IS NULL OR state IS NULL OR city IS NULL OR brewery_type IS NULL
"""
BREWERY_PRESENCE_SPANS_SQL = f"""
WITH {_RUNS},
seen AS (SELECT DISTINCT f.id, r.seq, r.run_id FROM feed_records f JOIN runs r USING (run_id) WHERE f.id IS NOT NULL)
SELECT id, arg_min(run_id, seq) AS first_run_id, arg_max(run_id, seq) AS last_run_id,
       count(*)::BIGINT AS runs_present, (max(seq) - min(seq) + 1 - count(*))::BIGINT AS gaps
FROM seen GROUP BY id
"""
VANISHED_BREWERIES_SQL = f"""
WITH {_RUNS},
seen AS (SELECT DISTINCT f.id, r.seq, r.run_id, r.stamp FROM feed_records f JOIN runs r USING (run_id)
         WHERE f.id IS NOT NULL),
last AS (SELECT id, max(seq) AS s, arg_max(run_id, seq) AS last_run_id, arg_max(stamp, seq) AS last_loaded_at
         FROM seen GROUP BY id)
SELECT id, last_run_id, last_loaded_at FROM last WHERE s < (SELECT max(seq) FROM runs)
"""
LOCATION_COUNTS_BY_RUN_SQL = """
SELECT run_id, trim(country, ' ') AS country, trim(state, ' ') AS state, trim(city, ' ') AS city,
       trim(brewery_type, ' ') AS brewery_type, count(DISTINCT id)::BIGINT AS breweries
FROM feed_records GROUP BY ALL HAVING count(DISTINCT id) > 0
"""
LOCATION_COUNT_DELTAS_SQL = f"""
WITH {_RUNS},
t AS (SELECT r.seq, f.id, trim(country, ' ') AS country, trim(state, ' ') AS state, trim(city, ' ') AS city,
             trim(brewery_type, ' ') AS brewery_type FROM feed_records f JOIN runs r USING (run_id)),
c AS (SELECT country, state, city, brewery_type,
             count(DISTINCT id) FILTER (WHERE seq = 1) AS first_count,
             count(DISTINCT id) FILTER (WHERE seq = (SELECT max(seq) FROM runs)) AS last_count
      FROM t GROUP BY ALL)
SELECT country, state, city, brewery_type, first_count::BIGINT AS first_count, last_count::BIGINT AS last_count,
       (last_count - first_count)::BIGINT AS delta
FROM c WHERE first_count > 0 OR last_count > 0
"""
TRIM_TEXT_SQL = """
SELECT DISTINCT column_name, raw, trim(raw, ' ') AS trimmed
FROM (UNPIVOT (SELECT name, brewery_type, address_1, address_2, address_3, city, state, state_province, country
               FROM feed_records) ON COLUMNS(*) INTO NAME column_name VALUE raw)
"""
NORMALIZE_PHONE_SQL = """
SELECT DISTINCT phone AS raw, '+' || regexp_replace(phone, '[^0-9]', '', 'g') AS normalized FROM feed_records
"""
CAST_COORDINATES_SQL = f"""
SELECT DISTINCT column_name, raw, {coordinate_sql("raw")} AS value
FROM (UNPIVOT (SELECT latitude, longitude FROM feed_records) ON COLUMNS(*) INTO NAME column_name VALUE raw)
"""
_PLAIN = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
_ASCII_TRIM = "regexp_replace({c}, '^[\\t\\n\\v\\f\\r ]+|[\\t\\n\\v\\f\\r ]+$', '', 'g')"
COORDINATE_QUALITY_REPORT_SQL = f"""
WITH {_RUNS},
r AS (SELECT DISTINCT id, name, brewery_type, address_1, address_2, address_3, city, state_province,
                      postal_code, country, longitude, latitude, phone, website_url, state, street
      FROM feed_records WHERE run_id = (SELECT run_id FROM runs ORDER BY stamp DESC, run_id DESC LIMIT 1)),
t AS (SELECT country, latitude IS NULL OR longitude IS NULL AS absent,
             {_ASCII_TRIM.format(c="latitude")} AS lat, {_ASCII_TRIM.format(c="longitude")} AS lon FROM r),
k AS (SELECT country,
             CASE WHEN absent OR lat = '' OR lon = '' THEN 'missing'
                  WHEN NOT regexp_full_match(lat, {_PLAIN}) OR NOT regexp_full_match(lon, {_PLAIN}) THEN 'unparseable'
                  WHEN abs(TRY_CAST(lat AS DOUBLE)) > 90 OR abs(TRY_CAST(lon AS DOUBLE)) > 180 THEN 'out_of_range'
                  ELSE 'valid' END AS kind FROM t)
SELECT country, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE kind = 'missing')::BIGINT AS missing,
       count(*) FILTER (WHERE kind = 'unparseable')::BIGINT AS unparseable,
       count(*) FILTER (WHERE kind = 'out_of_range')::BIGINT AS out_of_range,
       count(*) FILTER (WHERE kind = 'valid')::BIGINT AS valid
FROM k GROUP BY country
"""
APPROX_DISTINCT_BREWERIES_PER_COUNTRY_SQL = """
SELECT trim(country, ' ') AS country, count(DISTINCT id)::DOUBLE AS approx_ids FROM feed_records GROUP BY 1
"""


def _feed(spark, d):
    return read_table(spark, d, "feed_records")


def _attempts(spark, d):
    return read_table(spark, d, "feed_attempts")


def feed_retry_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures, timeouts and retries of the fetch of each run."""
    return fd.retry_stats(_attempts(spark, tables_dir))


def feed_fetch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's paged fetch replayed from its request log."""
    return fd.fetch_replay(_attempts(spark, tables_dir))


def feed_page_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose landed rows disagree with what the feed returned."""
    return fd.page_reconciliation(_attempts(spark, tables_dir), _feed(spark, tables_dir))


def run_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged feed runs checked against their requests and landed rows."""
    return fd.run_reconciliation(
        read_table(spark, tables_dir, "dag_runs"), _attempts(spark, tables_dir), _feed(spark, tables_dir))


def feed_volume_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every run and its change in distinct ids from the run before."""
    return fd.volume_by_run(_feed(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values per run and feed column."""
    return fd.null_profile(_feed(spark, tables_dir))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once within a run."""
    return fd.duplicate_keys(_feed(spark, tables_dir))


def feed_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows failing the required fields, with reasons. Passing and
    failing rows are written to separate outputs; the failing ones are
    returned as written."""
    passing, failing = split_valid(_feed(spark, tables_dir), ["id", "country", "state", "city", "brewery_type"])
    root = new_scratch_path(spark, "quarantine")
    passing.write.parquet(f"{root}/passed")
    failing.select(RUN, "page", "id", "name", "reason").write.parquet(f"{root}/failed")
    return spark.read.parquet(f"{root}/failed")


def coordinate_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate quality per country in the latest landing run."""
    feed = _feed(spark, tables_dir)
    return fd.coordinate_quality(distinct_records(run_rows(feed, pick_run(feed, last=True))))


def brewery_presence_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting, runs present and gaps per id."""
    return fd.presence_spans(_feed(spark, tables_dir))


def vanished_breweries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids missing from the latest run, with where they were last seen."""
    return fd.vanished(_feed(spark, tables_dir))


def location_counts_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct breweries per run, location and type."""
    return fd.location_counts_by_run(_feed(spark, tables_dir))


def location_count_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in breweries per location and type from the first to the last run."""
    return fd.location_deltas(_feed(spark, tables_dir))


def spurious_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw versus cleansed changes between consecutive runs."""
    return fd.spurious_changes(_feed(spark, tables_dir))


def approx_distinct_breweries_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct ids per country over all runs."""
    return fd.approx_ids_per_country(_feed(spark, tables_dir))


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw value of the nine trimmed columns and its trimmed form."""
    return fd.trim_mapping(_feed(spark, tables_dir))


def normalize_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw phone value and its normalised form."""
    return fd.phone_mapping(_feed(spark, tables_dir))


def cast_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw coordinate text and its number."""
    return fd.coordinate_mapping(_feed(spark, tables_dir))


def raw_snapshot_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing run landed as raw JSON in order, each replacing the one
    before; the last landing is read back with the feed schema."""
    feed = _feed(spark, tables_dir)
    target = new_scratch_path(spark, "landing")
    runs = sorted(landing_runs(feed).collect(), key=lambda r: r[SEQ])
    for run in runs:
        land_json(feed.where(F.col(RUN) == run[RUN]).select(*spec.FEED_COLUMNS), target)
    return read_snapshot(spark, target, spec.FEED_SCHEMA)


def json_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest landing run landed as raw JSON and scanned back with an
    inferred schema: one row per record, feed fields first."""
    feed = _feed(spark, tables_dir)
    target = new_scratch_path(spark, "snapshot")
    land_json(run_rows(feed, pick_run(feed, last=True)).select(*spec.FEED_COLUMNS), target)
    return read_snapshot(spark, target)


def paged_feed_scan_http(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of every run that the web feed answered to its end, page by page."""
    return page_records(read_table(spark, tables_dir, "feed_replies"))
