"""Gold and analytics queries over stored silver (``brewery_current``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import spec
from strata.operators import aggregate, entities, geo, quality
from strata.plans.jobs import gold_job
from strata.sources.layers import new_scratch_path, read_layer, write_layer
from strata.sources.tables import read_table

# Cities listed per country in the top-cities report.
TOP_CITIES = 5
# Distance under which two listings count as the same place, in metres.
NEARBY_M = 100.0

# DuckDB statement of the gold counts, over a view named brewery_current.
GOLD_LOCATION_COUNTS_SQL = """
SELECT country, state, city, brewery_type, count(*)::BIGINT AS count
FROM brewery_current
GROUP BY ALL
"""

# DuckDB statement of the drill-down counts.
GOLD_DRILL_ROLLUP_SQL = """
SELECT country, state, city, brewery_type,
       (4 - (grouping(country) + grouping(state) + grouping(city) + grouping(brewery_type)))::INT AS level,
       count(*)::BIGINT AS count
FROM brewery_current
GROUP BY ROLLUP (country, state, city, brewery_type)
"""

_MISSING = "country IS NULL OR id IS NULL OR state IS NULL OR city IS NULL OR brewery_type IS NULL"

# DuckDB statement of the top cities per country, ties kept.
TOP_CITIES_PER_COUNTRY_SQL = """
SELECT country, city, breweries, rank FROM (
  SELECT country, city, count(*)::BIGINT AS breweries,
         rank() OVER (PARTITION BY country ORDER BY count(*) DESC)::INT AS rank
  FROM brewery_current WHERE country IS NOT NULL AND city IS NOT NULL
  GROUP BY country, city)
WHERE rank <= 5
"""

# DuckDB statement of the type mix per country.
BREWERY_TYPE_SHARE_SQL = """
SELECT country, brewery_type, count(*)::BIGINT AS breweries,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM brewery_current GROUP BY country, brewery_type
"""

# DuckDB statement of the one-degree grid.
GEO_GRID_DENSITY_SQL = """
SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, count(*)::BIGINT AS breweries
FROM brewery_current
WHERE isfinite(latitude) AND isfinite(longitude)
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
"""

# DuckDB statements of the silver checks.
INVALID_ROWS_SQL = f"SELECT * FROM brewery_current WHERE {_MISSING}"
SILVER_REQUIRED_FIELDS_GATE_SQL = f"""
SELECT count(*) FILTER (WHERE {_MISSING})::BIGINT AS invalid_rows,
       count(*) FILTER (WHERE {_MISSING}) = 0 AS passed
FROM brewery_current
"""
NON_EMPTY_GATE_SQL = "SELECT count(*)::BIGINT AS rows, count(*) > 0 AS passed FROM brewery_current"


def _silver(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "brewery_current").select(*spec.SILVER_COLUMNS)


def gold_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries per country, state, city and type in stored silver; the gold
    table is written partitioned by country unless silver is empty."""
    return gold_job(_silver(spark, tables_dir), new_scratch_path(spark, "gold"))


def gold_drill_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts at every level of country > state > city > type."""
    return aggregate.drill(_silver(spark, tables_dir), spec.LOCATION)


def top_cities_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cities with most breweries per country, ties kept."""
    return aggregate.top_per_group(_silver(spark, tables_dir), "country", "city", TOP_CITIES)


def brewery_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries per country and type and their share of the country."""
    return aggregate.share_within(_silver(spark, tables_dir), "country", "brewery_type")


def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries per one-degree cell."""
    return geo.grid_density(_silver(spark, tables_dir))


def nearby_brewery_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different breweries within 100 metres (``NEARBY_M``)."""
    return geo.nearby_pairs(_silver(spark, tables_dir), NEARBY_M)


def duplicate_listing_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different ids sharing normalised name and postal code."""
    return entities.same_name_and_postcode(_silver(spark, tables_dir))


def brewery_entity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids linked by phone, website host or location, closed transitively."""
    return entities.entity_groups(_silver(spark, tables_dir), NEARBY_M)


def silver_required_fields_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver validation verdict: rows missing a required field and
    whether the table passes. ``validate_silver`` raises on failure."""
    return quality.check_required(_silver(spark, tables_dir))


def validate_silver(spark: SparkSession, silver_path: str) -> dict:
    """The validation job: read silver back and fail when a row misses a
    required field, reporting the count."""
    silver = read_layer(spark, silver_path, spec.SILVER_SCHEMA)
    return quality.require(quality.check_required(silver), "silver required-fields check")


def invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows missing a field the location counts need."""
    return quality.missing_required(_silver(spark, tables_dir))


def non_empty_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the gate that stops gold on an empty silver."""
    return quality.check_non_empty(_silver(spark, tables_dir))


def partitioned_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written partitioned by country, replacing whatever the target
    held, then read back with the silver schema."""
    target = new_scratch_path(spark, "silver-overwrite")
    write_layer(_silver(spark, tables_dir), target, spec.PARTITION)
    return read_layer(spark, target, spec.SILVER_SCHEMA)
