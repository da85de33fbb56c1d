"""Diagnostics of the landed feed (``feed_records``) and of its paged fetch
(``feed_attempts``): volumes, completeness, duplicates, validation, presence
over time, location counts per run, formatting churn, retries and
reconciliation between the request log, the landed rows and the run log.

Runs are ordered as in ``strata.operators.runs``. Everything is expressed as
aggregations and equi-joins on run and page or on id; ordered logic over runs
uses the small run catalogue rather than windows over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import spec
from strata.functions.cleanse import cleanse, normalize_phone, to_coordinate, trim_spaces
from strata.functions.compare import differs, null_safe_differs
from strata.operators.runs import RUN, SEQ, STAMP, landing_runs

_ASCII_SPACE = "[\\t\\n\\x0B\\f\\r ]"
_PLAIN_DECIMAL = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _succeeded() -> Column:
    return F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("rows_returned").isNotNull()


# --- the paged fetch -------------------------------------------------------

def retry_stats(attempts: DataFrame) -> DataFrame:
    """Per run: requests, failures, timeouts (no status), pages retried,
    highest attempt number and the first and last request time."""
    return attempts.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~_succeeded()).cast("long").alias("failures"),
        F.count_if(F.col("http_status").isNull()).cast("long").alias("timeouts"),
        F.countDistinct(F.when(F.col("attempt") > 1, F.col("page"))).alias("retried_pages"),
        F.max("attempt").cast("int").alias("max_attempt"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
    )


def fetch_replay(attempts: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Replays each run's fetch from its request log: pages in order, at most
    ``max_attempts`` per page; the run completes at the first page that
    succeeded with 0 rows and fails at the first page with no success."""
    a = attempts.where(F.col("attempt").between(1, max_attempts))
    pages = a.groupBy(RUN, "page").agg(
        F.min(F.when(_succeeded(), F.struct(F.col("attempt"), F.col("rows_returned")))).alias("_ok"),
        F.count(F.lit(1)).alias("_requests"),
        F.count_if(~_succeeded()).alias("_failed"),
    )
    status = (F.when(F.col("_ok").isNull(), "fail")
              .when(F.col("_ok.rows_returned") == 0, "empty").otherwise("data"))
    pages = pages.withColumn("_status", status)
    stops = pages.groupBy(RUN).agg(
        F.min(F.when(F.col("_status") != "data", F.struct("page", "_status"))).alias("_stop"))
    j = pages.join(stops, RUN)
    upto = F.col("_stop").isNull() | (F.col("page") <= F.col("_stop.page"))
    before = F.col("_stop").isNull() | (F.col("page") < F.col("_stop.page"))
    data = before & (F.col("_status") == "data")
    return j.groupBy(RUN).agg(
        F.when(F.first("_stop._status") == "empty", "complete").otherwise("failed").alias("outcome"),
        F.count_if(data).cast("long").alias("data_pages"),
        F.coalesce(F.sum(F.when(data, F.col("_ok.rows_returned"))), F.lit(0)).cast("long").alias("records"),
        F.sum(F.when(upto, F.col("_requests")).otherwise(0)).cast("long").alias("requests"),
        F.sum(F.when(upto, F.col("_failed")).otherwise(0)).cast("long").alias("failed_requests"),
    )


def page_reconciliation(attempts: DataFrame, feed: DataFrame) -> DataFrame:
    """(run, page) where landed rows disagree with what the feed returned."""
    returned = attempts.groupBy(RUN, "page").agg(
        F.sum(F.when(_succeeded(), F.col("rows_returned"))).cast("long").alias("returned"))
    landed = feed.groupBy(RUN, "page").agg(F.count(F.lit(1)).alias("landed"))
    j = returned.join(landed, [RUN, "page"], "full_outer").withColumn(
        "landed", F.coalesce(F.col("landed"), F.lit(0)).cast("long"))
    bad = (F.col("returned").isNull() & (F.col("landed") > 0)) | (
        F.col("returned").isNotNull() & (F.col("returned") != F.col("landed")))
    return j.where(bad).select(RUN, "page", "returned", "landed")


def run_reconciliation(dag_runs: DataFrame, attempts: DataFrame, feed: DataFrame) -> DataFrame:
    """Each logged run that fetched or landed something, with requests, landed
    rows and whether success in the log matches rows having landed."""
    req = attempts.groupBy(RUN).agg(F.count(F.lit(1)).alias("requests"))
    rows = feed.groupBy(RUN).agg(F.count(F.lit(1)).alias("landed_rows"))
    seen = req.join(rows, RUN, "full_outer")
    j = dag_runs.join(seen, dag_runs["id"] == seen[RUN])
    landed = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("long")
    success = F.coalesce(F.col("state") == "success", F.lit(False))
    return j.select(
        "id", "dag_id", "run_type", "state",
        F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"),
        landed.alias("landed_rows"),
        (success == (landed > 0)).alias("consistent"),
    )


# --- landed records --------------------------------------------------------

def volume_by_run(feed: DataFrame) -> DataFrame:
    """Per run: rows, distinct ids, null-id rows, repeated rows (all columns
    compared) and the change in distinct ids from the previous run."""
    runs = landing_runs(feed)
    per = feed.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count_if(F.col("id").isNull()).cast("long").alias("null_id_rows"),
    )
    distinct_rows = feed.distinct().groupBy(RUN).agg(F.count(F.lit(1)).alias("_distinct"))
    j = runs.join(per, RUN).join(distinct_rows, RUN)
    prev = Window.orderBy(SEQ)
    return j.select(
        RUN, F.col(STAMP).alias("loaded_at"), "rows", "distinct_ids", "null_id_rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        (F.col("distinct_ids") - F.lag("distinct_ids").over(prev)).alias("id_delta"),
    )


def null_profile(feed: DataFrame) -> DataFrame:
    """Per run and feed column: rows, nulls, blanks (only spaces or empty) and
    distinct non-null values."""
    long = feed.unpivot([RUN], list(spec.FEED_COLUMNS), "column_name", "value")
    return long.groupBy(RUN, "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).cast("long").alias("nulls"),
        F.count_if(trim_spaces(F.col("value")) == "").cast("long").alias("blanks"),
        F.countDistinct("value").alias("distinct_values"),
    )


def duplicate_keys(feed: DataFrame) -> DataFrame:
    """(run, id) delivered in more than one row: copies, distinct variants of
    the fifteen attributes and the pages they came on."""
    attrs = F.struct(*[F.col(a) for a in spec.ATTRIBUTES])
    return feed.where(F.col("id").isNotNull()).groupBy(RUN, "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(attrs).alias("variants"),
        F.array_sort(F.collect_set("page")).alias("pages"),
    ).where(F.col("copies") > 1)


def coordinate_quality(records: DataFrame) -> DataFrame:
    """Per raw country: records and how many have missing, unparseable,
    out-of-range or valid coordinates; the four sum to records."""
    def text(c: str) -> Column:
        return F.regexp_replace(F.col(c), f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")

    lat, lon = text("latitude"), text("longitude")
    missing = F.col("latitude").isNull() | F.col("longitude").isNull() | (lat == "") | (lon == "")
    unparseable = ~lat.rlike(_PLAIN_DECIMAL) | ~lon.rlike(_PLAIN_DECIMAL)
    out = (F.abs(lat.try_cast("double")) > 90) | (F.abs(lon.try_cast("double")) > 180)
    kind = (F.when(missing, "missing").when(unparseable, "unparseable")
            .when(out, "out_of_range").otherwise("valid"))
    r = records.withColumn("_kind", kind)
    return r.groupBy("country").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("_kind") == k).cast("long").alias(k)
          for k in ("missing", "unparseable", "out_of_range", "valid")],
    )


def presence_spans(feed: DataFrame) -> DataFrame:
    """Per non-null id: first and last run containing it, runs present and
    runs missed between them."""
    runs = landing_runs(feed)
    seen = feed.where(F.col("id").isNotNull()).select(RUN, "id").distinct().join(F.broadcast(runs), RUN)
    per = seen.groupBy("id").agg(
        F.min(F.struct(SEQ, RUN)).alias("_first"),
        F.max(F.struct(SEQ, RUN)).alias("_last"),
        F.count(F.lit(1)).alias("runs_present"),
    )
    span = F.col("_last").getField(SEQ) - F.col("_first").getField(SEQ) + 1
    return per.select(
        "id", F.col("_first").getField(RUN).alias("first_run_id"),
        F.col("_last").getField(RUN).alias("last_run_id"), "runs_present",
        (span - F.col("runs_present")).cast("long").alias("gaps"),
    )


def vanished(feed: DataFrame) -> DataFrame:
    """Ids seen in some run but not in the last run, with the last run that
    contained them."""
    runs = landing_runs(feed)
    last = runs.select(F.max(SEQ)).scalar()
    seen = feed.where(F.col("id").isNotNull()).select(RUN, "id").distinct().join(F.broadcast(runs), RUN)
    per = seen.groupBy("id").agg(F.max(F.struct(SEQ, RUN, STAMP)).alias("_l"))
    return per.where(F.col("_l").getField(SEQ) < last).select(
        "id", F.col("_l").getField(RUN).alias("last_run_id"),
        F.col("_l").getField(STAMP).alias("last_loaded_at"))


def _trimmed_location(df: DataFrame) -> DataFrame:
    return df.select(RUN, "id", *[trim_spaces(F.col(c)).alias(c) for c in spec.LOCATION])


def location_counts_by_run(feed: DataFrame) -> DataFrame:
    """Distinct non-null ids per run and space-trimmed location and type."""
    return _trimmed_location(feed).groupBy(RUN, *spec.LOCATION).agg(
        F.countDistinct("id").alias("breweries")).where(F.col("breweries") > 0)


def location_deltas(feed: DataFrame) -> DataFrame:
    """Per location and type: distinct ids in the first and last run and the change."""
    runs = landing_runs(feed)
    last = runs.select(F.max(SEQ)).scalar()
    tagged = _trimmed_location(feed).join(F.broadcast(runs.select(RUN, SEQ)), RUN).where(
        (F.col(SEQ) == 1) | (F.col(SEQ) == last))
    counted = tagged.where(F.col("id").isNotNull()).groupBy(*spec.LOCATION).agg(
        F.countDistinct(F.when(F.col(SEQ) == 1, F.col("id"))).alias("first_count"),
        F.countDistinct(F.when(F.col(SEQ) == last, F.col("id"))).alias("last_count"),
    ).where((F.col("first_count") > 0) | (F.col("last_count") > 0))
    return counted.withColumn("delta", F.col("last_count") - F.col("first_count"))


def spurious_changes(feed: DataFrame) -> DataFrame:
    """Per run after the first: ids whose record changed as raw text against
    the run before, ids that still differ after silver cleansing, and the
    formatting-only ones (raw but not clean). Only ids with exactly one
    distinct record in both runs count."""
    runs = landing_runs(feed)
    rows = feed.where(F.col("id").isNotNull()).select(RUN, *spec.FEED_COLUMNS).join(F.broadcast(runs.select(RUN, SEQ)), RUN)
    # One shuffle and one sort by id serve all windows.
    in_order = Window.partitionBy("id").orderBy(SEQ)
    record, before = F.struct(*spec.ATTRIBUTES), F.col("_before")
    rows = rows.withColumns({"_before": F.lag(record).over(in_order), "_gap": F.col(SEQ) - F.lag(SEQ).over(in_order)})
    varies = (F.col("_gap") == 0) & ~record.eqNullSafe(before)
    rows = rows.withColumn("_mixed", F.max(F.coalesce(varies, F.lit(False))).over(in_order.rangeBetween(Window.currentRow, Window.currentRow)))
    rows = rows.withColumn("_mixed_before", F.lag("_mixed").over(in_order))
    changed = rows.where((F.col("_gap") == 1) & ~F.col("_mixed") & ~F.col("_mixed_before") & ~record.eqNullSafe(before))
    raw = differs(F.col, lambda a: before[a])
    cur = cleanse(changed.withColumn("_raw", raw)).select(SEQ, "_raw", "_before", *[F.col(a).alias("_n_" + a) for a in spec.SILVER_ATTRIBUTES])
    j = cleanse(cur.select("*", "_before.*"))
    raw = F.col("_raw")
    clean = null_safe_differs(lambda a: F.col("_n_" + a), F.col, spec.SILVER_ATTRIBUTES)
    counts = j.groupBy(SEQ).agg(
        F.count_if(raw).cast("long").alias("raw_changed_ids"),
        F.count_if(clean).cast("long").alias("clean_changed_ids"),
        F.count_if(raw & ~clean).cast("long").alias("spurious_ids"),
    )
    out = runs.where(F.col(SEQ) > 1).join(counts, SEQ, "left").fillna(
        0, subset=["raw_changed_ids", "clean_changed_ids", "spurious_ids"])
    return out.select(RUN, "raw_changed_ids", "clean_changed_ids", "spurious_ids")


def approx_ids_per_country(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null ids per space-trimmed country (HyperLogLog++)."""
    return feed.groupBy(trim_spaces(F.col("country")).alias("country")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids"))


# --- how the cleansing rules map raw values --------------------------------

def trim_mapping(feed: DataFrame) -> DataFrame:
    """Each distinct non-null value of the nine trimmed columns and its trimmed form."""
    cols = ["name", "brewery_type", "address_1", "address_2", "address_3", "city", "state",
            "state_province", "country"]
    long = feed.select(*cols).unpivot([], cols, "column_name", "raw").where(
        F.col("raw").isNotNull()).distinct()
    return long.withColumn("trimmed", trim_spaces(F.col("raw")))


def phone_mapping(feed: DataFrame) -> DataFrame:
    """Each distinct phone value (null included) and its normalised form."""
    return feed.select(F.col("phone").alias("raw")).distinct().withColumn(
        "normalized", normalize_phone(F.col("raw")))


def coordinate_mapping(feed: DataFrame) -> DataFrame:
    """Each distinct non-null latitude and longitude text and its number."""
    long = feed.select(*spec.COORDINATES).unpivot([], list(spec.COORDINATES), "column_name", "raw").where(
        F.col("raw").isNotNull()).distinct()
    return long.withColumn("value", to_coordinate(F.col("raw")))
