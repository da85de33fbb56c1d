"""Landing runs of the feed.

A landing run is a distinct ``run_id`` of the feed table. Its stamp is its
``loaded_at`` (the earliest one, should a run carry several), and runs are
applied in ascending (stamp, run_id). The run catalogue has one row per run,
so it stays small however large the feed grows. Joins against it broadcast it:
a shuffle by run would move the whole feed into one partition for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import spec
from strata.functions.compare import differs
from strata.functions.stamps import ts_lit

RUN, STAMP, SEQ = "run_id", "stamp", "run_seq"
#: Set on records that differ from another one of the same id and run.
CONFLICT = "conflict"


def landing_runs(feed: DataFrame) -> DataFrame:
    """One row per run: run_id, stamp, run_seq (1 = first run applied)."""
    runs = feed.groupBy(RUN).agg(F.min("loaded_at").alias(STAMP))
    order = Window.orderBy(F.col(STAMP), F.col(RUN))
    return runs.withColumn(SEQ, F.row_number().over(order))


def pick_run(feed: DataFrame, last: bool = False) -> DataFrame:
    """The first (or last) landing run: one row with run_id and stamp."""
    runs = feed.groupBy(RUN).agg(F.min("loaded_at").alias(STAMP))
    order = [F.col(STAMP).desc(), F.col(RUN).desc()] if last else [F.col(STAMP), F.col(RUN)]
    return runs.orderBy(*order).limit(1)


def run_rows(feed: DataFrame, run: DataFrame) -> DataFrame:
    """Rows of the chosen run as delivered (repeats kept), with its stamp.

    The run (one row) is fetched first and applied as a literal filter, so a
    feed stored partitioned by run reads only that run's files."""
    chosen = run.select(RUN, STAMP).first()
    if chosen is None:
        return feed.where(F.lit(False)).withColumn(STAMP, F.col("loaded_at")).drop("loaded_at")
    return of_runs(feed, [chosen[RUN]]).drop("loaded_at").withColumn(
        STAMP, ts_lit(chosen[STAMP]))


def of_runs(feed: DataFrame, run_ids: list) -> DataFrame:
    """Feed rows of the listed runs (a short list: one entry per run), as a
    literal filter that prunes a feed stored partitioned by run."""
    return feed.where(F.col(RUN).isin([int(r) for r in run_ids]))


def distinct_records(feed_rows: DataFrame, keep=(RUN, STAMP)) -> DataFrame:
    """Identical records of a run count once: distinct feed fields per run."""
    return feed_rows.select(*keep, *spec.FEED_COLUMNS).distinct()


def conflicting_keys(records: DataFrame, by=(RUN,)) -> DataFrame:
    """Non-null ids that still carry two different records within one run."""
    return (
        records.where(F.col("id").isNotNull())
        .groupBy(*by, "id").count()
        .where(F.col("count") > 1)
    )


def require_unique_keys(records: DataFrame, by=(RUN,), what: str = "run") -> None:
    """Fail when a non-null id has two different records in one ``what``."""
    bad = conflicting_keys(records, by).limit(1).collect()
    if bad:
        row = bad[0].asDict()
        raise ValueError(f"id {row['id']!r} has {row['count']} different records in one {what}: {row}")


def staged_records(feed: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Distinct records of every run with run_id, stamp and run_seq."""
    runs = landing_runs(feed) if runs is None else runs
    rows = feed.drop("loaded_at").join(F.broadcast(runs), RUN)
    return rows.select(RUN, STAMP, SEQ, *spec.FEED_COLUMNS).distinct()


def changing_records(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """The records of ``staged_records`` that a type 2 merge of these runs needs:
    the first one of every id, those that differ from the id's record before,
    and all without an id. ``conflict`` marks different records of one id in one
    run. A feed that repeats most records run after run shrinks to its changes,
    with one shuffle and one sort by id."""
    rows = feed.select(RUN, *spec.FEED_COLUMNS).join(F.broadcast(runs), RUN)
    record = F.struct(*spec.ATTRIBUTES)
    # Null ids are told apart by their whole record, so that they don't meet in one task.
    rows = rows.withColumn("_unnamed", F.when(F.col("id").isNull(), record))
    in_order = Window.partitionBy("id", "_unnamed").orderBy(SEQ)
    rows = rows.withColumns({"_before": F.lag(record).over(in_order), "_seq_before": F.lag(SEQ).over(in_order)})
    repeated = F.coalesce(F.col("_seq_before") == F.col(SEQ), F.lit(False))
    rows = rows.withColumn(CONFLICT, repeated & ~record.eqNullSafe(F.col("_before")))
    changed = F.col("_seq_before").isNull() | F.col("id").isNull() | differs(F.col, lambda a: F.col("_before")[a])
    return rows.where(F.col(CONFLICT) | ~repeated & changed).select(RUN, STAMP, SEQ, *spec.FEED_COLUMNS, CONFLICT)
