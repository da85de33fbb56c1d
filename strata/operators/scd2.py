"""Type 2 history (bronze).

Every row is one version of a brewery, valid on [start_timestamp,
end_timestamp); a null end marks the open version. A feed run with stamp T

1. closes (end = T) every open row whose non-null id occurs in the run with a
   differing record (see ``strata.functions.compare``), then
2. appends, with start T, every record of the run whose id has no open row
   left: new ids, ids just closed, ids with only closed rows, and every
   null-id record, because null never matches.

Nothing is deleted; ids missing from a run stay open. Identical records of a
run count once, and a non-null id with two different records fails the run.

Single-run operators (``scd2_close``, ``scd2_open``, ``scd2_merge``) express
the merge as joins on ``id``. ``scd2_replay`` applies any number of runs in
one pass: after an id's first appearance its open rows always equal its last
record, so a version starts exactly where the record changes from the run
before. That turns the sequential merge into window functions over the id's
runs, with a single shuffle on ``id`` however many runs are pending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import spec
from strata.functions.compare import change_key, differs
from strata.functions.stamps import ts_lit
from strata.operators.runs import RUN, SEQ, STAMP

START, END = spec.START, spec.END
BRONZE_COLUMNS = [*spec.FEED_COLUMNS, START, END]
_NTZ = T.TimestampNTZType()


def _null_ts() -> Column:
    return F.lit(None).cast(_NTZ)


def scd2_init(records: DataFrame, stamp: Column) -> DataFrame:
    """First load: every record as delivered, start = stamp, open end."""
    return records.select(*spec.FEED_COLUMNS, stamp.cast(_NTZ).alias(START), _null_ts().alias(END))


def open_versions(history: DataFrame) -> DataFrame:
    """The current versions: rows with a null end, repeats and null ids kept."""
    return history.where(F.col(END).isNull())


def changed_flags(history: DataFrame, records: DataFrame) -> DataFrame:
    """For each open version and each record of the same non-null id:
    id, the version's start and whether the record differs from it."""
    rec = records.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_r_id"), *[F.col(a).alias("_r_" + a) for a in spec.ATTRIBUTES])
    opened = open_versions(history).where(F.col("id").isNotNull())
    joined = opened.join(rec, opened["id"] == rec["_r_id"])
    return joined.select(
        "id", START,
        differs(lambda a: F.col(a), lambda a: F.col("_r_" + a)).alias("changed"),
    )


def scd2_close(history: DataFrame, records: DataFrame, stamp: Column) -> DataFrame:
    """Closing half of a merge: open rows whose id occurs in ``records`` with a
    differing record get end = stamp. No row is added or removed.
    ``records`` must hold at most one record per non-null id."""
    rec = records.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_r_id"), *[F.col(a).alias("_r_" + a) for a in spec.ATTRIBUTES])
    joined = history.join(rec, history["id"] == rec["_r_id"], "left")
    close = (
        F.col("_r_id").isNotNull() & F.col(END).isNull()
        & differs(lambda a: F.col(a), lambda a: F.col("_r_" + a))
    )
    return joined.select(
        *spec.FEED_COLUMNS, START,
        F.when(close, stamp.cast(_NTZ)).otherwise(F.col(END)).alias(END),
    )


def scd2_open(history: DataFrame, records: DataFrame, stamp: Column) -> DataFrame:
    """Inserting half of a merge: the records whose id has no open row left
    after closing, i.e. no open row equal to the record. Null ids never
    match, so every null-id record is inserted."""
    opened = open_versions(history).where(F.col("id").isNotNull()).select(
        F.col("id").alias("_o_id"), *[F.col(a).alias("_o_" + a) for a in spec.ATTRIBUTES])
    still_open = (records["id"] == opened["_o_id"]) & ~differs(
        lambda a: records[a], lambda a: F.col("_o_" + a))
    kept = records.join(opened, still_open, "left_anti")
    return scd2_init(kept, stamp)


def scd2_merge(history: DataFrame | None, records: DataFrame, stamp: Column) -> DataFrame:
    """One run merged into the history: the first load when there is no
    history, else the closed history plus the inserted versions."""
    if history is None:
        return scd2_init(records, stamp)
    return scd2_close(history, records, stamp).unionByName(scd2_open(history, records, stamp))


def timeline(history: DataFrame, staged: DataFrame, include_closed: bool = False) -> DataFrame:
    """Stored rows and run records of every non-null id side by side, with
    what each run does to the id.

    ``staged`` holds distinct records with run_id, stamp and run_seq. Columns
    added: ``_src`` ('S' stored, 'R' run record), ``_open`` (stored row is
    open), ``_first`` (the id's first run), ``_t1`` (its stamp), ``_append``
    (the record starts a version), ``_stored_differ`` / ``_stored_match``
    (an open stored row differs from / equals the first record) and
    ``_next_change`` and ``_next_change_seq`` (stamp and run_seq of the first
    change after the first run)."""
    stored = history.where(F.col("id").isNotNull())
    if not include_closed:
        stored = stored.where(F.col(END).isNull())
    s = stored.select(
        *spec.FEED_COLUMNS, START, END,
        F.lit(0).alias(SEQ), _null_ts().alias(STAMP), F.lit(None).cast("long").alias(RUN),
        F.col(END).isNull().alias("_open"), F.lit("S").alias("_src"),
    )
    r = staged.where(F.col("id").isNotNull()).select(
        *spec.FEED_COLUMNS, _null_ts().alias(START), _null_ts().alias(END),
        F.col(SEQ).cast("int").alias(SEQ), F.col(STAMP).cast(_NTZ).alias(STAMP),
        F.col(RUN).cast("long").alias(RUN),
        F.lit(None).cast("boolean").alias("_open"), F.lit("R").alias("_src"),
    )
    u = s.unionByName(r).withColumn("_key", change_key())
    by_id = Window.partitionBy("id")
    in_order = Window.partitionBy("id").orderBy(SEQ)
    is_r = F.col("_src") == "R"
    is_open_s = (F.col("_src") == "S") & F.col("_open")
    u = (
        u.withColumn("_first_seq", F.min(F.when(is_r, F.col(SEQ))).over(by_id))
        .withColumn("_first", is_r & (F.col(SEQ) == F.col("_first_seq")))
        .withColumn("_t1", F.min(F.when(is_r, F.col(STAMP))).over(by_id))
        .withColumn("_k1", F.max(F.when(F.col("_first"), F.col("_key"))).over(by_id))
        .withColumn("_has_stored", F.max(F.when(F.col("_src") == "S", 1).otherwise(0)).over(by_id) == 1)
        .withColumn("_has_open", F.max(F.when(is_open_s, 1).otherwise(0)).over(by_id) == 1)
        .withColumn("_stored_match",
                    F.max(F.when(is_open_s & (F.col("_key") == F.col("_k1")), 1).otherwise(0)).over(by_id) == 1)
        .withColumn("_stored_differ",
                    F.max(F.when(is_open_s & (F.col("_key") != F.col("_k1")), 1).otherwise(0)).over(by_id) == 1)
        .withColumn("_prev_key", F.lag("_key").over(in_order))
    )
    later_change = is_r & ~F.col("_first") & (F.col("_key") != F.col("_prev_key"))
    return (
        u.withColumn("_append", F.when(F.col("_first"), ~F.col("_stored_match"))
                     .when(is_r, F.col("_key") != F.col("_prev_key"))
                     .otherwise(F.lit(False)))
        .withColumn("_next_change", F.min(F.when(later_change, F.col(STAMP))).over(by_id))
        .withColumn("_next_change_seq", F.min(F.when(later_change, F.col(SEQ))).over(by_id))
    )


def scd2_replay(history: DataFrame, staged: DataFrame, provenance: bool = False) -> DataFrame:
    """Apply every run in ``staged`` to ``history`` in run_seq order.

    Equal to merging the runs one by one (``scd2_merge``) but computed in one
    pass. ``staged`` must hold distinct records with one record per non-null
    id per run (see ``strata.operators.runs.require_unique_keys``). With
    ``provenance``, ``_start_seq`` and ``_end_seq`` have the run_seq of the runs
    that started and ended a version, null where none did."""
    line = timeline(history, staged)
    later = Window.partitionBy("id").orderBy(SEQ).rowsBetween(1, Window.unboundedFollowing)
    line = line.withColumns({
        "_next_append": F.min(F.when(F.col("_append"), F.col(STAMP))).over(later),
        "_next_append_seq": F.min(F.when(F.col("_append"), F.col(SEQ))).over(later)})
    is_s = F.col("_src") == "S"
    rebuilt = line.where(is_s | F.col("_append")).select(
        *spec.FEED_COLUMNS,
        F.when(is_s, F.col(START)).otherwise(F.col(STAMP)).alias(START),
        F.when(~is_s, F.col("_next_append"))
        .when(F.col("_t1").isNull(), F.col(END))
        .when(F.col("_key") != F.col("_k1"), F.col("_t1"))
        .otherwise(F.col("_next_change")).alias(END),
        F.when(~is_s, F.col(SEQ)).alias("_start_seq"),
        F.when(~is_s, F.col("_next_append_seq"))
        .when(F.col("_key") != F.col("_k1"), F.col("_first_seq"))
        .otherwise(F.col("_next_change_seq")).alias("_end_seq"),
    )
    none = F.lit(None).cast("int")
    untouched = history.where(F.col("id").isNull() | F.col(END).isNotNull()).select(
        *BRONZE_COLUMNS, none.alias("_start_seq"), none.alias("_end_seq"))
    null_ids = staged.where(F.col("id").isNull()).select(
        *spec.FEED_COLUMNS, F.col(STAMP).cast(_NTZ).alias(START), _null_ts().alias(END),
        F.col(SEQ).cast("int").alias("_start_seq"), none.alias("_end_seq"))
    out = untouched.unionByName(rebuilt).unionByName(null_ids)
    return out if provenance else out.select(*BRONZE_COLUMNS)


def scd2_sync(history: DataFrame, staged: DataFrame, stamps: list, provenance: bool = False) -> DataFrame:
    """Apply every run in ``staged`` to ``history`` as the full directory: an
    open version also ends when its id is missing from a run, and an id that
    returns gets a new one. Open rows without an id end with the next run.

    ``stamps`` has the stamp of each run in run_seq order. The rest is as for
    ``scd2_replay``. A version lasts as long as its id comes with an equal record
    in one run after the other, so one window over the runs of an id finds all."""
    n, none = len(stamps), F.lit(None).cast("int")
    opened = history.where(F.col(END).isNull())
    s = opened.where(F.col("id").isNotNull()).select(*spec.FEED_COLUMNS, START, F.lit(0).alias(SEQ))
    r = staged.where(F.col("id").isNotNull()).select(*spec.FEED_COLUMNS, F.col(STAMP).cast(_NTZ).alias(START), F.col(SEQ).cast("int").alias(SEQ))
    by_id = Window.partitionBy("id")
    in_order = by_id.orderBy(SEQ)
    key, is_s = F.col("_key"), F.col(SEQ) == 0

    def follows(seq: Column, other: Column, earlier: Column, earlier_key: Column) -> Column:
        return F.coalesce((seq == earlier + 1) & (other == earlier_key), F.lit(False))

    line = s.unionByName(r).withColumn("_key", change_key()).withColumns({
        "_goes_on": follows(F.lead(SEQ).over(in_order), F.lead("_key").over(in_order), F.col(SEQ), key),
        "_continues": follows(F.col(SEQ), key, F.lag(SEQ).over(in_order), F.lag("_key").over(in_order)),
        "_first_key": F.max(F.when(F.col(SEQ) == 1, key)).over(by_id)})
    kept = is_s & F.coalesce(key == F.col("_first_key"), F.lit(False))
    # Runs after which an id's record is not repeated, from this row on.
    last = F.min(F.when(~is_s & ~F.col("_goes_on"), F.col(SEQ))).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    line = line.withColumns({"_last": last, "_kept": F.max(kept).over(by_id)})
    starts = F.when(F.col(SEQ) == 1, ~F.col("_kept")).otherwise(~F.col("_continues"))
    versions = line.where(is_s | starts).select(
        *spec.FEED_COLUMNS, START, F.when(~is_s, F.col(SEQ)).alias("_start_seq"),
        F.when(is_s & ~kept, 1).otherwise(F.col("_last") + 1).alias("_end_seq"))
    nulls = opened.where(F.col("id").isNull()).select(*spec.FEED_COLUMNS, START, none.alias("_start_seq"), F.lit(1).alias("_end_seq")).unionByName(
        staged.where(F.col("id").isNull()).select(
            *spec.FEED_COLUMNS, F.col(STAMP).cast(_NTZ).alias(START), F.col(SEQ).cast("int").alias("_start_seq"), (F.col(SEQ) + 1).cast("int").alias("_end_seq")))
    end = F.get(F.array(*[ts_lit(t) for t in stamps]), F.col("_end_seq") - 1)
    applied = versions.unionByName(nulls).withColumns({END: end, "_end_seq": F.when(F.col("_end_seq") <= n, F.col("_end_seq"))})
    ended = history.where(F.col(END).isNotNull()).select(*BRONZE_COLUMNS, none.alias("_start_seq"), none.alias("_end_seq"))
    out = applied.unionByName(ended)
    return out if provenance else out.select(*BRONZE_COLUMNS)


def take_back(history: DataFrame, stamp, inclusive: bool = False) -> DataFrame:
    """History without the runs stamped after ``stamp`` (with ``inclusive``, at
    it or after): versions that they started are gone and versions that they
    ended are open again. Everything else stays as stored, repeats included."""
    t = ts_lit(stamp)

    def later(c: Column) -> Column:
        return c >= t if inclusive else c > t

    kept = history.where(F.coalesce(~later(F.col(START)), F.lit(True)))
    return kept.withColumn(END, F.when(later(F.col(END)), _null_ts()).otherwise(F.col(END)))


def run_changes(history: DataFrame, staged: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, how its non-null ids relate to the history just before it:
    new, changed, reopened or unchanged keys; ids open before but absent from
    the run; and the run's null-id records."""
    line = timeline(history, staged, include_closed=True)
    rec = line.where(F.col("_src") == "R")
    outcome = (
        F.when(~F.col("_first"), F.when(F.col("_append"), "changed").otherwise("unchanged"))
        .when(~F.col("_has_stored"), "new")
        .when(~F.col("_has_open"), "reopened")
        .when(F.col("_stored_differ"), "changed")
        .otherwise("unchanged")
    )
    per_run = rec.groupBy(SEQ).agg(
        *[F.count_if(outcome == k).alias(f"{k}_keys") for k in ("new", "changed", "reopened", "unchanged")]
    )
    # An id is open before run k when it has an open stored row or first
    # appeared in a run before k: count ids by that first open seq.
    opened_from = line.groupBy("id").agg(
        F.when(F.max(F.when((F.col("_src") == "S") & F.col("_open"), 1)) == 1, F.lit(0))
        .otherwise(F.min(F.when(F.col("_src") == "R", F.col(SEQ)))).alias("_from")
    ).where(F.col("_from").isNotNull()).groupBy("_from").agg(F.count("*").alias("_n"))
    seqs = runs.select(SEQ).unionByName(runs.sparkSession.range(1).select(F.lit(0).cast("int").alias(SEQ)))
    before = Window.orderBy(SEQ).rowsBetween(Window.unboundedPreceding, -1)
    open_before = (
        seqs.join(opened_from, F.col("_from") == F.col(SEQ), "left")
        .select(SEQ, F.coalesce(F.sum(F.coalesce("_n", F.lit(0))).over(before), F.lit(0)).alias("_open_before"))
    )
    nulls = staged.where(F.col("id").isNull()).groupBy(SEQ).agg(F.count("*").alias("null_id_rows"))
    out = (
        runs.join(per_run, SEQ, "left").join(open_before, SEQ, "left").join(nulls, SEQ, "left")
        .fillna(0, subset=["new_keys", "changed_keys", "reopened_keys", "unchanged_keys", "null_id_rows"])
    )
    return out.select(
        RUN, F.col(STAMP).alias("loaded_at"), "new_keys", "changed_keys", "reopened_keys",
        "unchanged_keys",
        (F.col("_open_before") - F.col("changed_keys") - F.col("unchanged_keys")).cast("long").alias("absent_keys"),
        F.col("null_id_rows").cast("long").alias("null_id_rows"),
        SEQ,
    )
