"""Reading the type 2 history: points in time, versions, invariants, change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import spec
from strata.functions.cleanse import cleanse
from strata.functions.stamps import ts_lit

START, END = spec.START, spec.END


def as_of(history: DataFrame, moment) -> DataFrame:
    """Versions valid at ``moment``: start <= moment < end (null end = open)."""
    t = ts_lit(moment)
    return history.where((F.col(START) <= t) & (F.col(END).isNull() | (F.col(END) > t)))


def version_counts(history: DataFrame) -> DataFrame:
    """Per non-null id: rows, open rows, first and last start."""
    return history.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col(END).isNull()).cast("long").alias("open_versions"),
        F.min(START).alias("first_start"),
        F.max(START).alias("last_start"),
    )


def integrity_issues(history: DataFrame) -> DataFrame:
    """(id, issue) for non-null ids breaking the type 2 invariants:
    'no_open', 'many_open', 'overlap' (two non-empty intervals intersect,
    identical rows included) and 'bad_interval' (end <= start)."""
    h = history.where(F.col("id").isNotNull()).select("id", START, END)
    far = ts_lit("9999-12-31 23:59:59.999999")
    end_or_far = F.coalesce(F.col(END), far)
    bad = F.col(END).isNotNull() & (F.col(END) <= F.col(START))
    earlier = Window.partitionBy("id").orderBy(START, END).rowsBetween(Window.unboundedPreceding, -1)
    valid = h.where(~bad).withColumn("_reach", F.max(end_or_far).over(earlier))
    overlap_ids = valid.where(F.col("_reach") > F.col(START)).select("id").distinct()
    per_id = h.groupBy("id").agg(
        F.count_if(F.col(END).isNull()).alias("_open"),
        F.count_if(bad).alias("_bad"),
    )
    issues = per_id.select(
        "id",
        F.filter(
            F.array(
                F.when(F.col("_open") == 0, F.lit("no_open")),
                F.when(F.col("_open") > 1, F.lit("many_open")),
                F.when(F.col("_bad") > 0, F.lit("bad_interval")),
            ),
            lambda x: x.isNotNull(),
        ).alias("_issues"),
    ).select("id", F.explode("_issues").alias("issue"))
    return issues.unionByName(overlap_ids.select("id", F.lit("overlap").alias("issue")))


def change_log(history: DataFrame) -> DataFrame:
    """Attribute-level changes between consecutive versions of each non-null
    id: id, changed_at (later start), attribute, old_value, new_value.
    Versions are the id's distinct rows by start; an id with two different
    rows sharing a start is left out. Values compare null-safely (null equals
    null but not '')."""
    rows = history.where(F.col("id").isNotNull()).distinct()
    by_id = Window.partitionBy("id")
    same_start = Window.partitionBy("id", START)
    rows = rows.withColumn("_dup", F.count(F.lit(1)).over(same_start))
    rows = rows.withColumn("_ambiguous", F.max("_dup").over(by_id) > 1).where(~F.col("_ambiguous"))
    ordered = Window.partitionBy("id").orderBy(START)
    prev = rows.select(
        "id", START,
        F.lag(F.lit(1)).over(ordered).alias("_has_prev"),
        *[F.col(a) for a in spec.ATTRIBUTES],
        *[F.lag(a).over(ordered).alias("_p_" + a) for a in spec.ATTRIBUTES],
    ).where(F.col("_has_prev").isNotNull())
    changes = F.filter(
        F.array(*[
            F.when(~F.col(a).eqNullSafe(F.col("_p_" + a)),
                   F.struct(F.lit(a).alias("attribute"), F.col("_p_" + a).alias("old_value"),
                            F.col(a).alias("new_value")))
            for a in spec.ATTRIBUTES
        ]),
        lambda x: x.isNotNull(),
    )
    return prev.select("id", F.col(START).alias("changed_at"), F.inline(changes))


def change_counts(history: DataFrame) -> DataFrame:
    """Changes per (day of the later version's start, attribute)."""
    return change_log(history).groupBy(
        F.to_date("changed_at").alias("day"), "attribute"
    ).agg(F.count(F.lit(1)).alias("changes"))


def version_durations(history: DataFrame) -> DataFrame:
    """Per non-null id: versions (rows), closed versions with a positive
    interval, their mean and longest duration in hours, and the start of the
    newest open version (null when none is open)."""
    hours = F.timestamp_diff("MICROSECOND", F.col(START), F.col(END)).cast("double") / 3.6e9
    closed = F.col(END).isNotNull() & (F.col(END) > F.col(START))
    return history.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(closed).cast("long").alias("closed_versions"),
        F.avg(F.when(closed, hours)).alias("mean_hours"),
        F.max(F.when(closed, hours)).alias("max_hours"),
        F.max(F.when(F.col(END).isNull(), F.col(START))).alias("open_since"),
    )


def split_by_order(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct stored rows of ids whose rows have a clear order in time, and
    all other rows as stored: those without an id, and those of ids with two
    different rows at one start."""
    columns = history.columns
    row, at_once, by_id = F.struct(*columns), Window.partitionBy("id", START), Window.partitionBy("id")
    keyed = history.where(F.col("id").isNotNull()).repartition("id")
    marked = keyed.withColumn("_tied", F.min(row).over(at_once) != F.max(row).over(at_once)).withColumn("_apart", F.max("_tied").over(by_id))
    ordered = marked.where(~F.col("_apart")).select(*columns).distinct()
    apart = marked.where("_apart").select(*columns)
    return ordered, apart.unionByName(history.where(F.col("id").isNull()))


def repaired(history: DataFrame) -> DataFrame:
    """History with one open version for each id, no overlaps and no repeats.

    The last version of an id becomes open. An earlier one keeps its end if that
    lies after its own start and not after the next start, and else ends there.
    Rows that ``split_by_order`` sets apart stay as stored."""
    ordered, rest = split_by_order(history)
    following = F.lead(START).over(Window.partitionBy("id").orderBy(START))
    fits = (F.col(END) > F.col(START)) & (F.col(END) <= F.col("_next"))
    end = F.when(F.col("_next").isNotNull(), F.when(fits, F.col(END)).otherwise(F.col("_next")))
    return ordered.withColumn("_next", following).withColumn(END, end).drop("_next").unionByName(rest)


def clean_spans(history: DataFrame) -> DataFrame:
    """Spans of time in which an id's cleansed attributes stay the same:
    id, version (from 1), valid_from, valid_to, bronze_versions (the stored rows
    in it) and silver's attributes. ``history`` has rows with a clear order."""
    by_id = Window.partitionBy("id").orderBy(START)
    attributes = F.struct(*spec.SILVER_ATTRIBUTES)
    rows = cleanse(history).select("id", START, END, attributes.alias("_a"))
    # As doubles, NaN equals itself and -0 equals 0; a null-safe test of the whole struct would not see that.
    same = F.lit(True)
    for c in spec.SILVER_ATTRIBUTES:
        same = same & F.col("_a")[c].eqNullSafe(F.lag("_a").over(by_id)[c])
    first = F.lag(F.lit(1)).over(by_id).isNull()
    numbered = rows.withColumn("_new", (first | ~same).cast("long")).withColumn("version", F.sum("_new").over(by_id))
    spans = numbered.groupBy("id", "version").agg(
        F.min(START).alias("valid_from"), F.max_by(F.struct(END), START).alias("_last"), F.count("*").alias("bronze_versions"), F.min_by("_a", START).alias("_a"))
    return spans.select("id", "version", "valid_from", F.col("_last")[END].alias("valid_to"), "bronze_versions", "_a.*")
