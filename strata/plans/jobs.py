"""The layer jobs: bronze history, silver, gold, and the daily refresh.

A job applies the landed feed runs that its log does not have yet, in order of
their stamps. Tables lie in plain folders under its root:

    bronze/<step>/country=...   the history
    silver/<step>/country=...   silver after each run of the step: each row once, with
                                the run_ids after which it is there
    gold/<step>/country=...     gold of each run that passed its check, by run_id
    changes/step=<step>         rows that each run changed in silver, if asked for
    runs                        the log: a record for each applied run

Bronze is updated where it lies: only the countries that a run changes are read
in full and written again. Everything else goes to the folder of a new step,
and counts once the log names it.

Stamps tell what each run did to bronze. So when a run lands late, or was cut off
half-way, all runs from its stamp on are taken back and applied again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import spec
from strata.functions.stamps import ts_lit
from strata.operators.aggregate import count_by
from strata.operators.quality import check_non_empty, missing_any, require
from strata.operators.runs import CONFLICT, RUN, SEQ, STAMP, changing_records, of_runs, require_unique_keys, staged_records
from strata.operators.scd1 import CHANGE, PREVIOUS, changes_of_runs, scd1_init, scd1_spans, silver_source
from strata.operators.scd2 import scd2_init, scd2_replay, scd2_sync, take_back
from strata.sources.layers import is_dir, new_scratch_path, replace_partitions, require_layer, write_layer

_NTZ = T.TimestampNTZType()
#: Set on rows whose country is '', which a folder name cannot tell from null.
_BLANK = T.StructField("country_blank", T.BooleanType())
#: The runs of its step after which silver has a row.
_RUNS = T.StructField("run_ids", T.ArrayType(T.LongType()))

RUN_RECORD_SCHEMA = T.StructType([
    T.StructField(RUN, T.LongType()), T.StructField("loaded_at", _NTZ),
    T.StructField("bronze_rows", T.LongType()), T.StructField("silver_rows", T.LongType()),
    T.StructField("invalid_rows", T.LongType()), T.StructField("gold_written", T.BooleanType()),
    T.StructField("gold_groups", T.LongType()),
])
_LOG_SCHEMA = T.StructType([
    *RUN_RECORD_SCHEMA.fields, T.StructField("records", T.LongType()), T.StructField("step", T.IntegerType()),
    T.StructField("bronze_step", T.IntegerType()), T.StructField("finished", T.BooleanType())])


@dataclass
class Runs:
    """Runs to apply in one step, in order. ``since`` is set when bronze has to
    be taken back to before that stamp first."""

    due: list[Row]
    since: object = None

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [(int(r[RUN]), r[STAMP].isoformat(sep=" "), i + 1) for i, r in enumerate(self.due)]
        df = spark.createDataFrame(rows, f"{RUN} long, _s string, {SEQ} int")
        return df.select(RUN, F.col("_s").cast(_NTZ).alias(STAMP), SEQ)


class RunLog:
    """The record of applied runs under ``root``. A run that was applied again
    counts as recorded last."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/runs"
        rows = spark.read.schema(_LOG_SCHEMA).parquet(self.path).collect() if is_dir(spark, self.path) else []
        self.records: dict[int, Row] = {}
        for r in sorted(rows, key=lambda r: (r["step"], r["finished"])):
            self.records[r[RUN]] = r
        self.step = max((r["step"] for r in rows), default=0) + 1
        self.bronze_step = max((r["bronze_step"] for r in rows), default=None)

    def last(self, before: object = None) -> Row | None:
        """The last applied run, or the last one stamped before ``before``."""
        applied = [r for r in self.records.values() if r["finished"] and (before is None or r["loaded_at"] < before)]
        return max(applied, key=lambda r: (r["loaded_at"], r[RUN]), default=None)

    def due(self, feed: DataFrame) -> Runs:
        """The landed runs to apply: those not recorded, or recorded with another
        number of records. Usually they follow all applied ones. If not, the
        applied ones from their first stamp on are due again; that the feed no
        longer has one of those is an error."""
        landed = feed.groupBy(RUN).agg(F.min("loaded_at").alias(STAMP), F.count("*").alias("records")).collect()
        landed.sort(key=lambda r: (r[STAMP], r[RUN]))
        new = [r for r in landed if r[RUN] not in self.records or not self.records[r[RUN]]["finished"] or self.records[r[RUN]]["records"] != r["records"]]
        if not new:
            return Runs([])
        begun = [r for r in self.records.values() if (r["loaded_at"], r[RUN]) >= (new[0][STAMP], new[0][RUN]) or not r["finished"] or r[RUN] in {n[RUN] for n in new}]
        if not begun:
            return Runs(new)
        since = min(new[0][STAMP], *[r["loaded_at"] for r in begun])
        gone = {r[RUN] for r in self.records.values() if r["finished"] and r["loaded_at"] >= since} - {r[RUN] for r in landed}
        if gone:
            raise ValueError(f"run {new[0][RUN]} landed late and the feed no longer has the later runs {sorted(gone)}")
        return Runs([r for r in landed if r[STAMP] >= since], since)

    def add(self, runs: Runs, bronze_step: int, finished: bool, results: list[dict] | None = None) -> None:
        """Records the runs: as begun before bronze changes, as finished at the end."""
        results = results or [{} for _ in runs.due]
        rows = [(int(r[RUN]), r[STAMP].isoformat(sep=" "), *[x.get(c) for c in RUN_RECORD_SCHEMA.fieldNames()[2:]], int(r["records"]), self.step, bronze_step, finished)
                for r, x in zip(runs.due, results)]
        text = T.StructType([T.StructField("loaded_at", T.StringType()) if f.name == "loaded_at" else f for f in _LOG_SCHEMA.fields])
        self.spark.createDataFrame(rows, text).withColumn("loaded_at", F.col("loaded_at").cast(_NTZ)).coalesce(1).write.mode("append").parquet(self.path)


def stage(feed: DataFrame, runs: list) -> DataFrame:
    """The records of the chosen runs that can change the history, checked for
    conflicting ids and written once to the scratch folder."""
    staged = _staged(feed, Runs(runs))
    bad = staged.where(CONFLICT).select("id", RUN).first()
    if bad is not None:
        raise ValueError(f"id {bad['id']!r} has different records in run {bad[RUN]}")
    return staged


def _staged(feed: DataFrame, runs: Runs) -> DataFrame:
    return materialize(changing_records(of_runs(feed, [r[RUN] for r in runs.due]), runs.frame(feed.sparkSession)), "staged")


def stage_directory(feed: DataFrame, runs: list) -> DataFrame:
    """``stage`` with all distinct records, for merges in which it counts that a
    run still has an id."""
    staged = materialize(staged_records(of_runs(feed, [r[RUN] for r in runs]), Runs(runs).frame(feed.sparkSession)), "staged")
    require_unique_keys(staged)
    return staged


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and read it back: later plans
    start from the written rows instead of recomputing the lineage."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as it is written."""
    return df.withColumn(_BLANK.name, F.when(F.col(spec.PARTITION) == "", True))


def _as_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a folder as any reader finds them, a blank country as null."""
    return spark.read.schema(T.StructType([*schema.fields, _BLANK])).parquet(path)


def _exact(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.withColumn(spec.PARTITION, F.when(F.col(_BLANK.name), "").otherwise(F.col(spec.PARTITION))).select(*schema.fieldNames())


def read_bronze(spark: SparkSession, root: str) -> DataFrame | None:
    """The history that a job keeps under ``root``, or None before its first run."""
    step = RunLog(spark, root).bronze_step
    return None if step is None else read_bronze_step(spark, root, step)


def read_bronze_step(spark: SparkSession, root: str, step: int) -> DataFrame:
    """The history as the job wrote it under this step's number."""
    return _exact(_as_stored(spark, f"{root}/bronze/{step}", spec.BRONZE_SCHEMA), spec.BRONZE_SCHEMA)


def _of_run(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(RUN, T.LongType())])


def read_silver(spark: SparkSession, root: str, run: Row | None = None) -> DataFrame | None:
    """Silver after the last applied run (or after ``run``), or None."""
    run = RunLog(spark, root).last() if run is None else run
    if run is None:
        return None
    rows = _as_stored(spark, f"{root}/silver/{run['step']}", T.StructType([*_of_run(spec.SILVER_SCHEMA).fields, _RUNS]))
    # Folders without run_ids have a copy of the row for each run.
    there = F.coalesce(F.array_contains(_RUNS.name, F.lit(run[RUN]).cast("long")), F.col(RUN) == run[RUN])
    return _exact(rows.where(there), spec.SILVER_SCHEMA)


def current_gold(spark: SparkSession, root: str) -> DataFrame | None:
    """The gold table last written, with the run that wrote it, or None."""
    written = [r for r in RunLog(spark, root).records.values() if r["gold_written"]]
    if not written:
        return None
    run = max(written, key=lambda r: (r["loaded_at"], r[RUN]))
    schema = _of_run(spec.GOLD_SCHEMA)
    return _exact(_as_stored(spark, f"{root}/gold/{run['step']}", schema).where(F.col(RUN) == run[RUN]), schema)


@dataclass
class Merged:
    """Bronze after a step: the rows that were open before it or opened by it
    (see ``scd2_replay``), rows of the table before, and its step's number."""

    rows: DataFrame
    before: DataFrame
    step: int


def _partition(c: Column) -> Column:
    """The country that rows are stored under; null and '' share one."""
    return F.coalesce(c, F.lit(""))


def merge_bronze(log: RunLog, root: str, staged: DataFrame, runs: Runs, stored: DataFrame,
                 replay: Callable[..., DataFrame] = scd2_replay) -> Merged:
    """Merges the staged runs into the history, by ``replay``, and writes the
    countries that they change. The first step starts from ``stored``."""
    spark, step = log.spark, log.bronze_step
    if step is None or runs.since is not None:
        start = stored if step is None else take_back(read_bronze(spark, root), runs.since, inclusive=True)
        step = log.step
        write_layer(_stored(start), f"{root}/bronze/{step}", spec.PARTITION)
    path = f"{root}/bronze/{step}"
    table = _as_stored(spark, path, spec.BRONZE_SCHEMA)
    before = materialize(table.groupBy(_partition(F.col(spec.PARTITION)).alias("_p")).agg(F.count("*").alias("rows")), "sizes")
    opened = _exact(table.where(F.col(spec.END).isNull()), spec.BRONZE_SCHEMA)
    rows = materialize(replay(opened, staged, provenance=True), "history")
    changed = rows.where(F.col("_start_seq").isNotNull() | F.col(spec.END).isNotNull())
    countries = [r[0] for r in changed.select(_partition(F.col(spec.PARTITION))).distinct().collect()]
    if countries:
        here = _partition(F.col(spec.PARTITION)).isin(countries)
        ended = _exact(table.where(here & F.col(spec.END).isNotNull()), spec.BRONZE_SCHEMA)
        content = materialize(_stored(rows.where(here).select(*spec.BRONZE_SCHEMA.fieldNames()).unionByName(ended)), "countries")
        log.add(runs, step, finished=False)
        replace_partitions(content, path, spec.PARTITION)
    return Merged(rows, before, step)


def bronze_load(spark: SparkSession, feed: DataFrame, stored: DataFrame, root: str) -> DataFrame:
    """Applies every feed run not yet applied to the history under ``root`` and
    returns the history. The first call starts from ``stored``."""
    log = RunLog(spark, root)
    runs = log.due(feed)
    if runs.due:
        merged = merge_bronze(log, root, stage(feed, runs.due), runs, stored)
        log.add(runs, merged.step, finished=True)
    history = read_bronze(spark, root)
    return stored if history is None else history


def country_updates(spark: SparkSession, feed: DataFrame, stored: DataFrame, root: str) -> DataFrame:
    """``bronze_load`` with a report of what the runs it applied did to each
    country: run_id, country, closed_rows, appended_rows and rows_after."""
    log = RunLog(spark, root)
    runs = log.due(feed)
    if not runs.due:
        return spark.createDataFrame([], f"{RUN} long, country string, closed_rows long, appended_rows long, rows_after long")
    merged = merge_bronze(log, root, stage(feed, runs.due), runs, stored)
    log.add(runs, merged.step, finished=True)
    country = _partition(F.col(spec.PARTITION)).alias("_p")
    events = merged.rows.where(F.col("_start_seq").isNotNull()).select(country, F.col("_start_seq").alias(SEQ), F.lit(0).alias("closed"), F.lit(1).alias("appended")).unionByName(
        merged.rows.where(F.col(spec.END).isNotNull()).select(country, F.col("_end_seq").alias(SEQ), F.lit(1).alias("closed"), F.lit(0).alias("appended")))
    counted = events.groupBy("_p", SEQ).agg(F.sum("closed").alias("closed_rows"), F.sum("appended").alias("appended_rows"))
    so_far = F.sum("appended_rows").over(Window.partitionBy("_p").orderBy(SEQ).rowsBetween(Window.unboundedPreceding, 0))
    report = counted.withColumn("_n", so_far).join(merged.before, "_p", "left").join(runs.frame(spark), SEQ)
    return report.select(RUN, F.nullif("_p", F.lit("")).alias("country"), "closed_rows", "appended_rows", (F.coalesce("rows", F.lit(0)) + F.col("_n")).alias("rows_after"))


def gold_job(silver: DataFrame, out: str) -> DataFrame:
    """Gold: row counts per location and type, fully recomputed. Stops with
    an error, writing nothing, when silver is empty; otherwise replaces the gold
    table partitioned by country and returns the counts."""
    require(check_non_empty(silver), "silver is empty; gold")
    gold = count_by(silver, spec.LOCATION)
    write_layer(gold, out, spec.PARTITION)
    return gold


def rebuild(spark: SparkSession, history: DataFrame, stamp, root: str) -> DataFrame:
    """Writes ``history`` as bronze under ``root``, silver from its open versions,
    and gold if silver has its required fields. Returns the history."""
    history = materialize(history, "history")
    write_layer(history, f"{root}/bronze", spec.PARTITION)
    write_layer(scd1_init(silver_source(history), ts_lit(stamp)), f"{root}/silver", spec.PARTITION)
    silver = spark.read.schema(spec.SILVER_SCHEMA).parquet(f"{root}/silver")
    checked = silver.agg(F.count("*").alias("rows"), F.count_if(missing_any()).alias("invalid")).first()
    if checked["rows"] and not checked["invalid"]:
        gold_job(silver, f"{root}/gold")
    return history


def silver_load(spark: SparkSession, feed: DataFrame, stored_bronze: DataFrame,
                stored_silver: DataFrame, root: str) -> DataFrame:
    """Bronze and silver after every feed run not yet applied, one silver upsert
    per run with the freshness guard; writes both layers and returns silver."""
    log = RunLog(spark, root)
    runs = log.due(feed)
    if runs.due:
        _apply(log, root, stage(feed, runs.due), runs, stored_bronze, stored_silver, gold=False)
    silver = read_silver(spark, root)
    return stored_silver if silver is None else silver


def silver_changes(spark: SparkSession, feed: DataFrame, stored_bronze: DataFrame,
                   stored_silver: DataFrame, root: str) -> DataFrame:
    """``silver_load`` with a record of the rows that each run inserted or
    updated. Returns that of all applied runs: run_id, change,
    previous_timestamp and silver's columns as they were after the run.

    Changes count once their run is logged as finished, and those of a run that
    was applied again replace its earlier ones. So a reader that keeps the last
    run_id it has followed neither repeats nor misses any. All steps under
    ``root`` have to be taken by this job."""
    log = RunLog(spark, root)
    runs = log.due(feed)
    if runs.due:
        _apply(log, root, stage(feed, runs.due), runs, stored_bronze, stored_silver, gold=False, changes=True)
    schema = T.StructType([T.StructField(RUN, T.LongType()), T.StructField(CHANGE, T.StringType()), T.StructField(PREVIOUS, _NTZ), *spec.SILVER_SCHEMA.fields])
    steps: dict[int, list[int]] = {}
    for r in RunLog(spark, root).records.values():
        if r["finished"]:
            steps.setdefault(r["step"], []).append(r[RUN])
    if not steps:
        return spark.createDataFrame([], schema)
    counts = F.lit(False)
    for step, ids in steps.items():
        counts = counts | (F.col("step") == step) & F.col(RUN).isin(ids)
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("step", T.IntegerType())])).parquet(f"{root}/changes")
    return stored.where(counts).drop("step")


def directory_sync(spark: SparkSession, feed: DataFrame, stored: DataFrame, root: str) -> DataFrame:
    """Applies every feed run not yet applied as the full directory: versions of
    breweries missing from a run end with it (see ``scd2_sync``). Silver is then
    rebuilt from the open versions, so it loses them too, and gold is counted
    again if silver has its required fields. Returns the history."""
    log = RunLog(spark, root)
    runs = log.due(feed)
    if runs.due:
        stamps = [r[STAMP] for r in runs.due]
        merged = merge_bronze(log, root, stage_directory(feed, runs.due), runs, stored, lambda *a, **k: scd2_sync(*a, stamps, **k))
        bronze = read_bronze_step(spark, root, merged.step)
        silver = scd1_init(silver_source(bronze), ts_lit(stamps[-1])).withColumns({"_a": F.lit(1), "_b": F.lit(1)})
        last = _finish(log, root, silver, Runs(runs.due[-1:]), {1: bronze.count()}, gold=True)
        log.add(runs, merged.step, True, [*[{} for _ in runs.due[1:]], *last])
    history = read_bronze(spark, root)
    return stored if history is None else history


def first_conflict(staged: DataFrame) -> int | None:
    """run_seq of the first run where a non-null id has two different records."""
    bad = staged.where(CONFLICT).agg(F.min(SEQ).alias("m")).first()["m"]
    return None if bad is None else int(bad)


def refresh(spark: SparkSession, feed: DataFrame, stored_bronze: DataFrame | None,
            stored_silver: DataFrame | None, root: str) -> DataFrame:
    """The daily job, run for every landed feed run not yet applied: bronze
    merge, silver upsert, the required-fields check on silver as read back,
    then gold when the check passes. A failed check keeps the previous gold
    and does not stop later runs. Returns one record per applied run.

    All pending runs are merged in one pass, and silver after each of them
    follows from the versions that were open then. Without stored tables, the
    first run creates bronze and silver from all its records as they came,
    repeats included. A later run with two different records for one id stops
    the job; the runs before it are applied."""
    log = RunLog(spark, root)
    if stored_bronze is None and not log.records:
        first = log.due(feed).due[:1]
        if first:
            _create(log, root, of_runs(feed, [first[0][RUN]]), Runs(first))
            log = RunLog(spark, root)
    runs = log.due(feed)
    if runs.due:
        if runs.since is not None and log.last(runs.since) is None and stored_bronze is None:
            raise ValueError(f"run {runs.due[0][RUN]} landed before the run that created the layers")
        staged = _staged(feed, runs)
        bad = first_conflict(staged)
        usable = Runs(runs.due if bad is None else runs.due[: bad - 1], runs.since)
        if usable.due:
            _apply(log, root, staged.where(F.col(SEQ) <= len(usable.due)), usable, stored_bronze, stored_silver)
        if bad is not None:
            raise ValueError(f"run {runs.due[bad - 1][RUN]} has two different records for one id")
    rows = [r for r in RunLog(spark, root).records.values() if r["finished"]]
    return spark.createDataFrame(rows, _LOG_SCHEMA).select(*RUN_RECORD_SCHEMA.fieldNames())


def _create(log: RunLog, root: str, records: DataFrame, runs: Runs) -> None:
    """The first load of a new installation."""
    stamp = ts_lit(runs.due[0][STAMP])
    write_layer(_stored(scd2_init(records, stamp)), f"{root}/bronze/{log.step}", spec.PARTITION)
    require_layer(log.spark, f"{root}/bronze/{log.step}")
    bronze = read_bronze_step(log.spark, root, log.step)
    silver = scd1_init(silver_source(bronze), stamp).withColumns({"_a": F.lit(1), "_b": F.lit(1)})
    log.add(runs, log.step, True, _finish(log, root, silver, runs, {1: bronze.count()}, gold=True))


def _apply(log: RunLog, root: str, staged: DataFrame, runs: Runs, stored_bronze: DataFrame | None,
           stored_silver: DataFrame | None, gold: bool = True, changes: bool = False) -> None:
    spark = log.spark
    last = log.last(runs.since)
    base_silver = stored_silver if last is None else read_silver(spark, root, last)
    merged = merge_bronze(log, root, staged, runs, stored_bronze)
    require_layer(spark, f"{root}/bronze/{merged.step}")
    opened = {r["_start_seq"]: r["n"] for r in merged.rows.where(F.col("_start_seq").isNotNull()).groupBy("_start_seq").agg(F.count("*").alias("n")).collect()}
    rows, sizes = merged.before.agg(F.sum("rows")).first()[0] or 0, {}
    for k in range(1, len(runs.due) + 1):
        rows += opened.get(k, 0)
        sizes[k] = rows
    spans = scd1_spans(base_silver, merged.rows, [r[STAMP] for r in runs.due])
    if changes:
        spans = materialize(spans, "spans")
        changed = changes_of_runs(spans).withColumn(RUN, F.element_at(_run_ids(runs), F.col(SEQ))).drop(SEQ)
        changed.write.mode("overwrite").parquet(f"{root}/changes/step={log.step}")
    log.add(runs, merged.step, True, _finish(log, root, spans, runs, sizes, gold))


def _run_ids(runs: Runs) -> Column:
    return F.array(*[F.lit(int(r[RUN])).cast("long") for r in runs.due])


def _finish(log: RunLog, root: str, spans: DataFrame, runs: Runs, bronze_rows: dict[int, int], gold: bool) -> list[dict]:
    """Writes silver after each run (see ``scd1_spans``), checks it as read back
    and writes gold for the runs that pass. Returns the figures of each run.

    Rows that last over many runs are written and counted once for all of them."""
    spark = log.spark
    ids = [int(r[RUN]) for r in runs.due]
    path = f"{root}/silver/{log.step}"
    there = F.slice(_run_ids(runs), F.col("_a").cast("int"), (F.col("_b") - F.col("_a") + 1).cast("int"))
    write_layer(_stored(spans.select(*spec.SILVER_COLUMNS, there.alias(_RUNS.name))), path, spec.PARTITION)
    back = _as_stored(spark, path, T.StructType([*spec.SILVER_SCHEMA.fields, _RUNS]))
    run = F.explode(_RUNS.name).alias(RUN)
    checked = back.groupBy(_RUNS.name).agg(F.count("*").alias("rows"), F.count_if(missing_any()).alias("invalid")).select(run, "rows", "invalid")
    checks = {r[RUN]: r for r in checked.groupBy(RUN).agg(F.sum("rows").alias("rows"), F.sum("invalid").alias("invalid")).collect()} if gold else {}
    passing = [i for i, r in checks.items() if not r["invalid"]]
    groups = {}
    if passing:
        alike = back.groupBy(_RUNS.name, *spec.LOCATION).agg(F.count("*").alias("count")).select(run, *spec.LOCATION, "count")
        counts = alike.where(F.col(RUN).isin(passing)).groupBy(RUN, *spec.LOCATION).agg(F.sum("count").alias("count"))
        write_layer(_stored(counts), f"{root}/gold/{log.step}", spec.PARTITION)
        groups = {r[RUN]: r["count"] for r in _as_stored(spark, f"{root}/gold/{log.step}", _of_run(spec.GOLD_SCHEMA)).groupBy(RUN).count().collect()}
    return [{
        "bronze_rows": bronze_rows[k], "silver_rows": checks[i]["rows"] if i in checks else 0 if gold else None,
        "invalid_rows": checks[i]["invalid"] if i in checks else 0 if gold else None, "gold_written": i in groups, "gold_groups": groups.get(i)}
        for k, i in enumerate(ids, 1)]
