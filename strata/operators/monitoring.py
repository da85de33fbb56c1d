"""Analytics over an orchestrator run log (``dag_runs``) and its catalogue (``dags``).

Any DataFrame with the run-log columns works, including one read over JDBC
from the orchestrator's database. Per-pipeline figures use hash aggregation
with partial aggregation, so a pipeline holding a large share of the runs
does not pile up in one task; the order-dependent figures (streaks,
concurrency) order runs only within (pipeline, day) buckets and join the
buckets through small per-pipeline summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.stamps import ts_lit

_ID, _DAG, _EXEC, _STATE = "id", "dag_id", "execution_date", "state"


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, microsecond precision, no time zone involved."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 1e6


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock stamp."""
    return F.timestamp_diff("MICROSECOND", ts_lit("1970-01-01 00:00:00"), ts)


def latest_per_key(runs: DataFrame, key: str = _DAG, ts: str = _EXEC,
                   columns=(_DAG, _EXEC, _STATE)) -> DataFrame:
    """Every run at its key's largest timestamp (ties kept), newest first.
    Rows with a null key or timestamp are ignored."""
    valid = runs.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    latest = valid.groupBy(key).agg(F.max(ts).alias("_latest"))
    hit = valid.join(latest, (valid[key] == latest[key]) & (valid[ts] == latest["_latest"]), "left_semi")
    return hit.select(*columns).orderBy(F.col(ts).desc())


def runs_by_state(runs: DataFrame, state: str, name: str, limit: int | None = None) -> DataFrame:
    """Runs of one state per exact execution time (null is one group),
    counting non-null ids; with ``limit``, the newest times only."""
    out = (runs.where(F.col(_STATE) == state).groupBy(_EXEC)
           .agg(F.count(_ID).alias(name)))
    if limit is not None:
        out = out.orderBy(F.col(_EXEC).desc_nulls_last()).limit(limit)
    return out


def outcome_trend(runs: DataFrame) -> DataFrame:
    """Successful and failed runs per execution time; null when a time has no
    run of that state."""
    rel = runs.where(F.col(_STATE).isin("success", "failed"))

    def series(state: str) -> Column:
        has = F.count_if(F.col(_STATE) == state) > 0
        return F.when(has, F.count(F.when(F.col(_STATE) == state, F.col(_ID))))

    return rel.groupBy(_EXEC).agg(series("success").alias("success"), series("failed").alias("fail"))


def list_pipelines(dags: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` pipelines with the smallest dag_id (binary order)."""
    return dags.select(_DAG, "is_active", "owners", "last_parsed_time").orderBy(_DAG).limit(limit)


def runs_between(runs: DataFrame, start, end) -> DataFrame:
    """Runs with start <= execution_date <= end."""
    return runs.where(F.col(_EXEC).between(ts_lit(start), ts_lit(end)))


def duration_stats(runs: DataFrame) -> DataFrame:
    """Per pipeline over finished runs: runs, failed, mean and max seconds."""
    done = runs.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    secs = seconds_between(F.col("start_date"), F.col("end_date"))
    return done.groupBy(_DAG).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col(_STATE) == "failed").cast("long").alias("failed"),
        F.avg(secs).alias("mean_seconds"),
        F.max(secs).alias("max_seconds"),
    )


def duration_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pipeline: exact run count and approximate median and 95th
    percentile of duration in seconds (rank error about 1/accuracy)."""
    done = runs.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    secs = seconds_between(F.col("start_date"), F.col("end_date"))
    q = done.groupBy(_DAG).agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx(secs, [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select(_DAG, "runs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def daily_success_rate(runs: DataFrame) -> DataFrame:
    """Per pipeline and execution day: success, failed, other and the success rate."""
    day = F.to_date(F.col(_EXEC))
    out = runs.where(F.col(_EXEC).isNotNull()).groupBy(_DAG, day.alias("day")).agg(
        F.count_if(F.col(_STATE) == "success").cast("long").alias("success"),
        F.count_if(F.col(_STATE) == "failed").cast("long").alias("failed"),
        F.count_if(F.col(_STATE).isNull() | ~F.col(_STATE).isin("success", "failed")).cast("long").alias("other"),
    )
    done = F.col("success") + F.col("failed")
    return out.withColumn("success_rate", F.when(done > 0, F.col("success") / done))


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Longest run of consecutive failures per pipeline, ordered by
    (execution_date, id), with the first and last date of the earliest
    longest streak. Any other state, null included, ends a streak.

    Runs are ordered within (pipeline, day) buckets only, so a pipeline
    with a large share of the log is spread over many tasks. Streaks inside
    a bucket are found directly; a streak crossing buckets is the failing
    tail of one bucket, the all-failed buckets after it and the failing head
    of the next, joined by a window over each pipeline's buckets."""
    failed = F.coalesce(F.col(_STATE) == "failed", F.lit(False))
    pos = F.struct(F.col(_EXEC).alias("t"), F.col(_ID).alias("i"))
    day = F.to_date(F.col(_EXEC))
    in_day = Window.partitionBy(_DAG, "_day").orderBy(_EXEC, _ID)
    marked = runs.where(F.col(_EXEC).isNotNull()).select(
        _DAG, _EXEC, _ID, day.alias("_day"), failed.alias("_f"), pos.alias("_pos"),
    ).withColumn("_brk", F.sum(F.when(F.col("_f"), 0).otherwise(1)).over(
        in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    buckets = marked.groupBy(_DAG, "_day").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_brk").alias("_last_brk"),
        F.max(F.struct("_pos", "_f")).alias("_tail"))
    islands = marked.where("_f").groupBy(_DAG, "_day", "_brk").agg(
        F.count(F.lit(1)).alias("_len"), F.min("_pos").alias("_from"), F.max("_pos").alias("_to"))
    j = islands.join(buckets, [_DAG, "_day"])
    all_failed = F.col("_last_brk") == 0
    head = (F.col("_brk") == 0) & ~all_failed
    tail = (F.col("_brk") == F.col("_last_brk")) & F.col("_tail._f") & ~all_failed
    # For each bucket, the last earlier bucket that is not all failures.
    order = Window.partitionBy(_DAG).orderBy("_day")
    seq = buckets.select(
        _DAG, "_day",
        F.coalesce(F.max(F.when(F.col("_last_brk") > 0, F.col("_day"))).over(
            order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(None).cast("date")).alias("_prev"))
    parts = j.join(seq, [_DAG, "_day"])
    chain = (F.when(tail, F.col("_day"))
             .when(head | all_failed, F.coalesce(F.col("_prev"), F.lit("0001-01-01").cast("date"))))
    inside = parts.where(~head & ~tail & ~all_failed).select(_DAG, "_len", "_from", "_to")
    joined = parts.where(head | tail | all_failed).groupBy(_DAG, chain.alias("_chain")).agg(
        F.sum("_len").alias("_len"), F.min("_from").alias("_from"), F.max("_to").alias("_to")).drop("_chain")
    streaks = inside.unionByName(joined)
    best = streaks.groupBy(_DAG).agg(
        F.max(F.struct(F.col("_len"), (-epoch_micros(F.col("_from.t"))).alias("_t"),
                       (-F.col("_from.i")).alias("_i"), "_from", "_to")).alias("_b"))
    return best.select(
        _DAG, F.col("_b._len").cast("long").alias("longest_streak"),
        F.col("_b._from.t").alias("streak_start"), F.col("_b._to.t").alias("streak_end"))


def failing_now(runs: DataFrame, dags: DataFrame) -> DataFrame:
    """Pipelines whose latest run, by (execution_date, id), failed."""
    latest = runs.where(F.col(_EXEC).isNotNull()).groupBy(_DAG).agg(
        F.max(F.struct(_EXEC, _ID, _STATE)).alias("_r"))
    failing = latest.where(F.col("_r.state") == "failed").select(
        _DAG, F.col("_r.id").alias("id"), F.col("_r.execution_date").alias(_EXEC))
    return failing.join(dags.select(_DAG, "is_paused", "owners"), _DAG, "left")


def stale_pipelines(runs: DataFrame, dags: DataFrame, now, hours: int = 48) -> DataFrame:
    """Active, unpaused pipelines whose latest successful run ended more than
    ``hours`` before ``now``, or that never succeeded."""
    ok = runs.where((F.col(_STATE) == "success") & F.col("end_date").isNotNull()).groupBy(_DAG).agg(
        F.max("end_date").alias("last_success_end"))
    live = dags.where(F.col("is_active") & ~F.col("is_paused"))
    cutoff = ts_lit(now) - F.expr(f"INTERVAL {int(hours)} HOURS")
    joined = live.join(ok, _DAG, "left")
    return joined.where(F.col("last_success_end").isNull() | (F.col("last_success_end") < cutoff)).select(
        _DAG, "last_success_end", "schedule_interval")


def late_runs(runs: DataFrame, days: int = 2) -> DataFrame:
    """Runs queued more than ``days`` after their logical time."""
    lag = seconds_between(F.col(_EXEC), F.col("queued_at"))
    return runs.where(
        F.col("queued_at").isNotNull() & F.col(_EXEC).isNotNull() & (lag > days * 86400)
    ).select(_ID, _DAG, "run_type", _EXEC, "queued_at", (lag / 3600).alias("lag_hours"))


def concurrency_peak(runs: DataFrame) -> DataFrame:
    """Most runs of a pipeline occupying one instant ([start, end)) and the
    earliest instant reaching it. Ends sort before starts at equal times.

    The running count is a prefix sum of +1/-1 events. It is computed per
    (pipeline, day) and offset by the net change of the pipeline's earlier
    days, so no task holds more than one day of one pipeline's events."""
    done = runs.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    events = done.select(
        _DAG, F.explode(F.array(
            F.struct(F.col("start_date").alias("t"), F.lit(1).alias("d")),
            F.struct(F.col("end_date").alias("t"), F.lit(-1).alias("d")),
        )).alias("e")
    ).select(_DAG, "e.t", "e.d")
    step = events.groupBy(_DAG, "t").agg(F.sum("d").alias("d")).withColumn("_day", F.to_date("t"))
    days = step.groupBy(_DAG, "_day").agg(F.sum("d").alias("_net"))
    before = Window.partitionBy(_DAG).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(_DAG, "_day", F.coalesce(F.sum("_net").over(before), F.lit(0)).alias("_base"))
    in_day = Window.partitionBy(_DAG, "_day").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = step.join(offsets, [_DAG, "_day"]).withColumn(
        "level", F.col("_base") + F.sum("d").over(in_day))
    best = level.groupBy(_DAG).agg(
        F.max(F.struct("level", (-epoch_micros(F.col("t"))).alias("_neg"), "t")).alias("_b"))
    return best.select(_DAG, F.col("_b.level").cast("long").alias("peak"), F.col("_b.t").alias("peak_at"))


def queue_delay(runs: DataFrame) -> DataFrame:
    """Seconds between queueing and start per pipeline: runs, mean, max."""
    d = seconds_between(F.col("queued_at"), F.col("start_date"))
    return runs.where(F.col("queued_at").isNotNull() & F.col("start_date").isNotNull()).groupBy(_DAG).agg(
        F.count(F.lit(1)).alias("runs"), F.avg(d).alias("mean_delay"), F.max(d).alias("max_delay"))


def volume_by_hour(runs: DataFrame) -> DataFrame:
    """Runs per hour of day of queueing and state (null is a group)."""
    return runs.where(F.col("queued_at").isNotNull()).groupBy(
        F.hour("queued_at").cast("int").alias("hour"), _STATE).agg(F.count(F.lit(1)).alias("runs"))


def owner_failures(dags: DataFrame, runs: DataFrame) -> DataFrame:
    """Per owning team: pipelines, active pipelines, runs and failed runs."""
    teams = dags.select(
        _DAG, "is_active",
        F.explode(F.split(F.col("owners"), ",")).alias("_t"),
    ).select(_DAG, "is_active", F.regexp_replace("_t", "^\\s+|\\s+$", "").alias("team")).where(
        F.col("team") != "").distinct()
    per_dag = runs.groupBy(_DAG).agg(
        F.count(F.lit(1)).alias("_runs"), F.count_if(F.col(_STATE) == "failed").alias("_failed"))
    j = teams.join(per_dag, _DAG, "left")
    return j.groupBy("team").agg(
        F.countDistinct(_DAG).alias("dags"),
        F.countDistinct(F.when(F.col("is_active"), F.col(_DAG))).alias("active_dags"),
        F.coalesce(F.sum("_runs"), F.lit(0)).cast("long").alias("runs"),
        F.coalesce(F.sum("_failed"), F.lit(0)).cast("long").alias("failed_runs"),
    )


def orphan_runs(runs: DataFrame, dags: DataFrame) -> DataFrame:
    """Run-log pipelines missing from the catalogue: runs and last execution."""
    orphans = runs.join(dags.select(_DAG), _DAG, "left_anti")
    return orphans.groupBy(_DAG).agg(F.count(F.lit(1)).alias("runs"), F.max(_EXEC).alias("last_execution"))


def slowdowns(runs: DataFrame, days: int = 7, least: int = 5, factor: float = 3.0) -> DataFrame:
    """Finished runs that took more than ``factor`` times the mean duration of
    their pipeline's successful runs that started in the ``days`` before, if
    those are ``least`` or more.

    Runs are dealt by pipeline and period of ``days``, and successful ones also
    to the next period, so a busy pipeline is split over many tasks."""
    period = days * 86_400_000_000
    done = runs.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).select(
        "id", _DAG, _STATE, "start_date", seconds_between(F.col("start_date"), F.col("end_date")).alias("duration_seconds"),
        epoch_micros(F.col("start_date")).alias("_at"))
    own = F.floor(F.col("_at") / period)
    success = F.coalesce(F.col(_STATE) == "success", F.lit(False))
    both = done.withColumns({"_period": own, "_judged": F.lit(True)}).unionByName(
        done.where(success).withColumns({"_period": own + 1, "_judged": F.lit(False)}))
    before = Window.partitionBy(_DAG, "_period").orderBy("_at").rangeBetween(-period, -1)
    usual = F.when(success, F.col("duration_seconds"))
    known = both.withColumns({"baseline_runs": F.count(usual).over(before), "baseline_seconds": F.avg(usual).over(before)})
    slow = (F.col("baseline_runs") >= least) & (F.col("duration_seconds") > factor * F.col("baseline_seconds"))
    return known.where(F.col("_judged") & slow).select("id", _DAG, _STATE, "start_date", "duration_seconds", "baseline_runs", "baseline_seconds")
