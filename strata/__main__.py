"""Command line: run a query over a folder of tables, or the daily job over
explicit table paths.

    python -m strata list
    python -m strata query gold_location_counts /data/brewery --show 20
    python -m strata query latest_run_status /data/brewery --out /lake/reports/latest
    python -m strata refresh --feed /data/feed_records.parquet \\
        --bronze /data/brewery_history.parquet --silver /data/brewery_current.parquet \\
        --root /lake/brewery
    python -m strata ingest --url https://feed.example/breweries --run-id 1 --root /lake/brewery

Submit it with spark-submit on a cluster; set spark.checkpoint.dir to a
shared folder for the intermediate tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata import spec
from strata.plans import bronze, feed, gold, ingest, refresh, runlog, silver, streams
from strata.plans.jobs import refresh as refresh_job
from strata.sources.layers import new_scratch_path
from strata.sources.web_feed import completed_runs, read_web_feed

_MODULES = (gold, bronze, silver, refresh, ingest, feed, runlog, streams)


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query of ``strata.plans``: public functions taking (spark, tables_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    q = sub.add_parser("query", help="run a query over a folder of tables")
    q.add_argument("name")
    q.add_argument("tables_dir")
    q.add_argument("--out", help="write the result here as Parquet (replacing it)")
    q.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    r = sub.add_parser("refresh", help="apply every landed feed run not yet applied")
    r.add_argument("--feed", required=True, help="landed feed records (Parquet)")
    r.add_argument("--bronze", help="stored bronze history (Parquet), used on the first run; without it, bronze starts empty")
    r.add_argument("--silver", help="stored silver table (Parquet), used on the first run; without it, silver starts empty")
    r.add_argument("--root", required=True, help="folder of the layers and the log of applied runs")
    i = sub.add_parser("ingest", help="fetch the web feed as one run, land it and refresh the layers")
    i.add_argument("--url", required=True, help="address of the paged feed")
    i.add_argument("--run-id", required=True, type=int, help="number of this run")
    i.add_argument("--root", required=True, help="folder of the landed feed, the layers and the log of applied runs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in available().items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = SparkSession.builder.appName(f"strata {args.command}").getOrCreate()
    if args.command == "query":
        queries = available()
        if args.name not in queries:
            parser.error(f"unknown query {args.name!r}; see 'python -m strata list'")
        df = queries[args.name](spark, args.tables_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    if args.command == "ingest":
        records = _ingest(spark, args)
    else:
        records = _refresh(spark, args)
    records.orderBy("loaded_at", "run_id").show(max(1, records.count()), truncate=False)
    return 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    answers = new_scratch_path(spark, "answers")
    read_web_feed(spark, args.url, args.run_id).write.parquet(answers)
    replies = spark.read.parquet(answers)
    if completed_runs(replies).isEmpty():
        raise ValueError("the feed failed before its last page; nothing was landed")
    return ingest.ingest(spark, replies, args.root)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return refresh_job(
        spark,
        spark.read.parquet(args.feed),
        spark.read.parquet(args.bronze).select(*spec.BRONZE_SCHEMA.fieldNames()) if args.bronze else None,
        spark.read.parquet(args.silver).select(*spec.SILVER_COLUMNS) if args.silver else None,
        args.root,
    )


if __name__ == "__main__":
    sys.exit(main())
