"""Parallel reader for a paged JSON feed.

The feed is asked for pages 1, 2, ... with ``page`` and ``per_page`` added to
the caller's parameters. Only an empty page ends the feed: a short page does
not. Each page gets at most ``attempts`` tries; any error, including a body
that is not a JSON array, is retried. When a page before the first empty one
runs out of tries the whole read fails before anything is returned.

Pages are fetched on executors, a wave at a time. Every wave is written once
to the scratch folder, so no page is fetched twice however often the result
is used. Only two numbers per wave come back to the driver: the first empty
page and the first failed page.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.layers import new_scratch_path

Fetch = Callable[[int, int, dict], str]

_WAVE_SCHEMA = "page long, ok boolean, n_rows int, tries int, body string, error string"


def _fetch_pages(fetch: Fetch, per_page: int, attempts: int, params: dict):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch["id"].tolist():
                ok, n_rows, body, error, tries = False, None, None, None, 0
                while tries < attempts and not ok:
                    tries += 1
                    try:
                        text = fetch(int(page), per_page, dict(params))
                        parsed = json.loads(text)
                        if not isinstance(parsed, list):
                            raise ValueError("body is not a JSON array")
                        ok, n_rows, body, error = True, len(parsed), text, None
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                yield pd.DataFrame([(page, ok, n_rows, tries, body, error)], columns=["page", "ok", "n_rows", "tries", "body", "error"])

    return run


def ship_by_value(obj) -> None:
    """Let executors unpickle ``obj`` even when they cannot import its module."""
    name = getattr(obj, "__module__", None) or type(obj).__module__
    root = name.split(".")[0]
    if root in ("builtins", "__main__", "pyspark", "urllib", "json"):
        return
    module = sys.modules.get(root)
    if module is not None:
        cloudpickle.register_pickle_by_value(module)


def read_pages(
    spark: SparkSession,
    fetch: Fetch,
    schema: T.StructType,
    per_page: int = 50,
    attempts: int = 3,
    params: dict | None = None,
    first_wave: int = 16,
) -> DataFrame:
    """All records of the pages before the first empty page, as rows of ``schema``.

    Records repeated across pages are kept. Raises ``RuntimeError`` when a page
    before the first empty one fails ``attempts`` times."""
    ship_by_value(fetch)
    ship_by_value(_fetch_pages)
    params = dict(params or {})
    waves: list[DataFrame] = []
    start, size = 1, first_wave
    end_page = None
    while end_page is None:
        stop = start + size
        parallelism = max(1, min(stop - start, spark.sparkContext.defaultParallelism))
        fetched = (
            spark.range(start, stop, numPartitions=parallelism)
            .mapInPandas(_fetch_pages(fetch, per_page, attempts, params), _WAVE_SCHEMA)
        )
        path = new_scratch_path(spark, "pages")
        fetched.write.parquet(path)
        wave = spark.read.parquet(path)
        summary = wave.agg(
            F.min(F.when(F.col("ok") & (F.col("n_rows") == 0), F.col("page"))).alias("empty"),
            F.min(F.when(~F.col("ok"), F.col("page"))).alias("failed"),
        ).first()
        failed, empty = summary["failed"], summary["empty"]
        if failed is not None and (empty is None or failed < empty):
            error = wave.where(F.col("page") == failed).select("error").first()["error"]
            raise RuntimeError(f"page {failed} failed {attempts} times: {error}")
        waves.append(wave)
        end_page = empty
        start, size = stop, size * 2
    pages = waves[0]
    for w in waves[1:]:
        pages = pages.unionByName(w)
    records = (
        pages.where(F.col("page") < F.lit(end_page))
        .select(F.explode(F.from_json("body", T.ArrayType(schema))).alias("r"))
        .select("r.*")
    )
    return records
