"""The paged web feed: asking for its pages, and what its answers amount to.

``read_web_feed`` is a Spark data source. A run is dealt into lanes that ask for
every n-th page side by side and stop at their first empty page, or at a page
that failed every time. Its rows are the answers as they came, one for each
request, so they can be stored and judged later.

``completed_runs`` and ``page_records`` judge such answers. An answer is good if
its status is 200 and its body is a whole JSON array of objects; a page counts
with its first good answer. The first empty page ends a run. A run with a page
before that and no good answer to it has failed, and gives no records.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from strata import spec
from strata.sources.paged import ship_by_value

#: Requests for a page before it counts as failed.
ATTEMPTS = 3
REPLY_SCHEMA = ("reply_id bigint, run_id bigint, requested_at timestamp_ntz, page int, per_page int, attempt int, "
                "http_status int, body string")


def ask(url: str, timeout: float) -> tuple[int | None, str | None]:
    """The status and body of one request; nulls when no answer came."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as answer:
            return getattr(answer, "status", None) or 200, answer.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")
    except OSError:
        return None, None


def _objects(status: int | None, body: str | None) -> list | None:
    try:
        found = json.loads(body) if status == 200 else None
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, list) and all(isinstance(x, dict) for x in found) else None


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url, self.run_id = options["url"], int(options["run_id"])
        self.params = json.loads(options.get("params", "{}"))
        self.lanes, self.per_page = int(options.get("lanes", 8)), int(options.get("per_page", 50))
        self.timeout = float(options.get("timeout", 30))

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(lane) for lane in range(1, self.lanes + 1)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        page, found = partition.value, [{}]
        while found:
            query = urllib.parse.urlencode({**self.params, "page": page, "per_page": self.per_page})
            for attempt in range(1, ATTEMPTS + 1):
                at = datetime.now(timezone.utc).replace(tzinfo=None)
                status, body = ask(f"{self.url}{'&' if '?' in self.url else '?'}{query}", self.timeout)
                yield page * ATTEMPTS + attempt, self.run_id, at, page, self.per_page, attempt, status, body
                found = _objects(status, body)
                if found is not None:
                    break
            page += self.lanes


class PagedWebFeed(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_web_feed"

    def schema(self) -> str:
        return REPLY_SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _Reader(dict(self.options))


def read_web_feed(spark: SparkSession, url: str, run_id: int, params: dict[str, str] | None = None, per_page: int = 50, lanes: int = 8, timeout: float = 30) -> DataFrame:
    """The answers of the feed at ``url`` to one run's requests. Each action
    asks again, so write them before using them twice."""
    ship_by_value(PagedWebFeed)
    spark.dataSource.register(PagedWebFeed)
    options = {"url": url, "run_id": run_id, "params": json.dumps(params or {}), "per_page": per_page, "lanes": lanes, "timeout": timeout}
    return spark.read.format("paged_web_feed").options(**options).load()


def _good_size(status: Column, body: Column) -> Column:
    """The number of objects in a good answer, null for any other."""
    items = F.try_variant_get(F.try_parse_json(body), "$", "array<variant>")
    whole = body.rlike(r"(?s)^\s*\[.*\]\s*$") & F.forall(items, lambda x: F.schema_of_variant(x).startswith("OBJECT"))
    return F.when((status == 200) & whole, F.size(items))


def _first_good(replies: DataFrame) -> DataFrame:
    judged = replies.where((F.col("page") >= 1) & F.col("attempt").between(1, ATTEMPTS)).select(
        "run_id", "page", "attempt", "reply_id", _good_size(F.col("http_status"), F.col("body")).alias("n"))
    return judged.where(F.col("n").isNotNull()).groupBy("run_id", "page").agg(F.min(F.struct("attempt", "reply_id", "n")).alias("_f")).select("run_id", "page", "_f.*")


def completed_runs(replies: DataFrame) -> DataFrame:
    """The runs that reached an empty page with a good answer to every page
    before: run_id, loaded_at (their last request) and last_page, the empty one."""
    good = _first_good(replies)
    ends = good.where("n = 0").groupBy("run_id").agg(F.min("page").alias("last_page"))
    pages = good.join(F.broadcast(ends), "run_id").where(F.col("page") <= F.col("last_page")).groupBy("run_id", "last_page").agg(F.count("*").alias("_pages"))
    stamps = replies.groupBy("run_id").agg(F.max("requested_at").alias("loaded_at"))
    return pages.where(F.col("_pages") == F.col("last_page")).join(stamps, "run_id").select("run_id", "loaded_at", "last_page")


def page_records(replies: DataFrame, schema: T.StructType = spec.FEED_SCHEMA) -> DataFrame:
    """The records of all completed runs as they were sent, repeats included:
    run_id, page and the fields of ``schema``. Absent fields are null."""
    runs = completed_runs(replies).select("run_id", "last_page")
    chosen = _first_good(replies).join(F.broadcast(runs), "run_id").where(F.col("page") < F.col("last_page")).select("run_id", "page", "attempt", "reply_id")
    bodies = replies.join(chosen, ["run_id", "page", "attempt", "reply_id"], "left_semi")
    return bodies.select("run_id", "page", F.explode(F.from_json("body", T.ArrayType(schema))).alias("_r")).select("run_id", "page", "_r.*")
