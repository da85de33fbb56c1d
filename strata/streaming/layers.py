"""Bronze (and silver) kept current from a stream of landed feed runs.

Each batch is landed under the job's folder first and then merged with the batch
jobs of ``strata.plans.jobs``. These apply every run whose landed records they
have not applied yet, so it does not matter how runs are spread over files, or
in which order these arrive: a run that goes on in a later batch is taken back
and applied again as a whole. A batch that comes twice after a restart lands in
the same place and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans.jobs import bronze_load, silver_load


def bronze_stream(spark: SparkSession, feed_stream: DataFrame, stored: DataFrame, root: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream merging each arriving run into the bronze history kept
    under ``root`` (starting from ``stored``)."""
    def apply(batch: DataFrame, epoch: int) -> None:
        bronze_load(spark, _landed(spark, batch, epoch, root), stored, root)

    return _start(feed_stream, apply, checkpoint, available_now)


def layers_stream(spark: SparkSession, feed_stream: DataFrame, stored_bronze: DataFrame,
                  stored_silver: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream keeping bronze and silver current: every arriving run
    is merged into bronze and upserted into silver with the freshness guard."""
    def apply(batch: DataFrame, epoch: int) -> None:
        silver_load(spark, _landed(spark, batch, epoch, root), stored_bronze, stored_silver, root)

    return _start(feed_stream, apply, checkpoint, available_now)


def _landed(spark: SparkSession, batch: DataFrame, epoch: int, root: str) -> DataFrame:
    """Everything landed so far, this batch included."""
    batch.write.mode("overwrite").parquet(f"{root}/landed/batch={epoch}")
    return spark.read.parquet(f"{root}/landed").drop("batch")


def _start(stream: DataFrame, apply, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
