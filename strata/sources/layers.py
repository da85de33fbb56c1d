"""Layer storage: partitioned Parquet folders addressed by path.

Writes replace the whole target. A plan must never overwrite a path it also
reads: Spark deletes the target before the scan runs, which empties the table.
``write_layer`` therefore refuses such a write.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_table(spark: SparkSession, path: str) -> bool:
    """A layer exists once a write to it has committed (Spark's _SUCCESS marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def check_layer(spark: SparkSession, path: str) -> bool:
    """Upstream gate: True when the layer at ``path`` is a committed table.
    Callers use the answer to pick a first load or a merge."""
    return is_table(spark, path)


def require_layer(spark: SparkSession, path: str) -> None:
    if not is_table(spark, path):
        raise ValueError(f"upstream layer {path} does not exist yet")


def read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a layer with an explicit schema, columns in schema order.

    Partition columns come back from the folder names; with the schema given,
    a partition value such as '01' stays text instead of becoming a number."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def plain_path(spark: SparkSession, path: str) -> str:
    """Scheme-free absolute path of a file or folder, for comparing locations."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toUri().getPath()).rstrip("/")


def _reads(df: DataFrame) -> set[str]:
    return {plain_path(df.sparkSession, f) for f in df.inputFiles()}


def write_layer(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> None:
    """Replace the whole table at ``path``, one folder per partition value.

    Rows are rebalanced on the partition columns first so each value is
    written by few tasks (few files) even when one value holds much of the
    data; AQE splits a hot value over several tasks."""
    spark = df.sparkSession
    target = path.rstrip("/")
    plain = plain_path(spark, target)
    for f in _reads(df):
        if f == plain or f.startswith(plain + "/"):
            raise ValueError(f"refusing to overwrite {path}: the plan reads it")
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    writer_df = df.hint("rebalance", *cols) if cols else df
    writer = writer_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(target)


def replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` has rows of;
    the files of all others stay as they are. ``df`` must not read the table."""
    writer = df.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition).parquet(path)


def scratch_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint folder.

    On a cluster this must be set (``spark.checkpoint.dir``) to a folder every
    executor can reach. Only a local-mode session without one gets a private
    temporary folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a shared folder")
            current = tempfile.mkdtemp(prefix="strata-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the scratch folder."""
    return f"{scratch_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
