"""Path-based Parquet tables with partition-replacing writes.

Every load replaces whole partitions, so running a load twice leaves one copy
of its data (appending, as a plain `mode("append")` would, doubles every
count downstream). Two write shapes cover every job:

* dynamic: partitions present in the frame are replaced, others untouched;
* static: one named partition is replaced wholesale, even by an empty frame,
  which is how a partition is emptied when its new content has no rows.

Overwrites are not atomic for readers; loads assume one writer per table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _escape(value: str) -> str:
    # Partition folder names as Spark writes them; snapshot months and shard
    # numbers need no escaping, anything else is refused.
    if not value or any(ch in value for ch in '/\\=%:#*?"<>|{}[]^\n\r\t'):
        raise ValueError(f"unsupported static partition value {value!r}")
    return value


def run_workspace(spark: SparkSession, name: str = "regstack") -> str:
    """A fresh folder for one run's tables, under the session's warehouse.

    The warehouse directory is the cluster's shared table storage, so the
    folder is visible to every executor; each run gets its own to keep runs
    from overwriting each other's results.
    """
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{base}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names, set only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/regstack/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stream_table(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int, file_glob: str) -> DataFrame:
    """Stream a Parquet table, be it one file or a folder with files at any depth.

    Spark streams a plain path only if it is a folder. As a pattern that
    nothing else matches, the path may be a file as well.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", file_glob)
        .option("basePath", parent or "/")
        .parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    )


class Lakehouse:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A table; with a declared schema, one that was never written has no rows."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        try:
            # Partition columns come back last; restore the declared order.
            return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def overwrite(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Replace the whole table, with every partition that it had."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def scan(
        self, name: str, schema: T.StructType | None = None, months: list[str] | None = None, column: str = "reference"
    ) -> DataFrame:
        """A table, whole or restricted to some snapshots (partition-pruned)."""
        df = self.read(name, schema)
        return df if months is None else df.where(df[column].isin(months))

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str], rebalance: bool = False) -> None:
        """Replace exactly the partitions that `df` holds rows for.

        `rebalance` asks adaptive execution to regroup rows by the partition
        columns, splitting big and merging small groups, so each partition
        gets a few right-sized files instead of one per upstream task. Use it
        after an aggregation (a shuffle already happened); map-only loads from
        per-snapshot files are better written as they are.
        """
        if rebalance:
            df = df.hint("rebalance", *partition_by)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def empty_partition(self, name: str, like: DataFrame, values: dict[str, str]) -> None:
        """Leave no rows in one partition; `like` has the table's columns."""
        folder = "/".join(f"{column}={_escape(value)}" for column, value in values.items())
        like.drop(*values).limit(0).write.mode("overwrite").parquet(f"{self.path(name)}/{folder}")

    def replace_partition(
        self,
        df: DataFrame,
        name: str,
        column: str,
        value: str,
        partition_by: list[str] | None = None,
        rebalance: bool = False,
    ) -> None:
        """Replace partition `column=value` wholesale; an empty frame empties it."""
        target = f"{self.path(name)}/{column}={_escape(value)}"
        rows = df.drop(column)
        if rebalance:
            rows = rows.hint("rebalance", *(partition_by or []))
        writer = rows.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
