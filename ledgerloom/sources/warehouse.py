"""Warehouse tables: plain Parquet folders that Spark partitions and overwrites, views, and a commit log.

``spark.read.parquet`` of a table's folder gives its rows. A load replaces the partitions it writes, and
Spark moves the new files there only when the whole write has succeeded, so a failed write changes
nothing. A partition that a load stands for but has no rows for is left with an empty file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _store_and_place(spark: SparkSession, path: str):
    """The store that Spark reaches by ``path``, whatever its kind, and the place in it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    store, place = _store_and_place(spark, path)
    return store.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether what is at ``path`` is a folder; it must be there."""
    store, place = _store_and_place(spark, path)
    return store.getFileStatus(place).isDirectory()


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], folders: Mapping[str, Column], find_by: str | None = None
) -> dict[str, int]:
    """Write ``df`` in place of the partitions of the table at ``path`` that it has rows for.

    ``folders`` names the partitions that the rows stand for, as ``load_date=2020-12-31``, each with the
    condition of its rows; those without rows are emptied. ``df`` may be read from the table itself. The rows of
    a file are ordered by the column ``find_by`` and have Bloom filters of it, so that a search for one of its
    values skips most of the table. Returns the rows of each folder and of all as ``rows``, counted by the write."""
    metrics = {"rows": F.count(F.lit(1))} | {name: F.count_if(rows) for name, rows in folders.items()}
    seen = Observation()
    observed = df.observe(seen, *[metric.alias(name) for name, metric in metrics.items()])
    if find_by:
        observed = observed.sortWithinPartitions(*partition_by, find_by)
    writer = observed.write
    if find_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{find_by}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    writer.partitionBy(*partition_by).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    found = {name: int(n or 0) for name, n in seen.get.items()}
    nothing = df.sparkSession.createDataFrame([], df.drop(*partition_by).schema)
    for folder in folders:
        if not found[folder]:
            nothing.write.mode("overwrite").parquet(f"{path}/{folder}")
    return found


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if it was never written."""
    return spark.read.parquet(path) if exists(spark, path) else None


class CommitLog:
    """Which target writes of a load date completed, kept as a small Parquet table.

    A write is recorded only after it is committed. A restart of a stopped run skips what is recorded
    since the last finished run; once a run has finished, the next one starts from nothing."""

    FINISHED = "finished"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def committed(self, partition: str) -> dict[str, int]:
        if not exists(self.spark, self.path):
            return {}
        done: dict[str, int] = {}
        log = self.spark.read.parquet(self.path).where(F.col("partition") == partition)
        for row in log.orderBy("committed_at").select("table", "rows").collect():
            done = {} if row["table"] == self.FINISHED else {**done, row["table"]: int(row["rows"])}
        return done

    def record(self, partition: str, counts: dict[str, int]) -> None:
        """Record the completed writes of one step (table name -> rows) in one append."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame(
            [(table, partition, int(rows), now) for table, rows in counts.items()],
            "table string, partition string, rows bigint, committed_at timestamp_ntz",
        )
        entry.coalesce(1).write.mode("append").parquet(self.path)

    def finish(self, partition: str) -> None:
        """Record that the run is complete."""
        self.record(partition, {self.FINISHED: 0})
