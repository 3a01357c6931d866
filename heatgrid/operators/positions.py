"""Gap-free global positions within groups, computed without funnelling a group into one task.

A window ``row_number`` over a whole group sends the group to a single task.
Here rows are range-partitioned on the full sort key, so a large group is
spread over many tasks, and each task numbers its rows in order.  The numbered
rows are written once to the shared folder (which also cuts lineage), and a
small table of per-task counts (at most one row per task and group piece)
gives every piece its offset; the plan broadcasts it when small.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: Whether a query's shuffle files go when it ends; else they stay until the driver's memory is collected.
SHUFFLES_GO = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """What is written in this block frees its shuffle files at once, so those of several writes don't add up."""
    before = spark.conf.get(SHUFFLES_GO)
    spark.conf.set(SHUFFLES_GO, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLES_GO, before)


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame once under the shared folder and read it back."""
    from heatgrid.sources.tables import run_dir

    path = f"{run_dir(df.sparkSession, 'stage')}/{label}-{uuid.uuid4().hex[:8]}"
    with freed_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1..n per group in the given total order.

    ``order`` must make rows unique within a group, so positions are
    deterministic whatever the partitioning.
    """
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    n = _partitions(df, num_partitions)
    # Range partitioning samples its input before the shuffle; keeping the
    # input spares computing it twice (it spills to disk when large).
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        numbered = materialize(
            kept.repartitionByRange(n, *keys)
            .sortWithinPartitions(*keys)
            .withColumn("_piece", F.spark_partition_id())
            .withColumn("_seq", F.monotonically_increasing_id()),
            "positions",
        )
    finally:
        kept.unpersist()
    pieces = numbered.groupBy("_piece", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    out = numbered.join(offsets, ["_piece", *group_cols], "inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("long")).drop(
        "_piece", "_seq", "_first", "_offset"
    )
