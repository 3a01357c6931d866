"""Parquet stores with exactly-once rules for a single writer.

* ``VersionedTable``: every write makes a new version folder; readers use the
  newest committed version, so a table is never written over while read.
* ``Ledger``: append-only list of committed keys (slots, days), written last.
* ``PartitionedStore``: rows partitioned by a key; a key's partition is written
  (dynamic overwrite) before the key enters the ledger, so a crash between the
  two leaves the key unregistered and the next run rewrites it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatgrid.operators.positions import freed_shuffles


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none when there is no such folder."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def _committed(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


class VersionedTable:
    """A table whose writes are new versions ``v00001``, ``v00002``, ..."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        out = []
        for name in folder_names(self.spark, self.path):
            if name.startswith("v") and name[1:].isdigit() and _committed(self.spark, f"{self.path}/{name}"):
                out.append(int(name[1:]))
        return sorted(out)

    def current(self) -> DataFrame:
        vs = self.versions()
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v{vs[-1]:05d}")

    def write(self, df: DataFrame) -> DataFrame:
        vs = self.versions()
        nxt = (vs[-1] if vs else 0) + 1
        target = f"{self.path}/v{nxt:05d}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.schema(self.schema).parquet(target)


class Ledger:
    """Append-only set of committed keys."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def keys(self) -> DataFrame:
        if not folder_names(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, keys: DataFrame) -> None:
        keys.coalesce(1).write.mode("append").parquet(self.path)


class PartitionedStore:
    """Rows partitioned by key columns; partitions are replaced whole."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, partition_cols: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_cols = list(partition_cols)

    def read(self) -> DataFrame:
        if not folder_names(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def overwrite_partitions(self, df: DataFrame, spread_cols: Sequence[str] = ()) -> None:
        """Replace the partitions present in ``df``.

        Rows are range-partitioned on the partition key plus ``spread_cols`` so
        each task writes few partitions and a large partition is split over
        several tasks.
        """
        keys = self.partition_cols + list(spread_cols)
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartitionByRange(n, *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with freed_shuffles(self.spark):
            writer.partitionBy(*self.partition_cols).parquet(self.path)


def new_keys(candidates: DataFrame, ledger: Ledger, key_cols: Sequence[str]) -> DataFrame:
    """Candidate rows whose key is not yet in the ledger."""
    return candidates.join(ledger.keys().select(*key_cols), list(key_cols), "left_anti")


def max_id(df: DataFrame, id_col: str):
    """Scalar subquery: the largest id of a table, 0 when empty."""
    return F.coalesce(df.select(F.max(id_col)).scalar(), F.lit(0))
