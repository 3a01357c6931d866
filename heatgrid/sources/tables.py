"""Input tables: one Parquet file or folder per table under a tables root."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "readings",
    "pm_files",
    "dir_listing",
    "captures",
    "mo_exports",
    "mo_snapshot",
    "sfp_dumps",
    "site_sheet",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from a tables root."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written state.

    Read from ``spark.checkpoint.dir``; a session without the setting uses a
    folder in its warehouse, which driver and executors share as well.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (conf or f"{spark.conf.get('spark.sql.warehouse.dir')}/stages").rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the state of one run of a job, under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return f"{shared_dir(spark)}/heatgrid/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a path exists on the path's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def place_below(spark: SparkSession, folder: str, address: Column) -> Column:
    """A file's path below a folder, from its encoded address (``_metadata.file_path``)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    whole = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return F.substr(F.url_decode(F.replace(address, F.lit("+"), F.lit("%2B"))), F.lit(len(whole.rstrip("/")) + 1))


__all__ = ["TABLES", "read_table", "table_path", "shared_dir", "run_dir", "path_exists", "place_below"]
