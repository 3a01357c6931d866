"""Landed counter files: gzip texts in dated folders, read into the table that the file jobs start from."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.functions.slots import LOCAL_OFFSET
from heatgrid.operators.manifest import directory_kind, split_path
from heatgrid.operators.positions import materialize

#: A server's name in a path, and the start time in a file's name.
SERVER = "^/landing/pm/([^/]+)/"
START = "^A([0-9]{8}\\.[0-9]{4})[+-]"


#: Files that a task lists at a time, and bytes of text that it returns at a time.
FILES = 10_000
TEXT_BYTES = 16 << 20


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` that holds at least one byte: path, landed (microseconds).

    Folders are listed by tasks, one level after another, so the names of the
    files never come together in one place.  Hidden files and folders are left out.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        root = root.rstrip("/")
        for place in (p for batch in batches for p in batch.column(0).to_pylist()):
            found = store.get_file_info(fs.FileSelector(f"{root}{place}" or "/"))
            for at in range(0, len(found), FILES):
                rows = [
                    (f"{place}/{x.base_name}", x.type == fs.FileType.Directory, x.size or 0, (x.mtime_ns or 0) // 1000)
                    for x in found[at : at + FILES]
                    if not x.base_name.startswith((".", "_")) and not x.base_name.endswith("._COPYING_")
                ]
                columns = list(zip(*rows)) or [()] * 4
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.bool_(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, ["path", "is_folder", "size", "landed"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders, files = spark.createDataFrame([("",)], "path string"), None
    while files is None or not folders.isEmpty():
        rows = folders.repartition(tasks).mapInArrow(look, "path string, is_folder boolean, size long, landed long")
        level = materialize(rows, "listing")
        held = level.where("not is_folder and size > 0").select("path", "landed")
        files = held if files is None else files.unionByName(held)
        folders = level.where("is_folder").select("path")
    return files


def _read_texts(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        root = root.rstrip("/")
        for batch in batches:
            texts, size, first = [], 0, 0
            for i, path in enumerate(batch.column(0).to_pylist(), 1):
                with store.open_input_stream(f"{root}{path}", compression=None) as file:
                    data = file.read()
                try:
                    texts.append(gzip.decompress(data) if path.endswith(".gz") else data)
                except (EOFError, gzip.BadGzipFile, zlib.error):
                    texts.append(None)
                size += len(texts[-1] or b"")
                if size >= TEXT_BYTES or i == len(batch):
                    arrays = [*batch.slice(first, i - first).columns, pa.array(texts, pa.binary())]
                    yield pa.RecordBatch.from_arrays(arrays, ["path", "landed", "data"])
                    texts, size, first = [], 0, i

    return run


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """One row per gzip file below ``folder``: file_id, slot, enm, du_type, path, xml, landed_at, status.

    ``path`` is the file's place below the folder.  Server, slot and equipment
    kind come from it, NULL where it doesn't tell.  ``landed_at`` is the time of
    the last write.  A file that can't be decompressed to its end has the status
    'unreadable' and no text, and doesn't disturb the others; the rest are 'ok',
    with their text unchanged, whatever is in it.  Files without a single byte
    have only begun to land and are left out.

    Tasks list the folders and read the files, through the file systems that
    Arrow knows, and the texts are stored once.  So the driver's memory doesn't
    depend on the number of files.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = listed_files(spark, folder).repartition(tasks)
    texts = materialize(files.mapInArrow(_read_texts(folder), "path string, landed long, data binary"), "texts")
    rows = texts.select(
        "path",
        F.col("data").cast("string").alias("xml"),
        F.timestamp_micros("landed").alias("landed_at"),
        F.when(F.col("data").isNull(), "unreadable").otherwise("ok").alias("status"),
    )
    _, directory, name = split_path(F.col("path"))
    start = F.regexp_extract(name, START, 1)
    return rows.select(
        F.monotonically_increasing_id().alias("file_id"),
        F.try_to_timestamp(F.concat(start, F.lit(LOCAL_OFFSET)), F.lit("yyyyMMdd.HHmmXXX")).alias("slot"),
        F.nullif(F.regexp_extract("path", SERVER, 1), F.lit("")).alias("enm"),
        directory_kind(directory).alias("du_type"),
        "path", "xml", "landed_at", "status",
    )
