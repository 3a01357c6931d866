"""Packing of tokenized documents into as few fixed-size sequences as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatgrid.llm.encoder import encoder, read_definition
from heatgrid.operators.positions import materialize

END = (0).to_bytes(4, "little")
#: Texts encoded at a time.
TEXTS = 500


def pieces(docs: DataFrame, tokenizer_path: str, size: int) -> DataFrame:
    """Every document's ids with the end id 0, cut into pieces of at most ``size``.

    Returns doc_id, piece, start, length and ids_crc32.  Only documents longer
    than ``size`` are cut; null text counts as empty and gives the end id.
    """
    definition = read_definition(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                rows = []
                for i, ids in enumerate(words.encode([t or "" for t in part.column(1).to_pylist()])):
                    ids = ids.tobytes() + END
                    for k, start in enumerate(range(0, len(ids), 4 * size)):
                        cut = ids[start : start + 4 * size]
                        rows.append((i, k, start // 4, len(cut) // 4, zlib.crc32(cut)))
                row, piece, start, length, crc = (np.array(x) for x in zip(*rows))
                arrays = [part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def best_fit_plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Best fit over a histogram of lengths, longest first.

    Returns rows (length, first rank, sequence of that rank, offset): the
    pieces of a length with ranks from there on go to consecutive sequences,
    at that offset.  Sequences are numbered from 0.
    """
    open_with: dict[int, list[tuple[int, int]]] = {}  # free places -> runs of sequences (first, count)
    free: list[int] = []
    rows, used = [], 0

    def put(room: int, first: int, count: int) -> None:
        if room:
            if room not in open_with:
                insort(free, room)
            open_with.setdefault(room, []).append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, length)
            if at == len(free):
                new = -(-left // (size // length))
                put(size, used, new)
                used += new
                continue
            room = free[at]
            first, count = open_with[room].pop()
            if not open_with[room]:
                del open_with[room], free[at]
            taken = min(count, left)
            rows.append((length, rank, first, size - room))
            put(room - length, first, taken)
            if taken < count:
                put(room, first + taken, count - taken)
            rank += taken
            left -= taken
    return np.array(rows, np.int64).reshape(-1, 4)


def ranked(cut: DataFrame) -> DataFrame:
    """Add ``rank``, 0 and up within each length.

    The pieces of a common length are numbered in many small lots, and a table
    of the lots' sizes gives each lot its first rank.
    """
    lots = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots)).cast("int"))
    before = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "lot").agg(F.count(F.lit(1)).alias("n"))
    firsts = firsts.select("length", "lot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "lot").orderBy("doc_id", "piece", "ids_crc32")
    numbered = dealt.withColumn("rank", F.row_number().over(within) - 1)
    return numbered.join(firsts, ["length", "lot"]).withColumn("rank", F.col("rank") + F.col("first")).drop("lot", "first")


def packed(docs: DataFrame, tokenizer_path: str, size: int = 2048) -> DataFrame:
    """Place the pieces of all documents into sequences of at most ``size`` tokens.

    Adds sequence_id and offset to the columns of ``pieces``.  The plan is made
    from the number of pieces of each length, at most ``size`` numbers; every
    piece then takes the place planned for its rank within its length.  Nothing
    is dropped, and a sequence has no gaps.  Repeated rows are packed as often
    as they occur; an empty table gives no rows.
    """
    cut = materialize(pieces(docs, tokenizer_path, size), "pieces")
    counts = {r.length: r.n for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = best_fit_plan(counts, size)
    lengths, ranks, sequences, offsets = plan[np.lexsort((plan[:, 1], plan[:, 0]))].T
    keys = (lengths << 48) + ranks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in ("length", "rank"))
            row = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            placed = [pa.array(sequences[row] + rank - ranks[row]), pa.array(offsets[row])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *placed], [*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = cut.columns
    schema = ", ".join(f"{name} {kind}" for name, kind in cut.dtypes) + ", sequence_id long, offset long"
    return ranked(cut).select(*columns, F.col("rank").cast("long")).mapInArrow(run, schema)
