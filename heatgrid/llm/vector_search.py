"""Exact best matches by inner product, found in an index of bit slices.

Components are turned into whole numbers.  The index keeps them in blocks of
rows, one bitmap for each bit of each component.  A query adds the bitmaps of
its components, for all rows of a block at once, and reads its best rows off
the sum from the highest bit downward.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatgrid.operators.positions import materialize

#: Rows of an index block, and queries that are sent to a block together; both on average.
ROWS, QUERIES = 8192, 1024
#: Components count as at most this, scaled up.
MOST = 1 << 60
LONG = (-(1 << 63), (1 << 63) - 1)

FOUND = "query_id long, vec_id long, score long"
INDEX = "lot int, ids binary, least binary, slices binary"


def _usable(vectors: DataFrame) -> DataFrame:
    """One vector of doubles per id, without rows that hold nulls or numbers that are not finite."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite)
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(vector).alias("vector"))


def _numbers(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(lengths, default=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(scale * out), -MOST, MOST).astype(np.int64)


def _sliced(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least number of every column, and bitmaps (column, bit, word) of what the rows have above it."""
    least = numbers.min(axis=0)
    above = (numbers - least).astype(np.uint64)
    above = np.vstack([above, np.zeros((-len(above) % 64, above.shape[1]), np.uint64)])
    bits = range(int(above.max(initial=0)).bit_length())
    packed = [np.packbits((above >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=0, bitorder="little") for b in bits]
    slices = np.array(packed, np.uint8).reshape(len(bits), len(above) // 8, above.shape[1])
    return least, np.ascontiguousarray(slices.transpose(2, 0, 1)).view(np.uint64)


def build_index(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Bit slices of all vectors (vec_id, embedding), in lots of about 8192 rows: written once, one row per lot."""
    rows = materialize(_usable(vectors), "vectors")
    lots = rows.count() // ROWS + 1

    def build(lot: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        least, slices = _sliced(_numbers(rows["vector"].combine_chunks(), scale))
        ids = rows["vec_id"].to_numpy().astype(np.int64)
        values = [lot[0].as_py()], [ids.tobytes()], [least.tobytes()], [slices.tobytes()]
        return pa.table(dict(zip(("lot", "ids", "least", "slices"), values)), pa.schema(
            [("lot", pa.int32()), ("ids", pa.binary()), ("least", pa.binary()), ("slices", pa.binary())]
        ))

    dealt = rows.withColumn("lot", F.pmod(F.xxhash64("vec_id"), F.lit(lots)).cast("int"))
    return materialize(dealt.groupBy("lot").applyInArrow(build, INDEX), "slices")


def _add(numbers: np.ndarray) -> np.ndarray:
    """Sliced numbers (number, bit, word) with the same total, two at most, by full adders on whole bitmaps."""
    while len(numbers) > 2:
        n, third = len(numbers), len(numbers) // 3
        a, b, c = (numbers[i * third : (i + 1) * third] for i in range(3))
        out = np.zeros((n - third, numbers.shape[1] + 1, numbers.shape[2]), np.uint64)
        half = a ^ b
        np.bitwise_xor(half, c, out=out[:third, :-1])
        np.bitwise_or(a & b, half & c, out=out[third : 2 * third, 1:])
        out[2 * third :, :-1] = numbers[3 * third :]
        numbers = out
    return numbers


class Block:
    """One lot of the index."""

    def __init__(self, ids: bytes, least: bytes, slices: bytes):
        self.ids, self.least = np.frombuffer(ids, np.int64), np.frombuffer(least, np.int64)
        words = -(-len(self.ids) // 64)
        self.slices = np.frombuffer(slices, np.uint64).reshape(len(self.least), -1, words) if slices else np.zeros((len(self.least), 0, words), np.uint64)
        self.inverse = ~self.slices
        self.all = np.frombuffer(np.packbits(np.arange(64 * words) < len(self.ids), bitorder="little").tobytes(), np.uint64)

    def scores(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Inner products with all rows as bitmaps (bit, word), and a number to add to each.

        A component is written in signed binary digits, few of them not zero.
        Each digit adds the row's component shifted, or its complement.
        """
        query = query[: len(self.least)]
        own = self.least[: len(query)]
        extra = sum(int(q) * int(v) for q, v in zip(query, own))
        size = np.abs(query).astype(np.uint64)
        triple = size * np.uint64(3)
        plus, minus = (triple & ~size) >> np.uint64(1), (size & ~triple) >> np.uint64(1)
        plus, minus = np.where(query < 0, minus, plus), np.where(query < 0, plus, minus)
        width, parts = self.slices.shape[1], []
        for bit in range(int((plus | minus).max(initial=0)).bit_length()):
            up, down = (np.flatnonzero(x >> np.uint64(bit) & np.uint64(1)) for x in (plus, minus))
            extra -= len(down) * ((1 << width) - 1) << bit
            if len(up) + len(down):
                parts.append((bit, _add(np.concatenate([self.slices[up], self.inverse[down]]))))
        height = max((bit + x.shape[1] for bit, x in parts), default=0)
        shifted = np.zeros((sum(len(x) for _, x in parts), height, len(self.all)), np.uint64)
        at = 0
        for bit, x in parts:
            shifted[at : at + len(x), bit : bit + x.shape[1]] = x
            at += len(x)
        total = _add(shifted)
        if len(total) < 2:
            return (total[0] if len(total) else np.zeros((0, len(self.all)), np.uint64)), extra
        a, b = total
        out, carry = np.empty((len(a) + 1, a.shape[1]), np.uint64), np.zeros(a.shape[1], np.uint64)
        for i, (x, y) in enumerate(zip(a, b)):
            half = x ^ y
            out[i] = half ^ carry
            carry = x & y | half & carry
        out[-1] = carry
        return out, extra

    def best(self, query_id: int, query: np.ndarray, top: int) -> list[tuple[int, int]]:
        """(id, score) of the ``top`` best rows but the query's own; of equal scores the smaller ids."""
        total, extra = self.scores(query)
        tied, chosen, wanted = self.all.copy(), np.zeros_like(self.all), top
        own = np.searchsorted(self.ids, query_id)
        if own < len(self.ids) and self.ids[own] == query_id:
            tied[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        for bitmap in total[::-1]:
            high = tied & bitmap
            count = int(np.bitwise_count(high).sum())
            if count > wanted:
                tied = high
            else:
                chosen |= high
                wanted -= count
                tied &= ~bitmap
        # The rows at the boundary have one score: their ids decide.
        places = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (chosen, tied)]
        places = np.concatenate([places[0], places[1][:wanted]])
        bits = total[:, places // 64] >> (places % 64).astype(np.uint64) & np.uint64(1)
        scores = [extra + int("0" + "".join(map(str, column[::-1])), 2) for column in bits.T.tolist()]
        return [(i, min(max(s, LONG[0]), LONG[1])) for i, s in zip(self.ids[places].tolist(), scores)]


def best_matches(queries: DataFrame, index: DataFrame, top: int = 5, scale: int = 256) -> DataFrame:
    """The ``top`` rows of an index with the highest inner product for each query: query_id, rank, vec_id, score.

    ``queries`` holds vec_id and embedding; a row with the query's own id is no
    match.  Components count as floor(scale * x), and scores are exact.  Equal
    scores rank by the smaller vec_id.  Vectors that are null or hold nulls or
    numbers that are not finite take no part.  Components missing in the
    shorter of two vectors count as zero.  Of several vectors with one id the
    least counts.  Other columns are ignored; no rows give no rows.

    Every query meets every lot of the index, so the work grows with both.
    Groups of queries and lots have a fixed size, whatever the tables hold.
    """
    spark = queries.sparkSession
    asked = materialize(_usable(queries), "queries")
    groups, last = asked.count() // QUERIES + 1, index.agg(F.max("lot")).first()[0] or 0

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if len(asked) and len(found):
            ids, vectors = asked["vec_id"].to_pylist(), _numbers(asked["vector"].combine_chunks(), scale)
            for ids_, least, slices in zip(*(found[c].to_pylist() for c in ("ids", "least", "slices"))):
                block = Block(ids_, least, slices)
                rows += [(q, *match) for q, vector in zip(ids, vectors) for match in block.best(q, vector, top)]
        columns = zip(*rows) if rows else [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = ["lot", "group"]
    number = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    sent = asked.withColumn("group", number).withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(last))))
    kept = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    left, right = (x.repartition(tasks, *keys).groupBy(*keys) for x in (kept, sent))
    found = left.cogroup(right).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")
