"""Token ids of a corpus in binary shards with Elias-Fano coded document boundaries.

A shard is one row of a Parquet table, so any file system that Spark knows can
hold it, and a task that is run again leaves no half-written shard:

    part, shard   order of the shards
    doc_ids       documents in ascending order
    n_tokens      ids in the shard, end ids included
    width         bytes of an id, 2 or 4
    ids           all ids in turn, little-endian
    low, high     Elias-Fano code of the position after each document's last id
    samples       place in ``high`` of every 256th document's bit
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatgrid.llm.encoder import encoder, read_definition

#: Ids after which a shard is closed; a document is never split.
SHARD_TOKENS = 1 << 21
SAMPLE = 256
TEXTS = 500
SCHEMA = (
    "part int, shard int, doc_ids array<long>, n_tokens long, width int, ids binary, "
    "low_bits int, low binary, high binary, samples binary"
)


class Boundaries:
    """A rising sequence of numbers in about 2 + log2(last / count) bits each."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> Boundaries:
        count = len(values)
        low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        bits = values[:, None] >> np.arange(low_bits) & 1
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        samples = ones[::SAMPLE].astype("<u8").tobytes()
        return cls(count, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(), samples)

    def select(self, i: int) -> int:
        """Number ``i`` of the sequence, read from the nearest sample on."""
        at = int.from_bytes(self.samples[i // SAMPLE * 8 :][:8], "little")
        left, byte = i % SAMPLE, at // 8
        word = self.high[byte] >> at % 8 << at % 8
        while word.bit_count() <= left:
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        place = byte * 8 + (word & -word).bit_length() - 1
        first = i * self.low_bits
        chunk = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return (place - i) << self.low_bits | (chunk >> first % 8) & (1 << self.low_bits) - 1

    def spans(self, numbers: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Start and end of each wanted item, where an item ends at its number of the sequence."""
        last, end = -1, 0
        for i in numbers:
            start = end if i == last + 1 else self.select(i - 1) if i else 0
            last, end = i, self.select(i)
            yield start, end

    def all(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.count * self.low_bits]
        low = bits.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones - np.arange(self.count)) << self.low_bits) + low


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Write the ids of all documents to ``path``, in ascending doc_id order, id 0 after each.

    Null text counts as empty; rows without doc_id come first; repeated rows are
    all written.  An empty table gives a store without shards.
    """
    definition = read_definition(tokenizer_path)

    def shard(number: int, doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u4")
        ends = Boundaries.of(np.cumsum([len(p) // 4 for p in parts]))
        width = 2 if ids.max() < 1 << 16 else 4
        row = (
            TaskContext.get().partitionId(), number, doc_ids, len(ids), width, ids.astype(f"<u{width}").tobytes(),
            ends.low_bits, ends.low, ends.high, ends.samples,
        )
        types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary(), pa.int32(), *[pa.binary()] * 3]
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition)
        number, size, doc_ids, parts = 0, 0, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), words.encode(texts)):
                    doc_ids.append(doc_id)
                    parts.append(ids.tobytes() + bytes(4))
                    size += len(ids) + 1
                    if size >= SHARD_TOKENS:
                        yield shard(number, doc_ids, parts)
                        number, size, doc_ids, parts = number + 1, 0, [], []
        if parts:
            yield shard(number, doc_ids, parts)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id")
    rows.sortWithinPartitions("doc_id", "text").mapInArrow(run, SCHEMA).write.parquet(path)


def _shard_spans(row: dict[str, pa.Scalar], numbers: Iterable[int]) -> Iterator[tuple[int, int]]:
    """First id and end of the documents with these numbers in a shard."""
    return Boundaries(len(row["doc_ids"].values), *(row[k].as_py() for k in ("low_bits", "low", "high", "samples"))).spans(numbers)


def read_tokens(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The ids (with the end id) of the stored documents whose doc_id is in ``wanted``; of a shard, only theirs are unpacked."""
    store = spark.read.schema(SCHEMA).parquet(path)
    places = store.select("part", "shard", F.posexplode("doc_ids").alias("number", "doc_id"))
    asked = wanted.select(F.col("doc_id").cast("long").alias("asked")).distinct()
    places = places.join(asked, places.doc_id.eqNullSafe(asked.asked), "left_semi")
    numbers = places.groupBy("part", "shard").agg(F.sort_array(F.collect_list("number")).alias("numbers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = np.frombuffer(row["ids"].as_py(), f"<u{row['width'].as_py()}")
                found = [ids[a:b].astype(np.int32) for a, b in _shard_spans(row, row["numbers"].as_py())]
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values.take(row["numbers"].values), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return store.join(numbers, ["part", "shard"]).mapInArrow(run, "doc_id long, ids array<int>")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place and checksum, read back from the shards of a store.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 of its ids as little-endian unsigned 32-bit numbers.
    """
    store = spark.read.schema(SCHEMA).parquet(path)
    before = (Window.unboundedPreceding, -1)
    sizes = store.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("base"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard").rowsBetween(*before))
    firsts = sizes.withColumn("within", F.coalesce(within, F.lit(0))).join(parts, "part")
    firsts = firsts.select("part", "shard", (F.col("base") + F.col("within")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                doc_ids = row["doc_ids"].values
                ids = np.frombuffer(row["ids"].as_py(), f"<u{row['width'].as_py()}").astype("<u4")
                spans = list(_shard_spans(row, range(len(doc_ids))))
                view = memoryview(ids).cast("B")
                crcs = [zlib.crc32(view[4 * a : 4 * b]) for a, b in spans]
                arrays = [doc_ids, *(pa.array(x, pa.int64()) for x in ([a for a, _ in spans], [b - a for a, b in spans], crcs))]
                shard = [pa.repeat(row[k], len(doc_ids)) for k in ("part", "shard")]
                yield pa.RecordBatch.from_arrays([*shard, *arrays], ["part", "shard", "doc_id", "own", "n_tokens", "ids_crc32"])

    found = store.mapInArrow(run, "part int, shard int, doc_id long, own long, n_tokens long, ids_crc32 long")
    return found.join(firsts, ["part", "shard"]).select("doc_id", (F.col("first") + F.col("own")).alias("start"), "n_tokens", "ids_crc32")
