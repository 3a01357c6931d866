"""Fingerprints that stay alike when part of a text changes (context-triggered piecewise hashing)."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from heatgrid.llm.rolling import RollingHash

#: Bytes that decide whether a chunk ends behind them.
CONTEXT = 7
#: Most chunks of a signature.
CHUNKS = 64
#: Neighbouring chunks that two signatures must share to be compared at all.
COMMON = 4
BLOCK = 1 << 20
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", np.uint8)


def _fingerprints(texts: list[bytes]) -> list[str]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    hashes = RollingHash(data)
    contexts = hashes.windows(CONTEXT)
    # A chunk may end behind byte i at every level up to the number of low zero bits there.
    levels = np.zeros(len(data), np.uint8)
    levels[CONTEXT - 1 :] = np.bitwise_count((contexts & -contexts) - np.uint64(1))
    out, start = [], 0
    for text in texts:
        end = start + len(text)
        own = levels[start:end].copy()
        own[: CONTEXT - 1] = 0
        at_least = np.bincount(own, minlength=66)[::-1].cumsum()[::-1]
        level = int(np.argmax(at_least < CHUNKS))
        cuts = np.flatnonzero(own >= level) + start + 1
        signatures = []
        for ends in (cuts, cuts[own[cuts - 1 - start] > level]):
            if len(text) and (not len(ends) or ends[-1] < end):
                ends = np.append(ends, end)
            starts = np.concatenate([[start], ends[:-1]]).astype(np.int64) if len(ends) else ends
            signatures.append(LETTERS[hashes.ranges(starts, ends) >> np.uint64(58)].tobytes().decode())
        out.append(f"{level}:{signatures[0]}:{signatures[1]}")
        start = end
    return out


def fingerprint_texts(texts: list[str | None]) -> list[str]:
    """Fingerprints ``level:signature:coarser signature`` of whole texts; null counts as empty."""
    out: list[str] = []
    block, size = [], 0
    for text in texts:
        block.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(block[-1])
        if size >= BLOCK:
            out += _fingerprints(block)
            block, size = [], 0
    return out + _fingerprints(block) if block else out


def _common_letters(a: str, b: str) -> int:
    """Length of the longest common subsequence, 64 places at a time in one number."""
    places = {c: 0 for c in b}
    for i, c in enumerate(a):
        if c in places:
            places[c] |= 1 << i
    every = (1 << len(a)) - 1
    free = every
    for c in b:
        hit = free & places[c]
        free = (free + hit | free - hit) & every
    return len(a) - free.bit_count()


def _alike(a: str, b: str) -> float:
    """1 less the insertions and deletions between two signatures as a part of their length."""
    if a == b:
        return 1.0
    run = min(COMMON, len(a), len(b))
    if not run or {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i : i + run] for i in range(len(b) - run + 1)):
        return 0.0
    return 2 * _common_letters(a, b) / (len(a) + len(b))


def likeness_of(a: str | None, b: str | None) -> float:
    """Likeness of two fingerprints from 0 to 1, by signatures whose chunks are of the same size."""
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    (level_a, fine_a, coarse_a), (level_b, fine_b, coarse_b) = a.split(":"), b.split(":")
    step = int(level_a) - int(level_b)
    pairs = {0: [(fine_a, fine_b), (coarse_a, coarse_b)], 1: [(fine_a, coarse_b)], -1: [(coarse_a, fine_b)]}
    return max((_alike(*pair) for pair in pairs.get(step, []) if all(pair)), default=0.0)


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint column of a text column."""
    return pd.Series(fingerprint_texts(texts.tolist()), dtype=object)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness column of two fingerprint columns; 0 where either is null."""
    return pd.Series([likeness_of(x, y) for x, y in zip(a, b)], dtype=float)


COMPARED = (
    "doc_id long, n_chars long, version_sha256 string, fingerprint string, version_fingerprint string, "
    "near_version double, near_next double"
)


def _compared(rows: list[tuple[int | None, str]], version: Callable[[str, str], str]) -> pa.RecordBatch:
    """Each row but the last against its version and against the row behind it."""
    texts = [text for _, text in rows]
    versions = [version(a, b) for a, b in zip(texts, texts[1:])]
    own, other = fingerprint_texts(texts), fingerprint_texts(versions)
    columns = [
        pa.array([i for i, _ in rows[:-1]], pa.int64()),
        pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in versions], pa.string()),
        pa.array(own[:-1], pa.string()),
        pa.array(other, pa.string()),
        pa.array(map(likeness_of, own, other), pa.float64()),
        pa.array(map(likeness_of, own, own[1:]), pa.float64()),
    ]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in COMPARED.split(", ")])


def compare_versions(docs: DataFrame, version: Callable[[str, str], str]) -> DataFrame:
    """Every document against a version of itself and against the next document.

    Documents follow each other by descending doc_id, equal ids by descending
    text, those without id last; behind the last comes the first.  A version is
    made from a document's text and the next one's.  Null text counts as empty.
    Returns doc_id, n_chars, version_sha256, fingerprint, version_fingerprint,
    near_version and near_next (likeness from 0 to 1) for every row.

    Tasks take ranges of doc_id, one text after the other.  Each range also gets the
    first document of the range that follows it.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = docs.select(key.alias("key"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    bounds = docs.agg(F.percentile_approx("key", [k / parts for k in range(1, parts)], 10_000)).first()[0] if parts > 1 else None
    bounds = F.array(*map(F.lit, sorted(set(bounds or []))))
    dealt = docs.withColumn("part", F.size(F.filter(bounds, lambda b: b < F.col("key"))))
    # The first document of each range is the guest of the range before it in this order.
    tops = [(r.part, r.top) for r in dealt.groupBy("part").agg(F.max("key").alias("top")).orderBy("part").collect()]
    hosts = [(top, tops[(k + 1) % len(tops)][0]) for k, (_, top) in enumerate(tops)]
    hosts = F.broadcast(spark.createDataFrame(hosts, "key long, part int"))
    guests = docs.join(hosts, "key").groupBy("key", "part").agg(F.max("text").alias("text"))
    rows = dealt.select("part", "key", "doc_id", "text", F.lit(False).alias("guest")).unionByName(
        guests.select("part", "key", F.lit(None).cast("long").alias("doc_id"), "text", F.lit(True).alias("guest"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text, guest in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                held.append((doc_id, text.as_py()))
                size += len(held[-1][1])
                if guest or size >= BLOCK:
                    yield _compared(held, version)
                    held, size = ([], 0) if guest else (held[-1:], len(held[-1][1]))

    ordered = rows.repartition(parts, "part").sortWithinPartitions("part", "guest", F.desc("key"), F.desc("text"))
    return ordered.select("doc_id", "text", "guest").mapInArrow(run, COMPARED)
