"""Near-duplicate documents by SimHash fingerprints, found through shared bit blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.llm.components import connected_components
from heatgrid.operators.positions import materialize

SEED = 42
#: Fingerprints compared in one piece of a crowded block.
PIECE = 4096


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    if len(found) <= words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    else:
        starts = [0, *(ends[: -words] + 1).tolist()]
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1 :].tolist())], np.uint64)
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint's 64 bits are kept in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _masks(max_distance: int, shared: int) -> list[int]:
    """Bit masks of every choice of ``shared`` blocks out of ``max_distance + shared``."""
    edges = np.linspace(0, 64, max_distance + shared + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(blocks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def forest(values: np.ndarray, max_distance: int) -> tuple[list[int], list[int]]:
    """Links that join all values reachable in steps of at most ``max_distance`` bits, one link fewer than values."""
    rest, roots, members = np.unique(values), [], []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        front = [root]
        while front and len(rest):
            near = np.bitwise_count(rest ^ front.pop()) <= max_distance
            if near.any():
                found = rest[near]
                rest = rest[~near]
                front.extend(found)
                roots.extend([int(root)] * len(found))
                members.extend(found.tolist())
    return roots, members


def near_links(values: DataFrame, max_distance: int = 4, shared: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``max_distance`` bits.

    The bits are cut into ``max_distance + shared`` blocks.  Two close
    fingerprints agree on ``shared`` whole blocks at least, so they meet under
    one of the block choices; there their Hamming distance is checked.  Within
    a block only a spanning forest is returned, never all pairs.  A crowded
    block is dealt out as pairs of pieces, so that no task holds all of it.
    """
    masks = _masks(max_distance, shared)
    keyed = values.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "block"),
    )
    crowded = (
        keyed.groupBy("choice", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("choice", "block", F.ceil(F.col("n") / PIECE).cast("int").alias("pieces"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    dealt = (
        keyed.join(crowded.hint("merge"), ["choice", "block"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select("choice", "block", "fingerprint", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .repartition("choice", "block", "i", "j")
        .groupBy("choice", "block", "i", "j")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column(0):
                roots, near = forest(members.values.to_numpy().view(np.uint64), max_distance)
                a += roots
                b += near
            ends = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group, for every row of ``docs``.  Texts without words, null
    included, have fingerprint zero and are grouped like any other.  Repeated
    rows stay; a row without doc_id takes part and is never a group's name
    unless nobody else is in the group.  Only ``doc_id`` and ``text`` are read.
    All tables here grow with the documents, so none is broadcast.
    """
    marked = materialize(fingerprints(docs, words), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(near_links(distinct.select("fingerprint"), max_distance)).hint("merge")
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names.hint("merge"), "root").select("fingerprint", "component_id")
    return marked.join(named.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` without the members of each near-duplicate group other than its smallest doc_id.

    Rows without doc_id stay, as do repeated rows of a kept doc_id.
    """
    groups = near_duplicates(docs, words, max_distance)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
