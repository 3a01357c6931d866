"""Removal of long passages that occur more than once, by sorting sampled suffixes bucket by bucket.

A corpus-wide suffix array would hold one entry per byte.  Only a cover sample
of the suffixes is needed: positions chosen by content, so that any two equal
strings of ``length`` bytes hold a sample at the same distance from their
starts.  That is the property of a difference cover, at a far lower density
than a cover by residues.

1. Sampled suffixes are ranked by their first ``SEED_BYTES`` and by the whole
   text of the windows they stand for.  Equal ranks settle long ties without
   comparing text, so copies never meet in a task.
2. The suffixes that share a seed but differ later form a bucket.  One bucket
   at a time is sorted, with one entry per distinct text, and the common
   lengths of neighbours tell which strings recur.
3. A crowded bucket is first divided by the text around the seed.  Strings that
   start within a narrow range of distances before the sample have most of
   their text in common, so only suffixes that agree on it need to meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.llm.rolling import RollingHash
from heatgrid.operators.positions import materialize

#: Leading bytes of a sampled suffix that name its bucket.
SEED_BYTES = 64
#: Bytes of text hashed at a time; longer texts are cut with an overlap of one window.
BLOCK = 1 << 20
#: Distinct texts that are sorted together at most.
BUCKET = 20_000
#: Rows that a task returns at a time.
ROWS = 10_000

def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window of ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def sampled(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sampled suffixes of concatenated texts: seed hash, position, first and last string start.

    Every string of ``length`` bytes inside a text belongs to the sample with
    the least hash among the positions where a whole seed fits; the leftmost
    wins a tie.  Equal strings so have their sample at equal distance.
    """
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none
    n = len(data) - SEED_BYTES + 1
    seeds = RollingHash(data).windows(SEED_BYTES)
    low = np.uint64((1 << 28) - 1)
    best = _window_minima((seeds & ~low) | np.arange(n, dtype=np.uint64), length - SEED_BYTES + 1)
    at = (best & low).astype(np.int64)
    inside = np.zeros(len(at) + 1, np.int8)
    begins = np.concatenate([[0], ends[:-1]])
    long = ends - begins >= length
    inside[begins[long]] += 1
    inside[ends[long] - length + 1] -= 1
    at[np.cumsum(inside[:-1]) == 0] = -1
    cuts = np.flatnonzero(np.diff(at)) + 1
    first = np.concatenate([[0], cuts])
    last = np.concatenate([cuts, [len(at)]]) - 1
    used = at[first] >= 0
    first, last = first[used], last[used]
    return seeds[at[first]], at[first], first, last


def _blocks(texts: list[bytes], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts in blocks of about ``BLOCK`` bytes: their numbers, offsets within the text and bytes."""
    which, offsets, parts, size = [], [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text) - length + 1), BLOCK):
            which.append(i)
            offsets.append(start)
            parts.append(text[start : start + BLOCK + length - 1] if start or len(text) > BLOCK else text)
            size += len(parts[-1])
            if size >= BLOCK:
                yield which, offsets, parts
                which, offsets, parts, size = [], [], [], 0
    if parts:
        yield which, offsets, parts


_SAMPLE = "doc_id long, body long, seed long, ring long, at int, first int, last int"


def _sample_rows(docs: DataFrame, length: int) -> DataFrame:
    """One row per sampled suffix: its bucket (seed), the hash of all its strings' text (ring) and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bodies = batch.column(0), batch.column(1)
            texts = [t or b"" for t in batch.column(2).cast(pa.binary()).to_pylist()]
            for which, offsets, parts in _blocks(texts, length):
                joined = b"".join(parts)
                ends = np.cumsum([len(p) for p in parts])
                seeds, at, first, last = sampled(np.frombuffer(joined, np.uint8), ends, length)
                part = np.searchsorted(ends, first, side="right")
                shift = np.array(offsets, np.int64)[part] - np.concatenate([[0], ends[:-1]])[part]
                digest, view = xxhash.xxh3_64_intdigest, memoryview(joined)
                rings = np.fromiter((digest(view[a : b + length]) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(first))
                row = pa.array(np.array(which, np.int64)[part])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(row),
                        bodies.take(row),
                        pa.array(seeds.view(np.int64)),
                        pa.array(rings.view(np.int64)),
                        *(pa.array((x + shift).astype(np.int32)) for x in (at, first, last)),
                    ],
                    ["doc_id", "body", "seed", "ring", "at", "first", "last"],
                )

    return docs.select("doc_id", "body", "text").mapInArrow(run, _SAMPLE)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common start of two strings."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def _sorted_ranks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorting order of texts and the common length of each with the one before it."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    shared = [_common(texts[a], texts[b]) for a, b in zip(order, order[1:])]
    return np.array(order), np.array([0, *shared])


def recurring(before: list[bytes], after: list[bytes], length: int, low: int, high: int) -> list[list[tuple[int, int]]]:
    """For each suffix of a bucket, the distances at which a string of ``length`` bytes also occurs in another.

    ``before`` holds the text left of each sampled position, reversed, and
    ``after`` the text from it on.  A string that starts ``d`` bytes before the
    sample recurs where two suffixes agree on ``d`` bytes to the left and
    ``length - d`` to the right.  Both sides are sorted once; each distance
    then only cuts the two orders into classes.  Distances from ``low`` up to
    ``high`` (excluded) are looked at; ranges are returned with both ends.
    """
    left, left_common = _sorted_ranks(before)
    right, right_common = _sorted_ranks(after)
    m = len(before)
    found: list[list[tuple[int, int]]] = [[] for _ in range(m)]
    since = np.full(m, -1)
    changes = {low, high, *(left_common + 1).tolist(), *(length - right_common).tolist()}
    classes = np.empty((2, m), np.int64)
    for d in sorted(x for x in changes if low <= x <= high):
        if d < high:
            classes[0, left] = np.cumsum(left_common < d)
            classes[1, right] = np.cumsum(right_common < length - d)
            _, inverse, counts = np.unique(classes[0] * (m + 1) + classes[1], return_inverse=True, return_counts=True)
            now = counts[inverse] > 1
        else:
            now = np.zeros(m, bool)
        for i in np.flatnonzero(~now & (since >= 0)).tolist():
            found[i].append((int(since[i]), d - 1))
        since[~now] = -1
        since[now & (since < 0)] = d
    return found


_GROUP = ["seed", "low", "high", "core"]
_MEMBER = "seed long, low int, high int, core long, ring long, lead int, text binary"


def _group_ranges(members: DataFrame, length: int) -> DataFrame:
    """(seed, ring, near, far): distances of recurring strings for each distinct text of each group."""
    types = {"seed": pa.int64(), "ring": pa.int64(), "near": pa.int32(), "far": pa.int32()}

    def batch_of(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out: list[tuple[int, int, int, int]] = []
        for (seed, low, high, _), group in groupby(rows, key=lambda row: row[:4]):
            texts = {ring: (text[:lead][::-1], text[lead:]) for *_, ring, lead, text in group}
            before, after = (list(side) for side in zip(*texts.values()))
            for ring, ranges in zip(texts, recurring(before, after, length, low, high)):
                out += [(seed, ring, near, far) for near, far in ranges]
            if len(out) >= ROWS:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    columns = [c.split()[0] for c in _MEMBER.split(", ")]
    together = members.select(*columns).repartition(*_GROUP).sortWithinPartitions(*_GROUP)
    return together.mapInArrow(run, "seed long, ring long, near int, far int")


def _member_texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text around each wanted suffix, cut out of the document that holds it; a seed's suffixes are one group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            seeds, rings, leads, cuts = [], [], [], []
            for i, places in enumerate(batch.column(1).to_pylist()):
                text = texts[i].as_py()
                for p in places:
                    seeds.append(p["seed"])
                    rings.append(p["ring"])
                    leads.append(p["at"] - p["first"])
                    cuts.append(text[p["first"] : p["last"] + length])
            arrays = [pa.array(seeds, pa.int64()), pa.array(rings, pa.int64()), pa.array(leads, pa.int32()), pa.array(cuts, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["seed", "ring", "lead", "text"])

    places = wanted.groupBy("doc_id", "body").agg(F.collect_list(F.struct("seed", "ring", "at", "first", "last")).alias("places"))
    same = docs.doc_id.eqNullSafe(places.doc_id) & (docs.body == places.body)
    texts = docs.join(places, same).select("text", "places").mapInArrow(run, "seed long, ring long, lead int, text binary")
    high = F.lit(length - SEED_BYTES + 1)
    return texts.select("seed", F.lit(0).alias("low"), high.alias("high"), F.lit(0).cast("long").alias("core"), "ring", "lead", "text")


def halves(lead: int, text: bytes, length: int, low: int, high: int) -> Iterator[tuple[int, int, bytes, int, bytes]]:
    """A suffix's text for either half of the distances from ``low`` up to ``high`` (excluded).

    Gives the half's two ends, the core that all strings starting at its
    distances cover, and lead and text cut to the suffix's own strings there.
    A half in which the suffix has no string is left out.
    """
    middle = (low + high) // 2
    for a, b in ((low, middle), (middle, high)):
        near, far = max(lead + length - len(text), a), min(lead, b - 1)
        if near <= far:
            yield a, b, text[lead - a : lead + length - b + 1], far, text[lead - far : lead - near + length]


def _halved(members: DataFrame, length: int) -> DataFrame:
    """Members dealt to groups of half the distances and equal core; ``extent`` is the hash of the text that is left."""
    names = [c.split()[0] for c in _MEMBER.split(", ")] + ["extent"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64()]

    def signed(text: bytes) -> int:
        return xxhash.xxh3_64_intdigest(text) - (1 << 63)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (seed, a, b, signed(core), ring, far, cut, signed(cut))
                for seed, low, high, ring, lead, text in zip(*(column.to_pylist() for column in batch.columns))
                for a, b, core, far, cut in halves(lead, text, length, low, high)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return members.select("seed", "low", "high", "ring", "lead", "text").mapInArrow(run, _MEMBER + ", extent long")


def divided(members: DataFrame, length: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Crowded groups divided until none has more than ``BUCKET`` distinct texts.

    Each step halves the distances and regroups by the core.  Suffixes with the
    same text in a half recur there as a whole, and one of them stays to be
    compared with the others.  At a single distance the core is the whole
    string, so every group ends.  Returns the groups, as members, and the
    ranges (seed, ring, near, far) found on the way.
    """
    groups, found = [], []
    while True:
        halved = materialize(_halved(members, length), "halved")
        texts = materialize(halved.groupBy(*_GROUP, "extent").agg(F.count(F.lit(1)).alias("n"), F.min("ring").alias("ring")), "extents")
        own = halved.select(*_GROUP, "extent", "ring", (F.col("lead") + length - F.length("text")).alias("near"), F.col("lead").alias("far"))
        found.append(own.join(texts.where("n > 1").select(*_GROUP, "extent"), [*_GROUP, "extent"]).select("seed", "ring", "near", "far"))
        sizes = materialize(texts.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "groups")

        def members_of(chosen: DataFrame) -> DataFrame:
            kept = texts.join(chosen.select(*_GROUP), _GROUP).select(*_GROUP, "ring")
            return halved.join(kept, [*_GROUP, "ring"])

        groups.append(members_of(sizes.where(F.col("texts") <= BUCKET)).drop("extent"))
        crowded = sizes.where(F.col("texts") > BUCKET)
        if crowded.isEmpty():
            return groups, found
        members = members_of(crowded)


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, body, spans) of the texts that hold a repeated string; ``docs`` has doc_id, body and text."""
    samples = materialize(_sample_rows(docs, length), "samples")
    shared = samples.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed")
    samples = materialize(samples.join(shared, "seed"), "shared-samples")
    rings = materialize(
        samples.groupBy("seed", "ring").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "body", "at", "first", "last")).alias("place")
        ),
        "rings",
    )
    buckets = materialize(rings.groupBy("seed").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "buckets")

    def members_of(chosen: DataFrame) -> DataFrame:
        return _member_texts(docs, rings.join(chosen.select("seed"), "seed").select("seed", "ring", "place.*"), length)

    members, found = members_of(buckets.where(F.col("texts") <= BUCKET)), []
    crowded = buckets.where(F.col("texts") > BUCKET)
    if not crowded.isEmpty():
        groups, found = divided(members_of(crowded), length)
        members = reduce(DataFrame.unionByName, groups, members)
    ranges = reduce(DataFrame.unionByName, found, _group_ranges(members, length))
    ranges = ranges.groupBy("seed", "ring").agg(F.collect_list(F.struct("near", "far")).alias("ranges"))
    whole = rings.where("n > 1").select("seed", "ring", F.lit(None).cast("array<struct<near:int,far:int>>").alias("ranges"))
    partly = ranges.join(whole, ["seed", "ring"], "left_anti")
    every = F.array(F.struct((F.col("at") - F.col("last")).alias("near"), (F.col("at") - F.col("first")).alias("far")))
    spans = F.transform(
        F.coalesce("ranges", every),
        lambda r: F.struct((F.col("at") - r.far).cast("int").alias("start"), (F.col("at") - r.near + length).cast("int").alias("end")),
    )
    return (
        samples.join(whole.unionByName(partly), ["seed", "ring"])
        .select("doc_id", "body", F.explode(spans).alias("span"))
        .groupBy("doc_id", "body")
        .agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for span in spans:
        start, end = span["start"], span["end"]
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    keyed = docs.withColumn("_body", F.xxhash64(F.coalesce("text", F.lit(""))))
    spans = repeated_spans(keyed.select(F.col("doc_id").cast("long"), F.col("_body").alias("body"), F.coalesce("text", F.lit("")).alias("text")), length)
    spans = spans.select(F.col("doc_id").alias("_doc"), F.col("body").alias("_of"), F.col("spans").alias("_spans"))
    same = keyed.doc_id.cast("long").eqNullSafe(F.col("_doc")) & (F.col("_body") == F.col("_of"))
    return keyed.join(spans, same, "left").drop("_doc", "_of", "_body")


def repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """What removing repeated strings does to each document, by bytes.

    A byte goes when a string of ``length`` bytes of UTF-8 text that covers it
    also starts anywhere else in the table, the same document included; all
    occurrences go.  Returns doc_id, n_bytes, n_removed, n_spans (removed
    runs) and kept_sha256 for every row.  Null text counts as empty, texts
    below ``length`` stay whole, and each repeated row counts as a document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, digests = [], [], [], []
            texts = batch.column(1).cast(pa.binary())
            for i, spans in enumerate(batch.column(2).to_pylist()):
                text = texts[i].as_py() or b""
                cuts = merged(spans or [])
                digest, at = hashlib.sha256(), 0
                for start, end in cuts:
                    digest.update(text[at:start])
                    at = end
                digest.update(text[at:])
                sizes.append(len(text))
                removed.append(sum(b - a for a, b in cuts))
                runs.append(len(cuts))
                digests.append(digest.hexdigest())
            arrays = [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return _with_spans(docs.select(F.col("doc_id").cast("long"), "text"), length).select("doc_id", "text", "_spans").mapInArrow(run, schema)


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; a character stays if any of its bytes does.

    Other columns are unchanged, null text stays null, and no row is dropped.
    """

    @F.pandas_udf("string")
    def cut(texts, spans):
        out = []
        for text, own in zip(texts, spans):
            if text is not None and own is not None and len(own):
                data, at, kept = text.encode("utf-8", "surrogatepass"), 0, []
                for start, end in merged([s if isinstance(s, dict) else s.asDict() for s in own]):
                    while start < end and data[start] & 0xC0 == 0x80:
                        start += 1
                    while end > start and end < len(data) and data[end] & 0xC0 == 0x80:
                        end -= 1
                    kept.append(data[at:start])
                    at = end
                text = b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")
            out.append(text)
        return texts._constructor(out, dtype=object)

    spanned = _with_spans(docs, length)
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut("text", "_spans"))
    return spanned.withColumn("text", text).select(*docs.columns)
