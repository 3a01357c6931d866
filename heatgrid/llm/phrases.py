"""Phrases whose words occur together more often than apart, by sorting pointers to all suffixes of the text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatgrid.operators.positions import materialize
from heatgrid.sources.tables import run_dir

#: Bytes of text whose equal suffixes are counted together before they are sent on.
LOT = 4 << 20
#: Suffixes that one task sorts, on average.
SORTED = 1 << 18
#: Parts in which a language's phrases are ranked first.
SPREAD = 64

#: What a byte is: 0 part of a word, 1 white space, 2 the end of a piece.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09]] = 1
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: A phrase begins with its language, written without spaces; every word ends in a space.
SUFFIXES = "phrase string, count long"
_SUFFIXES = pa.schema([("phrase", pa.string()), ("count", pa.int64())])


def _suffixes(langs: list[str], texts: list[bytes], longest: int) -> pa.RecordBatch:
    """The first words of the suffix behind every word's start, up to its piece's end, with their count."""
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    kinds = _KINDS[data]
    inside = np.concatenate([[False], kinds == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    pieces = np.cumsum(kinds == 2, dtype=np.int32)[starts]
    # Every word keeps the byte behind it, made a space, so words put together are text again.
    data[kinds > 0] = 32
    inside[1:][ends] = True
    offsets = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])]
    ).dictionary_encode()
    none = len(words.dictionary)
    ids = words.indices.to_numpy()
    tongues = pa.array(langs, pa.string()).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])), prepend=0)
    columns = [np.repeat(tongues.indices.to_numpy(), counts)]
    for k in range(longest):
        same = pieces[k:] == pieces[: len(ids) - k]
        columns.append(np.append(np.where(same, ids[k:], none), np.full(min(k, len(ids)), none)).astype(np.int32))
    names = [str(k) for k in range(len(columns))]
    groups = pa.table(columns, names).group_by(names, use_threads=False).aggregate([([], "count_all")]).combine_chunks()
    vocabulary = pa.concat_arrays([words.dictionary, pa.array([b""], pa.large_binary())]).cast(pa.large_string())
    owners = pa.array([quote(x, safe="") + " " for x in tongues.dictionary.to_pylist()], pa.large_string())
    parts = [(vocabulary if k else owners).take(groups[name].combine_chunks()) for k, name in enumerate(names)]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar("", pa.large_string())).cast(pa.string())
    # Neighbours with one beginning take less room when they are written.
    order = pc.sort_indices(phrases)
    return pa.RecordBatch.from_arrays([phrases.take(order), groups["count_all"].combine_chunks().take(order)], schema=_SUFFIXES)


def word_suffixes(docs: DataFrame, longest: int) -> DataFrame:
    """Suffixes of all texts (lang, text), cut after ``longest`` words, with counts.

    Equal suffixes of one lot of texts are one row, so no suffix has more rows than there are lots.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, texts, size = [], [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                langs.append(lang)
                texts.append(text.as_buffer().to_pybytes())
                size += len(texts[-1])
                if size >= LOT:
                    yield _suffixes(langs, texts, longest)
                    langs, texts, size = [], [], 0
        if texts:
            yield _suffixes(langs, texts, longest)

    lang, text = F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce("text", F.lit(""))
    return docs.select(lang.alias("lang"), text.alias("text")).mapInArrow(run, SUFFIXES)


def sorted_counts(
    keys: np.ndarray, weights: np.ndarray, least: int, kept: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Count equal beginnings of rows by a three-way quicksort on one key after the other.

    ``keys`` holds a suffix per row, its words as numbers from 0, -1 behind the
    last.  Yields (number of keys, a row of each group, the group's weight).
    All partitions take their step at once: the rows less than, equal to and
    greater than the partition's pivot part, and the equal ones go on to the
    next key.  Partitions that weigh less than ``least`` are given up, unless
    they hold a row of ``kept``; the first key's groups are all returned.
    """
    rows = np.arange(len(keys), dtype=np.int32)
    part, depth = np.zeros(len(keys), np.int32), np.zeros(1, np.int32)
    flat, width = keys.ravel(), keys.shape[1]
    while len(rows):
        firsts = np.flatnonzero(np.diff(part, prepend=-1))
        sizes = np.diff(firsts, append=len(rows))
        own = flat[rows * width + np.repeat(depth, sizes)]
        pivots = own[firsts + sizes // 2]
        # Partitions' rows stay together: less, equal, greater.
        target = 3 * part + 1 + np.sign(own - np.repeat(pivots, sizes))
        order = np.argsort(target, kind="stable")
        rows, target = rows[order], target[order]
        firsts = np.flatnonzero(np.diff(target, prepend=-1))
        total = np.add.reduceat(weights[rows], firsts)
        needed = np.logical_or.reduceat(kept[rows], firsts)
        group, deep = target[firsts], depth[target[firsts] // 3]
        alive = (total >= least) | needed | (deep == 0)
        equal = alive & (group % 3 == 1)
        for k in np.unique(deep[equal]):
            found = equal & (deep == k)
            yield int(k) + 1, rows[firsts[found]], total[found]
        deep = deep + equal
        alive &= deep < width
        lengths = np.diff(firsts, append=len(rows))
        stays = np.repeat(alive, lengths)
        rows, depth, lengths = rows[stays], deep[alive], lengths[alive]
        # Suffixes that end here have no part in the next key's groups.
        more = flat[rows * width + np.repeat(depth, lengths)] >= 0
        part = np.repeat(np.arange(len(depth), dtype=np.int32), lengths)[more]
        rows = rows[more]
        begins = np.diff(part, prepend=-1) > 0
        depth, part = depth[part[begins]], np.cumsum(begins, dtype=np.int32) - 1


def _without_rare(keys: np.ndarray, weights: np.ndarray, least: int, kept: np.ndarray) -> None:
    """End suffixes before a word that stands too rarely at its place for any phrase with it there to count."""
    for column in range(1, keys.shape[1]):
        own = keys[:, column]
        total = np.bincount(own + 1, weights)
        total[own[kept] + 1] = least
        keys[(total < least)[own + 1], column:] = -1


def _partition_counts(table: pa.Table, width: int, least: int) -> pa.RecordBatch:
    """Counts of all phrases that begin a partition's suffixes."""
    phrases, weights = table["phrase"].combine_chunks(), table["count"].to_numpy()
    words = pc.split_pattern(phrases, " ")
    coded = words.flatten().dictionary_encode().indices.to_numpy()
    starts = words.offsets.to_numpy()
    # Each suffix ends in a space, so the last part is empty and no word.
    lengths = np.diff(starts) - 1
    keys = np.full((len(phrases), width), -1, np.int32)
    for k in range(width):
        has = lengths > k
        keys[has, k] = coded[starts[:-1][has] + k]
    # The neighbouring partitions may hold more of the first and of the last suffix's phrases.
    kept = np.zeros(len(phrases), bool)
    kept[[pc.index(phrases, end).as_py() for end in pc.min_max(phrases).values()]] = True
    _without_rare(keys, weights, least, kept)
    out = []
    for depth, rows, counts in sorted_counts(keys, weights, least, kept):
        text = pc.binary_join(pc.list_slice(words.take(pa.array(rows)), 0, depth), " ")
        out.append(pa.RecordBatch.from_arrays([text, pa.array(counts)], schema=_SUFFIXES))
    return pa.Table.from_batches(out, _SUFFIXES).combine_chunks()


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, words, count) of all phrases of up to ``longest`` words that occur ``least`` times.

    The phrase '' of no words counts all words of a language.  Suffixes are
    dealt out to tasks by ranges of their leading words, so even phrases with
    one beginning spread over many tasks; a phrase cut by a range's end is
    put together from its parts.
    """
    path = f"{run_dir(docs.sparkSession, 'phrases')}/suffixes"
    word_suffixes(docs, longest).write.option("compression", "zstd").parquet(path)
    suffixes = docs.sparkSession.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, _SUFFIXES)
        if len(table):
            yield from _partition_counts(table, longest + 1, least).to_batches(1 << 16)

    parts = max(suffixes.count() // SORTED + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counted = suffixes.repartitionByRange(parts, "phrase").mapInArrow(run, SUFFIXES)
    total = counted.groupBy("phrase").agg(F.sum("count").alias("count"))
    words = F.split("phrase", " ")
    total = total.select(
        F.url_decode(words[0]).alias("lang"), F.array_join(F.slice(words, 2, longest), " ").alias("phrase"),
        (F.size(words) - 1).alias("words"), "count",
    )
    return total.where((F.col("count") >= least) | (F.col("words") == 0))


def _joined(first: int, last: int):
    """The words of a phrase from one place to another, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, first: int = 2000
) -> DataFrame:
    """The ``first`` phrases of each language whose words attract each other most.

    Returns lang, rank, phrase, a, l, r, n, score: the occurrences of the
    phrase, of its two parts at the weakest cut, of all words, and
    floor(1,000,000 * a * a / (l * r)).  Words are parted by spaces and tabs and
    never reach across a mark ``.,;:!?`` or a line break; A-Z count as a-z.
    Phrases have 2 to ``longest`` words and occur ``least`` times or more.
    One inside a longer phrase that has at least ``share`` percent of its
    occurrences is left out.  Equal scores rank by occurrences, then by the
    phrase's bytes.  A null language counts as ``und``, a null text as empty;
    other columns are ignored, and no rows give no rows.
    """
    counts = materialize(phrase_counts(docs, longest, least), "phrases")
    known = counts.select("lang", "phrase", "count")
    cuts = None
    for words in range(2, longest + 1):
        for k in range(1, words):
            cut = counts.where(F.col("words") == words).select(
                "lang", "phrase", F.col("count").alias("a"), F.lit(k).alias("k"),
                _joined(1, k).alias("left"), _joined(k + 1, words).alias("right"),
            )
            cuts = cut if cuts is None else cuts.unionByName(cut)
    whole = "decimal(15,0)"
    score = F.expr(f"cast(1000000 as decimal(7,0)) * (cast(a as {whole}) * cast(a as {whole})) div (cast(l as {whole}) * cast(r as {whole}))")
    scored = (
        cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"])
        .join(known.toDF("lang", "right", "r"), ["lang", "right"])
        .withColumn("score", score)
    )
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    inner = [
        counts.where(F.col("words") == words).select("lang", _joined(i, i + size - 1).alias("phrase"), F.col("count").alias("longer"))
        for words in range(3, longest + 1)
        for size in range(2, words)
        for i in range(1, words - size + 2)
    ]
    chosen = weakest.select("lang", "phrase", "cut.*")
    if inner:
        longer = reduce(DataFrame.unionByName, inner).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        chosen = chosen.join(longer, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))
        )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    best = chosen.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    best = best.where(F.col("rank") <= first)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = known.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.where(F.col("rank") <= first).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
