"""Languages of words and documents by a linear-chain conditional random field."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatgrid.llm.filters import keep_rows

UNKNOWN = "und"
#: Hash buckets of word features.
BUCKETS = 1 << 16
#: Documents of each language that the model is fitted on at most.
FITTED_ON = 150
#: Words of a training sequence.
SEQUENCE = 48
#: Words whose scores a task keeps.
WORDS = 300_000
#: Words labelled at a time; a longer text is labelled on its own.
BLOCK = 100_000
#: Words whose features are held at a time.
PART = 20_000


@lru_cache(1 << 16)
def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % (BUCKETS - 64)


def features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Buckets of a word's affixes, character pairs and triples, and of its lexicon entry."""
    text = f"<{word.lower()}>"
    found = {text[:2], text[:3], text[:4], "$" + text[-2:], "$" + text[-3:], "$" + text[-4:]}
    found.update(["2" + text[i : i + 2] for i in range(1, len(text) - 2)])
    found.update(["3" + text[i : i + 3] for i in range(len(text) - 2)])
    out = list(map(_bucket, found))
    entry = lexicon.get(text[1:-1].strip(".,;:!?\"'()"))
    return out if entry is None else [*out, BUCKETS - 64 + entry % 64]


def _buckets(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all words one after another, and each word's number of them."""
    flat, counts = [], []
    for i in range(0, len(words), PART):
        found = [features(w, lexicon) for w in words[i : i + PART]]
        counts.append(np.fromiter(map(len, found), np.int64, len(found)))
        flat.append(np.fromiter(chain.from_iterable(found), np.int32, counts[-1].sum()))
    return np.concatenate(flat), np.concatenate(counts)


def _sums(weights: np.ndarray, flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each word's weights."""
    ends, sums = np.cumsum(counts), []
    for i in range(0, len(counts), PART):
        starts = ends[i : i + PART] - counts[i : i + PART]
        own = flat[starts[0] : ends[i : i + PART][-1]]
        sums.append(np.add.reduceat(weights[own], starts - starts[0]))
    return np.concatenate(sums)


@dataclass
class LanguageModel:
    """Weights of word features by language, of following languages, and the words typical of one language."""

    languages: list[str]
    weights: np.ndarray
    follow: np.ndarray
    lexicon: dict[str, int]
    _rows: dict[str, int] = field(default_factory=dict, repr=False)
    _known: list[np.ndarray] = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_rows": {}, "_known": []}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of each language for each word on its own."""
        if len(self._rows) > WORDS:
            self._rows, self._known = {}, []
        new = list(dict.fromkeys(w for w in words if w not in self._rows))
        if new:
            self._known.append(_sums(self.weights, *_buckets(new, self.lexicon)))
            self._rows.update(zip(new, range(len(self._rows), len(self._rows) + len(new))))
            if len(self._known) > 1:
                self._known = [np.concatenate(self._known)]
        return self._known[0][np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))]

    def label(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Probability of each language for each word of each text."""
        sizes = [len(t) for t in texts]
        if not sum(sizes):
            return [np.zeros((0, len(self.languages))) for _ in texts]
        scores = self.word_scores([w for t in texts for w in t])
        chance, _, _ = marginals(scores, np.array(sizes), self.follow)
        return np.split(chance, np.cumsum(sizes)[:-1])


def marginals(scores: np.ndarray, sizes: np.ndarray, follow: np.ndarray, pairs: bool = False) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward-backward over many chains at once.

    ``scores`` holds the chains one after another.  Returns the labels'
    probabilities at each place, the expected number of each pair of
    neighbouring labels (if asked for) and the log of the normalizer.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    lengths = sizes[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0]) - 0.5)  # chains longer than t
    top = scores.max(axis=1, keepdims=True)
    near, step = np.exp(scores - top), np.exp(follow)
    ahead = np.empty_like(near)
    log = float(top.sum())
    now = np.ones((len(sizes), scores.shape[1]))
    for t, n in enumerate(running):
        at = starts[:n] + t
        now = (now[:n] @ step if t else now[:n]) * near[at]
        total = now.sum(axis=1, keepdims=True)
        now = now / total
        ahead[at] = now
        if pairs:
            log += float(np.log(total).sum())
    expected = np.zeros_like(follow)
    back = np.ones_like(now if len(now) == len(sizes) else np.ones((len(sizes), scores.shape[1])))
    chance = np.empty_like(near)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = starts[:n] + t
        both = ahead[at] * back[:n]
        total = both.sum(axis=1, keepdims=True)
        chance[at] = both / total
        after = near[at] * back[:n]
        if t:
            if pairs:
                before = ahead[at - 1]
                weight = (before @ step * after).sum(axis=1, keepdims=True)
                expected += step * (before.T @ (after / weight))
            after = after @ step.T
            back[:n] = after / after.sum(axis=1, keepdims=True)
    return chance, expected, log


def _switched(texts: list[list[str]], labels: list[int], rng: np.random.Generator) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Sequences of runs taken from texts of changing languages, so that changes can be learned."""
    words, tags, at = [], [], 0
    left = {k: [w for t, x in zip(texts, labels) if x == k for w in t] for k in set(labels)}
    names = [k for k in left if left[k]]
    while names:
        k = names[int(rng.integers(len(names)))]
        run = int(rng.geometric(1 / 16))
        words += left[k][-run:]
        tags += [k] * min(run, len(left[k]))
        del left[k][-run:]
        at += run
        names = [k for k in names if left[k]]
    sizes = np.full(-(-len(words) // SEQUENCE), SEQUENCE)
    sizes[-1] = len(words) - SEQUENCE * (len(sizes) - 1)
    return words, np.array(tags), sizes


def fit_language(texts: list[str], languages: list[str], steps: int = 40) -> LanguageModel:
    """Fit features and transitions on labelled texts by the gradient of the chain's likelihood."""
    names = sorted(set(languages))
    tags = [names.index(x) for x in languages]
    split = [t.split() for t in texts]
    seen = [Counter() for _ in names]
    for t, k in zip(split, tags):
        seen[k].update({w.lower().strip(".,;:!?\"'()") for w in t})
    lexicon = {}
    for k, own in enumerate(seen):
        for word, n in own.items():
            if n >= 5 and n >= 0.9 * sum(s[word] for s in seen):
                lexicon[word] = k
    words, gold, sizes = _switched(split, tags, np.random.default_rng(0)) if any(split) else ([], np.zeros(0, int), np.zeros(0, int))
    follow = np.zeros((len(names), len(names)))
    weights = np.zeros((BUCKETS, len(names)))
    model = LanguageModel(names, weights, follow, lexicon)
    if len(names) < 2 or not words:
        return model
    distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
    word = np.array([distinct[w] for w in words])
    flat, counts = _buckets(list(distinct), lexicon)
    first = np.cumsum(sizes) - sizes
    inner = np.ones(len(words), bool)
    inner[first] = False
    wanted = np.zeros_like(follow)
    np.add.at(wanted, (gold[:-1][inner[1:]], gold[1:][inner[1:]]), 1)
    state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(follow), np.zeros_like(follow)]
    for step in range(1, steps + 1):
        scores = _sums(weights, flat, counts)[word]
        chance, expected, _ = marginals(scores, sizes, follow, pairs=True)
        chance[np.arange(len(words)), gold] -= 1
        slope = np.empty_like(weights)
        for k in range(len(names)):
            own = np.bincount(word, chance[:, k], len(distinct))
            slope[:, k] = np.bincount(flat, np.repeat(own, counts), BUCKETS)
        for value, change, mean, spread in ((weights, slope / len(words) + 1e-7 * weights, *state[:2]), (follow, (expected - wanted) / len(words) + 1e-5 * follow, *state[2:])):
            mean += 0.1 * (change - mean)
            spread += 0.01 * (change**2 - spread)
            value -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return model


def train_language(docs: DataFrame, per_language: int = FITTED_ON) -> LanguageModel:
    """Fit on whole texts of at most ``per_language`` rows of each non-null lang, chosen by hash of the text."""
    known = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    # The hashes alone tell which texts can be among the first, so that only few texts are sorted.
    by_hash = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    first = known.select("lang", "hash").withColumn("n", by_hash).where(F.col("n") <= per_language)
    few = known.join(F.broadcast(first.groupBy("lang").agg(F.max("hash").alias("last"))), "lang").where("hash <= last")
    chosen = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    rows = few.select("lang", "text", chosen.alias("n")).where(F.col("n") <= per_language).toPandas()
    rows = rows.sort_values(["lang", "n"], ignore_index=True)
    return fit_language(rows["text"].tolist(), rows["lang"].tolist())


def main_languages(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """The main language of each text and its score, as ``predict_language`` defines them."""
    found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    block: dict[int, list[str]] = {}
    # Texts of like length go together, as a block takes as many steps as its longest text has words.
    order = sorted(range(len(texts)), key=lambda i: len(texts[i] or ""))
    size = 0
    for i in order:
        text = texts[i]
        if text and model.languages and any(map(str.isalpha, text)):
            block[i] = text.split()
            size += len(block[i])
        if block and (size >= BLOCK or i == order[-1]):
            for k, chance in zip(block, model.label(list(block.values()))):
                mean = chance.mean(axis=0)
                found[k], scores[k] = model.languages[int(mean.argmax())], min(1.0, float(mean.max()))
            block, size = {}, 0
    return found, scores


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of every row's whole text.

    Every word gets a probability for each language by forward-backward; the
    document's score is their mean over its words, and the highest wins.
    Returns doc_id, lang_pred and score (0 to 1).  Null text, text without any
    letter, and a model that has learned no language give ``und`` with score 0.
    Only doc_id and text are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = main_languages(batch.column(1).to_pylist(), model)
            arrays = [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_known(docs: DataFrame, model: LanguageModel, least_score: float) -> DataFrame:
    """The rows of ``docs`` whose main language is known with ``least_score`` or more, with all columns.

    A model that has learned no language can't reject any text: all rows stay.
    """
    if not model.languages:
        return docs

    def good(texts: list[str | None]) -> np.ndarray:
        found, scores = main_languages(texts, model)
        return (np.array(found, object) != UNKNOWN) & (np.array(scores) >= least_score)

    return keep_rows(docs, good)
