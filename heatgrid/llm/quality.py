"""Quality rules for documents: fixed counts and a calibrated classifier over hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.llm.filters import keep_rows
from heatgrid.llm.rolling import RollingHash

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
#: Hash buckets of each kind of n-gram.
BUCKETS = 1 << 17
#: Labelled documents that the classifier is fitted on at most, per label.
FITTED_ON = 1500
#: A document goes when its probability of being good is below this.
LEAST_PROBABILITY = 0.3
BLOCK = 1 << 20
_KINDS = 3


def _within(buckets: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ``width`` units that lie within one text of ``sizes`` units, and each text's end among them."""
    ends = np.cumsum(sizes)
    whole = np.ones(int(sizes.sum()), bool)
    for k in range(1, width):
        whole[(ends - k)[ends >= k]] = False
    return buckets[whole[: len(buckets)]], np.cumsum(np.maximum(0, sizes - width + 1))


def _grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For characters (4 bytes), words and word pairs: buckets of all n-grams, and each text's end among them."""
    data = np.frombuffer(b"".join(t + b" " for t in texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    hashes = RollingHash(data)
    shift = np.uint64(64 - 17)
    yield _within((hashes.windows(4) >> shift).astype(np.int32), sizes, 4)
    space = np.concatenate([[True], (data == 32) | (data >= 9) & (data <= 13)])
    begins = np.flatnonzero(space[:-1] & ~space[1:])
    stops = np.flatnonzero(~space[:-1] & space[1:])
    words = hashes.ranges(begins, stops)
    counted = np.diff(np.searchsorted(begins, np.cumsum(sizes)), prepend=0)
    yield _within((words >> shift).astype(np.int32), counted, 1)
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    yield _within((pairs >> shift).astype(np.int32), counted, 2)


def _means(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean of each text's share of ``values``, 0 where it has none."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    starts = np.concatenate([[0], ends[:-1]])
    return (sums[ends] - sums[starts]) / np.maximum(1, ends - starts)


@dataclass(frozen=True)
class QualityModel:
    """Weights of hashed n-grams, and the line that turns a score into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each text being good."""
        scores, block, size = [], [], 0
        for i, text in enumerate(texts):
            block.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(block[-1])
            if size >= BLOCK or i == len(texts) - 1:
                scores.append(sum(_means(w[g], ends) for w, (g, ends) in zip(self.weights, _grams(block))))
                block, size = [], 0
        score = np.concatenate(scores) if scores else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -50, 50)))


def _fit_line(scores: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression on one score (Platt's calibration), by Newton steps."""
    x = np.column_stack([scores, np.ones(len(scores))])
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    line = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * line)
    return float(line[0]), float(line[1])


def fit_quality(texts: list[str | None], good: np.ndarray, steps: int = 60) -> QualityModel:
    """Fit the classifier on three quarters of the texts and calibrate it on the rest.

    With fewer than four texts of either label there is nothing to learn from,
    and every text gets a probability of 1.
    """
    weights = np.zeros((_KINDS, BUCKETS), np.float32)
    good = np.asarray(good, bool)
    if min(good.sum(), (~good).sum()) < 4:
        return QualityModel(weights, 0.0, 50.0)
    held = np.zeros(len(good), bool)
    for label in (False, True):
        held[np.flatnonzero(good == label)[::4]] = True
    fitted = [(t or "").encode("utf-8", "surrogatepass") for t, h in zip(texts, held) if not h]
    y = good[~held].astype(float)
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    grams = [(g, ends, np.diff(ends, prepend=0)) for g, ends in _grams(fitted)]
    mean, spread, bias = np.zeros_like(weights), np.zeros_like(weights), 0.0
    for step in range(1, steps + 1):
        score = sum(_means(w[g], ends) for w, (g, ends, _) in zip(weights, grams)) + bias
        wrong = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - y) * share
        bias -= 2 * wrong.sum()
        for k, (g, _, sizes) in enumerate(grams):
            each = np.repeat(wrong / np.maximum(1, sizes), sizes)
            slope = np.bincount(g[: len(each)], each, BUCKETS) + 1e-7 * weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope**2
            weights[k] -= 0.3 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)
    raw = QualityModel(weights, 1.0, 0.0).probabilities([t for t, h in zip(texts, held) if h])
    raw = np.clip(raw, 1e-9, 1 - 1e-9)
    return QualityModel(weights, *_fit_line(np.log(raw / (1 - raw)), good[held]))


def train_quality(docs: DataFrame, labels: DataFrame, per_label: int = FITTED_ON) -> QualityModel:
    """Fit on whole texts of at most ``per_label`` labelled documents of each quality, chosen by hash."""
    marked = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), (F.col("quality") == 1).alias("good"))
    chosen = None
    for good in (False, True):
        few = marked.where(F.col("good") == good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = few if chosen is None else chosen.unionByName(few)
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * per_label).toPandas()
    rows = rows.sort_values(["doc_id", "text"], ignore_index=True)
    return fit_quality(rows["text"].tolist(), rows["good"].to_numpy(bool))


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three that the text holds more than once."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]) * np.uint64(0xBF58476D1CE4E5B9) + codes[2:]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    starts = np.zeros(len(words), bool)
    starts[order[1:][same]] = starts[order[:-1][same]] = True
    covered = starts.copy()
    covered[1:] |= starts[:-1]
    covered[2:] |= starts[:-2]
    return int(covered.sum())


def counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated runs of three."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def _judged(texts: list[str | None], model: QualityModel, least_probability: float) -> tuple[np.ndarray, ...]:
    """The counts of each text, whether the base rules reject it, whether it is kept, and its probability."""
    found = np.array([counts(t) for t in texts], np.int64).reshape(-1, 5)
    failed = (found[:, 0] < 50) | (100 * found[:, 4] > 50 * found[:, 0])
    probability = model.probabilities(texts)
    return found, failed, ~failed & (probability >= least_probability), probability


def judge_quality(docs: DataFrame, model: QualityModel, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """Counts, rules and the classifier's verdict for every row of ``docs``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or more than half of them in
    repeated runs of three), kept and probability.  Whole texts are read; null
    text has no words and fails.  Repeated rows are judged alike.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, failed, kept, probability = _judged(batch.column(1).to_pylist(), model, least_probability)
            arrays = [batch.column(0), *map(pa.array, found.T.copy()), pa.array(failed), pa.array(kept), pa.array(probability)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *names, "base_failed", "kept", "probability"])

    schema = "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", base_failed boolean, kept boolean, probability double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def keep_good(docs: DataFrame, model: QualityModel, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, each judged by its own text, with all columns."""
    return keep_rows(docs, lambda texts: _judged(texts, model, least_probability)[2])
