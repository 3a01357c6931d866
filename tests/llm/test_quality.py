"""Quality counts against plain code, and the classifier's verdict on unseen rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from heatgrid.llm import encoder, filters, quality


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    word = r"[^\x20\x09-\x0D]+"
    words = re.findall(word, text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(word, line):
            repeated += line in seen
            seen.add(line)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_counts():
    rng = random.Random(1)
    texts: list[str | None] = [None, "", "a b c", "a b c a b c", "a a a a", "\x1cx y z", "é#\n\n é#\né#\né#", "\r\n \r\n"]
    texts += ["".join(rng.choice(["a", "b", "ü", " ", " ", "\n", "\t", "|"]) for _ in range(n)) for n in range(0, 400, 9)]
    assert [quality.counts(t) for t in texts] == [plain_counts(t) for t in texts]


def made_up(rng: random.Random, good: bool) -> str:
    endings = ["ing", "ed", "er", "."] if good else ["###", "%%%", "&&", "!!"]
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) + rng.choice(endings) for _ in range(rng.randint(60, 200)))


def test_verdict_on_unseen_rows(spark):
    rng = random.Random(3)
    good = {i: rng.random() < 0.8 for i in range(600)}
    docs = spark.createDataFrame([(i, made_up(rng, g), "x") for i, g in good.items()], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(g), 0) for i, g in good.items() if i < 400], "doc_id long, quality long, toxic long")
    model = quality.train_quality(docs, labels)
    got = {r.doc_id: r for r in quality.judge_quality(docs, model).collect()}
    right = sum(got[i].kept == good[i] for i in range(400, 600))
    assert right >= 196
    assert not any(r.base_failed for r in got.values())


def test_short_null_and_unlabelled(spark):
    docs = spark.createDataFrame([(1, None), (2, "word " * 60), (None, "few words"), (4, " ".join(map(str, range(60))))], "doc_id long, text string")
    model = quality.train_quality(docs, spark.createDataFrame([], "doc_id long, quality long, toxic long"))
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge_quality(docs, model).collect()}
    assert got == {1: (True, False), 2: (True, False), None: (True, False), 4: (False, True)}
    assert quality.judge_quality(docs.limit(0), model).count() == 0


def test_probability_depends_on_the_text_alone():
    rng = np.random.default_rng(5)
    model = quality.QualityModel(rng.normal(0, 3, (3, quality.BUCKETS)).astype(np.float32), 1.0, 0.0)
    texts = ["one two three", "", None, "a", "ab c", "four", "one two three", "\n", "äöü x y z"]
    alone = np.concatenate([model.probabilities([t]) for t in texts])
    assert np.allclose(model.probabilities(texts), alone)
    assert np.allclose(model.probabilities(texts[::-1])[::-1], alone)


def test_filters_judge_few_texts_at_a_time():
    class Docs:
        schema = None

        def mapInArrow(self, run, schema):
            return run

    sizes = []

    def good(texts):
        sizes.append(len(texts))
        return np.array([t != "bad" for t in texts])

    texts = ["good", "bad", None] * 2_000
    kept = list(filters.keep_rows(Docs(), good)(iter([pa.RecordBatch.from_pydict({"text": texts})])))
    assert max(sizes) <= filters.TEXTS and sum(sizes) == 6_000
    assert [t for b in kept for t in b.column(0).to_pylist()] == [t for t in texts if t != "bad"]


def test_filters_free_the_words_kept_for_encoding(monkeypatch):
    class Rows:
        schema = "text string"

        def mapInArrow(self, run, schema):
            return run

    kept = {"tokenizer": None}
    monkeypatch.setattr(encoder, "_encoders", kept)
    batch = pa.record_batch({"text": ["a", "b"]})
    (got,) = filters.keep_rows(Rows(), lambda texts: np.array([not kept and t == "a" for t in texts]))(iter([batch]))
    assert got.column("text").to_pylist() == ["a"]
