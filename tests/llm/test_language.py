"""Language labels: exact marginals, code-switched text and held-out accuracy."""

from __future__ import annotations

import random
import tracemalloc
from itertools import product

import numpy as np

from heatgrid.llm import language

PARTS = {"aa": ["the", "ing", "tion", "er"], "bb": ["sch", "ung", "keit", "ei"], "cc": ["eau", "ou", "ment", "é"]}


def made_up(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choice(PARTS[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    sizes, follow = np.array([2, 4, 1]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(7, 3)) * 3
    chance, pairs, log = language.marginals(scores, sizes, follow, pairs=True)
    want, both, total, at = np.zeros_like(scores), np.zeros((3, 3)), 0.0, 0
    for n in sizes:
        paths = list(product(range(3), repeat=int(n)))
        weight = np.exp([sum(scores[at + i, k] for i, k in enumerate(p)) + sum(follow[a, b] for a, b in zip(p, p[1:])) for p in paths])
        total += np.log(weight.sum())
        for p, w in zip(paths, weight / weight.sum()):
            for i, k in enumerate(p):
                want[at + i, k] += w
            for a, b in zip(p, p[1:]):
                both[a, b] += w
        at += n
    assert np.allclose(chance, want) and np.allclose(pairs, both) and np.isclose(log, total)


def test_held_out_rows_and_switched_text(spark):
    rng = random.Random(5)
    rows = [(i, made_up(rng, lang, rng.randint(5, 80)), lang, "x") for i, lang in enumerate(list(PARTS) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.train_language(docs.where("doc_id >= 60"))
    got = {r.doc_id: r.lang_pred for r in language.predict_language(docs.where("doc_id < 60"), model).collect()}
    assert sum(got[i] == rows[i][2] for i in range(60)) >= 59
    mixed = (made_up(rng, "aa", 12) + " " + made_up(rng, "bb", 12)).split()
    (chance,) = model.label([mixed])
    labels = [model.languages[k] for k in chance.argmax(axis=1)]
    assert sum(a == b for a, b in zip(labels, ["aa"] * 12 + ["bb"] * 12)) >= 22


def test_undetermined_texts(spark):
    docs = spark.createDataFrame([(1, None, "aa"), (2, "", None), (3, "12 -- _ 3", "aa"), (None, "thething", "aa")], "doc_id long, text string, lang string")
    model = language.train_language(docs)
    assert {r.doc_id: r.lang_pred for r in language.predict_language(docs, model).collect()} == {1: "und", 2: "und", 3: "und", None: "aa"}
    empty = language.train_language(docs.limit(0))
    assert {r.lang_pred for r in language.predict_language(docs, empty).collect()} == {"und"}
    assert language.predict_language(docs.limit(0), model).count() == 0


def test_new_words_take_little_memory():
    words = [f"word{i}" for i in range(200_000)]
    model = language.LanguageModel(["aa", "bb"], np.ones((language.BUCKETS, 2)), np.zeros((2, 2)), {"word7": 1})
    tracemalloc.start()
    scores = model.word_scores(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150_000_000
    assert scores[:, 0].tolist() == [len(language.features(w, model.lexicon)) for w in words]


def test_many_texts_take_little_memory():
    texts = [" ".join(f"word{i % 50}" for i in range(n)) for n in range(500, 1_000)] + ["12", None]
    model = language.LanguageModel(list("abcd"), np.random.default_rng(2).normal(size=(language.BUCKETS, 4)), np.zeros((4, 4)), {})
    tracemalloc.start()
    found, scores = language.main_languages(texts, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000
    assert (found[-2:], scores[-2:]) == ([language.UNKNOWN] * 2, [0.0] * 2)
    for i in (0, 250, 499):
        (chance,) = model.label([texts[i].split()])
        assert found[i] == "abcd"[chance.mean(axis=0).argmax()] and np.isclose(scores[i], chance.mean(axis=0).max())
