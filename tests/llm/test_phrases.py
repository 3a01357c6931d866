"""Phrase counts and scores against a plain count of every phrase."""

import random
import re
from collections import Counter

import pytest

from heatgrid.llm import phrases
from heatgrid.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, count int"


def plain(rows, longest=3, least=10, share=50, first=2000):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for size in range(1, min(longest, len(words) - i) + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    found = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    hidden = set()
    for (lang, words), longer in found.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = lang, words[i : i + size]
                if 100 * longer >= share * counts[part]:
                    hidden.add(part)
    out = []
    for lang in totals:
        best = []
        for (tongue, words), a in found.items():
            if tongue == lang and (lang, words) not in hidden:
                cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
                score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                best.append((-score, -a, " ".join(words).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:first]):
            out.append((lang, rank + 1, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def found(spark, rows, **options):
    table = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], SCHEMA)
    return sorted(map(tuple, collocations(table, **options).collect()))


def made_up(seed, count):
    rng = random.Random(seed)
    words = ["the", "The", "of", "é", "É", "new", "york", "a\u0001b", "x", " ", "ZÄ", "zÄ"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", "\n", "\r\n", ",", "! "]
    return ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(60))) for _ in range(count)]


@pytest.mark.parametrize("lot, tasks", [(phrases.LOT, phrases.SORTED), (300, 50)])
def test_equals_plain_count(spark, monkeypatch, lot, tasks):
    monkeypatch.setattr(phrases, "LOT", lot)
    monkeypatch.setattr(phrases, "SORTED", tasks)
    rows = [(t, lang) for i, lang in enumerate(["en", None, "de", "und"]) for t in made_up(i, 60)]
    assert found(spark, rows) == plain(rows)


def test_options(spark):
    rows = [(t, "en") for t in made_up(9, 80)]
    options = {"longest": 4, "least": 5, "share": 30, "first": 7}
    assert found(spark, rows, **options) == plain(rows, **options)


def test_odd_texts(spark):
    rows = [(None, "en"), ("", None), (" \t ", "en"), ("...", "en"), ("one two " * 12, "en"), ("one two " * 12, ""), ("word" * 5000, "en")]
    assert found(spark, rows) == plain(rows)
    assert found(spark, []) == []
    assert found(spark, [(None, None)]) == []
