"""Piecewise fingerprints and their likeness."""

from __future__ import annotations

import hashlib
import random

from heatgrid.llm import piecewise_hash as ph


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 9))) for _ in range(n))


def test_half_changed_text_stays_alike_and_others_do_not():
    rng = random.Random(2)
    texts = [words(rng, n) for n in (20, 60, 200, 1000, 5000, 50_000)]
    for text, other in zip(texts, texts[1:]):
        edited = text[: len(text) // 2] + words(rng, 9000)[: len(text) // 2]
        a, b, c = ph.fingerprint_texts([text, edited, other])
        assert ph.likeness_of(a, b) > 0.3
        assert ph.likeness_of(a, c) < 0.2
        assert ph.likeness_of(a, a) == 1


def test_same_text_same_fingerprint_whatever_stands_around(monkeypatch):
    rng = random.Random(4)
    texts = [words(rng, 50), "", None, "a", "x" * 10_000, words(rng, 50), "ab" * 3000, "é"]
    alone = [ph.fingerprint_texts([t])[0] for t in texts]
    assert ph.fingerprint_texts(texts) == alone
    monkeypatch.setattr(ph, "BLOCK", 100)
    assert ph.fingerprint_texts(texts) == alone
    assert alone[1] == alone[2]
    assert all(len(f.split(":")[1]) <= ph.CHUNKS for f in alone)


def test_common_letters_equals_the_table_method():
    rng = random.Random(9)
    for _ in range(200):
        a, b = ("".join(rng.choice("abcd") for _ in range(rng.randint(1, 64))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = row[:]
            for j, y in enumerate(b):
                row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
        assert ph._common_letters(a, b) == row[-1]


def test_columns(spark):
    rows = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    made = rows.withColumn("mark", ph.fingerprint("text"))
    assert [r.x for r in made.select(ph.likeness("mark", "mark").alias("x")).collect()] == [1.0, 1.0]


def test_versions_and_neighbours_by_row(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, rng.randint(1, 80))) for i in range(60)]
    rows += [(7, "twice"), (7, "twice"), (None, "no id"), (None, None), (61, ""), (62, None)]

    def version(text, following):
        return text + "|" + following[:5]

    order = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]), reverse=True)
    expected = []
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        a, b, c = (ph.fingerprint_texts([t])[0] for t in (text, version(text, following), following))
        digest = hashlib.sha256(version(text, following).encode()).hexdigest()
        expected.append((str(i), len(text), digest, a, b, ph.likeness_of(a, b), ph.likeness_of(a, c)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int").repartition(5)
    found = [(str(r[0]), *r[1:]) for r in ph.compare_versions(docs, version).collect()]
    assert sorted(found) == sorted(expected)
    assert ph.compare_versions(docs.limit(0), version).collect() == []
