"""SimHash groups, against fingerprints and links computed the plain way."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from heatgrid.llm import simhash


def plain_fingerprint(text: str | None, k: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], distance: int) -> list[int]:
    """Smallest reachable index of each value."""
    group = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance:
                    group[i] = min(group[i], group[j])
    return group


def test_groups_equal_the_plain_ones(spark):
    rng = random.Random(5)
    words = ["Über", "the", "THE", "node", "a", "b c", "x"]
    texts: list[str | None] = ["".join(rng.choice(words) + rng.choice([" ", "\n", "\t "]) for _ in range(n)) for n in (1, 3, 4, 5, 30, 200)]
    texts += [None, "", " \n", texts[-1] + "extra", texts[-1].upper(), *texts[:3]]
    docs = spark.createDataFrame([(i + 10, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    got = {r.doc_id - 10: (int(r.fingerprint, 16), r.component_id - 10) for r in simhash.near_duplicates(docs).collect()}
    values = [plain_fingerprint(t) for t in texts]
    assert [got[i][0] for i in range(len(texts))] == values
    assert [got[i][1] for i in range(len(texts))] == plain_groups(values, 4)
    assert simhash.keep_one_each(docs).columns == docs.columns
    assert {r.doc_id - 10 for r in simhash.keep_one_each(docs).collect()} == set(plain_groups(values, 4))


def test_chains_and_crowded_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 8)
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(150):  # chains of small steps, many of them below one crowded block
        value = rng.choice(values)
        for b in rng.sample(range(64), rng.randint(1, 6)):
            value ^= 1 << b
        values.append(value)
    values = list(dict.fromkeys(values))
    table = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_links(table).collect()]
    assert all((a ^ b).bit_count() <= 64 and a != b for a, b in links)
    at = {v: i for i, v in enumerate(values)}
    group = list(range(len(values)))
    for _ in values:
        for a, b in links:
            group[at[a]] = group[at[b]] = min(group[at[a]], group[at[b]])
    assert group == plain_groups(values, 4)


def test_forest_joins_what_small_steps_reach():
    roots, members = simhash.forest(np.array([0, 0b1111, 0b11111111, 1 << 60 | 1 << 61 | 0xFFF << 40], np.uint64), 4)
    assert sorted(zip(roots, members)) == [(0, 0b1111), (0, 0b11111111)]


def test_rows_without_id_stay_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one two"), (4, "one two"), (None, "alone")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(None, 4), (4, 4), (None, None)}
    assert simhash.keep_one_each(docs).count() == 4
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_no_table_of_documents_is_broadcast(spark):
    docs = spark.createDataFrame([(i, f"made up text {i % 3}") for i in range(9)], "doc_id long, text string")
    for found in (simhash.near_duplicates(docs), simhash.keep_one_each(docs)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
