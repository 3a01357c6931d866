"""Packing and the token store, against encoding each text on its own."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from heatgrid.llm import packing, token_store

#: Made-up texts with runs of white space, contractions, marks and strings of special tokens.
TEXTS = [None, "", "a", " ", "a  b", "a \n b", "  x", "x  ", "a\n ", "<|endoftext|> hi", "é é", "I'm can't", "a\t b\r\n c", "one, two;\nThree\n\n four", "word " * 3000]


def path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(name: str, texts: list) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(path(name))
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]


def test_store_reads_back_every_document(spark, scratch, monkeypatch):
    ids = encoded("byte_bpe_50k.json", TEXTS)
    rows = [(i * 3, t, 1) for i, t in enumerate(TEXTS)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 8)
    token_store.write_tokens(docs, f"{scratch}/store", path("byte_bpe_50k.json"))
    got = {r.doc_id: tuple(r)[1:] for r in token_store.read_documents(spark, f"{scratch}/store").collect()}
    starts = np.cumsum([0, *map(len, ids)])
    assert got == {i * 3: (int(starts[i]), len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)}


def test_store_reads_wanted_documents(spark, scratch, monkeypatch):
    ids = encoded("byte_bpe_50k.json", TEXTS)
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "no id")], "doc_id long, text string")
    monkeypatch.setattr(token_store, "SHARD_TOKENS", 40)
    token_store.write_tokens(docs, f"{scratch}/store", path("byte_bpe_50k.json"))
    wanted = spark.createDataFrame([(0,), (2,), (3,), (3,), (None,), (10_000,)], "doc_id long")
    got = {r.doc_id: r.ids for r in token_store.read_tokens(spark, f"{scratch}/store", wanted).collect()}
    assert got.pop(None) == encoded("byte_bpe_50k.json", ["no id"])[0].tolist()
    assert got == {i: ids[i].tolist() for i in (0, 2, 3)}


def test_store_without_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_tokens(docs, f"{scratch}/store", path("byte_bpe_50k.json"))
    assert token_store.read_documents(spark, f"{scratch}/store").count() == 0


@pytest.mark.parametrize("step", [1, 2, 7, 100_000])
def test_boundaries_select(step):
    rng = np.random.default_rng(step)
    values = np.cumsum(rng.integers(1, step + 1, 2000))
    coded = token_store.Boundaries.of(values)
    assert (coded.all() == values).all()
    assert [coded.select(i) for i in range(2000)] == values.tolist()
    assert len(coded.low) + len(coded.high) <= len(values) * (2 + np.log2(values[-1] / len(values))) / 8 + 2


def test_packing_places_every_piece_once(spark):
    size = 64
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 3)] + [(None, "no id", "x"), (0, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    got = packing.packed(docs, path("word_bpe_49k.json"), size).collect()
    want = []
    for (doc_id, *_), ids in zip(rows, encoded("word_bpe_49k.json", [t for _, t, _ in rows])):
        cuts = range(0, len(ids), size)
        want += [(doc_id, k, s, len(ids[s : s + size]), zlib.crc32(ids[s : s + size].tobytes())) for k, s in enumerate(cuts)]
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, want))
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(placed))])
        assert [o for o, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= size
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / size + 1
    assert packing.packed(docs.limit(0), path("word_bpe_49k.json")).count() == 0


def test_plan_is_best_fit_over_counts():
    plan = packing.best_fit_plan({6: 2, 5: 1, 4: 3, 2: 1}, 10).tolist()
    assert plan[0] == [6, 0, 0, 0]
    assert plan[1] == [5, 0, 2, 0]
    assert sorted(r[3] for r in plan if r[0] == 4) in ([5, 6], [5, 6, 6])
    assert plan[-1] == [2, 0, 3, 0]
