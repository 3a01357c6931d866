"""N-best segmentations against listing all of them."""

from __future__ import annotations

import io
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceTrainer

from heatgrid.llm.nbest import SPACE, Segmenter, best_segmentations
from heatgrid.llm.queries import document_segmentations


def path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def every(search: Segmenter, text: str) -> list[float]:
    """Scores of all segmentations of a text, best first."""
    ends: list[list[float]] = [[0.0]]
    for end in range(1, len(text) + 1):
        own = []
        for start in range(end):
            if text[start:end] in search.pieces:
                own += [s + search.pieces[text[start:end]][0] for s in ends[start]]
        if text[end - 1] not in search.pieces:
            own += [s + search.fallback for s in ends[end - 1]]
        ends.append(own)
    return sorted(ends[-1], reverse=True)


def test_equals_listing_all(monkeypatch):
    with open(path(), "rb") as file:
        search = Segmenter(file.read(), 6)
    for text in ["the", "a b", "night is", "zz\nq", "ü௵x", " two  gaps", "abcab", "a.b, c", "m².x"]:
        got = search.text(text)
        normal = search.processor.normalize(text).replace(" ", SPACE)
        assert np.allclose([s for s, _ in got], every(search, normal)[: len(got)])
        assert len(got) == min(6, len(every(search, normal)))
        assert len({ids for _, ids in got}) == len(got)
        assert all(search.decode(ids) == text for _, ids in got)


def test_no_piece_reaches_over_a_word():
    with open(path(), "rb") as file:
        search = Segmenter(file.read(), 1)
    assert search.cut.findall(f"{SPACE}one,{SPACE}two.\n") == [f"{SPACE}one", ",", f"{SPACE}two", ".", "\n"]
    for piece in search.pieces:
        for before, after in (("", ""), ("a", "."), (".", "a"), ("a", "a")):
            ends = set(np.cumsum([len(w) for w in search.cut.findall(before + piece + after)]).tolist())
            assert not ends & set(range(len(before) + 1, len(before) + len(piece)))


def test_pieces_with_marks_and_spaces_inside():
    model = io.BytesIO()
    SentencePieceTrainer.train(
        sentence_iterator=iter(["Mr. Low met a man of the sea"] * 20), model_writer=model, vocab_size=300, model_type="bpe",
        byte_fallback=True, hard_vocab_limit=False, user_defined_symbols=["Mr.", f"of{SPACE}the"], minloglevel=2,
    )
    search = Segmenter(model.getvalue(), 4)
    for text in ["Mr. Low", "a man of the sea", "met, Mr."]:
        got = search.text(text)
        assert np.allclose([s for s, _ in got], every(search, search.processor.normalize(text).replace(" ", SPACE))[:4])


def test_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "plain words here", 0), (None, "x", 0)], "doc_id long, text string, choice int")
    got = best_segmentations(docs, path(), 3).collect()
    assert {(r.doc_id, r.choice) for r in got if r.doc_id} == {(1, 0), (2, 0), (3, 0), (3, 1), (3, 2)}
    assert all(r.exact and len(r.ids) == r.n_pieces for r in got)
    assert best_segmentations(docs.limit(0), path()).count() == 0


def test_documents_come_with_their_ids(spark, small):
    path()
    got = document_segmentations(spark, small).limit(50).collect()
    assert got
    assert all(len(r.ids) == r.n_pieces and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in got)


def test_memory_grows_with_the_length_of_a_word():
    with open(path(), "rb") as file:
        search = Segmenter(file.read(), 3)
    rng = random.Random(4)
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOP", k=12_000))
    tracemalloc.start()
    try:
        found = search.word(text)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len({ids for _, ids in found}) == 3
    assert peak < 500 * len(text)


def test_every_segmentation_is_decoded(monkeypatch):
    with open(path(), "rb") as file:
        search = Segmenter(file.read(), 3)
    second = search.text("plain words")[1][1]
    decode = search.decode
    monkeypatch.setattr(search, "decode", lambda ids: "other" if ids == second else decode(ids))
    assert [exact for *_, exact, _ in search.choices("plain words")] == [True, False, True]


def test_words_that_begin_alike_are_searched_once():
    with open(path(), "rb") as file:
        search = Segmenter(file.read(), 3)
    looked_up = []

    class Scores(dict):
        def get(self, part, default=None):
            looked_up.append(part)
            return super().get(part, default)

    search.scores = Scores(search.scores)
    words = {"segmentation" + end for end in ("", "s", "al", "ally", "ü௵", "²")} | {"s", "zz"}
    search.learn(words)
    assert looked_up.count("m") == 1
    for word in words:
        (score, ids), *others = search.word(word)
        assert search.words[word] == (score, ids, score - others[0][0] if others else np.inf)


def test_texts_together_equal_texts_alone(monkeypatch):
    monkeypatch.setattr("heatgrid.llm.nbest.LOT_CHARACTERS", 20)
    monkeypatch.setattr("heatgrid.llm.nbest.KEPT_WORDS", 3)
    with open(path(), "rb") as file:
        search = Segmenter(file.read(), 3)
    texts = ["plain words here", "", "a.b, c\nplain", "words  and words", "ü௵x² .", "here"]
    assert list(search.all_choices(texts)) == [search.choices(t) for t in texts]
