"""Token ids of whole texts, with the ids of words seen before kept at hand."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

#: Bytes that a process spends on keeping the ids of words; beyond it the stores start afresh.
KEPT_BYTES = 240 << 20
#: Bytes that an entry takes beside its letters and ids.
ENTRY = 170
#: New words that are encoded together.
LINES = 100

_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", "[.,;:!?#$%&*|]*"
#: Letters and marks, with one line break and more of them at most: each part is split off by any tokenizer of words.
PARTS = re.compile(f"({_LETTERS})({_MARKS})(?:\\n({_LETTERS})({_MARKS}))?")

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts by the words between their spaces.

    Tokenizers that split text into words first never join characters across
    a space, so the ids of a text are those of its words in turn, each with
    the space before it.  Only runs of spaces, which such tokenizers may split
    by what follows, are encoded as a whole text.  Strings of special tokens
    inside a text are ordinary text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # A word of letters only needs neither normalizing, but for its case, nor splitting.
        self.letters = Tokenizer.from_str(definition)
        self.letters.normalizer = Lowercase() if '"Lowercase"' in definition else None
        self.letters.pre_tokenizer = Sequence([Split("\n", "removed"), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.keeps_space = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.size = 0

    def _keep(self, store: dict[str, bytes], words: list[str], ids: list[bytes]) -> None:
        self.size += sum(map(len, words)) + sum(map(len, ids)) + ENTRY * len(words)
        store.update(zip(words, ids))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack(f"<{len(x)}I", *x.ids) for x in found]

    def _stems(self, store: dict[str, bytes], words: set[str], space: str) -> None:
        """Add the ids of new words of letters only, many of them encoded as the lines of one text."""
        new = [w for w in words if w and w not in store]
        lots = [new[i : i + LINES] for i in range(0, len(new), LINES)]
        texts = ["\n".join([space + w for w in lot]) for lot in lots]
        for lot, found in zip(lots, self.letters.encode_batch(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4").tobytes()
            ends = (4 * np.cumsum(np.bincount(found.word_ids))).tolist()
            self._keep(store, lot, [ids[a:b] for a, b in zip([0, *ends], ends)])

    def _learn(self, store: dict[str, bytes], words: Iterable[str], space: str) -> None:
        """Add the ids of new words to a store, part by part where a word has separate parts."""
        new = [w for w in words if w not in store]
        parts = {w: m.groups("") for w in new if (m := PARTS.fullmatch(w))}
        rest = [w for w in new if w not in parts]
        self._keep(store, rest, self._ids([space + w for w in rest]))
        self._stems(store, {p[0] for p in parts.values()}, space if self.keeps_space else "")
        self._stems(self.first, {p[2] for p in parts.values()}, "")
        marks = {m for _, a, stem, b in parts.values() for m in (a + "\n" * bool(stem), b)}
        marks = [m for m in marks if m not in self.marks]
        self._keep(self.marks, marks, self._ids(marks))
        joined = {
            w: store[stem] + self.marks[a + "\n" * bool(second)] + self.first.get(second, b"") + self.marks[b]
            for w, (stem, a, second, b) in parts.items()
            if w != stem
        }
        self._keep(store, list(joined), list(joined.values()))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit numbers.

        Words are looked up once for all texts, and the ids then put together by the words' numbers.
        """
        if self.size > KEPT_BYTES:
            for store in (self.first, self.later, self.marks):
                store.clear()
            self.size = 0
        whole = [i for i, t in enumerate(texts) if "  " in t or t.endswith(" ") and t[-2:-1].isspace()]
        cut = list(texts)
        for i in whole:
            cut[i] = ""
        split = pc.split_pattern(pa.array(cut, pa.large_string()), " ")
        begins = split.offsets.to_numpy()[:-1]
        later = np.ones(len(split.values), bool)
        later[begins] = False
        coded = split.values.filter(pa.array(later)).dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        first = split.values.take(pa.array(begins)).to_pylist()
        self._learn(self.first, set(first), "")
        self._learn(self.later, words, " ")
        known = [self.first[w] for w in first] + [self.later[w] for w in words]
        for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
            known[i] = ids

        number = np.empty(len(later), np.int64)
        number[begins] = np.arange(len(texts))
        number[later] = coded.indices.to_numpy() + len(texts)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        count = sizes[number]
        ends = np.cumsum(count)
        shift = (np.cumsum(sizes) - sizes)[number] - (ends - count)
        ids = np.frombuffer(b"".join(known), "<u4")[np.repeat(shift, count) + np.arange(count.sum())]
        return np.split(ids, (ends - count)[begins[1:]])


def read_definition(path: str) -> str:
    """The text of a tokenizer file, read once and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return json.dumps(json.load(file), ensure_ascii=False)


def forget_encoders() -> None:
    """Free the words that the task process keeps for encoding, before work that needs none of them."""
    _encoders.clear()


def encoder(definition: str) -> WordEncoder:
    """The task process's encoder for a tokenizer, kept between tasks."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]
