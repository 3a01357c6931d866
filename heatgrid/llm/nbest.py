"""The best segmentations of texts into the pieces of a SentencePiece model."""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Texts whose rows a task returns at a time.
TEXTS = 500
#: Words whose segmentations a task keeps.
KEPT_WORDS = 500_000
#: Characters of these words, so that very long ones don't fill the memory.
KEPT_CHARACTERS = 5_000_000
#: Characters of texts whose new words are learned together.
LOT_CHARACTERS = 2_000_000
SPACE = "▁"
#: Score of a string that only ends pieces.
NO_PIECE = float("-inf")
LETTER = r"[^\W\d_]"

Path = tuple[float, bytes]
Choice = tuple[int, float, int, int, bool, bytes]


def word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Words that can be segmented one by one, as none of the pieces reaches over their ends.

    A word ends before a space, at a line break, and between a letter and a
    mark, each only if no piece goes on there.
    """
    pairs = {pair for p in pieces for pair in zip(p, p[1:])}
    joined = {b for a, b in pairs if a.isalpha()}
    marks = {c for p in pieces for c in p if not re.match(r"\w", c)} - joined - {SPACE, "\n"}
    stops = SPACE * all(b != SPACE or a == SPACE for a, b in pairs) + "\n" * all("\n" not in pair for pair in pairs)
    # Signs such as a raised 2 are matched as letters, but pieces may hold a mark behind them.
    signs = {a for a, b in pairs if b in marks and re.match(LETTER, a)}
    behind = f"(?<![{re.escape(''.join(sorted(signs)))}])" if signs else ""
    before_mark = [f"{SPACE}*+{LETTER}++{behind}(?=[{re.escape(''.join(sorted(marks)))}{stops}]|\\Z)"] if marks else []
    return re.compile("|".join([*before_mark, f"{SPACE}*[^{stops}]+" if stops else "(?s:.+)", f"{SPACE}+", "\n"]))


_segmenters: dict[tuple[int, int], Segmenter] = {}


class Segmenter:
    """N-best segmentation over the lattice of pieces.

    A forward pass finds the best way up to every place of a word.  Any other
    segmentation leaves that way at some places, each at a known loss, so
    the search follows departures in order of loss and writes ids only for the
    segmentations it returns.  Characters without a piece are written as byte
    pieces, at a score below that of any piece.
    """

    def __init__(self, model: bytes, n: int):
        self.processor, self.n = SentencePieceProcessor(model_proto=model), n
        p = self.processor
        normal = [i for i in range(p.get_piece_size()) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        self.pieces = {p.id_to_piece(i): (p.get_score(i), i, pack("<I", i)) for i in normal}
        self.cut = word_pattern(self.pieces)
        self.fallback = min(score for score, *_ in self.pieces.values()) - 10
        # Ends of pieces are listed too: where a string is none, no longer one is a piece.
        ends = {piece[k:] for piece in self.pieces for k in range(len(piece))}
        self.scores = {e: self.pieces[e][0] if e in self.pieces else self.fallback if len(e) == 1 else NO_PIECE for e in ends}
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.words: dict[str, tuple[float, bytes, float]] = {}
        self.paths: dict[str, list[Path]] = {}
        self.kept = 0

    def word(self, text: str) -> list[Path]:
        """The best segmentations of a word, best first, as score and little-endian 32-bit ids."""
        scores, fallback = self.scores, self.fallback
        ahead, back = [0.0], [0]
        for end in range(1, len(text) + 1):
            start = at = end - 1
            best = ahead[at] + scores.get(text[at], fallback)
            while start and (score := scores.get(text[start - 1 : end])) is not None:
                start -= 1
                if (total := ahead[start] + score) >= best:
                    best, at = total, start
            ahead.append(best)
            back.append(at)

        out: list[Path] = []
        # Loss, start and end of the last piece off the best way, and all such pieces as start by end.
        queue: list[tuple[float, int, int, dict[int, int]]] = [(0.0, len(text), 0, {})]
        while len(out) < self.n and queue:
            lost, end, _, left = queue.pop(0)
            out.append((ahead[-1] - lost, self._ids(text, back, left)))
            more = []
            while end:
                start, own, score = end - 1, lost + ahead[end], scores.get(text[end - 1], fallback)
                while score is not None:
                    if start != back[end] and score > NO_PIECE:
                        more.append((own - ahead[start] - score, start, end))
                    if not start:
                        break
                    start -= 1
                    score = scores.get(text[start:end])
                end = back[end]
            more.sort()
            queue += [(loss, start, end, {**left, end: start}) for loss, start, end in more[: self.n - len(out)]]
            queue.sort(key=itemgetter(0, 1))
        return out

    def _ids(self, text: str, back: list[int], left: dict[int, int]) -> bytes:
        """Ids along the best way, but for the pieces (start by end) in ``left``."""
        ids, end = [], len(text)
        while end:
            start = left.get(end, back[end])
            if (part := text[start:end]) in self.pieces:
                ids.append(self.pieces[part][1])
            else:
                ids += [self.bytes[b] for b in reversed(part.encode("utf-8", "surrogatepass"))]
            end = start
        return pack(f"<{len(ids)}I", *reversed(ids))

    def split(self, text: str) -> list[str]:
        """The words of a text that can be segmented one by one."""
        return self.cut.findall(self.processor.normalize(text).replace(" ", SPACE))

    def learn(self, words: set[str]) -> None:
        """Keep each word's best score, its ids, and what the second choice loses.

        In order, words that begin alike follow one another, and the places that they share are searched once.
        """
        if len(self.words) > KEPT_WORDS or self.kept > KEPT_CHARACTERS:
            self.words.clear()
            self.paths.clear()
            self.kept = 0
        get, fallback, pieces, known = self.scores.get, self.fallback, self.pieces, self.words
        before, ahead, back, least = "", [0.0], [0], [np.inf]
        for text in sorted(words.difference(known)):
            same = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                same += 1
            del ahead[same + 1 :], back[same + 1 :], least[same + 1 :]
            before = text
            for end in range(same + 1, len(text) + 1):
                start = at = end - 1
                best, second = ahead[at] + get(text[at], fallback), NO_PIECE
                while start and (score := get(text[start - 1 : end])) is not None:
                    start -= 1
                    if (total := ahead[start] + score) >= best:
                        best, second, at = total, best, start
                    elif total > second:
                        second = total
                ahead.append(best)
                back.append(at)
                loss = least[at]
                least.append(loss if loss < best - second else best - second)
            ids, end = b"", len(text)
            while end:
                start = back[end]
                ids = (pieces[part][2] if (part := text[start:end]) in pieces else self._bytes(part)) + ids
                end = start
            known[text] = ahead[-1], ids, least[-1]
            self.kept += len(text)

    def _bytes(self, character: str) -> bytes:
        return pack(f"<{len(data := character.encode('utf-8', 'surrogatepass'))}I", *[self.bytes[b] for b in data])

    def text(self, text: str) -> list[Path]:
        """The best segmentations of a whole text, best first."""
        words = self.split(text)
        self.learn(set(words))
        return self.joined(words)

    def joined(self, words: list[str]) -> list[Path]:
        """The best segmentations of known words in a row, best first."""
        scores, ids, costs = zip(*map(self.words.__getitem__, words)) if words else ((), (), ())
        score, base, cost = sum(scores), list(ids), list(costs)
        # Only the words whose second choice costs least can change in the n best texts.
        cheapest = []
        for _ in range(min(self.n - 1, len(cost))):
            if (least := min(cost)) < np.inf:
                cheapest.append(cost.index(least))
                cost[cheapest[-1]] = np.inf
        lists = {}
        for i in cheapest:
            if (word := words[i]) not in self.paths:
                self.paths[word] = self.word(word)
            lists[i] = self.paths[word]
        best: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for i in cheapest:
            more = [(c + lists[i][0][0] - s, (*changes, (i, k))) for c, changes in best for k, (s, _) in enumerate(lists[i]) if k]
            best = heapq.nsmallest(self.n, best + more)
        out = []
        for lost, changes in best:
            for i, k in changes:
                base[i] = lists[i][k][1]
            out.append((score - lost, b"".join(base)))
            for i, _ in changes:
                base[i] = lists[i][0][1]
        return out

    def choices(self, text: str, words: list[str] | None = None) -> list[Choice]:
        """Number, score, pieces, checksum, whether decoding gives the text back, and ids of the best segmentations."""
        found = self.text(text) if words is None else self.joined(words)
        return [(k, score, len(ids) // 4, zlib.crc32(ids), self.decode(ids) == text, ids) for k, (score, ids) in enumerate(found)]

    def all_choices(self, texts: list[str]) -> Iterator[list[Choice]]:
        """The choices of each text, with the new words of many texts learned together."""
        lot, size = [], 0
        for i, text in enumerate(texts):
            lot.append((text, self.split(text)))
            size += len(text)
            if size > LOT_CHARACTERS or i == len(texts) - 1:
                self.learn(set().union(*[words for _, words in lot]))
                for one in lot:
                    yield self.choices(*one)
                lot, size = [], 0

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation."""
        return self.processor.decode(np.frombuffer(ids, "<i4"))


def segmenter(model: bytes, n: int) -> Segmenter:
    """The task process's segmenter, kept between tasks."""
    key = zlib.crc32(model), n
    if key not in _segmenters:
        _segmenters.clear()
        _segmenters[key] = Segmenter(model, n)
    return _segmenters[key]


def best_segmentations(docs: DataFrame, model_path: str, n: int = 3, with_ids: bool = True) -> DataFrame:
    """The ``n`` best segmentations of every whole text, one row each.

    Returns doc_id, choice (0 is the best), score (sum of the pieces' scores),
    n_pieces, ids_crc32 (ids as little-endian unsigned 32-bit numbers), exact
    (decoding this segmentation gives the text back) and, if asked for, ids.  A
    text with fewer segmentations has fewer rows; null and empty text have one
    without pieces.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = segmenter(model, n)
        for batch in (whole.slice(at, TEXTS) for whole in batches for at in range(0, whole.num_rows, TEXTS)):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            rows = [(i, *choice) for i, found in enumerate(search.all_choices(texts)) for choice in found]
            row, choice, score, size, crc, exact, ids = zip(*rows) if rows else [()] * 7
            arrays = [
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(choice, pa.int32()), pa.array(score, pa.float64()),
                pa.array(size, pa.int64()), pa.array(crc, pa.int64()), pa.array(exact, pa.bool_()),
            ]
            names = ["doc_id", "choice", "score", "n_pieces", "ids_crc32", "exact"]
            if with_ids:
                ends = np.cumsum([0, *size], dtype=np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = "doc_id long, choice int, score double, n_pieces long, ids_crc32 long, exact boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema + ", ids array<int>" * with_ids)
