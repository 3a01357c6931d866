"""Conversations mended at the least cost: kept, re-labelled, deleted and inserted turns that alternate again."""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from heatgrid.operators.positions import materialize, with_positions

#: Turns that are mended together, and pieces that are joined at a time.
PIECE = 256

#: What may follow: anything, a first user turn, an answer, or a further user turn.
START, OPENED, ASKED, ANSWERED = range(4)
#: Costs of the edits.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: A turn's letter if it must go; others are s, u, a or x, in upper case for a truncated text.
BAD = "-"

#: Lightest ways from one state to another: {(from, to): (cost, edits)}.
Ways = dict[tuple[int, int], tuple[int, str]]


def _after(state: int) -> int:
    """The state behind a user or assistant turn that is in its place."""
    return ANSWERED if state == ASKED else ASKED


@lru_cache(None)
def turn_ways(letter: str) -> Ways:
    """The ways to deal with one turn; turns are inserted right before one that stays, or at the end."""
    ways: Ways = {}
    for state in range(4):
        ways[state, state] = DELETE, "D"
        at, cost, edits = state, 0, ""
        while letter != BAD and len(edits) < 3:
            stays = cost + TRUNCATED * letter.isupper()
            wanted = "a" if at == ASKED else "u"
            options = [(stays + REROLE, edits + "R", _after(at))]
            if letter.lower() == wanted:
                options.append((stays, edits + "K", _after(at)))
            if letter.lower() == "s" and at == START:
                options.append((stays, edits + "K", OPENED))
            for price, text, to in options:
                ways[state, to] = min(ways.get((state, to), (price, text)), (price, text))
            at, cost, edits = _after(at), cost + INSERT, edits + "I"
    return ways


def end_ways() -> Ways:
    """The ways to end a conversation: as it is, or with the turns that it lacks."""
    return {(START, START): (0, ""), (ANSWERED, START): (0, ""), (ASKED, START): (INSERT, "I"), (OPENED, START): (2 * INSERT, "II")}


def lightest(steps: Sequence[Ways], starts: Sequence[int]) -> Ways:
    """The lightest way through all steps for each first and last state, by an agenda of derivations.

    An item says that the first k steps lead from one state to another.  It is
    derived from an item of k - 1 steps and a way of the k-th step; its weight,
    costs added and edits joined, is never less than theirs.  So the least item
    of the agenda is final when it is taken out, and equal costs go to the edits
    that come first in the alphabet.
    """
    found: Ways = {}
    exits = [[[(to, *way) for (origin, to), way in step.items() if origin == state] for state in range(4)] for step in steps]
    for start in starts:
        agenda: list[tuple[int, str, int, int]] = [(0, "", 0, start)]
        final = set()
        while agenda:
            cost, edits, k, state = heapq.heappop(agenda)
            if (k, state) in final:
                continue
            final.add((k, state))
            if k == len(steps):
                found[start, state] = cost, edits
                continue
            for to, price, text in exits[k][state]:
                if (k + 1, to) not in final:
                    heapq.heappush(agenda, (cost + price, edits + text, k + 1, to))
    return found


@lru_cache(1 << 16)
def _piece_ways(letters: str, first: bool, last: bool) -> tuple[list[int], list[int], list[int], list[str]]:
    steps = [turn_ways(x) for x in letters] + [end_ways()] * last
    ways = lightest(steps, [START] if first else range(4))
    return [a for a, _ in ways], [b for _, b in ways], [w[0] for w in ways.values()], [w[1] for w in ways.values()]


WAYS = ArrayType(StructType().add("origin", IntegerType()).add("to", IntegerType()).add("cost", LongType()).add("edits", StringType()))
_WAYS = pa.list_(pa.struct([("origin", pa.int32()), ("to", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))


def _listed(found: Ways) -> list[dict]:
    return [{"origin": a, "to": b, "cost": cost, "edits": edits} for (a, b), (cost, edits) in found.items()]


@lru_cache(1 << 14)
def _piece_ways(letters: str, first: bool, last: bool) -> list[dict]:
    steps = [turn_ways(x) for x in letters] + [end_ways()] * last
    return _listed(lightest(steps, [START] if first else range(4)))


@F.arrow_udf(WAYS)
def _ways_of_turns(letters: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    return pa.array(map(_piece_ways, *(c.to_pylist() for c in (letters, first, last))), _WAYS)


@F.arrow_udf(WAYS)
def _ways_of_pieces(pieces: pa.Array, first: pa.Array) -> pa.Array:
    """Ways through several pieces in a row, each given by its own ways."""
    out = []
    for steps, begins in zip(pieces.to_pylist(), first.to_pylist()):
        ways = [{(w["origin"], w["to"]): (w["cost"], w["edits"]) for w in step} for step in steps]
        out.append(_listed(lightest(ways, [START] if begins else range(4))))
    return pa.array(out, _WAYS)


def _in_order(value: str) -> Column:
    """A column's values in a group, by place."""
    return F.transform(F.sort_array(F.collect_list(F.struct("place", value))), lambda x: x[value])


def examined(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their place, from 1, and their fault.

    A turn's fault is the first that holds: ``blank``, ``duplicate`` (role and
    text stood earlier) or ``truncated`` (the text doesn't end in ``.!?``).
    Turns are in order of turn, nulls first; equal ones by role and text.  A null
    role or text counts as one space.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    placed = with_positions(rows, ["conv_id"], order, "place")
    same = ["conv_id", "role", F.sha2("text", 256)]
    firsts = placed.groupBy(*same).agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("first"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (
        F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    )
    return placed.join(firsts, ["conv_id", "place"], "left").withColumn("fault", fault).drop("first")


def lightest_repairs(turns: DataFrame) -> DataFrame:
    """(conv_id, cost, audit) for every conversation of examined turns.

    ``audit`` holds the initials of the edits in order: Keep, Rerole, Delete,
    Insert.  Long conversations are mended in pieces of 256 turns, for every state
    in which a piece may begin; then 256 pieces at a time are joined, until one is left.
    """
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), BAD).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    piece = F.floor((F.col("place") - 1) / PIECE)
    rows = turns.select("conv_id", "place", piece.alias("piece"), letter.alias("letter"))
    sizes = rows.groupBy("conv_id").agg(F.max("piece").alias("last"))
    pieces = rows.groupBy("conv_id", "piece").agg(F.concat_ws("", _in_order("letter")).alias("letters")).join(sizes, "conv_id")
    ways = _ways_of_turns("letters", F.col("piece") == 0, F.col("piece") == F.col("last"))
    pieces = materialize(pieces.select("conv_id", "piece", ways.alias("ways")), "pieces")
    while (pieces.agg(F.max("piece")).first()[0] or 0) > 0:
        grouped = pieces.select("conv_id", F.col("piece").alias("place"), "ways", F.floor(F.col("piece") / PIECE).alias("piece"))
        joined = grouped.groupBy("conv_id", "piece").agg(_in_order("ways").alias("steps"))
        pieces = materialize(joined.select("conv_id", "piece", _ways_of_pieces("steps", F.col("piece") == 0).alias("ways")), "pieces")
    return pieces.select("conv_id", F.col("ways")[0]["cost"].alias("cost"), F.col("ways")[0]["edits"].alias("audit"))


PLANNED = "conv_id long, place long, part int, edit string, expected string"
_PLANNED = pa.schema([
    ("conv_id", pa.int64()), ("place", pa.int64()), ("part", pa.int32()), ("edit", pa.string()), ("expected", pa.string())
])


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit of each audit but the deletions, with the role that is due there."""
    for batch in batches:
        rows = []
        for conv_id, audit in zip(*(c.to_pylist() for c in batch.columns)):
            # An odd number of turns begins with the system's.
            number, place, part = -((len(audit) - audit.count("D")) % 2), 1, 0
            for edit in audit:
                if edit != "D":
                    rows.append((conv_id, place, part, edit, "assistant" if number % 2 else "user"))
                    number += 1
                place, part = (place, part + 1) if edit == "I" else (place + 1, 0)
            if len(rows) > 1 << 15:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PLANNED.types)], schema=_PLANNED)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PLANNED.types)], schema=_PLANNED)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of mended conversations: conv_id, place, part, edit, role, text.

    An inserted turn has an empty text and the place of the turn before which
    it stands (at the end, the next free place); ``part`` orders turns of one place.
    """
    edits = repairs.select(F.col("conv_id").cast("long"), "audit").mapInArrow(_planned, PLANNED)
    rows = edits.join(turns.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("expected"))
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return rows.select("conv_id", "place", "part", "edit", role.alias("role"), text.alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, taken in one after the other."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            line = f"{role}:{text}".encode()
            if conv_id == current:
                digest.update(b"\n" + line)
            else:
                done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256(line)
        done = [x for x in done if x[0] is not None]
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([x[0] for x in done], pa.int64()), "digest": pa.array([x[1] for x in done], pa.string())})
    if current is not None:
        yield pa.RecordBatch.from_pydict({"conv_id": [current], "digest": [digest.hexdigest()]})


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and what mends it at the least cost.

    Returns conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated (turns with that fault), illegal (neighbours
    whose roles can't follow each other), cost, audit and repaired_sha256 (of the
    mended ``role:text`` lines).  A mended conversation is empty, or an optional
    system turn and then user and assistant turns in pairs.

    ``conversations`` may list more conv_ids; those without turns have zeros and
    an empty audit.  Rows without conv_id are left out.  Nulls elsewhere: see
    ``examined``.  Other columns are ignored; no rows give no rows.
    """
    ids = (turns if conversations is None else conversations).select("conv_id").where("conv_id is not null").distinct()
    turns = materialize(examined(turns), "examined")
    repairs = materialize(lightest_repairs(turns), "repairs")
    initial = F.substring("role", 1, 1)
    following = turns.select("conv_id", (F.col("place") - 1).alias("place"), initial.alias("next"))
    pair = F.concat(initial, F.col("next"))
    count = lambda condition: F.coalesce(F.count_if(condition), F.lit(0))
    faults = turns.join(following, ["conv_id", "place"], "left").groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        count(F.col("next").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
    )
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = repaired_turns(turns, repairs).repartition(parts, "conv_id").sortWithinPartitions("conv_id", "place", "part")
    digests = lines.select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, digest string")
    out = ids.join(faults, "conv_id", "left").join(repairs, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return out.select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
