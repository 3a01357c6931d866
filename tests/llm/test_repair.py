"""Least-cost repairs against a search that tries every edit, on made-up conversations."""

import hashlib
import random
import re

import pytest

from heatgrid.llm import repair
from heatgrid.llm.repair import conversation_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place int, audit string"


def cheapest(rows):
    """All edits, turn by turn, with inserts anywhere: {(turns done, shape): least (cost, audit, lines)}."""
    shapes = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    best = {"": (0, "", ())}

    def inserted(best):
        for _ in range(4):
            for shape, (cost, audit, lines) in list(best.items()):
                for role in ("user", "assistant"):
                    to = shapes[shape].get(role[0])
                    new = cost + 5, audit + "I", (*lines, f"{role}:")
                    if to and (to not in best or new[:2] < best[to][:2]):
                        best[to] = new
        return best

    for role, text, fault in rows:
        best, after = inserted(best), {}
        for shape, (cost, audit, lines) in best.items():
            options = [(shape, 2, "D", ())]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                options.append((shapes[shape].get(role[:1]), extra, "K", (f"{role}:{text}",)))
                options += [(shapes[shape].get(r[0]), extra + 1, "R", (f"{r}:{text}",)) for r in ("user", "assistant")]
            for to, price, edit, line in options:
                new = cost + price, audit + edit, lines + line
                if to is not None and (to not in after or new[:2] < after[to][:2]):
                    after[to] = new
        best = after
    best = inserted(best)
    return min((best[x] for x in ("", "a") if x in best), key=lambda x: x[:2])


def plain(turns):
    out = []
    for conv_id in {t[0] for t in turns}:
        rows = sorted(((t, r or " ", x or " ") if x != "" else (t, r or " ", "") for c, t, r, x in turns if c == conv_id),
                      key=lambda x: (x[0] is not None, x[0] or 0, x[1:]))
        seen, faults = set(), []
        for _, role, text in rows:
            body = text.strip(" \t\n\v\f\r")
            faults.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
            seen.add((role, text))
        numbers = [t for t, _, _ in rows if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        cost, audit, lines = cheapest([(r, x, f) for (_, r, x), f in zip(rows, faults)])
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        out.append((conv_id, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest))
    return sorted(out)


def made_up(seed, count, length):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    texts = ["Yes.", "No!", "Why? ", "and then", "", None, " \t", "Ok.\n", "éa."]
    rows = []
    for conv_id in range(count):
        for turn in range(rng.randrange(1, length)):
            text = rng.choice(texts)
            rows.append((conv_id, rng.choice([turn, turn, turn, None]), rng.choice(roles), f"{turn}{text}" if text and rng.random() < 0.7 else text))
    return rows


@pytest.mark.parametrize("piece", [repair.PIECE, 3])
def test_equals_trying_every_edit(spark, monkeypatch, piece):
    monkeypatch.setattr(repair, "PIECE", piece)
    turns = made_up(1, 150, 9) + [(1000 + c, *rest) for c, *rest in made_up(2, 6, 40)]
    table = spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA)
    assert sorted(map(tuple, conversation_repairs(table).collect())) == plain(turns)


def test_conversations_without_turns(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi.", 1, "x"), (None, 0, "user", "Hi.", 1, "x")], SCHEMA)
    empty = hashlib.sha256(b"").hexdigest()
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repairs(table, ids).collect()}
    assert found == {1: (0, 0, 0, 0, 0, 2, "D", empty), 2: (0, 0, 0, 0, 0, 0, "", empty)}
    assert conversation_repairs(table.limit(0)).collect() == []


def test_edits_give_allowed_roles():
    for letters in ("suaua", "uu", "aa", "sxU-a", "-", "A", "ss"):
        ways = repair.lightest([*map(repair.turn_ways, letters), repair.end_ways()], [repair.START])
        (cost, audit), = ways.values()
        assert re.fullmatch("[KRDI]*", audit) and cost >= 0
