"""Hardware differences, line formats, temperature levels and dated regions against plain code, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from heatgrid.operators import hardware_diff, levels, templates


def plain_differences(rows):
    """The rules applied node by node on whole trees."""
    trees = defaultdict(lambda: defaultdict(set))
    for enm, ne, kind, ldn, attrs in rows:
        node = trees[kind, enm, ne]
        if "," in ldn:
            node[ldn.split(",", 1)[1]].update({attrs.get("productName")} - {None})
    out = []
    for (kind, enm, ne), tree in trees.items():
        group = [t for (k, *_), t in trees.items() if k == kind]
        having = Counter(p for t in group for p in t)
        usual = {p for p, n in having.items() if 2 * n > len(group)}
        whole = {(p, "missing", None) for p in usual - set(tree)} | {(p, "extra", None) for p in set(tree) - usual}
        changed = set()
        for path in usual & set(tree):
            shown = Counter(x for t in group if path in t for x in t[path])
            changed |= {(path, "differs", x) for x, n in shown.items() if 2 * n > having[path] and x not in tree[path]}
        out += [(kind, enm, ne, *d) for d in whole | changed if not any(d[0].startswith(w[0] + ",") for w in whole)]
    return sorted(out, key=str)


def test_hardware_differences(spark):
    rng = random.Random(4)
    paths = ["Equipment=1", "Equipment=1,Unit=1", "Equipment=1,Unit=1,Port=1", "Equipment=1,Unit=10", "Fan=1", "Fan=1,Part=2"]
    rows = []
    for n in range(25):
        kind = rng.choice(["RBS", "ERBS"])
        rows.append(("m1", f"N{n}", kind, f"ManagedElement=N{n}", {}))
        for path in paths:
            if rng.random() < 0.7:
                attrs = {"productName": rng.choice(["A", "A", "A", "B", None])}
                rows += [("m1", f"N{n}", kind, f"ManagedElement=N{n},{path}", attrs)] * rng.randint(1, 2)
    snapshot = spark.createDataFrame([(e, n, k, ldn, "x", a) for e, n, k, ldn, a in rows], "enm string, ne string, ne_type string, ldn string, mo_class string, attrs map<string,string>")
    assert sorted(map(tuple, hardware_diff.mo_subtree_diff(snapshot).collect()), key=str) == plain_differences(rows)


def plain_templates(rows, most=10):
    lines = [(kind, i, slot, [None if re.search("[0-9]", w) else w for w in re.findall("[^ \t]+", line)]) for i, slot, kind, text in rows for line in re.split("[\r\n]", text)]
    lines = [x for x in lines if x[3]]
    seen = defaultdict(set)
    for kind, _, _, words in lines:
        for place, word in enumerate(words[1:], 1):
            seen[kind, len(words), words[0], place].add(word)
    found = defaultdict(list)
    for kind, i, slot, words in lines:
        opened = [None if p and len(seen[kind, len(words), words[0], p]) > most else w for p, w in enumerate(words)]
        shown = [w or "<*>" for p, w in enumerate(opened) if w or not p or opened[p - 1]]
        found[kind, " ".join(shown)].append((i, slot))
    return sorted((*k, len(v), len({i for i, _ in v}), min(s for _, s in v), max(s for _, s in v)) for k, v in found.items())


def test_line_formats(spark):
    rng = random.Random(8)
    names = [f"name{chr(97 + i)}" for i in range(12)]
    rows = []
    for i in range(60):
        lines = [f"Temp: {rng.randint(20, 60)} {rng.randint(20, 60)} C", "Temp: n/a C", f"Node\t {rng.choice(names)} up", f"{i} one", "", " \t", f"User {rng.choice(names[:10])} in"]
        rows.append((i, dt.datetime(2026, 11, 15, i % 24), rng.choice(["DUS", "TCU"]), rng.choice(["\n", "\r\n"]).join(rng.sample(lines, 4))))
    rows += [(100 + i, dt.datetime(2026, 11, 16), "DUW", f"Node {n} up") for i, n in enumerate(names)]
    captures = spark.createDataFrame(rows, "capture_id long, slot timestamp, du_type string, text string")
    assert sorted(map(tuple, templates.capture_templates(captures).collect())) == plain_templates(rows)


def test_segments_equal_trying_all_cuts():
    rng = np.random.default_rng(2)
    for _ in range(150):
        n = int(rng.integers(1, 9))
        values = np.round(rng.normal(0, 1.5, n) + 4 * (np.arange(n) > rng.integers(0, n)), 1)
        totals = []
        for k in range(n):
            for cuts in combinations(range(1, n), k):
                parts = np.split(values, cuts)
                totals.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + k, k, [0, *cuts]))
        least = min(t[0] for t in totals)
        equal = [t for t in totals if t[0] <= least + 1e-9]
        found = levels.segment_starts(values, 1.0)
        assert found in [t[2] for t in equal if t[1] == min(e[1] for e in equal)]


def test_change_points(spark):
    day = dt.date(2026, 11, 1)
    means = [40.0, 40.5, 41.0, 50.0, 51.0, 99.0]
    rows = [(day + dt.timedelta(days=2 * i), "m1", "N1", 3 if t == 99 else 90, t) for i, t in enumerate(means)] + [(day, "m1", "N2", 48, 20.0)]
    history = spark.createDataFrame(rows, "day date, enm string, ne string, slots long, mean_temperature double")
    at = lambda i: day + dt.timedelta(days=2 * i)
    assert sorted(map(tuple, levels.heat_change_points(history).collect())) == [
        ("m1", "N1", 1, at(0), at(2), 3, 40.5, None), ("m1", "N1", 2, at(3), at(4), 2, 50.5, 10.0), ("m1", "N2", 1, day, day, 1, 20.0, None),
    ]


def test_old_slots_keep_their_region(spark):
    hour = lambda h: dt.datetime(2026, 11, 9, h)
    heat = [(hour(9), "m1", "A1", 50.0), (hour(10), "m1", "A1", 40.0), (hour(9), "m2", "A1", 30.0), (hour(9), "m1", "B1", 20.0), (hour(9), "m1", "A1", None), (hour(22), "m1", "A1", 60.0)]
    site_max = spark.createDataFrame(heat, "slot timestamp, enm string, bs string, max_temperature double")
    changes = [("A1", "CNT", hour(0)), ("A1", "NEA", hour(10)), ("A1", None, hour(20))]
    got = levels.region_as_of(site_max, spark.createDataFrame(changes, "bs string, reg string, since timestamp")).collect()
    today, next_day = dt.date(2026, 11, 9), dt.date(2026, 11, 10)
    assert {tuple(r) for r in got} == {
        (today, "CNT", 2, 2, 50.0, 40.0, 1), (today, "NEA", 1, 1, 40.0, 40.0, 0), (today, None, 1, 1, 20.0, 20.0, 0), (next_day, None, 1, 1, 60.0, 60.0, 1),
    }
