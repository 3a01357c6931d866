"""Resolution of "not modified" records; all records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from heatgrid.llm import revisits
from heatgrid.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id string, url string, captured_at timestamp, revisit boolean, headers map<string,string>, payload_digest string, page string"


def at(minute: float) -> dt.datetime:
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_canonical_url(spark):
    same = ["http://www.A.org/x/", "https://a.org:443/x#top", "a.org/x?utm_source=f&gclid=1", " https://A.org/x "]
    rows = spark.createDataFrame([(u,) for u in [*same, "https://a.org/x?b=2&a=1", "a.org/x?a=1&b=2#", None, "", "a.org/x?ref=v2"]], "u string")
    got = [r.c for r in rows.select(canonical_url(F.col("u")).alias("c")).collect()]
    assert got == ["a.org/x"] * 4 + ["a.org/x?a=1&b=2"] * 2 + [None, "", "a.org/x?ref=v2"]


def test_validators_and_headers(spark):
    rows = [
        ("r1", "http://a.org/x", at(0), False, {"ETag": '"1"', "Content-Type": "text/html", "Date": "old"}, "d1", None),
        ("r2", "https://www.a.org/x/", at(200), False, {"ETag": '"2"', "Content-Length": "9"}, "d2", None),
        ("v1", "a.org/x", at(100), True, {"etag": 'W/"1"', "date": "new", "content-length": "0"}, None, None),
        ("v2", "a.org/x", at(200), True, {"etag": '"1"'}, "d1", None),
        ("v3", "a.org/x", at(201), True, {"etag": '"1"'}, None, None),
        ("v4", "b.org", at(201), True, None, None, None),
        ("v5", None, at(201), True, {}, "d", None),
        ("v6", "a.org/x", None, True, {}, None, None),
    ]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: (r.refers_to, r.status) for k, r in got.items()} == {
        "v1": ("r1", "resolved"), "v2": ("r1", "resolved"), "v3": ("r2", "changed"),
        "v4": (None, "missing"), "v5": (None, "missing"), "v6": (None, "missing"),
    }
    assert got["v1"].headers == {"etag": 'W/"1"', "date": "new", "content-type": "text/html"}
    assert (got["v1"].payload_digest, got["v3"].payload_digest) == ("d1", None)


def test_latest_earlier_equals_a_search(spark):
    rng = random.Random(8)
    rows = [(f"{i:03}", f"h{rng.randint(0, 2)}.org/", at(rng.choice([rng.randint(0, 400), 60, 120])), rng.random() < 0.5, {}, None, None) for i in range(300)]
    got = {r.record_id: r.refers_to for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {}
    for r in rows:
        if r[3]:
            earlier = [(o[2], o[0]) for o in rows if not o[3] and o[1] == r[1] and o[2] < r[2]]
            want[r[0]] = max(earlier)[1] if earlier else None
    assert got == want
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_many_captures_within_an_hour_are_spread(spark, monkeypatch):
    monkeypatch.setattr(revisits, "RANGE", 7)
    sizes = []
    ranges = revisits.time_ranges

    def watched(moments):
        ranged = ranges(moments)
        sizes.extend(r["count"] for r in ranged.groupBy("page", "range").count().collect())
        return ranged

    monkeypatch.setattr(revisits, "time_ranges", watched)
    test_latest_earlier_equals_a_search(spark)
    rows = [(f"{i:03}", "a.org", at(i // 2 / 60), i % 10 > 0, {}, None, None) for i in range(200)]
    got = {r.record_id: r.refers_to for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {f"{i:03}": f"{i // 10 * 10:03}" if i % 10 > 1 else f"{i // 10 * 10 - 10:03}" if i > 9 else None for i in range(200) if i % 10}
    assert max(sizes) == 7
