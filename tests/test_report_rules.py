"""Every rule between landed data and the slot report, on made-up rows that break it."""

from __future__ import annotations

import datetime as dt
import random

from heatgrid.operators import inventory, ranking, readings, report
from heatgrid.plans.audit import stage_counts

T1, T2 = dt.datetime(2026, 11, 15, 12), dt.datetime(2026, 11, 15, 22)
ENDPOINT = "du_type string, enm string, ne string, ip string"
READING = "file_id long, slot timestamp, enm string, du_type string, ne string, temperature double, temperature_level int, status string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_audit_counts_each_stage_by_slot(spark):
    files = spark.createDataFrame(
        [(1, T1, "m1", "DUW", "MS0001", 30.0, None, "ok"), (2, T1, "m1", "DUW", "MS0001", None, None, "rejected"), (3, T2, "m1", "DUW", "MS0002", 9.0, None, "ok")], READING
    )
    polls = spark.createDataFrame([(T1, "failed"), (T1, "ok"), (T1, "ok")], "slot timestamp, status string")
    polled = spark.createDataFrame([("DUW", "m1", "MS0001", "1")] * 2, ENDPOINT)
    stored = spark.createDataFrame([(T2, "m1", "XX", "MS0001", 1.0, None), (T2, "m1", "BB", "MS0001", None, None)], "slot timestamp, enm string, du_type string, ne string, temperature double, temperature_level int")
    assert rows(stage_counts(files, polls, polled, stored)) == sorted(
        [(T1, "file", "ok", 1), (T1, "file", "rejected", 1), (T2, "file", "ok", 1), (T1, "poll", "failed", 1), (T1, "poll", "ok", 2),
         (T1, "precedence", "dropped", 1), (T2, "validate", "bad_type", 1), (T2, "validate", "ok", 1)], key=str
    )


def test_inventory_keeps_repeats_of_both_shapes(spark):
    flat = "MS0001|x|Aux|RRU 22|20200101|RRUS|KRC1|R1A|S1"
    lines = [("m1", inventory.FLAT_QUERY, flat), ("m2", inventory.FLAT_QUERY, flat), ("m1", "other", flat)]
    got = rows(inventory.inventory_rows(spark.createDataFrame(lines, "enm string, query string, line string")))
    assert got == [("MS0001", "Aux RRU 22", "S1", "20200101", "KRC1", "RRUS", "R1A")] * 2


KINDS = {"overall": None, "level": "bb", "bb": "bb", "duw": "duw", "tcu": "tcu", "dus": "dus"}


def plain_positions(sites, regions):
    """Twelve positions per site: by presence, metric (NULLs last), bs and enm; then by region in front of that."""
    out = {site: {} for site in sites}
    for name, kind in KINDS.items():
        def order(site):
            bs, enm = site[1], site[0]
            has = kind is None or sites[site][f"has_{kind}"]
            value = sites[site][{"overall": "max_temperature", "level": "max_level"}.get(name, f"max_{name}")]
            return (not has, value is None, -(value or 0), bs, enm)
        ordered = sorted(sites, key=order)
        by_region = sorted(ordered, key=lambda site: regions.get(site[1]) or "")
        for place, site in enumerate(ordered, 1):
            out[site][f"p_{name}"] = place
        for place, site in enumerate(by_region, 1):
            out[site][f"r_{name}"] = place
    return out


def test_report_holds_the_positions_of_each_site(spark):
    rng = random.Random(9)
    valid = []
    for n in range(90):
        kind = rng.choice(["BB", "DUW", "TCU", "DUS"])
        t = None if kind == "BB" and rng.random() < 0.3 else float(rng.randint(30, 36))
        valid.append((T1, f"m{rng.randint(1, 2)}", kind, f"N{n}", f"MS{rng.randint(0, 14):04}", t, rng.randint(1, 3) if kind == "BB" else None))
    valid = spark.createDataFrame(valid, "slot timestamp, enm string, du_type string, ne string, bs string, temperature double, temperature_level int")
    regions = {f"MS{i:04}": rng.choice(["CNT", "SEA", None]) for i in range(12)}
    maxima = ranking.site_max_temperature(valid)
    places = ranking.long_positions(maxima, spark.createDataFrame(list(regions.items()), "bs string, reg string"))
    sites = {(r.enm, r.bs): r.asDict() for r in maxima.collect()}
    expected = plain_positions(sites, regions)
    ids = {site: i for i, site in enumerate(sites, 100)}
    site_ids = spark.createDataFrame([(*site, i) for site, i in ids.items()], "enm string, bs string, group_id long")
    matrix = ranking.rank_matrix(places, site_ids)
    got = {(r.enm, r.bs): r.asDict() for r in matrix.collect()}
    assert got.keys() == expected.keys()
    for site, held in got.items():
        assert held["group_id"] == ids[site]
        assert {c: held[c] for c in ranking.MATRIX_COLUMNS} == expected[site]

    # The region is the one entered last; a node without an entry keeps its row.
    nodes = valid.where("ne <> 'N0'").selectExpr("enm", "bs", "ne", "cast(substr(ne, 2) as bigint) id")
    history = spark.createDataFrame([(1, "MS0000", "OLD"), (3, "MS0000", "NEW"), (2, "MS0000", "MID")], "id long, bs string, reg string")
    enriched = readings.reading_enrich(valid, nodes, site_ids, history)
    colors = matrix.selectExpr("slot", "enm", "bs", "cast(p_overall % 25 + 1 as int) color")
    whole = report.temperature_report(enriched, report.site_report_info(matrix, colors))
    shown = report.report_format(whole).collect()
    assert sorted(r.ne for r in shown) == sorted(r.ne for r in valid.collect())
    for r in shown:
        places = expected[r.enm, r.bs]
        assert r.id == (None if r.ne == "N0" else int(r.ne[1:]))
        assert r.reg == ("NEW" if r.bs == "MS0000" and r.ne != "N0" else None)
        assert [r[c] - 100_000 for c in report.RANK_COLUMNS] == [places[p] for p in report.RANK_COLUMNS.values()]
        assert (r.slot_label, r.color, r.fill) == ("20261115.1500", places["p_overall"] % 25 + 1, report.FILLS[places["p_overall"] % 25])
