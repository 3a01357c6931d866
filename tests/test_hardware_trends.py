"""Percentiles, twins, power fits and unit histories against plain code, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np

from heatgrid.operators import inventory, percentiles, trends

VALID = "slot timestamp, enm string, du_type string, ne string, bs string, temperature double, temperature_level int"
SNAPSHOT = "enm string, ne string, ne_type string, ldn string, mo_class string, attrs map<string,string>"
START = dt.datetime(2026, 11, 1, 21)  # midnight, local time


def valid(spark, heat):
    """Readings from (enm, ne, slot number) -> temperature, with a cooler and an equal copy of some."""
    rows = [(START + dt.timedelta(minutes=15 * s), enm, "BB", ne, ne, t, None) for (enm, ne, s), t in heat.items()]
    return spark.createDataFrame(rows + rows[::3] + [(*r[:5], r[5] - 9, None) for r in rows[::5] if r[5] is not None], VALID)


def test_weekly_percentiles_keep_their_error(spark, scratch):
    rng = random.Random(3)
    products = {"N0": ["A"], "N1": ["A", "B"], "N2": []}
    heat = {("m1", ne, s): round(rng.gauss(40, 9), 1) for ne in products for s in range(0, 96 * 10, 2) if ne != "N1" or not 200 < s < 500}
    units = [("m1", ne, "RBS", f"x,Unit={p}", "PlugInUnit", {"productName": p}) for ne, names in products.items() for p in names] * 2
    readings, snapshot = valid(spark, heat), spark.createDataFrame(units, SNAPSHOT)
    by_day = defaultdict(list)
    for (_, ne, s), t in heat.items():
        for product in products[ne] or [None]:
            by_day[dt.date(2026, 11, 2) + dt.timedelta(days=s // 96), product].append(t)
    points = 50
    got = percentiles.weekly_percentiles(percentiles.daily_summaries(readings, snapshot, points)).collect()
    assert {(r.day, r.product_name) for r in got} == set(by_day)
    for r in got:
        week = np.array([t for back in range(7) for t in by_day.get((r.day - dt.timedelta(days=back), r.product_name), [])])
        assert r.node_slots == len(week)
        assert r.p50 <= r.p95 <= r.p99
        for q, answer in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert (week < answer).mean() <= q + 2 / points and (week <= answer).mean() >= q

    store = percentiles.SummaryStore(spark, scratch)
    early = readings.where("slot < timestamp'2026-11-06 21:00:00'")
    store.add(early, snapshot)
    before = {tuple(r) for r in percentiles.weekly_percentiles(store.summaries.read()).collect()}
    store.add(readings.where("slot >= timestamp'2026-11-05 21:00:00'"), snapshot)  # one day again
    after = {tuple(r) for r in percentiles.weekly_percentiles(store.summaries.read()).collect()}
    at_once = percentiles.weekly_percentiles(percentiles.daily_summaries(readings, snapshot))
    assert before < after == {tuple(r) for r in at_once.collect()}


def plain_twins(heat):
    """Every node's candidates and their distances, from all pairs."""
    series = defaultdict(dict)
    for (enm, ne, s), t in heat.items():
        if t is not None:
            series[enm, ne][s] = t
    out = defaultdict(dict)
    for a, own in series.items():
        for b, other in series.items():
            shared = own.keys() & other.keys()
            if a != b and 2 * len(shared) >= len(own):
                out[a][b] = (len(shared), sum(abs(own[s] - other[s]) for s in shared) / len(shared))
    return out


def test_power_fit_equals_least_squares(spark):
    rng = random.Random(6)
    heat, units, nodes = {}, [], defaultdict(list)
    for n in range(40):
        ne, product = f"N{n}", rng.choice(["A", "B"])
        power = [rng.choice(["100", "150.5", "99.25"]) for _ in range(3)]
        heat |= {("m1", ne, s): round(sum(map(float, power)) / 9 + rng.gauss(0, 2), 1) for s in range(4)}
        if n % 10 == 9:
            power[1] = rng.choice(["-5", "", "1e3", "7."])
        path = "x,FieldReplaceableUnit="
        units.append(("m1", ne, "RBS", "x,Slot=1", "PlugInUnit", {"productName": product}))
        for i, p in enumerate(power):
            units.append(("m1", ne, "RBS", f"{ne}{path}RRU-{i}", "FieldReplaceableUnit", {}))
            units.append(("m1", ne, "RBS", f"{ne}{path}RRU-{i},EnergyMeter=1", "EnergyMeter", {"pmPowerConsumption": p}))
        if n % 10 != 9:
            nodes[product].append((sum(map(float, power)), np.mean([heat["m1", ne, s] for s in range(4)])))
    # One node without a product, and one without a meter.
    heat |= {("m1", "X", 0): 30.0, ("m1", "Y", 0): 31.0}
    units += [("m1", "X", "RBS", "Xx,A=RRU-1", "FieldReplaceableUnit", {}), ("m1", "X", "RBS", "Xx,A=RRU-1,EnergyMeter=1", "EnergyMeter", {"pmPowerConsumption": "5"})]
    units += [("m1", "Y", "RBS", "Yx,A=RRU-1", "FieldReplaceableUnit", {})]
    got = {r.product_name: tuple(r)[1:] for r in trends.power_heat_fit(valid(spark, heat), spark.createDataFrame(units * 2, SNAPSHOT)).collect()}
    assert got.pop(None) == (1, 5.0, 30.0, None, None, None)
    assert set(got) == set(nodes)
    for product, rows in nodes.items():
        p, t = np.array(rows).T
        slope, intercept = np.polyfit(p, t, 1)
        r2 = 1 - ((t - intercept - slope * p) ** 2).sum() / ((t - t.mean()) ** 2).sum()
        np.testing.assert_allclose(got[product], (len(rows), p.mean(), t.mean(), slope, intercept, r2), rtol=1e-7)


def test_unit_history(spark):
    rng = random.Random(7)
    days = [dt.date(2026, 11, d) for d in (1, 2, 4, 5, 9, 10)]
    held = {(day, f"s{u}", f"N{n}") for day in days[:-2] + days[-1:] for u in range(12) for n in range(2) if rng.random() < 0.5}
    rows = list(held) * 2 + [(day, s, "N0") for day in days for s in ("", "ND", None)]
    got = inventory.inventory_history(
        spark.createDataFrame(rows, "r_date date, serial_number string, network_element string"),
        spark.createDataFrame([(d,) for d in days] * 2, "r_date date"),
    )
    expected = set()
    for _, unit, node in held:
        at = [i for i, day in enumerate(days) if (day, unit, node) in held]
        for i in at:
            if i - 1 not in at:
                end = next(j for j in range(i, len(days)) if j + 1 not in at)
                after = end + 1 < len(days) and any(d == days[end + 1] and s == unit for d, s, _ in held)
                ending = "present" if end == len(days) - 1 else "moved" if after else "missing"
                expected.add((unit, node, days[i], days[end], end - i + 1, ending))
    result = [tuple(r) for r in got.collect()]
    assert set(result) == expected and len(result) == len(expected)
