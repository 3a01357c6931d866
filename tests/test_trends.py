"""Trend and hardware reports on small made-up rows."""

from __future__ import annotations

import datetime as dt

from heatgrid.operators import mo, trends

VALID = "slot timestamp, enm string, du_type string, ne string, bs string, temperature double, temperature_level int"


def at(day: int, quarter: int = 0) -> dt.datetime:
    return dt.datetime(2026, 11, day, 12) + dt.timedelta(minutes=15 * quarter)


def valid(spark, rows):
    return spark.createDataFrame([(slot, "m1", "BB", ne, ne, t, None) for slot, ne, t in rows], VALID)


def test_history_weighs_slots_alike(spark):
    rows = [(at(1), "MS0001", 50.0), (at(1), "MS0001", 40.0), (at(1), "MS0001", 50.0), (at(1, 1), "MS0001", 20.0), (at(1), "MS0002", None)]
    rows.append((dt.datetime(2026, 11, 1, 21), "MS0001", 10.0))  # already the next local day
    got = {(str(r.day), r.ne): tuple(r)[4:] for r in trends.node_temperature_history(valid(spark, rows)).collect()}
    assert got == {("2026-11-01", "MS0001"): (2, 50.0, 35.0, 1), ("2026-11-01", "MS0002"): (0, None, None, 0), ("2026-11-02", "MS0001"): (1, 10.0, 10.0, 0)}


def test_streaks_end_at_gaps(spark):
    ranks = [(at(1, q), "m1", "MS0001", 2 if q else 1) for q in (0, 1, 2, 3, 5, 6)] + [(at(1, 4), "m1", "MS0001", 6)]
    heat = [(slot, enm, bs, 60.0 + p) for slot, enm, bs, p in ranks]
    got = trends.site_hot_streak(
        spark.createDataFrame(ranks, "slot timestamp, enm string, bs string, position long"),
        spark.createDataFrame(heat, "slot timestamp, enm string, bs string, max_temperature double"),
    ).collect()
    assert [tuple(r) for r in got] == [("m1", "MS0001", at(1), at(1, 3), 4, 1, 62.0)]


def test_anomaly_takes_the_lower_middle_value(spark):
    days = {1: 10.0, 2: 20.0, 3: 21.0, 4: 40.0, 5: 28.0, 6: 27.0, 20: 99.0}
    got = trends.node_heat_anomaly(valid(spark, [(at(d), "MS0001", t) for d, t in days.items()])).collect()
    assert [(r.slot, r.usual, r.days, r.deviation) for r in got] == [(at(5), 20.0, 4, 8.0)]


SNAPSHOT = "enm string, ne string, ne_type string, ldn string, mo_class string, attrs map<string,string>"


def test_products_and_collections(spark):
    unit = "ManagedElement=x,Equipment=1,FieldReplaceableUnit="
    rows = [
        ("m1", "MS0001", "RBS", unit + "BB-1", "FieldReplaceableUnit", {"productName": "A"}),
        ("m1", "MS0001", "RBS", unit + "RRU-1", "FieldReplaceableUnit", {"productName": "no"}),
        ("m1", "MS0001", "RBS", "x,Slot=1", "Slot", {"productName": "B", "SerialNo": None, "other": "1"}),
        ("m1", "MS0001", "RBS", "x,Slot=10", "Slot", {"productName": "B", "myUniqueId": "7"}),
    ] * 2
    snapshot = spark.createDataFrame(rows, SNAPSHOT)
    heat = valid(spark, [(at(1), "MS0001", 50.0), (at(1, 1), "MS0001", 30.0), (at(1), "MS0002", 20.0), (at(1), "MS0003", None)])
    got = {tuple(r) for r in trends.hardware_heat_profile(heat, snapshot).collect()}
    assert got == {("A", 1, 2, 40.0, 50.0, 1), (None, 1, 1, 20.0, 20.0, 0)}
    found = {(r.collection, r.query, r.ldn, r.attribute, r.value) for r in mo.collection_query(snapshot).collect()}
    assert found == {("All_m1", "slot", "x,Slot=1", "productName", "B"), ("All_m1", "slot", "x,Slot=1", "SerialNo", None), ("All_m1", "unique", "x,Slot=10", "myUniqueId", "7")}


def test_vendor_is_the_last_one_named(spark):
    text = "| Temperature (C) | 9 |\n| Vendor Name | ACME |\n| Temperature (C) | 40 |\n| Temperature (C) | N/A |"
    dumps = spark.createDataFrame([("BB", None, "n1", text)] * 2, "product_name string, logical_name string, network string, text string")
    assert {tuple(r) for r in trends.module_vendor_heat(dumps).collect()} == {(None, 1, 1, 1, 9.0, 9.0), ("ACME", 2, 1, 1, 40.0, 40.0)}


def test_reconciled_units(spark):
    columns = "side string, network_element string, serial_number string, production_date string, product_number string, product_name string, product_revision string"
    rows = [("export", "n", "1", "d", None, "p", "r"), ("tree", "n", "1", "d", None, "p", "r"), ("export", "n", "2", "d", "", "p", "r"), ("tree", "n", "2", "d", None, "p", "r"), ("tree", "m", "1", None, None, None, None), ("export", "n", "ND", "d", "", "p", "r")]
    units = spark.createDataFrame(rows, columns)
    assert {(r.network_element, r.serial_number, r.status) for r in mo.reconciled(units).collect()} == {("n", "1", "same"), ("n", "2", "differs"), ("m", "1", "tree_only")}
    assert [tuple(r) for r in mo.unnumbered_units(units).collect()] == [("export", 1)]
