"""Stores: first write wins, crashes before the ledger, insert-only dimensions, daily inventory."""

from __future__ import annotations

import datetime as dt

from heatgrid.operators import dimensions
from heatgrid.operators.store import PartitionedStore, VersionedTable
from heatgrid.plans import inventory
from heatgrid.sources.register import site_region_load
from heatgrid.sources.tables import read_table

READINGS = (
    "slot timestamp, enm string, du_type string, ne string, temperature double, temperature_level int, "
    "bs string, landed_at timestamp"
)


def made_up_readings(spark):
    # Made-up readings: slot 12:00 has an on-time load and a late load; slot 12:15 one load with a repeat.
    s1, s2 = dt.datetime(2026, 11, 15, 12, 0), dt.datetime(2026, 11, 15, 12, 15)
    rows = [
        (s1, "m1", "BB", "MS0001", 40.0, 2, "MS0001", s1 + dt.timedelta(minutes=16)),
        (s1, "m1", "TCU", "MS0002", 30.0, None, "MS0002", s1 + dt.timedelta(minutes=17)),
        (s1, "m1", "TCU", "MS0002", 31.0, None, "MS0002", s1 + dt.timedelta(minutes=50)),
        (s2, "m1", "BB", "MS0001", None, None, "MS0001", s2 + dt.timedelta(minutes=16)),
        (s2, "m1", "BB", "MS0001", None, None, "MS0001", s2 + dt.timedelta(minutes=16)),
    ]
    return spark.createDataFrame(rows, READINGS)


def test_region_history_is_insert_only(spark, small, scratch):
    table = VersionedTable(spark, scratch, dimensions.REGION_SCHEMA)
    pairs = site_region_load(read_table(spark, small, "site_sheet"))
    first = table.write(dimensions.site_region_merge(table.current(), pairs))
    ids = {(r["bs"], r["reg"]): r["id"] for r in first.collect()}
    second = table.write(dimensions.site_region_merge(table.current(), pairs))
    assert {(r["bs"], r["reg"]): r["id"] for r in second.collect()} == ids
    third = table.write(dimensions.site_region_merge(table.current(), pairs.limit(0)))
    assert third.count() == len(ids) == len(set(ids.values()))
    assert table.versions() == [1, 2, 3]


def test_daily_inventory_is_stored_once(spark, small, scratch):
    day = dt.date(2026, 11, 15)
    exports = read_table(spark, small, "mo_exports")
    store = inventory.InventoryStore(spark, scratch)
    assert store.load_day(exports, day)
    rows = sorted(tuple(r) for r in store.day(day).collect())
    assert not store.load_day(exports, day)
    assert sorted(tuple(r) for r in store.day(day).collect()) == rows
    parsed = inventory.I.inventory_rows(exports).select(*inventory.I.INVENTORY_COLUMNS)
    assert rows == sorted((day, *r) for r in parsed.collect())
    empty_day = dt.date(2026, 11, 16)
    assert store.load_day(exports.limit(0), empty_day)
    assert store.loaded(empty_day) and store.day(empty_day).isEmpty()


def test_stores_leave_no_shuffle_files(spark, scratch):
    def held() -> int:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return files.mkString(" ").count("shuffle_")

    store = PartitionedStore(spark, scratch, "n long, k long", ["k"])
    before = held()
    store.overwrite_partitions(spark.range(1000).selectExpr("id n", "id % 3 k"))
    assert held() <= before and store.read().count() == 1000
