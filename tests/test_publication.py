"""Named reports in dated folders, and runs of the 15-minute job by the clock."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from heatgrid.operators.inventory import INVENTORY_COLUMNS, inventory_rows
from heatgrid.plans import inventory
from heatgrid.plans.run import published_reports, temperature_report_job


def test_every_inventory_run_is_published_to_all_roots(spark, small):
    exports = spark.read.parquet(f"{small}/mo_exports.parquet")
    expected = Counter(map(tuple, inventory_rows(exports).select(*INVENTORY_COLUMNS).collect()))
    held = {}
    for r in inventory.inventory_publish(spark, small).collect():
        held.setdefault(tuple(r)[:3], Counter())[tuple(r)[3:]] += 1
    months = {"20261130090000": "2026/11", "20261130233000": "2026/11", "20261201001000": "2026/12"}
    places = {(root, "" if root == "local" else month, f"{t}_sn_report") for root in ("local", "group", "shared") for t, month in months.items()}
    assert set(held) == places
    assert all(rows == expected for rows in held.values())


def test_missed_runs_are_made_up_for(spark, small, scratch):
    """Three runs, each repeated, give the reports of one late run; files that landed late are lost."""
    slots = sorted(r.slot for r in spark.read.parquet(f"{small}/captures.parquet").select("slot").distinct().collect())[-3:]
    for name in ("dir_listing", "mo_exports", "mo_snapshot", "site_sheet", "pm_files", "captures"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        (table.where(F.col("slot") >= F.lit(slots[0])) if "slot" in table.columns else table).write.parquet(f"{scratch}/in/{name}.parquet")
    due = dt.timedelta(minutes=22)
    after = []
    for slot in slots:
        for _ in range(2):
            temperature_report_job(spark, f"{scratch}/in", f"{scratch}/each", slot + due)
            after.append(Counter(map(tuple, published_reports(spark, f"{scratch}/each").collect())))
        assert after[-1] == after[-2] and {r[0] for r in after[-1]} == set(slots[: len(after) // 2])
    assert all(not early - late for early, late in zip(after, after[1:]))
    temperature_report_job(spark, f"{scratch}/in", f"{scratch}/late", slots[-1] + due)
    late = Counter(map(tuple, published_reports(spark, f"{scratch}/late").collect()))
    assert late == after[-1]
    files = spark.read.parquet(f"{scratch}/in/pm_files.parquet").where("du_type = 'BB'")
    node = F.regexp_extract("path", "ManagedElement=([^/]+)/", 1)
    lost = files.groupBy("slot", "enm", node.alias("ne")).agg(F.min("landed_at").alias("at")).where(F.col("at") > F.col("slot") + F.expr("INTERVAL 22 MINUTES"))
    assert not {(r.slot, r.enm, r.ne) for r in lost.collect()} & {(r[0], r[4], r[5]) for r in late if r[6] == "BB"}
