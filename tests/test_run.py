"""The whole job on one lasting store, and publication beside earlier reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from heatgrid.plans.run import temperature_report_job


def test_second_run_adds_its_slots_and_changes_nothing_else(spark, small, scratch):
    """The newest slots of the inputs are held back from the first run."""
    slots = sorted(r.slot for r in spark.read.parquet(f"{small}/captures.parquet").select("slot").distinct().collect())
    held = slots[-2]
    for name in ("dir_listing", "mo_exports", "mo_snapshot", "site_sheet", "pm_files", "captures"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        if "slot" in table.columns:
            table = table.where(F.col("slot") >= F.lit(slots[-5]))
        table.write.parquet(f"{scratch}/all/{name}.parquet")
        (table.where(F.col("slot") < F.lit(held)) if "slot" in table.columns else table).write.parquet(f"{scratch}/early/{name}.parquet")
    base = f"{scratch}/stores"
    first = {(r.slot, r.enm, r.ne): r.id for r in temperature_report_job(spark, f"{scratch}/early", base).collect()}
    second = {(r.slot, r.enm, r.ne): r.id for r in temperature_report_job(spark, f"{scratch}/all", base).collect()}
    assert {s for s, *_ in first} == set(slots[-5:-2]) and {s for s, *_ in second} == set(slots[-2:])
    ids = {key[1:]: i for key, i in first.items()}
    assert all(ids.get(key[1:], i) == i for key, i in second.items())
    published = spark.read.option("recursiveFileLookup", True).option("header", True).csv(f"{base}/published")
    assert {r[0][:16] for r in published.select("slot").distinct().collect()} == {f"{s:%Y-%m-%dT%H:%M}" for s in slots[-5:]}
    assert temperature_report_job(spark, f"{scratch}/all", base).isEmpty()
