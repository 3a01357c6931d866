"""The whole 15-minute job: from landed inputs to stored readings and the published report.

The job runs again and again on the same stores.  Each run works on the slots
present in its inputs and adds only those not stored yet: earlier reports,
ids and counts stay as they are.  Steps:

1. file side: match landed counter files to the manifest, read each path
   once, decode, quarantine unreadable files, list missing ones;
2. poll side: discover endpoints (DUW restricted to nodes whose slot holds
   the digital-unit product), refresh the endpoint cache, pair captures and
   read console temperatures;
3. merge: drop file readings of polled DUW nodes, add the polls, validate;
4. store each new slot once (first load wins), extend the dimensions;
5. rank, colour and publish the report of the new slots.

Rejected files, missing files and the audit's counts are kept per slot; a run
replaces those of the slots in its inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.functions.slots import SLOT_SECONDS
from heatgrid.operators import console as C
from heatgrid.operators import dimensions, manifest, readings, sinks
from heatgrid.operators import pmxml as P
from heatgrid.operators.positions import materialize
from heatgrid.operators.slotstore import SlotStore
from heatgrid.operators.report import REPORT_COLUMNS
from heatgrid.operators.store import PartitionedStore, VersionedTable
from heatgrid.plans.audit import stage_counts
from heatgrid.plans.console import ENDPOINT_SCHEMA
from heatgrid.plans.files import ingest_files
from heatgrid.plans.telemetry import SlotReport
from heatgrid.sources.register import site_region_load
from heatgrid.sources.tables import read_table, run_dir
from heatgrid.streaming.telemetry import REPORT_SCHEMA

MERGED_COLUMNS = ["slot", "enm", "du_type", "ne", "temperature", "temperature_level", "landed_at"]
LAG_MINUTES = 7


def merged_readings(
    decoded_files: DataFrame, endpoints: DataFrame, captures: DataFrame, mo_snapshot: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """File readings after precedence plus console readings, the paired polls, and the polled DUW endpoints.

    Polls carry no landing time and are stamped with the end of their slot.
    """
    duw = C.mo_scope_filter(endpoints, mo_snapshot)
    polled_kinds = endpoints.where(F.col("du_type") != "DUW").unionByName(duw)
    polls = C.poll_readings(C.poll_capture_join(polled_kinds, captures))
    ok_files = decoded_files.where(F.col("status") == "ok")
    kept_files = ok_files.join(duw.select("enm", "ne").distinct(), ["enm", "ne"], "left_anti")
    poll_rows = polls.where(F.col("status") == "ok").select(
        "slot", "enm", "du_type", "ne", "temperature",
        F.lit(None).cast("int").alias("temperature_level"),
        (F.col("slot") + F.make_dt_interval(secs=F.lit(SLOT_SECONDS))).alias("landed_at"),
    )
    merged = kept_files.select(*MERGED_COLUMNS).unionByName(poll_rows)
    return merged, polls, duw


def _keep_by_slot(rows: DataFrame, path: str) -> None:
    """Replace the slots of ``rows`` in a table kept by slot."""
    keyed = rows.withColumn("slot_key", F.unix_seconds("slot"))
    keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot_key").parquet(path)


def temperature_report_job(spark: SparkSession, root: str, base: str, now: dt.datetime | None = None) -> DataFrame:
    """Run the whole job over the inputs of ``root`` with its stores under ``base``.

    ``now`` is the time of the run.  A slot is due 22 minutes after its start.  The
    run handles every slot that is due and not stored yet, each with the files
    that had landed when it was due; files that landed later are lost.  So runs
    that were missed are made up for together, with the result that they would
    have had one after another.  Without ``now``, all slots and files count.

    Returns the report of the slots that this run added.
    """
    slots = SlotStore(spark, f"{base}/store")
    reports = PartitionedStore(spark, f"{base}/reports", REPORT_SCHEMA, ["slot_key"])
    files, captures = read_table(spark, root, "pm_files"), read_table(spark, root, "captures")
    handled = files.select("slot")
    if now is not None:
        due_at = F.col("slot") + F.make_dt_interval(secs=F.lit(SLOT_SECONDS), mins=F.lit(LAG_MINUTES))
        files, captures = (
            t.where(due_at <= F.lit(now)).join(slots.stored_slots(), "slot", "left_anti") for t in (files, captures)
        )
        handled = materialize(files.select("slot").union(captures.select("slot")).distinct(), "slots")
        if handled.isEmpty():
            return reports.read().limit(0).select(*REPORT_COLUMNS)
        files = files.where(F.col("landed_at") <= due_at)
    listed = manifest.pm_file_manifest(read_table(spark, root, "dir_listing"))
    decoded = materialize(ingest_files(files, listed), "decoded")
    _keep_by_slot(P.pm_file_rejects(decoded), f"{base}/rejects")
    _keep_by_slot(manifest.missing_pm_files(files, listed, handled), f"{base}/missing")

    cache = VersionedTable(spark, f"{base}/endpoints", ENDPOINT_SCHEMA)
    discovered = C.endpoint_parse(read_table(spark, root, "mo_exports"))
    endpoints = cache.write(C.endpoint_cache_refresh(cache.current(), discovered))
    merged, polls, duw = merged_readings(
        decoded, endpoints, captures, read_table(spark, root, "mo_snapshot")
    )
    merged = materialize(merged, "merged")
    valid = readings.reading_validate(merged, keep=("landed_at",))
    accepted = valid.where(F.col("status") == "ok").drop("status")
    # A timed run is one load of each of its slots, whenever its files landed.
    added = slots.write(accepted if now is None else accepted.withColumn("load_at", F.col("slot")))
    stored = materialize(readings.valid_readings(slots.rows_of(added)), "stored")

    nodes = VersionedTable(spark, f"{base}/nodes", dimensions.NODE_SCHEMA)
    sites = VersionedTable(spark, f"{base}/sites", dimensions.SITE_SCHEMA)
    regions = VersionedTable(spark, f"{base}/regions", dimensions.REGION_SCHEMA)
    new_nodes, new_sites = dimensions.node_and_site_insert(nodes.current(), sites.current(), stored)
    chain = SlotReport(
        spark,
        stored,
        regions.write(
            dimensions.site_region_merge(regions.current(), site_region_load(read_table(spark, root, "site_sheet")))
        ),
        known_nodes=nodes.write(new_nodes),
        known_sites=sites.write(new_sites),
    )
    report = materialize(chain.report(), "report")
    newest = stored.agg(F.max("slot")).first()[0]
    if newest is not None:
        run_ts = newest + dt.timedelta(seconds=SLOT_SECONDS, minutes=LAG_MINUTES)
        reports.overwrite_partitions(report.withColumn("slot_key", F.unix_seconds("slot")), spread_cols=["enm", "bs"])
        sinks.publish_report(report, run_ts, [(f"{base}/published", sinks.LAYOUTS[0])])
        slots.commit(added)
    _keep_by_slot(stage_counts(P.pm_readings(decoded), polls, duw, merged), f"{base}/audit")
    return report.orderBy("slot", "g_f_temperature")


def temperature_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole job with fresh stores under the shared folder."""
    return temperature_report_job(spark, root, run_dir(spark, "report_run"))


def published_reports(spark: SparkSession, base: str) -> DataFrame:
    """The reports of all runs on the stores under ``base``, each slot whole or not at all."""
    rows = PartitionedStore(spark, f"{base}/reports", REPORT_SCHEMA, ["slot_key"]).read()
    return rows.join(SlotStore(spark, f"{base}/store").stored_slots(), "slot", "left_semi").select(*REPORT_COLUMNS)


def report_run_series(spark: SparkSession, root: str) -> DataFrame:
    """The job run again and again on one lasting store; the reports of all runs.

    One regular run for the first slot is followed by two late ones that make
    up for half of the other slots each.  Every run is repeated, which changes nothing.
    """
    base = run_dir(spark, "report_series")
    tables = (read_table(spark, root, name).select("slot") for name in ("pm_files", "captures"))
    slots = sorted(r.slot for r in next(tables).union(next(tables)).distinct().collect())
    for slot in sorted({slots[0], slots[len(slots) // 2], slots[-1]}) if slots else []:
        for _ in range(2):
            temperature_report_job(spark, root, base, slot + dt.timedelta(seconds=SLOT_SECONDS, minutes=LAG_MINUTES))
    return published_reports(spark, base)
