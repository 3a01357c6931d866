"""Inventory jobs: daily serial-number snapshots and managed-object extracts.

Each function takes a session and the folder of input tables.  The daily run
stores a snapshot per calendar day exactly once: rows are written to the
day's partition first, then the day enters the day ledger, so a crash in
between leaves the day unregistered and the next run rewrites it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.operators import inventory as I
from heatgrid.operators import mo, sinks
from heatgrid.operators.positions import materialize
from heatgrid.operators.store import Ledger, PartitionedStore
from heatgrid.sources.tables import read_table, run_dir

SNAPSHOT_SCHEMA = (
    "r_date date, network_element string, equipment string, serial_number string, production_date string, "
    "product_number string, product_name string, product_revision string"
)
DAY_LEDGER_SCHEMA = "r_date date"
REJECT_SCHEMA = "r_date date, enm string, query string, line string, reason string"
# Default parameters of the extracts when run over a tables folder.
DEFAULT_RUN_DATE = dt.date(2026, 11, 15)
# Run times (UTC) of the published inventory: twice in one local day, and just after the turn of the month.
DEFAULT_RUNS = (dt.datetime(2026, 11, 30, 6), dt.datetime(2026, 11, 30, 20, 30), dt.datetime(2026, 11, 30, 21, 10))


def _exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mo_exports")


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mo_snapshot")


def inventory_struct_parse(spark: SparkSession, root: str) -> DataFrame:
    """Inventory rows of export rows carrying a product-data struct."""
    return I.inventory_struct_parse(_exports(spark, root))


def inventory_flat_parse(spark: SparkSession, root: str) -> DataFrame:
    """Inventory rows of nine-field radio-unit export rows."""
    return I.inventory_flat_parse(_exports(spark, root))


def inventory_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Structured export rows with incomplete or malformed product data."""
    return I.inventory_rejects(_exports(spark, root))


def mo_export_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every export row of every server as a list of fields."""
    return I.mo_export_scan(_exports(spark, root))


def inventory_report(spark: SparkSession, root: str) -> DataFrame:
    """The day's inventory rows of both shapes, all servers and queries, before storage."""
    return I.inventory_rows(_exports(spark, root))


class InventoryStore:
    """Daily snapshots partitioned by r_date, a day ledger, rejects and text exports."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.snapshots = PartitionedStore(spark, f"{self.base}/snapshots", SNAPSHOT_SCHEMA, ["r_date"])
        self.rejects = PartitionedStore(spark, f"{self.base}/rejects", REJECT_SCHEMA, ["r_date"])
        self.ledger = Ledger(spark, f"{self.base}/ledger", DAY_LEDGER_SCHEMA)

    def loaded(self, r_date: dt.date) -> bool:
        return not self.ledger.keys().where(F.col("r_date") == F.lit(r_date)).isEmpty()

    def load_day(self, exports: DataFrame, r_date: dt.date) -> bool:
        """Store the day's inventory unless the day is in the ledger; True when it was stored.

        An empty day is stored too: it enters the ledger with no rows.
        """
        if self.loaded(r_date):
            return False
        day = F.lit(r_date).cast("date")
        rows = I.inventory_rows(exports).select(day.alias("r_date"), *I.INVENTORY_COLUMNS)
        self.rejects.overwrite_partitions(I.inventory_rejects(exports).select(day.alias("r_date"), "*"))
        self.snapshots.overwrite_partitions(rows, spread_cols=["network_element"])
        stored = self.day(r_date)
        export_lines(stored).write.mode("overwrite").text(f"{self.base}/text/{r_date:%Y%m%d}")
        self.ledger.append(self.spark.createDataFrame([(r_date,)], DAY_LEDGER_SCHEMA))
        return True

    def day(self, r_date: dt.date) -> DataFrame:
        rows = self.snapshots.read().where(F.col("r_date") == F.lit(r_date))
        return rows.select("r_date", *I.INVENTORY_COLUMNS)


def export_lines(snapshot: DataFrame) -> DataFrame:
    """The day's rows as pipe-joined text lines (the form people open in a spreadsheet)."""
    return snapshot.select(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("None")) for c in I.INVENTORY_COLUMNS]).alias("value"))


def inventory_daily(spark: SparkSession, root: str, store_dir: str, r_date: dt.date) -> DataFrame:
    """Load a day of inventory into the store under ``store_dir`` and return the stored day."""
    store = InventoryStore(spark, store_dir)
    store.load_day(_exports(spark, root), r_date)
    return store.day(r_date)


def inventory_daily_run(spark: SparkSession, root: str, r_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The daily run applied twice to a fresh store: the second run finds the day in the ledger."""
    store_dir = run_dir(spark, "inventory")
    inventory_daily(spark, root, store_dir, r_date)
    return inventory_daily(spark, root, store_dir, r_date)


def publish_inventory(store: InventoryStore, exports: DataFrame, run_ts: dt.datetime, roots: Sequence[tuple[str, str]]) -> str:
    """One run at ``run_ts`` (UTC): store the day unless it is stored, and publish the run's own rows to every root.

    The report is named after the run's local time.  Returns the name.
    """
    local = run_ts + sinks.LOCAL_OFFSET
    store.load_day(exports, local.date())
    name = f"{local:%Y%m%d%H%M%S}_sn_report"
    sinks.publish_table(materialize(I.inventory_rows(exports), "inventory"), name, run_ts, roots)
    return name


def inventory_publish(spark: SparkSession, root: str, runs: Sequence[dt.datetime] = DEFAULT_RUNS) -> DataFrame:
    """The serial-number report of several runs in three report roots, as the roots hold it after the last run."""
    base = run_dir(spark, "inventory_reports")
    store = InventoryStore(spark, f"{base}/store")
    layouts = {"local": "", "group": "yyyy/MM", "shared": "yyyy/MM"}
    for run_ts in runs:
        publish_inventory(store, _exports(spark, root), run_ts, [(f"{base}/{name}", layout) for name, layout in layouts.items()])
    held = [
        sinks.read_published(spark, f"{base}/{name}", I.INVENTORY_COLUMNS).select(F.lit(name).alias("root"), "*") for name in layouts
    ]
    return reduce(DataFrame.unionByName, held)


def mo_attribute_query(spark: SparkSession, root: str) -> DataFrame:
    """Product name and serial number of every field-replaceable unit."""
    return mo.mo_attribute_query(_snapshot(spark, root))


def fru_inventory(spark: SparkSession, root: str, run_date: str = f"{DEFAULT_RUN_DATE:%Y%m%d}") -> DataFrame:
    """Baseband and radio units with site, node and product data."""
    return mo.fru_inventory(_snapshot(spark, root), run_date)


def antenna_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Antenna tilt units with tilt limits, calibration and state."""
    return mo.antenna_inventory(_snapshot(spark, root))


def energy_readings(spark: SparkSession, root: str, minute: str = f"{DEFAULT_RUN_DATE:%Y%m%d}0000") -> DataFrame:
    """Power and voltage of every baseband and radio unit."""
    return mo.energy_readings(_snapshot(spark, root), minute)
