"""Trend and hardware reports over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatgrid.operators import hardware_diff, levels, mo, percentiles, templates, trends, twins
from heatgrid.operators.inventory import inventory_rows
from heatgrid.operators.readings import valid_readings
from heatgrid.plans import storage, telemetry
from heatgrid.sources.tables import read_table, run_dir


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return valid_readings(read_table(spark, root, "readings"))


def node_temperature_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature statistics of every node over the stored slots."""
    return trends.node_temperature_history(valid_readings(storage.slot_append_once(spark, root)))


def site_hot_streak(spark: SparkSession, root: str) -> DataFrame:
    """Sites among the five hottest for an hour or longer."""
    return trends.site_hot_streak(telemetry.site_rank_overall(spark, root), telemetry.site_max_temperature(spark, root))


def node_heat_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Readings far above the node's usual temperature at that time of day."""
    return trends.node_heat_anomaly(_valid(spark, root))


def hardware_heat_profile(spark: SparkSession, root: str) -> DataFrame:
    """How hot the nodes with each baseband or digital-unit product run."""
    return trends.hardware_heat_profile(_valid(spark, root), read_table(spark, root, "mo_snapshot"))


def module_vendor_heat(spark: SparkSession, root: str) -> DataFrame:
    """How hot the optical modules of each vendor run."""
    return trends.module_vendor_heat(read_table(spark, root, "sfp_dumps"))


def mo_collection_query(spark: SparkSession, root: str) -> DataFrame:
    """The standing attribute queries over every server's nodes."""
    return mo.collection_query(read_table(spark, root, "mo_snapshot"))


def inventory_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Exported serial numbers against the managed-object tree; units without one are counted beside it."""
    units = mo.both_inventories(inventory_rows(read_table(spark, root, "mo_exports")), read_table(spark, root, "mo_snapshot"))
    mo.unnumbered_units(units).write.parquet(f"{run_dir(spark, 'reconcile')}/unnumbered")
    return mo.reconciled(units)


def mo_subtree_diff(spark: SparkSession, root: str) -> DataFrame:
    """Missing, extra and different hardware of every node against its type."""
    return hardware_diff.mo_subtree_diff(read_table(spark, root, "mo_snapshot"))


def capture_templates(spark: SparkSession, root: str) -> DataFrame:
    """The line formats of every kind's console output."""
    return templates.capture_templates(read_table(spark, root, "captures"))


def heat_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of days on which a node kept one temperature level."""
    return levels.heat_change_points(node_temperature_history(spark, root))


def temperature_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Weekly temperature percentiles of every product, from daily summaries in a fresh store."""
    store = percentiles.SummaryStore(spark, run_dir(spark, "temperature_summaries"))
    store.add(_valid(spark, root), read_table(spark, root, "mo_snapshot"))
    return percentiles.weekly_percentiles(store.summaries.read())


def heat_twins(spark: SparkSession, root: str) -> DataFrame:
    """The node most alike in temperature to each node."""
    return twins.heat_twins(_valid(spark, root))


def power_heat_fit(spark: SparkSession, root: str) -> DataFrame:
    """How strongly temperature follows power draw, by hardware product."""
    return trends.power_heat_fit(_valid(spark, root), read_table(spark, root, "mo_snapshot"))
