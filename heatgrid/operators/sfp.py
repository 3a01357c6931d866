"""Optical-module dumps: bordered text tables, one per node."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrid.functions.text import is_digits, strip_ws

VENDOR_ROW = "| Vendor Name"
TEMPERATURE_ROW = "| Temperature (C)"
TEMPERATURE_CELL = "Temperature (C)"
RBS_MARK = "RBS"


def dump_node(product_name: Column, logical_name: Column, network: Column) -> Column:
    """The node a dump belongs to: logical name for RBS products, else the network name."""
    return F.when(product_name.contains(RBS_MARK), logical_name).otherwise(network)


def sfp_dump_attributes(dumps: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tagged rows of each dump: ne, line_no, tag ('V' vendor, 'T' temperature), value (fifth token).

    ``keep`` names further columns of the dump that its rows carry along.
    """
    rows = dumps.select(
        dump_node(F.col("product_name"), F.col("logical_name"), F.col("network")).alias("ne"),
        F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "line"),
        *keep,
    )
    tag = F.when(F.col("line").contains(VENDOR_ROW), "V").when(F.col("line").contains(TEMPERATURE_ROW), "T")
    tokens = F.split(strip_ws(F.col("line")), "\\s+", -1)
    return rows.where(tag.isNotNull()).select(
        "ne", (F.col("pos") + 1).cast("int").alias("line_no"), tag.alias("tag"), F.get(tokens, 4).alias("value"), *keep
    )


def sfp_dump_min_temperature(dumps: DataFrame) -> DataFrame:
    """Per dump with a digit-only temperature cell: ne and the lowest such value."""
    lines = F.filter(F.split(F.col("text"), "\n", -1), lambda ln: ln.contains(TEMPERATURE_CELL))
    cells = F.transform(lines, lambda ln: strip_ws(F.get(F.split(ln, "\\|", -1), 2)))
    values = F.transform(F.filter(cells, is_digits), lambda c: c.try_cast("decimal(38,0)"))
    out = dumps.select(
        dump_node(F.col("product_name"), F.col("logical_name"), F.col("network")).alias("ne"),
        F.array_min(values).cast("double").alias("temperature"),
    )
    return out.where(F.col("temperature").isNotNull())
