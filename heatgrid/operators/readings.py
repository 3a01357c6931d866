"""Reading records: site codes, validation, enrichment, merging of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.functions.sites import EQUIPMENT_KINDS, site_code
from heatgrid.operators.positions import materialize

READING_COLUMNS = ["slot", "enm", "du_type", "ne", "temperature", "temperature_level"]


def site_id_normalize(readings: DataFrame) -> DataFrame:
    """Distinct node names with their six-character site code; names without one are left out."""
    names = readings.select("ne").distinct()
    return names.select("ne", site_code("ne").alias("bs")).where(F.col("bs").isNotNull())


def reading_validate(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every reading with its site code and a status: ok, no_site, bad_type or no_temperature.

    BB records pass with NULL measures; other kinds need a temperature.
    ``keep`` names further columns carried through unchanged.
    """
    bs = site_code("ne")
    kind_ok = F.col("du_type").isin(*EQUIPMENT_KINDS)
    status = (
        F.when(bs.isNull(), "no_site")
        .when(~kind_ok | F.col("du_type").isNull(), "bad_type")
        .when((F.col("du_type") != "BB") & F.col("temperature").isNull(), "no_temperature")
        .otherwise("ok")
    )
    return readings.select(
        "slot",
        "enm",
        "du_type",
        "ne",
        bs.alias("bs"),
        F.col("temperature").cast("double").alias("temperature"),
        F.col("temperature_level").cast("int").alias("temperature_level"),
        status.alias("status"),
        *keep,
    )


def valid_readings(readings: DataFrame) -> DataFrame:
    return reading_validate(readings).where(F.col("status") == "ok").drop("status")


def latest_regions(history: DataFrame) -> DataFrame:
    """One region per site code: the history row with the highest id."""
    latest = history.groupBy("bs").agg(F.max_by("reg", "id").alias("reg"))
    return latest


def reading_enrich(valid: DataFrame, nodes: DataFrame, sites: DataFrame, regions: DataFrame) -> DataFrame:
    """Valid readings with node id, site id and region.

    The small per-node table (node id, site id, region) is built first, so the
    readings take part in a single join keyed by node, which has no hot key
    even when one site carries many nodes.  It is stored, so that its size is known
    and the readings are not shuffled for it where it is small.
    """
    node_info = (
        nodes.join(sites, ["enm", "bs"], "left")
        .join(latest_regions(regions), "bs", "left")
        .select("enm", "bs", "ne", "id", "group_id", "reg")
    )
    out = valid.join(materialize(node_info, "nodes"), ["enm", "bs", "ne"], "left")
    return out.select(
        "id", "group_id", "slot", "enm", "bs", "ne", "du_type", "temperature", "temperature_level", "reg"
    )


def source_precedence(file_readings: DataFrame, duw_endpoints: DataFrame) -> DataFrame:
    """File readings without those of nodes polled as DUW endpoints (whatever the poll gave)."""
    polled = duw_endpoints.select("enm", "ne").distinct()
    return file_readings.join(polled, ["enm", "ne"], "left_anti").select(
        "file_id", "slot", "enm", "du_type", "ne", "temperature", "temperature_level"
    )


def readings_union(file_part: DataFrame, poll_part: DataFrame) -> DataFrame:
    """File and console readings of each slot as one stream; duplicates stay.

    ``file_part`` is the output of source_precedence; ``poll_part`` holds the
    paired polls with a temperature (slot, enm, du_type, ne, temperature,
    capture_id).
    """
    files = file_part.select(
        "slot", "enm", "du_type", "ne", "temperature", "temperature_level",
        F.lit("file").alias("source"), F.col("file_id").alias("origin_id"),
    )
    polls = poll_part.select(
        "slot", "enm", "du_type", "ne", "temperature",
        F.lit(None).cast("int").alias("temperature_level"),
        F.lit("poll").alias("source"), F.col("capture_id").alias("origin_id"),
    )
    return files.unionByName(polls)
