"""Per-slot site maxima and the twelve site orderings used by the report and colouring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatgrid.functions.sites import EQUIPMENT_KINDS

SITE = ["slot", "enm", "bs"]
# Orderings in report order: (name, metric column, presence column).
ORDERINGS = [
    ("overall", "max_temperature", None),
    ("level", "max_level", "has_bb"),
    ("bb", "max_bb", "has_bb"),
    ("duw", "max_duw", "has_duw"),
    ("tcu", "max_tcu", "has_tcu"),
    ("dus", "max_dus", "has_dus"),
]
ORDERING_NAMES = [o[0] for o in ORDERINGS]
MATRIX_COLUMNS = [f"p_{n}" for n in ORDERING_NAMES] + [f"r_{n}" for n in ORDERING_NAMES]


def site_max_temperature(valid: DataFrame, listed: Sequence[str] = ()) -> DataFrame:
    """Per slot and site: hottest reading overall and per kind, BB level, kinds present.

    One aggregation with map-side partial aggregates, so a site carrying many
    nodes is reduced before the shuffle.  With ``listed`` columns, ``valid`` is
    enriched: each site then has its ``reg`` too, and those columns of its
    readings as the list ``readings``.
    """
    t, k = F.col("temperature"), F.col("du_type")
    aggs = [F.max(t).alias("max_temperature"), F.max(F.when(k == "BB", F.col("temperature_level"))).alias("max_level")]
    aggs += [F.max(F.when(k == kind, t)).alias(f"max_{kind.lower()}") for kind in EQUIPMENT_KINDS]
    aggs += [F.bool_or(k == kind).alias(f"has_{kind.lower()}") for kind in EQUIPMENT_KINDS]
    if listed:
        aggs += [F.max("reg").alias("reg"), F.collect_list(F.struct(*listed)).alias("readings")]
    out = valid.groupBy(*SITE).agg(*aggs)
    return out.select(
        *SITE,
        "max_temperature",
        F.col("max_level").cast("int").alias("max_level"),
        "max_bb", "max_duw", "max_tcu", "max_dus",
        "has_bb", "has_duw", "has_tcu", "has_dus",
        *(["reg", "readings"] if listed else []),
    )


def site_places(site_max: DataFrame, site_regions: DataFrame | None, columns: Sequence[str] = MATRIX_COLUMNS) -> DataFrame:
    """Every site of every slot with its region and the wanted positions (all twelve by default).

    Sites having the kind come first by metric descending (NULLs last), then
    the rest; ties by bs, then enm.  Region columns put the region (NULL
    first) in front of that order; their place is global, not per region.

    One shuffle brings a slot's sites together, one row each; there they are
    sorted once per ordering.  A slot never has more sites than the network.
    Sites that hold their region and readings themselves need no ``site_regions``
    and keep their readings.
    """
    if site_regions is None:
        sites = site_max
    elif any(c.startswith("r_") for c in columns):
        sites = site_max.join(site_regions.select("bs", "reg"), "bs", "left")
    else:
        sites = site_max.withColumn("reg", F.lit(None).cast("string"))
    places = {}
    for prefix, first in (("p_", []), ("r_", [F.col("reg").asc_nulls_first()])):
        for name, metric, present in ORDERINGS:
            if prefix + name in columns:
                order = [*first, *([F.col(present).desc()] if present else []), F.col(metric).desc_nulls_last(), F.col("bs").asc(), F.col("enm").asc()]
                places[prefix + name] = F.row_number().over(Window.partitionBy("slot").orderBy(*order)).cast("long")
    return sites.select(*SITE, "reg", *[place.alias(c) for c, place in places.items()], *[c for c in sites.columns if c == "readings"])


def long_positions(site_max: DataFrame, site_regions: DataFrame, columns: Sequence[str] = MATRIX_COLUMNS) -> DataFrame:
    """The positions of ``site_places``, one row each: slot, ordering, column, enm, bs, reg, value."""
    sites = site_places(site_max, site_regions, columns)
    each = [F.struct(F.lit(c[2:]).alias("ordering"), F.lit(c).alias("column"), F.col(c).alias("value")) for c in sites.columns[4:]]
    rows = sites.select(*SITE, "reg", F.inline(F.array(*each)))
    return rows.select("slot", "ordering", "column", "enm", "bs", "reg", "value")


def site_positions(long_pos: DataFrame) -> DataFrame:
    """The six plain orderings: slot, ordering, enm, bs, position."""
    return long_pos.where(F.col("column").startswith("p_")).select(
        "slot", "ordering", "enm", "bs", F.col("value").alias("position")
    )


def site_rank_overall(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("ordering") == "overall").select("slot", "enm", "bs", "position")


def site_rank_by_type(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("ordering") != "overall").select("slot", "ordering", "enm", "bs", "position")


def site_rank_in_region(long_pos: DataFrame) -> DataFrame:
    """The six orderings re-sorted by region (NULL first), then position; the place is global."""
    return long_pos.where(F.col("column").startswith("r_")).select(
        "slot", "ordering", "enm", "bs", "reg", F.col("value").alias("region_position")
    )


def sites_without_type(site_max: DataFrame) -> DataFrame:
    """Sites of each slot lacking a kind of equipment, one row per missing kind."""
    parts = [
        site_max.where(~F.col(f"has_{kind.lower()}")).select("slot", F.lit(kind).alias("du_type"), "enm", "bs")
        for kind in EQUIPMENT_KINDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rank_matrix(long_pos: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per slot and site with group_id and its twelve positions; incomplete rows are dropped."""
    aggs = [F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in MATRIX_COLUMNS]
    wide = long_pos.groupBy("slot", "enm", "bs").agg(*aggs).dropna(subset=MATRIX_COLUMNS)
    out = wide.join(sites.select("enm", "bs", "group_id"), ["enm", "bs"], "left")
    return out.select("slot", "enm", "bs", "group_id", *MATRIX_COLUMNS)
