"""The slot temperature report and its presentation form."""

from __future__ import annotations

import colorsys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.functions.slots import slot_label

RANK_COLUMNS = {
    "g_f_temperature": "p_overall",
    "g_f_temperature_level": "p_level",
    "g_f_temperature_bb": "p_bb",
    "g_f_temperature_duw": "p_duw",
    "g_f_temperature_tcu": "p_tcu",
    "g_f_temperature_dus": "p_dus",
}
#: What the report takes from a reading itself.
READING_COLUMNS = ["id", "reg", "ne", "du_type", "temperature", "temperature_level"]
REPORT_COLUMNS = [
    "slot", "id", "bs", "reg", "enm", "ne", "du_type", "temperature", "temperature_level",
    *RANK_COLUMNS, "color",
]


def _palette(n: int = 25) -> list[str]:
    """n fill colours, evenly spaced hues at two lightness levels so neighbours contrast."""
    out = []
    for i in range(n):
        hue = (i * 7 % n) / n
        light = 0.55 if i % 2 == 0 else 0.75
        r, g, b = colorsys.hls_to_rgb(hue, light, 0.65)
        out.append(f"#{int(r * 255):02X}{int(g * 255):02X}{int(b * 255):02X}")
    return out


FILLS = _palette()
RANK_OFFSET = 100000


def site_report_info(matrix: DataFrame, colors: DataFrame | None = None) -> DataFrame:
    """Per slot and site: the six positions and the colour, which ``matrix`` holds itself if no ``colors`` are given."""
    ranks = [F.col(src).alias(dst) for dst, src in RANK_COLUMNS.items()]
    if colors is None:
        return matrix.select("slot", "enm", "bs", *ranks, "color", *[c for c in matrix.columns if c == "readings"])
    return matrix.select("slot", "enm", "bs", *ranks).join(
        colors.select("slot", "enm", "bs", "color"), ["slot", "enm", "bs"], "left"
    )


def temperature_report(enriched: DataFrame | None, site_info: DataFrame) -> DataFrame:
    """Every enriched reading with its site's six ranks and colour.

    The join is keyed by slot and site; the site table is one row per slot
    and site, so it is broadcast when small, and adaptive execution splits a
    hot site's partition otherwise.  Sites that hold the list of their
    ``readings`` need no ``enriched`` and no join.
    """
    if enriched is None:
        rows = site_info.select("*", F.inline("readings"))
    else:
        rows = enriched.join(site_info, ["slot", "enm", "bs"], "left")
    return rows.select(*REPORT_COLUMNS)


def report_format(report: DataFrame, rank_offset: int = RANK_OFFSET) -> DataFrame:
    """Presentation columns: slot label, ranks plus an offset, and fill names for colours."""
    fills = F.array(*[F.lit(x) for x in FILLS])
    ranks = [(F.col(c) + F.lit(rank_offset)).alias(c) for c in RANK_COLUMNS]
    return report.select(
        "slot",
        slot_label(F.col("slot")).alias("slot_label"),
        "id", "bs", "reg", "enm", "ne", "du_type", "temperature", "temperature_level",
        *ranks,
        "color",
        F.try_element_at(fills, F.col("color")).alias("fill"),
    )
