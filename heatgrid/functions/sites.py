"""Site codes and region codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A site code inside a node name: two letters of M, S, C, O, R and four or five
# digits.  Five digits keep only the last four.
NODE_SITE_PATTERN = "[MSCOR]{2}[0-9]{4,5}"
# A site code inside free text of the site register: letters and exactly four digits.
REGISTER_SITE_PATTERN = "[MSCOR]{2}[0-9]{4}"
# Node names usable in inventory rows start with M, one of O/S/C/R and four digits.
INVENTORY_NODE_PATTERN = "^M[OSCR][0-9]{4}"

# Region labels of the site register and the region codes they stand for.
REGION_CODES = {
    "Центр": "CNT",
    "СВ": "NEA",
    "ЮВ": "SEA",
    "СЗ": "NWS",
    "ЮЗ": "SWS",
}

EQUIPMENT_KINDS = ("BB", "DUW", "TCU", "DUS")


def site_code(ne: Column | str) -> Column:
    """Six-character site code of a node name, NULL when the name has none."""
    ne = F.col(ne) if isinstance(ne, str) else ne
    raw = F.regexp_substr(ne, F.lit(NODE_SITE_PATTERN))
    return F.when(F.length(raw) == 7, F.concat(F.substring(raw, 1, 2), F.substring(raw, 4, 4))).otherwise(raw)


def register_site_code(label: Column | str) -> Column:
    """First site code in a register label (four digits only), NULL if none."""
    label = F.col(label) if isinstance(label, str) else label
    return F.regexp_substr(label, F.lit(REGISTER_SITE_PATTERN))


def region_code(label: Column | str) -> Column:
    """Region code of an exact region label, NULL for unknown labels."""
    label = F.col(label) if isinstance(label, str) else label
    lookup = F.create_map(*[F.lit(x) for kv in REGION_CODES.items() for x in kv])
    return F.try_element_at(lookup, label)
