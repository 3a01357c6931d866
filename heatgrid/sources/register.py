"""The site register: site codes and their regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.functions.sites import region_code, register_site_code


def site_region_load(site_sheet: DataFrame) -> DataFrame:
    """Distinct (bs, reg) pairs of the register; rows lacking either are skipped."""
    pairs = site_sheet.select(
        register_site_code("site_label").alias("bs"), region_code("region_label").alias("reg")
    )
    return pairs.where(F.col("bs").isNotNull() & F.col("reg").isNotNull()).distinct()
