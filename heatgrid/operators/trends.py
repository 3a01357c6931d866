"""Temperatures over time, and against the hardware that reports them.

A node is (enm, ne).  Its temperature in a slot is the highest one among its
valid rows of that slot, so repeated rows never count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatgrid.functions.slots import SLOT_SECONDS, local_day
from heatgrid.functions.text import is_digits
from heatgrid.operators.mo import attr, energy_readings
from heatgrid.operators.sfp import sfp_dump_attributes

HOT = 50.0
DAY_SECONDS = 86_400
NODE = ["enm", "ne"]


def node_slots(valid: DataFrame) -> DataFrame:
    """One row per slot and node: slot, enm, ne, bs, temperature (NULL when no row has one)."""
    return valid.groupBy("slot", *NODE).agg(F.max("bs").alias("bs"), F.max("temperature").alias("temperature"))


def node_temperature_history(valid: DataFrame, hot: float = HOT) -> DataFrame:
    """Per local day and node: slots with a temperature, its maximum and mean, and slots at ``hot`` or above."""
    day = local_day(F.col("slot")).alias("day")
    t = F.col("temperature")
    return node_slots(valid).groupBy(day, *NODE).agg(
        F.max("bs").alias("bs"),
        F.count(t).alias("slots"),
        F.max(t).alias("max_temperature"),
        F.avg(t).alias("mean_temperature"),
        F.count_if(t >= hot).alias("hot_slots"),
    )


def site_hot_streak(ranks: DataFrame, site_max: DataFrame, top: int = 5, shortest: int = 4) -> DataFrame:
    """Unbroken runs of slots in which a site is among the ``top`` hottest.

    ``ranks`` has each site's overall position, ``site_max`` its temperature.  A
    slot without the site, or a missing slot, ends a run.
    """
    site = ["enm", "bs"]
    hot = ranks.where(F.col("position") <= top).join(site_max.select("slot", *site, "max_temperature"), ["slot", *site])
    hot = hot.where("max_temperature is not null")
    number = F.row_number().over(Window.partitionBy(*site).orderBy("slot"))
    run = (F.unix_seconds("slot") / SLOT_SECONDS).cast("long") - number
    streaks = hot.withColumn("run", run).groupBy(*site, "run").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.count(F.lit(1)).alias("slots"),
        F.min("position").alias("best_position"),
        F.max("max_temperature").alias("peak_temperature"),
    )
    return streaks.where(F.col("slots") >= shortest).drop("run")


def node_heat_anomaly(valid: DataFrame, look_back: int = 7, least_days: int = 4, threshold: float = 8.0) -> DataFrame:
    """Temperatures at least ``threshold`` above the node's median at the same time of the days before.

    Of an even number of earlier values the lower middle one counts.
    """
    second = F.unix_seconds("slot")
    at_time = Window.partitionBy(*NODE, F.pmod(second, F.lit(DAY_SECONDS)))
    before = at_time.orderBy(F.floor(second / DAY_SECONDS)).rangeBetween(-look_back, -1)
    known = node_slots(valid).where("temperature is not null")
    known = known.withColumn("earlier", F.sort_array(F.collect_list("temperature").over(before)))
    days = F.size("earlier")
    known = known.where(days >= least_days).select(
        "slot", *NODE, "bs", "temperature", F.get("earlier", F.floor((days - 1) / 2).cast("int")).alias("usual"), days.alias("days")
    )
    return known.withColumn("deviation", F.round(F.col("temperature") - F.col("usual"), 1)).where(F.col("deviation") >= threshold)


def node_products(snapshot: DataFrame) -> DataFrame:
    """The products of every node's baseband and digital units, each once: enm, ne, product_name."""
    first_unit = F.substring_index("ldn", ",", -1) == "FieldReplaceableUnit=BB-1"
    unit = (F.col("mo_class") == "PlugInUnit") | (F.col("mo_class") == "FieldReplaceableUnit") & first_unit
    products = snapshot.where(unit).select(*NODE, attr("productName").alias("product_name"))
    return products.where("product_name is not null").distinct()


def hardware_heat_profile(valid: DataFrame, snapshot: DataFrame, hot: float = HOT) -> DataFrame:
    """Temperatures by the product of the nodes' baseband and digital units.

    A node counts under each of its products, or under NULL when it has none.
    Readings are summed up per node before the join.
    """
    t = F.col("temperature")
    nodes = node_slots(valid).where(t.isNotNull()).groupBy(*NODE).agg(
        F.count(t).alias("n"), F.sum(t).alias("total"), F.max(t).alias("peak"), F.count_if(t >= hot).alias("hot")
    )
    return nodes.join(node_products(snapshot), NODE, "left").groupBy("product_name").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum("n").alias("node_slots"),
        (F.sum("total") / F.sum("n")).alias("mean_temperature"),
        F.max("peak").alias("max_temperature"),
        F.sum("hot").alias("hot_slots"),
    )


def power_heat_fit(valid: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The straight line that best tells a node's mean temperature from its power draw, by product.

    A node's power is the sum over its units; a node with a unit whose power is
    unknown or not a plain number is left out.  Returns product_name, nodes,
    mean_power, mean_temperature, slope, intercept and r2, the share of the
    differences in temperature that the line explains.  The last three are NULL
    where power never differs, r2 also where temperature never does.
    """
    plain = F.coalesce(F.col("power").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.lit(False))
    # Rounding makes sums equal that only the order of adding tells apart.
    power = energy_readings(snapshot, "").groupBy(*NODE).agg(
        F.round(F.sum(F.col("power").try_cast("double")), 9).alias("p"), F.every(plain).alias("known")
    )
    heat = node_slots(valid).groupBy(*NODE).agg(F.round(F.avg("temperature"), 9).alias("t")).where("t is not null")
    nodes = heat.join(power.where("known"), NODE).join(node_products(snapshot), NODE, "left")
    t, p = F.col("t"), F.col("p")
    differs = F.min(p) < F.max(p)
    return nodes.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.avg(p).alias("mean_power"),
        F.avg(t).alias("mean_temperature"),
        F.when(differs, F.regr_slope(t, p)).alias("slope"),
        F.when(differs, F.regr_intercept(t, p)).alias("intercept"),
        F.when(differs & (F.min(t) < F.max(t)), F.regr_r2(t, p)).alias("r2"),
    )


def module_vendor_heat(dumps: DataFrame) -> DataFrame:
    """Optical modules and their temperatures by vendor; exact copies of a dump count once.

    A module's vendor is the one named last before its temperature in the dump.
    """
    keys = ("product_name", "logical_name", "network", "text_key")
    dumps = dumps.select("product_name", "logical_name", "network", "text").distinct().withColumn("text_key", F.md5("text"))
    rows = sfp_dump_attributes(dumps, keep=keys)
    above = Window.partitionBy(*keys).orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    named = F.last(F.when(F.col("tag") == "V", F.struct("value")), ignorenulls=True).over(above)
    modules = rows.withColumn("vendor", named["value"]).where("tag = 'T'")
    value = F.when(is_digits(F.col("value")), F.col("value").try_cast("double"))
    return modules.withColumn("t", value).groupBy("vendor").agg(
        F.count(F.lit(1)).alias("modules"),
        F.count_distinct("ne").alias("nodes"),
        F.count("t").alias("measured"),
        F.avg("t").alias("mean_temperature"),
        F.max("t").alias("max_temperature"),
    )
