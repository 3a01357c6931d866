"""Weekly temperature percentiles by hardware product, from small stored daily summaries.

A summary is a list of values with weights.  It stands for any number of
temperatures: each value takes the weight of the temperatures just below it, at
most one part in ``POINTS`` of them all.  Summaries of several days or groups
of nodes are merged by putting their lists together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatgrid.functions.slots import local_day
from heatgrid.operators.store import Ledger, PartitionedStore, new_keys
from heatgrid.operators.trends import NODE, node_products, node_slots

POINTS = 1000
#: Groups of nodes that are summed up apart, so that a common product isn't one task.
PIECES = 64
WEEK = 7
SUMMARY = ["day", "product_name"]
SUMMARY_SCHEMA = "day date, product_name string, points array<struct<t: double, n: bigint>>"


def summed_up(values: DataFrame, keys: Sequence[str], points: int = POINTS) -> DataFrame:
    """At most ``points`` weighted values for each key, from weighted values (t, n).

    The weight up to any temperature is at most one part in ``points`` too low, and never too high.
    """
    group = Window.partitionBy(*keys)
    below = F.sum("n").over(group.orderBy("t").rowsBetween(Window.unboundedPreceding, -1))
    part = F.floor(F.coalesce(below, F.lit(0)) * points / F.sum("n").over(group))
    parts = values.groupBy(*keys, "t").agg(F.sum("n").alias("n")).withColumn("part", part)
    return parts.groupBy(*keys, "part").agg(F.max("t").alias("t"), F.sum("n").alias("n")).drop("part")


def daily_summaries(valid: DataFrame, snapshot: DataFrame, points: int = POINTS) -> DataFrame:
    """One summary per local day and product: day, product_name, points.

    A node counts under each of its products, or under NULL when it has none.
    """
    heat = node_slots(valid).where("temperature is not null").groupBy(
        local_day(F.col("slot")).alias("day"), *NODE, F.col("temperature").alias("t")
    )
    rows = heat.agg(F.count(F.lit(1)).alias("n")).join(node_products(snapshot), NODE, "left")
    pieces = summed_up(rows.withColumn("piece", F.pmod(F.xxhash64(*NODE), F.lit(PIECES))), [*SUMMARY, "piece"], points)
    return summed_up(pieces, SUMMARY, points).groupBy(*SUMMARY).agg(F.sort_array(F.collect_list(F.struct("t", "n"))).alias("points"))


class SummaryStore:
    """Daily summaries on disk; a day is summed up once and its readings aren't needed again."""

    def __init__(self, spark: SparkSession, base: str):
        self.summaries = PartitionedStore(spark, f"{base.rstrip('/')}/summaries", SUMMARY_SCHEMA, ["day"])
        self.ledger = Ledger(spark, f"{base.rstrip('/')}/days", "day date")

    def add(self, valid: DataFrame, snapshot: DataFrame) -> None:
        """Sum up the days that aren't stored yet.  Give the readings of a day once it is over."""
        new = new_keys(valid.withColumn("day", local_day(F.col("slot"))), self.ledger, ["day"])
        self.summaries.overwrite_partitions(daily_summaries(new, snapshot))
        self.ledger.append(new_keys(self.summaries.read().select("day").distinct(), self.ledger, ["day"]))


def weekly_percentiles(summaries: DataFrame, percents: Sequence[int] = (50, 95, 99), days: int = WEEK) -> DataFrame:
    """Percentiles of each day and the six before, by product: day, product_name, node_slots, p50, p95, p99.

    Only days on which the product has a temperature give a row.  With daily
    summaries of 1000 points a percentile's rank is at most 0.2 % off.
    """
    served = summaries.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    values = served.select(F.date_add("day", F.col("later")).alias("day"), "product_name", (F.col("later") == 0).alias("own"), F.inline("points"))
    merged = values.groupBy(*SUMMARY, "t").agg(F.sum("n").alias("n"), F.max("own").alias("own"))
    group = Window.partitionBy(*SUMMARY)
    ranked = merged.withColumn("total", F.sum("n").over(group)).withColumn("rank", F.sum("n").over(group.orderBy("t")))
    answers = [F.min(F.when(F.col("rank") * 100 >= F.col("total") * p, F.col("t"))).alias(f"p{p}") for p in percents]
    out = ranked.groupBy(*SUMMARY).agg(F.sum("n").alias("node_slots"), *answers, F.max("own").alias("own"))
    return out.where("own").drop("own")
