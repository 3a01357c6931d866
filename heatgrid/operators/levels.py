"""Lasting changes of temperature: by day and node, and by the region that a site belonged to."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from heatgrid.functions.slots import local_day
from heatgrid.operators.trends import HOT, NODE

PENALTY = 1.0
LEAST_SLOTS = 48
#: Totals closer than this are equal.
CLOSE = 1e-9


def segment_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Starts of the segments with the least total of squared differences and penalties; of equal totals, the fewest.

    Takes the best way to every place in turn.  A start that is worse than a
    later one by more than the penalty can't come back and is dropped.
    """
    values = values - values.mean() if len(values) else values
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    best, cuts, back = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int), np.zeros(len(values) + 1, int)
    best[0], cuts[0] = -penalty, -1
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        cost = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = best[starts] + np.maximum(cost, 0) + penalty
        equal = np.flatnonzero(total <= total.min() + CLOSE)
        chosen = equal[np.argmin(cuts[starts[equal]])]
        best[end], cuts[end], back[end] = total[chosen], cuts[starts[chosen]] + 1, starts[chosen]
        starts = np.append(starts[total - penalty <= best[end] + CLOSE], end)
    out, at = [], len(values)
    while at:
        at = int(back[at])
        out.append(at)
    return out[::-1]


def heat_change_points(history: DataFrame, penalty: float = PENALTY, least_slots: int = LEAST_SLOTS) -> DataFrame:
    """Stretches of days with one temperature level per node, from the daily history.

    Days with fewer than ``least_slots`` slots are left out.  Returns enm, ne,
    segment, first_day, last_day, days, mean_temperature and change, the
    difference from the stretch before.  Only a node's own days are in one place.
    """

    @F.arrow_udf(ArrayType(IntegerType()))
    def starts(values: pa.Array) -> pa.Array:
        return pa.array([segment_starts(np.array(v), penalty) for v in values.to_pylist()], pa.list_(pa.int32()))

    days = history.where(F.col("slots") >= least_slots).select(*NODE, F.struct("day", "mean_temperature").alias("d"))
    series = days.groupBy(*NODE).agg(F.sort_array(F.collect_list("d")).alias("days"))
    series = series.withColumn("starts", starts(F.col("days")["mean_temperature"]))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("days")))
    pieces = series.select(*NODE, "days", F.posexplode(F.arrays_zip("starts", ends.alias("ends"))).alias("n", "s"))
    piece = F.slice("days", F.col("s.starts") + 1, F.col("s.ends") - F.col("s.starts"))
    total = F.aggregate(F.col("piece")["mean_temperature"], F.lit(0.0), lambda a, x: a + x)
    rows = pieces.select(*NODE, (F.col("n") + 1).alias("segment"), piece.alias("piece")).select(
        *NODE, "segment", F.col("piece")[0]["day"].alias("first_day"), F.element_at("piece", -1)["day"].alias("last_day"),
        F.size("piece").cast("long").alias("days"), (total / F.size("piece")).alias("mean_temperature"),
    )
    before = F.lag("mean_temperature").over(Window.partitionBy(*NODE).orderBy("segment"))
    return rows.withColumn("change", F.col("mean_temperature") - before)


def region_as_of(site_max: DataFrame, register: DataFrame, hot: float = HOT) -> DataFrame:
    """Daily temperatures by region, each site counted where it belonged at the slot's start.

    ``register`` lists changes: bs, reg (NULL for none) and since, the instant
    from which on the region holds.  A site before its first change, or without
    any, counts under NULL.  Changes are turned into intervals, so later changes leave earlier slots alone.
    """
    until = F.lead("since").over(Window.partitionBy("bs").orderBy("since"))
    periods = register.select(F.col("bs").alias("site"), "reg", "since", until.alias("until"))
    rows = site_max.where("max_temperature is not null").select("slot", "enm", "bs", F.col("max_temperature").alias("t"))
    held = (F.col("bs") == F.col("site")) & (F.col("slot") >= F.col("since")) & (F.col("until").isNull() | (F.col("slot") < F.col("until")))
    day = local_day(F.col("slot")).alias("day")
    return rows.join(periods, held, "left").groupBy(day, "reg").agg(
        F.count_distinct("enm", "bs").alias("sites"),
        F.count(F.lit(1)).alias("site_slots"),
        F.max("t").alias("max_temperature"),
        F.avg("t").alias("mean_temperature"),
        F.count_if(F.col("t") >= hot).alias("hot_slots"),
    )
