"""Site adjacency across the twelve orderings and the greedy colouring of each slot.

Colouring order: degree descending, then the hex MD5 of ``enm|bs``; each site
takes the smallest colour in 1..25 not held by an already coloured neighbour.
With at most 24 neighbours, 25 colours always suffice.

A site's colour depends on all sites before it, so each slot is coloured by one
task and the slots run side by side.  A slot never has more sites than the
network.  There the neighbours follow from the sites' positions, so the pairs,
some ten for each site of each slot, are neither stored nor shuffled.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from heatgrid.operators.ranking import MATRIX_COLUMNS, SITE

# The colouring runs in Python workers; shipping it by value keeps it
# usable where the package is installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sites of a slot whose neighbours are held as Python numbers at a time.
BLOCK_SITES = 10_000


def rank_adjacency(long_pos: DataFrame) -> DataFrame:
    """Ordered pairs of distinct sites standing next to each other in any ordering of a slot."""
    one = F.struct("enm", "bs")
    following = F.lead(one).over(Window.partitionBy("slot", "column").orderBy("value"))
    # Most pairs meet in several orderings; each is kept once before it is listed both ways.
    pairs = long_pos.select("slot", one.alias("one"), following.alias("other")).select("slot", F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"), "other")
    pairs = pairs.where("other is not null").select("slot", "a", "b")
    ways = [F.struct(x.enm.alias("enm"), x.bs.alias("bs"), y.enm.alias("n_enm"), y.bs.alias("n_bs")) for x, y in ((F.col("a"), F.col("b")), (F.col("b"), F.col("a")))]
    return pairs.where("a <> b").distinct().select("slot", F.inline(F.array(*ways)))


def neighbours(places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of sites standing next to each other in any ordering, once, by their row numbers."""
    n = len(places[0])
    pairs = []
    for place in places:
        order = np.empty(n, np.int64)
        order[place - 1] = np.arange(n)
        pairs.append(np.minimum(order[1:], order[:-1]) * n + np.maximum(order[1:], order[:-1]))
    return np.divmod(np.unique(np.concatenate(pairs)), n)


def greedy_colors(hashes: list[bytes], one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Degree and colour of each site of a slot, from the sites' hashes and each pair of neighbours once."""
    n = len(hashes)
    degree = np.bincount(one, minlength=n) + np.bincount(other, minlength=n)
    halves = np.frombuffer(b"".join(hashes), ">u8").reshape(n, 2)
    order = np.lexsort((halves[:, 1], halves[:, 0], -degree))
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    later, earlier = np.maximum(rank[one], rank[other]), np.minimum(rank[one], rank[other])
    earlier = earlier[np.argsort(later, kind="stable")]
    ends = np.cumsum(np.bincount(later, minlength=n))
    bits: list[int] = []
    done = 0
    for first in range(0, n, BLOCK_SITES):
        stops = ends[first : first + BLOCK_SITES]
        near, at = earlier[done : stops[-1]].tolist(), 0
        for stop in (stops - done).tolist():
            taken = 0
            for rank_before in near[at:stop]:
                taken |= bits[rank_before]
            bits.append(~taken & (taken + 1))
            at = stop
        done = stops[-1]
    color = np.empty(n, np.int64)
    color[order] = np.frexp(bits)[1]
    return degree, color


def _colored(sites: pa.Table, one: np.ndarray, other: np.ndarray) -> pa.Table:
    found = greedy_colors(sites["h"].to_pylist(), one, other)
    sites = sites.drop_columns(["h"])
    for name, values in zip(("degree", "color"), found):
        sites = sites.append_column(name, pa.array(values, pa.int32()))
    return sites


def _color_placed(sites: pa.Table) -> pa.Table:
    return _colored(sites, *neighbours([sites[c].to_numpy() for c in MATRIX_COLUMNS]))


def _color_linked(sites: pa.Table, edges: pa.Table) -> pa.Table:
    names = {site: i for i, site in enumerate(zip(sites["enm"].to_pylist(), sites["bs"].to_pylist()))}
    ends = [[names[site] for site in zip(edges[enm].to_pylist(), edges[bs].to_pylist())] for enm, bs in (("enm", "bs"), ("n_enm", "n_bs"))]
    one, other = np.array(ends, np.int64).reshape(2, -1)
    return _colored(sites, one[one < other], other[one < other])


def site_coloring(sites: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """The sites of each slot with their degree and color.

    Neighbours are the given pairs, listed both ways as by ``rank_adjacency``.
    Without ``edges`` they are found in the same way from the twelve positions
    in ``sites`` (see ``ranking.site_places``), and the other columns are kept.
    """
    h = F.unhex(F.md5(F.concat(F.col("enm"), F.lit("|"), F.col("bs")))).alias("h")
    rows = sites.select("*", h) if edges is None else sites.select(*SITE).distinct().select("*", h)
    schema = rows.drop("h").schema.add("degree", IntegerType()).add("color", IntegerType())
    if edges is None:
        return rows.groupBy("slot").applyInArrow(_color_placed, schema)
    links = edges.select(*[F.col(c).alias(c) for c in ("slot", "enm", "bs", "n_enm", "n_bs")])
    return rows.groupBy("slot").cogroup(links.groupBy("slot")).applyInArrow(_color_linked, schema)
