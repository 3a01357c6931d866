"""Insert-only dimensions: node ids, site ids and the site-region history.

Ids never change.  Keys first seen later get higher ids: new keys are
numbered after the current maximum, in order of first slot, then key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.operators.positions import with_positions
from heatgrid.operators.store import max_id

NODE_KEYS = ["enm", "bs", "ne"]
SITE_KEYS = ["enm", "bs"]
REGION_KEYS = ["bs", "reg"]

NODE_SCHEMA = "id bigint, enm string, bs string, ne string"
SITE_SCHEMA = "group_id bigint, enm string, bs string"
REGION_SCHEMA = "id bigint, bs string, reg string"


def extend_dimension(
    existing: DataFrame,
    candidates: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Existing rows plus unseen keys of ``candidates`` with ids above the current maximum.

    ``candidates`` holds the keys and the ``order_cols`` that decide the id
    order of new keys (first slot, for example); ties go by key.
    """
    keys = list(key_cols)
    fresh = candidates.join(existing.select(*keys), keys, "left_anti")
    if order_cols:
        fresh = fresh.groupBy(*keys).agg(*[F.min(c).alias(c) for c in order_cols])
    else:
        fresh = fresh.select(*keys).distinct()
    order = [F.col(c).asc() for c in list(order_cols) + keys]
    numbered = with_positions(fresh, [], order, name="_pos")
    base = max_id(existing, id_col)
    added = numbered.select((base + F.col("_pos")).alias(id_col), *keys)
    return existing.select(id_col, *keys).unionByName(added)


def node_and_site_insert(
    existing_nodes: DataFrame, existing_sites: DataFrame, valid: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Both dimensions from one pass: new nodes and new sites are numbered together.

    Rows carry a ``dim`` tag, so one positioning pass numbers each dimension
    in its own order of first slot, then key.
    """
    node_first = valid.groupBy(*NODE_KEYS).agg(F.min("slot").alias("first_slot"))
    new_nodes = node_first.join(existing_nodes.select(*NODE_KEYS), NODE_KEYS, "left_anti")
    site_first = node_first.groupBy(*SITE_KEYS).agg(F.min("first_slot").alias("first_slot"))
    new_sites = site_first.join(existing_sites.select(*SITE_KEYS), SITE_KEYS, "left_anti")
    tagged = new_nodes.select(F.lit("node").alias("dim"), "first_slot", *NODE_KEYS).unionByName(
        new_sites.select(F.lit("site").alias("dim"), "first_slot", "enm", "bs", F.lit(None).cast("string").alias("ne"))
    )
    order = [F.col("first_slot").asc(), F.col("enm").asc(), F.col("bs").asc(), F.col("ne").asc()]
    numbered = with_positions(tagged, ["dim"], order, name="_pos")
    nodes = existing_nodes.select("id", *NODE_KEYS).unionByName(
        numbered.where(F.col("dim") == "node").select((max_id(existing_nodes, "id") + F.col("_pos")).alias("id"), *NODE_KEYS)
    )
    sites = existing_sites.select("group_id", *SITE_KEYS).unionByName(
        numbered.where(F.col("dim") == "site").select(
            (max_id(existing_sites, "group_id") + F.col("_pos")).alias("group_id"), *SITE_KEYS
        )
    )
    return nodes, sites


def node_dimension_insert(existing: DataFrame, valid: DataFrame) -> DataFrame:
    """Node ids for valid readings, new nodes numbered by first slot."""
    cand = valid.groupBy(*NODE_KEYS).agg(F.min("slot").alias("first_slot"))
    return extend_dimension(existing, cand, NODE_KEYS, "id", ["first_slot"])


def site_dimension_insert(existing: DataFrame, valid: DataFrame) -> DataFrame:
    """Site ids for (enm, bs) pairs of valid readings, new sites numbered by first slot."""
    cand = valid.groupBy(*SITE_KEYS).agg(F.min("slot").alias("first_slot"))
    return extend_dimension(existing, cand, SITE_KEYS, "group_id", ["first_slot"])


def site_region_merge(existing: DataFrame, pairs: DataFrame) -> DataFrame:
    """Region history plus unseen (bs, reg) pairs; nothing is updated or deleted."""
    return extend_dimension(existing, pairs.select(*REGION_KEYS), REGION_KEYS, "id")
