"""Where a node's hardware tree departs from what most nodes of its type have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.operators.mo import attr

NODE = ["ne_type", "enm", "ne"]


def _usual(nodes: DataFrame, objects: DataFrame) -> DataFrame:
    """Per type, the paths that more than half of its nodes have, with the products usual there.

    More than half of the nodes hold each of them, so a type's list is no longer than two average nodes.
    """
    paths = objects.groupBy("ne_type", "path").agg(F.count(F.lit(1)).alias("having"))
    paths = paths.join(nodes.groupBy("ne_type").agg(F.count(F.lit(1)).alias("all")), "ne_type").where("2 * having > all")
    shown = objects.select("ne_type", "path", F.explode("products").alias("product"))
    shown = shown.groupBy("ne_type", "path", "product").agg(F.count(F.lit(1)).alias("showing"))
    usual = paths.join(shown, ["ne_type", "path"], "left").groupBy("ne_type", "path").agg(
        F.collect_list(F.when(2 * F.col("showing") > F.col("having"), F.col("product"))).alias("products")
    )
    return usual.groupBy("ne_type").agg(F.collect_list(F.struct("path", "products")).alias("usual"))


def mo_subtree_diff(snapshot: DataFrame) -> DataFrame:
    """Differences of every node: ne_type, enm, ne, path, difference, usual_product.

    An object's path is its ldn behind the first comma.  A path that most nodes
    of the type have and this one lacks is 'missing', one that it has and most
    lack is 'extra', and one where it doesn't show a product that most show there
    'differs'.  A missing or extra path stands for all below it.
    """
    nodes = snapshot.select(*NODE).distinct()
    path = F.expr("substring(ldn, locate(',', ldn) + 1)").alias("path")
    objects = snapshot.where(F.contains("ldn", F.lit(","))).select(*NODE, path, attr("productName").alias("product"))
    objects = objects.groupBy(*NODE, "path").agg(F.collect_set("product").alias("products"))
    own = objects.groupBy(*NODE).agg(F.collect_list(F.struct("path", "products")).alias("own"))
    rows = nodes.join(own, NODE, "left").join(_usual(nodes, objects), "ne_type", "left")
    none = F.array().cast("array<struct<path:string,products:array<string>>>")
    rows = rows.select(*NODE, *(F.coalesce(c, none).alias(c) for c in ("own", "usual")))

    def only(a: str, b: str, name: str):
        left = F.filter(a, lambda x: ~F.array_contains(F.col(b)["path"], x["path"]))
        return F.transform(left, lambda x: F.struct(x["path"].alias("path"), F.lit(name).alias("difference"), F.lit(None).cast("string").alias("usual_product")))

    def lacking(x):
        shown = F.flatten(F.transform(F.filter("own", lambda o: o["path"] == x["path"]), lambda o: o["products"]))
        there = F.array_contains(F.col("own")["path"], x["path"])
        products = F.when(there, F.array_except(x["products"], shown)).otherwise(F.array().cast("array<string>"))
        return F.transform(products, lambda p: F.struct(x["path"].alias("path"), F.lit("differs").alias("difference"), p.alias("usual_product")))

    rows = rows.select(
        *NODE, F.concat(only("usual", "own", "missing"), only("own", "usual", "extra")).alias("whole"),
        F.flatten(F.transform("usual", lacking)).alias("changed"),
    )
    found = rows.select(*NODE, F.col("whole")["path"].alias("tops"), F.explode(F.concat("whole", "changed")).alias("d")).select(*NODE, "tops", "d.*")
    below = F.exists("tops", lambda top: F.startswith("path", F.concat(top, F.lit(","))))
    return found.where(~below).drop("tops")
