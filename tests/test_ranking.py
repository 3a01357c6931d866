"""Laws of the orderings, dimensions, adjacency, colouring and the report."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from heatgrid.operators import coloring, ranking
from heatgrid.plans import telemetry
from heatgrid.plans.telemetry import SlotReport


def test_every_ordering_is_a_permutation(spark, small):
    pos = telemetry.site_rank_by_type(spark, small).unionByName(
        telemetry.site_rank_overall(spark, small).withColumn("ordering", F.lit("overall"))
    )
    stats = pos.groupBy("slot", "ordering").agg(
        F.count(F.lit(1)).alias("n"), F.min("position").alias("lo"), F.max("position").alias("hi"),
        F.count_distinct("position").alias("d"),
    )
    bad = stats.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")))
    assert bad.isEmpty()


def test_region_positions_are_global_and_region_first(spark, small):
    r = telemetry.site_rank_in_region(spark, small)
    stats = r.groupBy("slot", "ordering").agg(F.count(F.lit(1)).alias("n"), F.max("region_position").alias("hi"))
    assert stats.where(F.col("n") != F.col("hi")).isEmpty()


def test_dimension_ids_follow_first_slot(spark, small):
    chain = SlotReport.from_tables(spark, small)
    nodes = chain.nodes()
    assert nodes.count() == nodes.select("enm", "bs", "ne").distinct().count() == nodes.select("id").distinct().count()
    first = chain.valid.groupBy("enm", "bs", "ne").agg(F.min("slot").alias("first"))
    j = nodes.join(first, ["enm", "bs", "ne"])
    later = j.alias("a").join(j.alias("b"), F.col("a.first") < F.col("b.first")).where(F.col("a.id") > F.col("b.id"))
    assert later.isEmpty()


def test_coloring_laws(spark, small):
    chain = SlotReport.from_tables(spark, small)
    colors = chain.colors()
    edges = chain.adjacency()
    assert edges.groupBy("slot", "enm", "bs").count().where(F.col("count") > 24).isEmpty()
    c1 = colors.select("slot", "enm", "bs", F.col("color").alias("c1"))
    c2 = colors.select("slot", F.col("enm").alias("n_enm"), F.col("bs").alias("n_bs"), F.col("color").alias("c2"))
    clash = edges.join(c1, ["slot", "enm", "bs"]).join(c2, ["slot", "n_enm", "n_bs"]).where(F.col("c1") == F.col("c2"))
    assert clash.isEmpty()
    assert colors.where((F.col("color") > F.col("degree") + 1) | (F.col("color") < 1)).isEmpty()
    assert colors.count() == chain.matrix().count()


def test_colors_equal_the_sequential_greedy_ones_in_any_blocks(spark, small, monkeypatch):
    chain = SlotReport.from_tables(spark, small)
    long_pos = chain.long_positions()
    recent = long_pos.select("slot").distinct().orderBy(F.col("slot").desc()).limit(6)
    long_pos = long_pos.join(recent, "slot", "left_semi")
    sites = long_pos.select("slot", "enm", "bs").distinct()
    edges = coloring.rank_adjacency(long_pos)
    near = defaultdict(set)
    for r in edges.collect():
        near[r.slot, r.enm, r.bs].add((r.slot, r.n_enm, r.n_bs))
    want = {}
    for site in sorted(map(tuple, sites.collect()), key=lambda s: (-len(near[s]), hashlib.md5(f"{s[1]}|{s[2]}".encode()).hexdigest())):
        used = {want[n] for n in near[site] if n in want}
        want[site] = min(set(range(1, 26)) - used)
    for block in (10_000, 7):
        monkeypatch.setattr(coloring, "BLOCK_SITES", block)
        got = {(r.slot, r.enm, r.bs): r.color for r in coloring.site_coloring(sites, edges).collect()}
        assert got == want


def test_colors_are_the_same_from_positions_and_from_listed_neighbours(spark, small):
    chain = SlotReport.from_tables(spark, small)
    recent = chain.site_max().join(chain.valid.select("slot").distinct().orderBy("slot").limit(5), "slot", "left_semi")
    places = ranking.site_places(recent, chain.site_regions())
    columns = ["slot", "enm", "bs", "degree", "color"]
    listed = coloring.site_coloring(recent, coloring.rank_adjacency(ranking.long_positions(recent, chain.site_regions())))
    held = sorted(map(tuple, coloring.site_coloring(places).select(*columns).collect()))
    assert held == sorted(map(tuple, listed.select(*columns).collect())) and held


def test_report_has_one_row_per_enriched_reading(spark, small):
    chain = SlotReport.from_tables(spark, small)
    rep = chain.report()
    assert rep.count() == chain.enriched().count()
    assert rep.where(F.col("g_f_temperature").isNull() | F.col("color").isNull()).isEmpty()


def _shuffles(rows):
    return rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _maxima(spark):
    columns = "max_temperature double, max_level int, max_bb double, max_duw double, max_tcu double, max_dus double, has_bb boolean, has_duw boolean, has_tcu boolean, has_dus boolean"
    return spark.createDataFrame([], f"slot timestamp, enm string, bs string, {columns}")


def test_all_orderings_take_one_shuffle(spark):
    regions = F.broadcast(spark.createDataFrame([], "bs string, reg string"))
    assert _shuffles(ranking.long_positions(_maxima(spark), regions)) == 1


def test_neighbours_are_found_without_another_shuffle(spark):
    regions = F.broadcast(spark.createDataFrame([], "bs string, reg string"))
    assert _shuffles(coloring.rank_adjacency(ranking.long_positions(_maxima(spark), regions))) == 1


def test_a_slot_is_colored_without_another_shuffle(spark):
    regions = F.broadcast(spark.createDataFrame([], "bs string, reg string"))
    assert _shuffles(coloring.site_coloring(ranking.site_places(_maxima(spark), regions))) == 1


def test_report_shuffles_its_readings_once(spark, small):
    rows = SlotReport.from_tables(spark, small).report()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange hashpartitioning"), plan.count("Exchange rangepartitioning")) == (0, 1)
    places = [(r.slot, r.g_f_temperature) for r in rows.select("slot", "g_f_temperature").collect()]
    assert places == sorted(places)
