"""Slot report jobs over stored readings and the site register.

Each function reads the input tables under ``root`` and returns the result of
one step of the report: validation, dimensions, maxima, orderings, colouring
and the report itself.  Results that may feed several later steps (the site
maxima, the adjacency, the colours) are stored in the shared folder, which
cuts lineage and keeps lost executors from recomputing the whole chain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from heatgrid.operators import coloring, dimensions, ranking, readings, report
from heatgrid.operators.positions import materialize
from heatgrid.operators.store import VersionedTable
from heatgrid.sources.register import site_region_load as load_register
from heatgrid.sources.tables import read_table, run_dir


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


@dataclass
class SlotReport:
    """The chain from valid readings to the report, built once and shared by its steps."""

    spark: SparkSession
    valid: DataFrame
    regions: DataFrame
    known_nodes: DataFrame | None = None
    known_sites: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> "SlotReport":
        valid = readings.valid_readings(read_table(spark, root, "readings"))
        pairs = load_register(read_table(spark, root, "site_sheet"))
        regions = dimensions.site_region_merge(_empty(spark, dimensions.REGION_SCHEMA), pairs)
        return cls(spark, valid, regions)

    def _dims(self) -> tuple[DataFrame, DataFrame]:
        if not hasattr(self, "_dim_pair"):
            nodes = self.known_nodes if self.known_nodes is not None else _empty(self.spark, dimensions.NODE_SCHEMA)
            sites = self.known_sites if self.known_sites is not None else _empty(self.spark, dimensions.SITE_SCHEMA)
            self._dim_pair = dimensions.node_and_site_insert(nodes, sites, self.valid)
        return self._dim_pair

    def nodes(self) -> DataFrame:
        return self._dims()[0]

    def sites(self) -> DataFrame:
        return self._dims()[1]

    def site_regions(self) -> DataFrame:
        return readings.latest_regions(self.regions)

    def enriched(self) -> DataFrame:
        return readings.reading_enrich(self.valid, self.nodes(), self.sites(), self.regions)

    def site_max(self) -> DataFrame:
        return ranking.site_max_temperature(self.valid)

    def maxima(self) -> DataFrame:
        """The site maxima, stored for the orderings that are listed one row each."""
        if not hasattr(self, "_maxima"):
            self._maxima = materialize(self.site_max(), "maxima")
        return self._maxima

    def long_positions(self) -> DataFrame:
        return ranking.long_positions(self.maxima(), self.site_regions())

    def positions(self, orderings: Sequence[str]) -> DataFrame:
        """Plain positions of the given orderings only."""
        columns = [f"p_{name}" for name in orderings]
        return ranking.site_positions(ranking.long_positions(self.site_max(), self.site_regions(), columns))

    def region_positions(self) -> DataFrame:
        return ranking.site_rank_in_region(self.long_positions())

    def matrix(self) -> DataFrame:
        return ranking.rank_matrix(self.long_positions(), self.sites())

    def adjacency(self) -> DataFrame:
        if not hasattr(self, "_adj"):
            self._adj = materialize(coloring.rank_adjacency(self.long_positions()), "adjacency")
        return self._adj

    def colored_places(self) -> DataFrame:
        """Every site of every slot with its twelve positions, degree and colour."""
        return coloring.site_coloring(ranking.site_places(self.site_max(), self.site_regions()))

    def colors(self) -> DataFrame:
        if not hasattr(self, "_colors"):
            self._colors = materialize(self.colored_places().select("slot", "enm", "bs", "degree", "color"), "colors")
        return self._colors

    def report(self) -> DataFrame:
        """The report, per slot in overall order.

        Readings are shuffled once, by slot.  There they stay with their site, as
        a list, while the sites are ranked and coloured.  Slots are dealt out in
        their order, so sorting each task's rows puts all of them in order.
        """
        rows = self.enriched().repartitionByRange("slot")
        places = ranking.site_places(ranking.site_max_temperature(rows, report.READING_COLUMNS), None)
        rows = report.temperature_report(None, report.site_report_info(coloring.site_coloring(places)))
        return rows.sortWithinPartitions("slot", "g_f_temperature")


def _chain(spark: SparkSession, root: str) -> SlotReport:
    run_dir(spark, "slot_report")  # makes sure a checkpoint folder is set
    return SlotReport.from_tables(spark, root)


def site_id_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Site code of every distinct node name of the stored readings."""
    return readings.site_id_normalize(read_table(spark, root, "readings"))


def reading_validate(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings with site code and validation status."""
    return readings.reading_validate(read_table(spark, root, "readings"))


def node_dimension_insert(spark: SparkSession, root: str) -> DataFrame:
    """Node ids for all valid readings, numbered in order of first slot."""
    return _chain(spark, root).nodes()


def site_dimension_insert(spark: SparkSession, root: str) -> DataFrame:
    """Site ids for all valid readings, numbered in order of first slot."""
    return _chain(spark, root).sites()


def site_region_load(spark: SparkSession, root: str) -> DataFrame:
    """Site codes and region codes of the site register."""
    return load_register(read_table(spark, root, "site_sheet"))


def site_region_merge(spark: SparkSession, root: str) -> DataFrame:
    """The region history after loading the register into an empty history twice."""
    history = VersionedTable(spark, run_dir(spark, "site_regions"), dimensions.REGION_SCHEMA)
    pairs = load_register(read_table(spark, root, "site_sheet"))
    for _ in range(2):
        history.write(dimensions.site_region_merge(history.current(), pairs))
    return history.current()


def reading_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings with node id, site id and region."""
    return _chain(spark, root).enriched()


def site_max_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Per slot and site: maxima overall and per kind, and kinds present."""
    return _chain(spark, root).site_max()


def site_rank_overall(spark: SparkSession, root: str) -> DataFrame:
    """Per slot, sites by hottest reading."""
    return ranking.site_rank_overall(_chain(spark, root).positions(["overall"]))


def site_rank_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Per slot, sites by BB level and by each kind's temperature."""
    return ranking.site_rank_by_type(_chain(spark, root).positions(ranking.ORDERING_NAMES[1:]))


def site_rank_in_region(spark: SparkSession, root: str) -> DataFrame:
    """The six orderings re-sorted by region, with global places."""
    return _chain(spark, root).region_positions()


def sites_without_type(spark: SparkSession, root: str) -> DataFrame:
    """Per slot and kind, the sites lacking that kind."""
    return ranking.sites_without_type(_chain(spark, root).site_max())


def rank_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per slot and site, its twelve positions."""
    return _chain(spark, root).matrix()


def rank_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Per slot, pairs of sites adjacent in some ordering."""
    return coloring.rank_adjacency(_chain(spark, root).long_positions())


def site_coloring(spark: SparkSession, root: str) -> DataFrame:
    """Per slot, a colour for every site, distinct between neighbours."""
    return _chain(spark, root).colors()


def temperature_report(spark: SparkSession, root: str) -> DataFrame:
    """The slot report of all stored readings, per slot in overall order."""
    return _chain(spark, root).report()


def report_format(spark: SparkSession, root: str) -> DataFrame:
    """The slot report in presentation form."""
    return report.report_format(_chain(spark, root).report())


