"""Poll-side jobs and the merge of file and console readings.

Discovery exports give the endpoints; console captures give temperatures;
file readings of nodes polled as DUW are replaced by the polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.operators import console as C
from heatgrid.operators import pmxml as P
from heatgrid.operators import readings as R
from heatgrid.operators import sfp
from heatgrid.operators.positions import materialize
from heatgrid.operators.store import VersionedTable
from heatgrid.sources.tables import read_table, run_dir

ENDPOINT_SCHEMA = "du_type string, enm string, ne string, ip string"


def _endpoints(spark: SparkSession, root: str) -> DataFrame:
    return C.endpoint_parse(read_table(spark, root, "mo_exports"))


def _captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "captures")


def endpoint_parse(spark: SparkSession, root: str) -> DataFrame:
    """Reachable endpoints per kind from the discovery exports."""
    return _endpoints(spark, root)


def refresh_endpoint_cache(spark: SparkSession, cache_dir: str, discovery: DataFrame) -> DataFrame:
    """Write the refreshed cache as a new version and return it."""
    cache = VersionedTable(spark, cache_dir, ENDPOINT_SCHEMA)
    return cache.write(C.endpoint_cache_refresh(cache.current(), discovery))


def endpoint_cache_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The endpoint cache after two discoveries: the full one, then one holding only TCU endpoints.

    The second run replaces the TCU cache and keeps DUS and DUW from the first.
    """
    cache_dir = run_dir(spark, "endpoint_cache")
    found = _endpoints(spark, root)
    refresh_endpoint_cache(spark, cache_dir, found)
    return refresh_endpoint_cache(spark, cache_dir, found.where(F.col("du_type") == "TCU"))


def mo_scope_filter(spark: SparkSession, root: str) -> DataFrame:
    """DUW endpoints of nodes whose slot holds the default digital-unit product."""
    return C.mo_scope_filter(_endpoints(spark, root), read_table(spark, root, "mo_snapshot"))


def poll_capture_join(spark: SparkSession, root: str) -> DataFrame:
    """Every endpoint per slot with its captures or empty text."""
    return C.poll_capture_join(_endpoints(spark, root), _captures(spark, root))


def tcu_temperature(spark: SparkSession, root: str) -> DataFrame:
    """First-sensor temperature of each TCU capture."""
    return C.tcu_temperature(_captures(spark, root))


def console_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean printed temperature of each DUS or DUW capture."""
    return C.console_mean_temperature(_captures(spark, root))


def _file_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per-file reading records, decoded once and written as a stage table.

    Later filters on the status would otherwise be pushed below the decode
    and parse each file a second time.
    """
    return decoded_readings(read_table(spark, root, "pm_files"))


def decoded_readings(pm_files: DataFrame) -> DataFrame:
    return materialize(P.pm_readings(P.decode_files(pm_files)), "decoded")


def source_precedence(spark: SparkSession, root: str) -> DataFrame:
    """Usable file readings without those of nodes polled as DUW."""
    ok = _file_readings(spark, root).where(F.col("status") == "ok")
    return R.source_precedence(ok, _endpoints(spark, root).where(F.col("du_type") == "DUW"))


def polled_without_file(spark: SparkSession, root: str) -> DataFrame:
    """Polled DUW nodes per file slot without a usable file reading."""
    return C.polled_without_file(
        _endpoints(spark, root), _file_readings(spark, root), read_table(spark, root, "pm_files")
    )


def _poll_rows(spark: SparkSession, root: str, endpoints: DataFrame) -> DataFrame:
    paired = C.poll_capture_join(endpoints, _captures(spark, root))
    return C.poll_readings(paired).where(F.col("status") == "ok")


def readings_union(spark: SparkSession, root: str) -> DataFrame:
    """File readings after precedence plus console readings, duplicates kept."""
    endpoints = _endpoints(spark, root)
    ok = _file_readings(spark, root).where(F.col("status") == "ok")
    files = R.source_precedence(ok, endpoints.where(F.col("du_type") == "DUW"))
    return R.readings_union(files, _poll_rows(spark, root, endpoints))


def console_ingest(spark: SparkSession, root: str, cache_dir: str) -> DataFrame:
    """The poll-side job: refresh the endpoint cache, pair captures, read temperatures."""
    cache = refresh_endpoint_cache(spark, cache_dir, _endpoints(spark, root))
    return _poll_rows(spark, root, cache).select("slot", "enm", "du_type", "ne", "temperature", "capture_id")


def console_ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """The poll-side job with its endpoint cache in a fresh folder under the shared folder."""
    return console_ingest(spark, root, run_dir(spark, "endpoint_cache"))


def sfp_dump_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Vendor and temperature rows of optical-module dumps."""
    return sfp.sfp_dump_attributes(read_table(spark, root, "sfp_dumps"))


def sfp_dump_min_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Lowest module temperature of each dump."""
    return sfp.sfp_dump_min_temperature(read_table(spark, root, "sfp_dumps"))
