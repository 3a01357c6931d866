"""Run audit over all stages: counts per slot, stage and outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.operators import console as C
from heatgrid.operators import readings as R
from heatgrid.operators.audit import count_by_status, run_audit as union_counts
from heatgrid.plans.console import decoded_readings
from heatgrid.sources.tables import read_table


def stage_counts(
    file_readings: DataFrame, polls: DataFrame, duw_endpoints: DataFrame, stored: DataFrame
) -> DataFrame:
    """Counts of the four stages.

    file: decoded files by status; poll: paired polls by status; precedence:
    usable file readings dropped for polled DUW nodes ('dropped');
    validate: stored readings by validation status.
    """
    ok = file_readings.where(F.col("status") == "ok")
    polled = duw_endpoints.select("enm", "ne").distinct()
    dropped = ok.join(polled, ["enm", "ne"], "left_semi").withColumn("status", F.lit("dropped"))
    return union_counts(
        [
            count_by_status(file_readings, "file"),
            count_by_status(polls, "poll"),
            count_by_status(dropped, "precedence"),
            count_by_status(R.reading_validate(stored), "validate"),
        ]
    )


def run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts per slot, stage and status over the landed files, captures and stored readings."""
    endpoints = C.endpoint_parse(read_table(spark, root, "mo_exports"))
    files = decoded_readings(read_table(spark, root, "pm_files"))
    polls = C.poll_readings(C.poll_capture_join(endpoints, read_table(spark, root, "captures")))
    return stage_counts(files, polls, endpoints.where(F.col("du_type") == "DUW"), read_table(spark, root, "readings"))
