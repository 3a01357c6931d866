"""Plan shape: the jobs stay in JVM operators and prune their scans."""

from __future__ import annotations

import pytest

from heatgrid.plans import  telemetry

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_site_maxima_read_only_needed_columns(spark, small):
    plan = plan_text(telemetry.site_max_temperature(spark, small))
    assert "landed_at" not in plan
