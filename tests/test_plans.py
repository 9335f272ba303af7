"""Plan checks: no Python UDFs, narrow scans, top-N before windows."""

from __future__ import annotations

import os

import pytest

from catlens.plans import jobs
from conftest import data_root
from plan import plan_text

PLAN_JOBS = ["top_majors_share", "distribution_report", "cross_report", "crosstab_clip",
             "all_dimension_distributions", "per_term_distribution_reports",
             "view_selection_status", "filter_options", "summary_stats"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_udf(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.top_majors_share(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<academic_period:string,major:string>" in plan


def test_top_n_before_windows(spark):
    plan = plan_text(jobs.top_majors_share(spark, os.path.join(data_root(), "sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")
