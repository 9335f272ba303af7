"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from catlens.__main__ import job_names, main
from catlens.plans.page import PageSettings, build_page
from conftest import data_root


def test_every_job_is_offered():
    names = job_names()
    assert "distribution_report" in names and "view_cross_batch" in names
    assert "records" not in names and "table_path" not in names


def test_runs_a_job_and_writes_it(spark, tmp_path):
    out = str(tmp_path / "top")
    main(["top_majors_share", os.path.join(data_root(), "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == 20


def test_page_choices_reach_the_page(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    main(["dashboard_page", folder, "--column", "gender", "--terms", "202410", "--percentages", "--output", str(tmp_path / "page")])
    rows = spark.read.parquet(str(tmp_path / "page")).collect()
    expected = build_page(spark, f"{folder}/enrolment_records.parquet", PageSettings("gender", terms=("202410",), show_percentages=True))
    assert sorted(rows) == sorted(expected.rows.collect())
    with pytest.raises(SystemExit):
        main(["count_table", folder, "--column", "gender"])
