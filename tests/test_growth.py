"""Intermediate tables stay small while records grow. All rows are invented."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from catlens.constants import DIMENSIONS
from catlens.operators.extracts import extract_quality, latest_records
from catlens.operators.students import headcount, recognisable_students
from catlens.plans import views
from catlens.sources.records import clean_records
from plan import plan_text

START = datetime.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def many(spark):
    """6,000 records of one term and two majors that differ in nearly every combination of labels."""
    labels = {d: F.concat(F.lit(d[0]), (F.xxhash64(F.lit(d), "id") % 5).cast("string")) for d in DIMENSIONS}
    labels |= {"academic_period": F.lit("202410"), "major": F.when(F.col("id") % 2 == 0, "Art").otherwise("Biology")}
    at = F.expr("timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, 0, 0, id)")
    return spark.range(6000).select(F.concat(F.lit("S"), "id").alias("student_id"), *[c.alias(d) for d, c in labels.items()], at.alias("loaded_at")).localCheckpoint()


def test_drift_counts_labels_not_records(spark, many, monkeypatch):
    saved = [(i, START + datetime.timedelta(minutes=30 * i), None, ["Art"], "gender") for i in range(1, 4)]
    some = spark.createDataFrame(saved, "view_id long, saved_at timestamp_ntz, terms array<string>, majors array<string>, analysis_column string").selectExpr(
        "*", "'Name' sort_by", "false show_percentages", "false use_sampling", "'gender' cross_row", "'major' cross_col")
    kept, stored = [], views.materialize
    monkeypatch.setattr(views, "materialize", lambda df: kept.append(stored(df)) or kept[-1])
    found = {r.view_id: (r.n_then, r.n_now) for r in views.drift(many, some).collect()}
    assert found == {i: (900 * i + 1, 3000) for i in range(1, 4)}
    assert max(df.count() for df in kept) < 200


def shuffles(df):
    """What each shuffle of the plan deals rows by."""
    return re.findall(r"hashpartitioning\((.*?), \d+\)", plan_text(df, "simple"))


def test_repeats_of_an_extract_are_found_without_shuffling_records(many):
    assert not any("student_id" in by for by in shuffles(extract_quality(many)))


def test_latest_records_are_not_sorted_before_they_meet(many):
    found = plan_text(latest_records(many, DIMENSIONS), "simple")
    assert "Aggregate" in found and "Aggregate" not in found[found.index("hashpartitioning"):]


def test_records_are_not_grouped_where_they_are_read(spark, many):
    terms = spark.createDataFrame([("202410",)], "term_code string")
    found = plan_text(clean_records(many.union(many), DIMENSIONS, terms, "academic_period"), "simple")
    assert "Aggregate" not in found[found.index("hashpartitioning(_content"):].split("BroadcastExchange")[0]
    assert clean_records(many.union(many), DIMENSIONS, terms, "academic_period").where("copies = 2 and known").count() == 6000


def test_headcount_shuffles_students_not_their_labels(many):
    assert not any("student_id" in by and "category" in by for by in shuffles(headcount(many, DIMENSIONS)))


def test_sets_of_dimensions_take_few_shuffles(many):
    assert sum("age_group" in by for by in shuffles(recognisable_students(many, DIMENSIONS))) <= 4
