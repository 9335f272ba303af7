"""Monthly extracts and the drift of saved views, worked out by hand. All rows are invented."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from catlens.operators.extracts import extract_quality, latest_records
from catlens.plans import jobs
from catlens.plans import reference_sql as R
from conftest import data_root
from oracle import compare

JAN, LATE_JAN, FEB = (datetime.datetime(2024, *d) for d in ((1, 5), (1, 31, 23), (2, 1)))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_quality(spark):
    held = [("a", "F", JAN), ("a", "F", JAN), ("a", "F", JAN), ("b", " F", LATE_JAN), ("b", None, JAN), ("c", "  ", FEB), ("c", "f", FEB), ("d", "None", FEB), ("d", "F ", FEB)]
    stored = spark.createDataFrame(held, "student_id string, gender string, loaded_at timestamp_ntz")
    assert rows(extract_quality(stored, ["gender"])) == [
        (datetime.date(2024, 1, 1), "gender", 5, 2, 1, 0, 1, 1), (datetime.date(2024, 2, 1), "gender", 4, 0, 0, 1, 1, 2)]


def test_latest_record_is_taken_whole_whatever_the_order(spark):
    held = [("a", "T1", "F", 1, JAN), ("a", "T1", None, 9, FEB), ("a", "T1", "A", 2, LATE_JAN),  # the latest wins, null or not
            ("b", "T1", "M", 2, FEB), ("b", "T1", "M", None, FEB), ("b", "T1", "Z", 1, FEB),  # equally late: the smallest, null first
            ("b", "T2", "M", 1, None), ("b", "T2", "Z", 1, JAN)]
    table = spark.createDataFrame(held, "student_id string, academic_period string, gender string, calendar_year int, loaded_at timestamp_ntz")
    order = ["gender", "calendar_year"]
    want = rows(latest_records(table, order))
    assert want == sorted([held[1], held[4], held[7]], key=str)
    first, second = table.where(F.col("loaded_at") < FEB), table.where("loaded_at is null").union(table.where(F.col("loaded_at") >= FEB))
    for a, b in ((first, second), (second, first)):
        step = latest_records(latest_records(a, order).union(b), order)
        assert rows(step) == want == rows(latest_records(step.union(b), order))


def test_merged_file_follows_new_and_changed_extracts(spark, tmp_path):
    schema = "student_id string, calendar_year int, loaded_at timestamp_ntz, " + ", ".join(f"{d} string" for d in jobs.DIMENSIONS)

    def deliver(*records):
        made = [(student, 2024, at, term, gender, "New", "FT", "e", "Art", "18-21") for student, term, gender, at in records]
        spark.createDataFrame(made, schema).write.mode("append").parquet(f"{tmp_path}/enrolment_records.parquet")

    def merged():
        return [(r.student_id, r.academic_period, r.gender) for r in jobs.merge_extracts(spark, str(tmp_path)).orderBy("student_id", "academic_period").collect()]

    def aside():
        root = jobs.storage.table_root(spark, "unmerged_records", str(tmp_path))
        return spark.read.parquet(jobs.storage.current_version(spark, root)).count()

    deliver(("a", "202410", "F", JAN), ("b", "202410", "M", JAN), (None, "202410", "M", JAN), ("c", None, "M", JAN))
    assert merged() == merged() == [("a", "202410", "F"), ("b", "202410", "M")] and aside() == 2
    deliver(("a", "202410", "U", FEB), ("d", "202420", "F", FEB), ("d", " ", "F", FEB))
    assert merged() == [("a", "202410", "U"), ("b", "202410", "M"), ("d", "202420", "F")] and aside() == 3
    deliver(("b", "202410", "F", LATE_JAN), ("a", "202410", "M", LATE_JAN))  # late rows of an extract already merged
    assert merged() == [("a", "202410", "U"), ("b", "202410", "F"), ("d", "202420", "F")] and aside() == 3


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_view_drift(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    if not os.path.isdir(data_dir):
        pytest.skip("dataset not available")
    found = jobs.view_drift(spark, data_dir)
    assert not compare(found.drop("category"), data_dir, R.VIEW_GAPS)
    assert found.where("(category is null) != (n_then = 0)").isEmpty()
