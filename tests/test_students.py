"""Student counts on a small table with results worked out by hand. All rows are invented."""

import datetime

from catlens.operators import frequency, multi, students
from catlens.operators.calendar import term_changes
from catlens.sources.records import clean_records

RECORDS = [
    ("a", "T1", "Art"), ("a", "T1", "Art"), ("a", "T1", "Law"), ("a", "T3", "Law"),  # skips a term
    ("b", "T1", "Art"), ("b", "T2", "Art"), ("b", "T3", "Law"),
    ("c", "T2", "Law"), ("c", "unknown", "Art"),
    (None, "T2", "Art"), (None, "T2", "Art"),
]
CALENDAR = [("T2", 2), ("T1", 1), ("T3", 3), ("T4", 4)]


def tables(spark):
    records = spark.createDataFrame(RECORDS, "student_id string, academic_period string, major string").repartition(3)
    return records, spark.createDataFrame([(t, datetime.date(2024, m, 1)) for t, m in CALENDAR], "term_code string, starts_on date")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_headcount(spark):
    found = rows(students.headcount(tables(spark)[0], ["academic_period", "major"]))
    assert found == sorted([
        ("T1", "academic_period", "T1", 4, 2), ("T1", "major", "Art", 3, 2), ("T1", "major", "Law", 1, 1),
        ("T2", "academic_period", "T2", 4, 2), ("T2", "major", "Art", 3, 1), ("T2", "major", "Law", 1, 1),
        ("T3", "academic_period", "T3", 2, 2), ("T3", "major", "Law", 2, 2),
        ("unknown", "academic_period", "unknown", 1, 1), ("unknown", "major", "Art", 1, 1)])


def test_cohort_retention(spark):
    assert rows(students.cohort_retention(*tables(spark))) == [
        ("T1", "T1", 2, 2, 1.0), ("T1", "T2", 2, 1, 0.5), ("T1", "T3", 2, 2, 1.0), ("T2", "T2", 1, 1, 1.0), ("T2", "T3", 1, 0, 0.0)]


def test_major_flows(spark):
    # a: Art and Law to Law; b: Art to Art to Law
    assert rows(students.major_flows(*tables(spark))) == [
        ("Art", "Art", 1, 1 / 3), ("Art", "Law", 2, 2 / 3), ("Law", "Law", 1, 1.0)]


def test_term_changes(spark):
    counts = [("202410", "major", "Art", 5), ("202425", "major", "Art", 1), ("202430", "major", "Art", 3), ("202430", "major", "Law", 4), ("None", "major", "Law", 9)]
    codes = [("202410", datetime.date(2024, 1, 9)), ("202425", datetime.date(2024, 7, 9)), ("202430", datetime.date(2024, 8, 9)), ("202510", datetime.date(2025, 1, 9))]
    found = term_changes(spark.createDataFrame(counts, "academic_period string, column_name string, category string, n long"),
                         spark.createDataFrame(codes, "term_code string, starts_on date"))
    assert rows(found.where("previous_term is null")) == [("major", "Art", "202410", 5, None, None), ("major", "Law", "202410", 0, None, None)]
    assert rows(found.where("previous_term is not null")) == [
        ("major", "Art", "202425", 1, "202410", -4), ("major", "Art", "202430", 3, "202410", -2),
        ("major", "Law", "202425", 0, "202410", 0), ("major", "Law", "202430", 4, "202410", 4)]


def test_association(spark):
    # a decides b; c has one label
    held = spark.createDataFrame([("x", "1", "k", 3), ("y", "2", "k", 1), ("x", "1", "k", 1)], "a string, b string, c string, n long")
    assert rows(multi.pair_association(held, ["a", "b", "c"], "n")) == [
        ("a", "b", 5, 2, 2, 5.0, 1.0), ("a", "c", 5, 2, 1, 0.0, None), ("b", "c", 5, 2, 1, 0.0, None)]


def test_summary_sheet(spark):
    counts = spark.createDataFrame([("g", "F", 3), ("g", "", 1), ("g", "M", 12)], "column_name string, category string, n long")
    assert [r[:5] for r in rows(multi.summary_sheet(counts))] == [
        ("g", "Category", "", "F", "M"), ("g", "Count", "1", "3", "12"), ("g", "Percentage", "6.2", "18.8", "75.0")]


def test_bars_without_a_colour(spark):
    counts = spark.createDataFrame([("Art", 3), ("Law", 2), ("Zoo", 1)], "category string, n long")
    assert rows(frequency.grouped_bars(counts, frequency.top_categories(counts, limit=2))) == [("Art", None, 1, 3), ("Law", None, 2, 2)]


def test_clean_records(spark):
    held = [("a", " T1", 1), ("a", "T1", 1), ("a", "T1", 2), (None, "T1 ", None), (None, "T1", None), ("b", None, 1), ("b", "None", 1)]
    codes = spark.createDataFrame([("T1",), ("T9",)], "term_code string")
    found = clean_records(spark.createDataFrame(held, "student_id string, academic_period string, other int"), ["academic_period"], codes, "academic_period")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("a", "T1", 1, 2, True), ("a", "T1", 2, 1, True), (None, "T1", None, 2, True), ("b", "None", 1, 2, False)]))
    again = clean_records(found.select("student_id", "academic_period", "other"), ["academic_period"], codes, "academic_period")
    assert again.where("copies > 1").isEmpty()
