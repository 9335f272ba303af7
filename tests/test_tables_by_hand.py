"""Small tables whose expected rows were worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from catlens.constants import DIMENSIONS
from catlens.operators import calendar as cal
from catlens.operators import crosstab as xt
from catlens.operators import frequency as fq
from catlens.operators import multi
from catlens.operators import series as sr
from catlens.operators.selection import select_all
from catlens.plans import reports, views
from catlens.sources import records as src
from fixtures import tiny

TERM, GENDER, AGE = "academic_period", "gender", "age_group"


@pytest.fixture()
def norm(spark):
    return src.normalize_dimensions(tiny(spark), DIMENSIONS)


@pytest.fixture()
def k(norm):
    return select_all(norm)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_crosstab_columns_by_total(k):
    found = xt.columns_by_total(xt.crosstab_cells(k, TERM, GENDER))
    assert rows(found, "position", "col_value", "total") == [(1, "F", 5), (2, "M", 3), (3, "", 1), (4, "None", 1)]


def test_crosstab_transposed(k):
    found = xt.transposed(xt.crosstab_cells(k, TERM, GENDER, 1, 2))
    assert rows(found, "row_value", "col_value", "n") == [("", "202410", 0), ("F", "202410", 4)]


@pytest.mark.parametrize(("n_rows", "shown"), [(10, 100), (11, 25)])
def test_crosstab_preview_starts_above_a_hundred_cells(spark, n_rows, shown):
    cells = spark.range(n_rows * 10).select(
        F.format_string("r%02d", F.floor(F.col("id") / 10)).alias("row_value"),
        F.format_string("c%02d", F.col("id") % 10).alias("col_value"), F.col("id").alias("n"))
    found = rows(xt.preview(cells), "row_value", "col_value", "n")
    assert len(found) == shown
    assert found[:5] == [("r00", f"c{i:02d}", i) for i in range(5)]
    assert found[-1] == (("r09", "c09", 99) if shown == 100 else ("r04", "c04", 44))


def test_bar_series_of_shares_and_counts(k):
    charted = reports.charted(k, GENDER)
    assert rows(fq.bar_series(charted), "position", "category", "value") == [
        (1, "", 10.0), (2, "F", 50.0), (3, "M", 30.0), (4, "None", 10.0)]
    assert rows(fq.bar_series(charted, show_percentages=False), "value") == [(1.0,), (1.0,), (3.0,), (5.0,)]


def test_grouped_series(k):
    wide = sr.count_columns(k, AGE, "full_part_time", ["FT", "PT"])
    assert rows(sr.grouped_series(wide, AGE, ["FT", "PT"]), "x", "series", "value") == [
        ("18-21", "FT", 3), ("18-21", "PT", 2), ("22-24", "FT", 3), ("22-24", "PT", 0),
        ("25-34", "FT", 0), ("25-34", "PT", 1), ("35+", "FT", 0), ("35+", "PT", 1)]


def test_profile_and_categorical_columns(spark):
    df = spark.createDataFrame([("F", 1), (None, 2), ("F", 1)], "gender string, year int")
    order = ["year", "absent", "gender"]
    assert rows(src.dataset_profile(df, order), "column_name", "position", "is_categorical", "total_records") == [
        ("gender", 2, True, 3), ("year", 0, False, 3)]
    assert rows(src.categorical_columns_frame(df, order), "column_name", "position") == [("gender", 2)]


def test_label_variants(spark):
    found = multi.label_variants(tiny(spark), DIMENSIONS)
    assert rows(found, "column_name", "category", "stored", "n") == [
        ("major", "Biology", " Biology ", 1), ("major", "Biology", "Biology", 3), ("major", "Biology", "Biology\t", 1),
        ("major", "Nursing", "Nursing", 2), ("major", "Nursing", "Nursing\xa0", 1)]


def test_distributions_per_term(k):
    found = multi.per_group_distributions(k, TERM, [GENDER], limit=3)
    assert rows(found, TERM, "position", "category", "n", "pct") == [
        ("202410", 1, "F", 4, 80.0), ("202410", 2, "M", 1, 20.0),
        ("202420", 1, "", 1, 25.0), ("202420", 2, "F", 1, 25.0), ("202420", 3, "M", 2, 50.0)]


def test_pair_crosstabs_within_the_cell_limit(k):
    found = multi.pair_crosstabs(k, [TERM, GENDER], max_cells=8)
    assert rows(found, "row_value", "col_value", "n") == [
        ("202410", "", 0), ("202410", "F", 4), ("202410", "M", 1), ("202410", "None", 0),
        ("202420", "", 1), ("202420", "F", 1), ("202420", "M", 2), ("202420", "None", 1)]
    assert multi.pair_crosstabs(k, [TERM, GENDER], max_cells=7).isEmpty()


@pytest.fixture()
def calendar(spark):
    return spark.createDataFrame([("202420", "Summer", date(2024, 6, 1)), ("202410", "Spring", date(2024, 1, 15))],
                                 "term_code string, term_name string, starts_on date")


def test_term_trend_puts_unknown_terms_last(spark, calendar):
    counts = spark.createDataFrame([("202420", 2), ("0ld", 2), ("202410", 6)], "category string, n long")
    assert rows(cal.term_trend(counts, calendar), "position", "term", "term_name", "n", "pct") == [
        (1, "202410", "Spring", 6, 60.0), (2, "202420", "Summer", 2, 20.0), (3, "0ld", None, 2, 20.0)]


def test_late_loads_start_after_midnight_of_the_last_day(spark, calendar):
    loaded = spark.createDataFrame([
        ("202410", datetime(2024, 2, 14, 0, 0, 0)), ("202410", datetime(2024, 2, 14, 0, 0, 1)),
        ("202420", datetime(2024, 1, 1)), ("209910", datetime(2024, 1, 1))], f"{TERM} string, loaded_at timestamp_ntz")
    assert rows(cal.late_loads(loaded, calendar), "term", "n_records", "n_late", "late_share") == [
        ("202410", 2, 1, 0.5), ("202420", 1, 0, 0.0)]


# Saved views made up for the tests: everything, a list with an unknown term,
# an empty list, a term whose only record has no major, and one (term, major) pair.
VIEWS = [(1, "ann", None, None, "gender", True), (2, "ann", ["202410", "209999"], None, "gender", False),
         (3, "bob", [], None, None, False), (4, "bob", ["202430"], None, None, False),
         (5, "cid", ["202410", None, "202410"], ["Nursing", "art"], None, None), (6, "cid", None, ["Nursing"], "age_group", False)]


@pytest.fixture()
def saved(spark):
    short = spark.createDataFrame(
        VIEWS, "view_id long, owner string, terms array<string>, majors array<string>, analysis_column string, use_sampling boolean")
    none = F.lit(None).cast("string")
    return short.select("*", none.alias("sort_by"), F.lit(False).alias("show_percentages"), none.alias("cross_row"), none.alias("cross_col"))


def test_owner_summary(norm, saved):
    assert rows(views.owner_summary(norm, saved, threshold=9), "*") == [
        ("ann", 2, 0, 0, 2, 1, 1), ("bob", 2, 1, 1, 0, 0, 0), ("cid", 2, 0, 0, 2, 0, 0)]


@pytest.mark.parametrize("small_list", [0, 100_000])
def test_views_of_every_kind_of_selection(norm, saved, monkeypatch, small_list):
    monkeypatch.setattr(views, "SMALL_LIST", small_list)
    exact = saved.withColumn("use_sampling", F.lit(False))
    assert rows(views.distribution_batch(norm, exact), "view_id", "category", "n") == [
        (1, "", 1), (1, "F", 5), (1, "M", 3), (1, "None", 1), (2, "F", 4), (2, "M", 1),
        (5, "202410", 1), (6, "18-21", 1), (6, "22-24", 1), (6, "25-34", 1)]
    cells, refused = views.cross_batch(norm, exact)
    assert rows(cells.where("view_id > 4"), "view_id", "row_value", "col_value", "n") == [
        (5, "202410", "F", 1), (6, "202410", "F", 1), (6, "202410", "M", 0), (6, "202410", "None", 0),
        (6, "202420", "F", 0), (6, "202420", "M", 1), (6, "202420", "None", 1)]
    assert refused.isEmpty()
