"""Golden results on the twelve-row hand fixture."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catlens.constants import DIMENSIONS
from catlens.operators import crosstab as xt
from catlens.operators import frequency as fq
from catlens.operators import selection as sel
from catlens.operators.series import heatmap_cells, stacked_series
from catlens.plans import reports
from catlens.sources.records import normalize_dimensions
from fixtures import tiny

TERM, MAJOR, GENDER = "academic_period", "major", "gender"


@pytest.fixture()
def norm(spark):
    return normalize_dimensions(tiny(spark), DIMENSIONS)


@pytest.fixture()
def k(norm):
    return sel.select_all(norm)


def test_options(norm):
    majors = [r["value"] for r in sel.options(norm, MAJOR).orderBy("position").collect()]
    assert majors == ["Biology", "Comp. Sci.", "None", "Nursing", "art"]
    terms = [r["value"] for r in sel.options(norm, TERM).orderBy("position").collect()]
    assert terms == ["202410", "202420", "202430"]


def test_select_all_and_members(norm, k):
    assert k.count() == 10
    chosen = sel.apply_selection(norm, {TERM: ["202410"], MAJOR: ["Biology", "art"]})
    assert chosen.count() == 4
    empty = sel.apply_selection(norm, {TERM: [], MAJOR: sel.ALL})
    assert empty.count() == 0


def test_selection_as_dataframe(spark, norm):
    wanted = spark.createDataFrame([("202410",), ("202410",)], "t string")
    via_join = sel.apply_selection(norm, {TERM: wanted, MAJOR: sel.ALL})
    via_list = sel.apply_selection(norm, {TERM: ["202410"], MAJOR: sel.ALL})
    assert sorted(via_join.collect()) == sorted(via_list.collect())


def test_selection_status(norm):
    got = {r["case_name"]: (r["n_matched"], r["status"]) for r in sel.selection_status(norm, {
        "late": {TERM: ["202430"], MAJOR: sel.ALL},
        "none": {TERM: [], MAJOR: sel.ALL},
        "fine": {TERM: ["202410"], MAJOR: sel.ALL},
    }).collect()}
    assert got == {"late": (0, "no_match"), "none": (0, "empty_selection"),
                   "fine": (5, "ok")}


def test_counts_by_name_and_count(k):
    by_name = fq.ordered_counts(fq.value_counts(k, GENDER)).orderBy("position").collect()
    assert [(r["category"], r["n"]) for r in by_name] == [("", 1), ("F", 5), ("M", 3), ("None", 1)]
    by_count = fq.ordered_counts(fq.value_counts(k, MAJOR), "Count").orderBy("position").collect()
    assert [(r["category"], r["n"]) for r in by_count] == [
        ("Biology", 4), ("Nursing", 3), ("Comp. Sci.", 1), ("None", 1), ("art", 1)]


def test_percent_of_shown_and_label(k):
    top = fq.top_categories(fq.value_counts(k, MAJOR), "Count", limit=3)
    rows = fq.bar_labels(fq.with_percent(top)).orderBy("position").collect()
    assert [r["pct"] for r in rows] == [50.0, 37.5, 12.5]
    assert rows[0]["label"] == "4<br>(50.0%)"
    assert all(r["n_categories"] == 5 and r["truncated"] for r in rows)


def test_distribution_report_totals(k):
    rows = reports.distribution_report(k, MAJOR).collect()
    assert {r["total_records"] for r in rows} == {10}
    assert {r["n_categories"] for r in rows} == {5}
    assert sum(r["pct"] for r in rows) == pytest.approx(100.0)


def test_most_common(spark, k):
    counts = fq.value_counts(k, GENDER)
    assert tuple(fq.most_common(counts).first()) == ("", 1)
    assert tuple(fq.most_common(counts, "Count").first()) == ("F", 5)
    empty = fq.value_counts(k.where(F.lit(False)), GENDER)
    assert tuple(fq.most_common(empty).first()) == ("N/A", 0)


def test_frequency_transposed_positions(spark):
    table = spark.createDataFrame(
        [("X", 3, 1), ("x", 2, 2), ("", 1, 3), ("`", 1, 4)], "category string, n long, position int")
    rows = {r["measure"]: r for r in fq.frequency_transposed(table).collect()}
    assert [rows["Category"][f"p0{i}"] for i in range(1, 5)] == ["X", "x", "", "`"]
    assert [rows["Count"][f"p0{i}"] for i in range(1, 5)] == ["3", "2", "1", "1"]
    assert rows["Count"]["p10"] is None


def test_crosstab_cells_and_summary(k):
    cells = xt.crosstab_cells(k, TERM, GENDER)
    got = {(r[0], r[1]): r[2] for r in cells.collect()}
    assert got == {("202410", ""): 0, ("202410", "F"): 4, ("202410", "M"): 1, ("202410", "None"): 0,
                   ("202420", ""): 1, ("202420", "F"): 1, ("202420", "M"): 2, ("202420", "None"): 1}
    assert tuple(xt.summary(cells).first()) == (2, 4, 10)


def test_crosstab_clip_keeps_zero_column(k):
    got = {(r[0], r[1]): r[2] for r in xt.crosstab_cells(k, TERM, GENDER, 1, 2).collect()}
    assert got == {("202410", ""): 0, ("202410", "F"): 4}


def test_heatmap_and_stacked(k):
    cells = xt.crosstab_cells(k, TERM, GENDER, 10, 10)
    hot = [(r["row_value"], r["col_value"]) for r in heatmap_cells(cells).where("above_half").collect()]
    assert hot == [("202410", "F")]
    bar_f = {r["segment"]: (r["seg_start"], r["seg_end"])
             for r in stacked_series(cells).where(F.col("bar") == "F").collect()}
    assert bar_f == {"202410": (0, 4), "202420": (4, 5)}


def test_feasibility_order_of_checks(k):
    assert xt.feasibility(k, TERM, GENDER).status == "ok"
    assert xt.feasibility(k, TERM, TERM).status == "same_dimension"
    assert xt.feasibility(k, TERM, GENDER, max_cells=7).status == "too_many_cells"
    assert xt.feasibility(k, TERM, GENDER, max_cells=8).status == "ok"
    assert xt.feasibility(k, TERM, TERM, max_records=9).status == "too_many_rows"
    assert xt.feasibility(k, TERM, GENDER, n_dimensions=1).status == "too_few_dimensions"


def test_cross_report_refused_returns_no_rows(k):
    check, frame = reports.cross_report(k, TERM, GENDER, max_cells=7)
    assert check.status == "too_many_cells"
    assert frame.count() == 0


def test_wide_handles_awkward_labels(spark):
    cells = spark.createDataFrame(
        [("a", "X", 1), ("a", "x", 2), ("b", "", 3), ("b", "row_value", 4)],
        "row_value string, col_value string, n long")
    matrix = xt.wide(cells)
    assert matrix.columns == ["row_value", "(blank)", "X", "row_value#2", "x#2"]
    assert [tuple(r) for r in matrix.collect()] == [("a", 0, 1, 0, 2), ("b", 3, 0, 4, 0)]


def test_dense_cells_awkward_labels(spark):
    pairs = spark.createDataFrame(
        [("a", "X", 1), ("a", "x", 2), ("b", "", 3), ("b", "`q", 4)],
        "row_value string, col_value string, n long")
    got = {(r[0], r[1]): r[2] for r in xt.dense_cells(pairs).collect()}
    assert len(got) == 8 and got[("a", "")] == 0 and got[("b", "`q")] == 4


@pytest.mark.parametrize("n_labels", [10, 11, 15, 16, 20, 21])
def test_category_boundaries(spark, n_labels):
    rows = [(f"L{i:02d}",) for i in range(n_labels) for _ in range(2)]
    df = spark.createDataFrame(rows, "c string")
    charted = reports.distribution_report(df, "c").collect()
    assert len(charted) == min(20, n_labels)
    labelled = [r["label"] for r in charted]
    assert all(x is not None for x in labelled) == (min(20, n_labels) <= 15)
    assert len(fq.frequency_table(reports.charted(df, "c")).collect()) == min(10, n_labels)


def test_cell_threshold_boundaries(spark):
    def grid(a, b):
        rows = [(f"a{i}", f"b{j}") for i in range(a) for j in range(b)]
        return spark.createDataFrame(rows, "a string, b string")
    assert xt.feasibility(grid(25, 40), "a", "b").status == "ok"
    assert xt.feasibility(grid(13, 77), "a", "b").status == "too_many_cells"
