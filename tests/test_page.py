"""The dashboard page on a small table with results worked out by hand."""

import pytest

from catlens.plans.page import PageSettings, build_page
from catlens.sources.records import SourceError
from fixtures import TINY_ROWS, tiny


@pytest.fixture(scope="module")
def path(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("page") / "records.parquet")
    tiny(spark).write.parquet(folder)
    return folder


def test_default_page(spark, path):
    page = build_page(spark, path)
    # one blank term and one blank major drop out of the twelve records
    assert (page.status, page.n_records, page.crosstab) == ("ok", len(TINY_ROWS) - 2, "ok")
    rows = page.rows.collect()
    assert [tuple(r)[1:] for r in rows if r.section == "chart"] == [("202410", "", 5, 1, None), ("202420", "", 5, 2, None)]
    cells = {(r.row_value, r.col_value): r.n for r in rows if r.section == "crosstab"}
    assert cells == {("202410", ""): 0, ("202410", "F"): 4, ("202410", "M"): 1, ("202410", "None"): 0,
                     ("202420", ""): 1, ("202420", "F"): 1, ("202420", "M"): 2, ("202420", "None"): 1}


def test_chosen_page(spark, path):
    page = build_page(spark, path, PageSettings("major", "Count", terms=("202410",), majors=("Biology", "Nursing"), show_percentages=True,
                                                use_sampling=True, cross_row="gender", cross_col="gender"))
    assert (page.status, page.n_records, page.crosstab) == ("ok", 5, "same_dimension")
    assert [tuple(r) for r in page.rows.collect()] == [("chart", "Biology", "", 4, 1, 80.0), ("chart", "Nursing", "", 1, 2, 20.0)]


def test_nothing_to_show_has_a_reason(spark, path, tmp_path):
    assert build_page(spark, path, PageSettings(terms=())).status == "empty_selection"
    page = build_page(spark, path, PageSettings(majors=("biology",)))
    assert (page.status, page.rows.count()) == ("no_match", 0)
    for name, source in {"none": None, "empty": tiny(spark).limit(0), "narrow": tiny(spark).drop("gender")}.items():
        if source is not None:
            source.write.parquet(f"{tmp_path}/{name}")
        with pytest.raises(SourceError) as found:
            build_page(spark, f"{tmp_path}/{name}")
        assert found.value.check.status == {"none": "not_found", "empty": "empty", "narrow": "missing_columns"}[name]


def test_unknown_choices_are_refused():
    for wrong in ({"column": "campus"}, {"sort_by": "Frequency"}, {"terms": "202410"}, {"cross_col": "Gender"}):
        with pytest.raises(ValueError):
            PageSettings(**wrong)
