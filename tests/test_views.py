"""Saved-view batches against a brute-force evaluation in pandas.

The records and views are made up for the test; they include padded and
repeated list values, null list elements, empty lists, unknown column
names and the same axis twice.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catlens.constants import DIMENSIONS
from catlens.operators import sampling as sm
from catlens.plans import jobs
from catlens.plans import views as vw
from catlens.sources.records import compact

TERMS = ["202410", "202420", "202430", "", "202410.0"]
MAJORS = ["Bio", "Art", "art", "", "None", "Chem"]


@pytest.fixture(scope="module")
def records(spark):
    rows = []
    for i in range(3000):
        rows.append((f"r{i}", TERMS[i % 5], ["F", "M", "X"][i % 3], ["New", "Cont"][i % 2],
                     ["FT", "PT"][(i // 3) % 2], ["A", "B", "C", "D"][i % 4],
                     MAJORS[(i * 7) % 6], ["18-21", "22-24"][(i // 5) % 2]))
    return spark.createDataFrame(rows, "_row_id string, " + ", ".join(f"{d} string" for d in DIMENSIONS))


VIEW_SCHEMA = ("view_id long, analysis_column string, sort_by string, terms array<string>, "
               "majors array<string>, show_percentages boolean, use_sampling boolean, "
               "cross_row string, cross_col string")

VIEW_ROWS = [
    (1, None, None, None, None, True, False, None, None),
    (2, "major", "Count", ["202410", "202420", "202410"], None, False, False, "major", "gender"),
    (3, "gender", "Name", None, ["Bio", "art", None], True, False, "gender", "gender"),
    (4, "campus", "name", ["202410"], ["Bio"], True, False, "ethnicity", "age_group"),
    (5, "ethnicity", None, ["202410", " 202420 "], ["Art", "Chem", ""], True, False, "ethnicity", None),
    (6, "major", "Frequency", [], None, True, False, None, None),
    (7, "age_group", "Name", ["209910"], None, False, False, None, None),
    (8, "major", "Count", None, None, True, True, "student_type", "major"),
    (9, "gender", None, ["202410", "202430"], None, True, True, None, "age_group"),
    (10, "gender", "Count", None, None, False, True, "gender", "age_group"),
    (11, None, "Name", ["202430", "202410"], None, True, True, "age_group", "gender"),
]


@pytest.fixture(scope="module")
def views(spark):
    return spark.createDataFrame(VIEW_ROWS, VIEW_SCHEMA)


def _matched(pdf, terms, majors):
    t_ok = pdf["academic_period"] != "" if terms is None else pdf["academic_period"].isin(
        [t for t in terms if t is not None])
    m_ok = pdf["major"] != "" if majors is None else pdf["major"].isin(
        [m for m in majors if m is not None])
    return pdf[t_ok & m_ok]


def _sample(spark, pdf, n):
    if len(pdf) <= n:
        return pdf
    draws = (spark.createDataFrame(pdf[["_row_id"]])
             .select("_row_id", sm.draw(["_row_id"], 42).alias("u")).toPandas())
    keep = set(draws.sort_values(["u", "_row_id"]).head(n)["_row_id"])
    return pdf[pdf["_row_id"].isin(keep)]


def test_selection_status(spark, records, views):
    pdf = records.toPandas()
    got = {r["view_id"]: (r["n_matched"], r["status"])
           for r in vw.selection_status(records, views).collect()}
    for v in VIEW_ROWS:
        vid, terms, majors = v[0], v[3], v[4]
        if (terms is not None and len(terms) == 0) or (majors is not None and len(majors) == 0):
            want = (0, "empty_selection")
        else:
            n = len(_matched(pdf, terms, majors))
            want = (n, "ok" if n else "no_match")
        assert got[vid] == want, vid


def _combos(records, weighted):
    return compact(records.drop("_row_id"), DIMENSIONS) if weighted else None


@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.parametrize("threshold,n", [(110_000, 10_000), (500, 200)])
def test_distribution_batch(spark, records, views, threshold, n, weighted):
    pdf = records.toPandas()
    got = {}
    for r in vw.distribution_batch(records, views, threshold=threshold, n=n,
                                   combos=_combos(records, weighted)).collect():
        got.setdefault(r["view_id"], []).append((r["position"], r["category"], r["n"], r["pct"]))
    want = {}
    for v in VIEW_ROWS:
        vid, col, sort_by, terms, majors, pct_on, sampling = v[:7]
        col = col or "academic_period"
        if col not in DIMENSIONS:
            continue
        if (terms is not None and not terms) or (majors is not None and not majors):
            continue
        rows = _matched(pdf, terms, majors)
        if rows.empty:
            continue
        if sampling and len(rows) > threshold:
            rows = _sample(spark, rows, n)
        counts = rows.groupby(col).size().reset_index(name="n").rename(columns={col: "category"})
        if sort_by is None or sort_by == "Name":
            counts = counts.sort_values("category")
        else:
            counts = counts.sort_values(["n", "category"], ascending=[False, True])
        counts = counts.head(20)
        total = counts["n"].sum()
        want[vid] = [(i + 1, c, int(k), round(float(k / total * 100), 9) if pct_on else None)
                     for i, (c, k) in enumerate(zip(counts["category"], counts["n"]))]
    assert set(got) == set(want)
    for vid in want:
        rounded = [(p, c, k, None if x is None else round(x, 9)) for p, c, k, x in got[vid]]
        assert sorted(rounded) == sorted(want[vid]), vid


@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.parametrize("threshold,n", [(110_000, 10_000), (500, 200)])
def test_cross_batch(spark, records, views, threshold, n, weighted):
    pdf = records.toPandas()
    cells, refused = vw.cross_batch(records, views, threshold=threshold, n=n,
                                    combos=_combos(records, weighted))
    got = {}
    for r in cells.collect():
        got.setdefault(r["view_id"], {})[(r["row_value"], r["col_value"])] = r["n"]
    reasons = {r["view_id"]: r["reason"] for r in refused.collect()}
    want, want_refused = {}, {}
    for v in VIEW_ROWS:
        vid, terms, majors, sampling, rdim, cdim = v[0], v[3], v[4], v[6], v[7], v[8]
        rdim, cdim = rdim or "academic_period", cdim or "gender"
        if (terms is not None and not terms) or (majors is not None and not majors):
            continue
        rows = _matched(pdf, terms, majors)
        if rows.empty:
            continue
        if rdim not in DIMENSIONS or cdim not in DIMENSIONS:
            want_refused[vid] = "bad_dimension"
            continue
        if rdim == cdim:
            want_refused[vid] = "same_dimension"
            continue
        if sampling and len(rows) > threshold:
            rows = _sample(spark, rows, n)
        elif len(rows) > threshold:
            want_refused[vid] = "too_many_rows"
            continue
        rl, cl = sorted(rows[rdim].unique()), sorted(rows[cdim].unique())
        if len(rl) * len(cl) > 1000:
            want_refused[vid] = "too_many_cells"
            continue
        counts = rows.groupby([rdim, cdim]).size()
        want[vid] = {(a, b): int(counts.get((a, b), 0)) for a in rl[:10] for b in cl[:10]}
    assert got == want
    assert reasons == want_refused


def test_stale_selections(spark, records, views):
    got = {(r["view_id"], r["dimension"], r["value"]): r["occurrences"]
           for r in vw.stale_selections(records, views).collect()}
    assert got[(5, "academic_period", " 202420 ")] == 1
    assert got[(5, "major", "")] == 1
    assert got[(7, "academic_period", "209910")] == 1
    assert (2, "academic_period", "202410") not in got
    assert (5, "major", "Art") not in got
    assert all(k[2] is not None for k in got)


def test_sample_of_a_small_selection_is_the_selection(spark, records):
    pdf = records.toPandas()
    want = pdf[(pdf["major"] == "Chem") & (pdf["academic_period"] != "")]
    sel = spark.createDataFrame(
        [("s", True, False, None, ["Chem"], len(want))],
        "sel_id string, t_all boolean, m_all boolean, terms array<string>, "
        "majors array<string>, n_matched long")
    got = vw.sample_selections(records, sel, n=10_000).collect()
    assert sorted(r["_row_id"] for r in got) == sorted(want["_row_id"])


def test_refused_crosstabs_are_published_with_their_reason(spark, sf_small):
    jobs.view_cross_batch(spark, sf_small)
    root = jobs.storage.table_root(spark, "view_cross_refusals", sf_small)
    stored = spark.read.parquet(jobs.storage.current_version(spark, root)).collect()
    assert stored
    assert sorted(stored) == sorted(jobs.view_cross_refusals(spark, sf_small).collect())


def test_sample_accuracy_compares_the_samples_that_views_show(spark, sf_small):
    records, saved = jobs.records(spark, sf_small, with_row_id=True), spark.read.parquet(jobs.table_path(sf_small, jobs.VIEWS))
    saved = saved.withColumn("use_sampling", F.lit(True)).withColumn("show_percentages", F.lit(True))
    again = saved.withColumn("view_id", F.col("view_id") + 1_000_000)  # the same selections once more
    saved = saved.union(again)
    found = {r.view_id: r for r in vw.sample_accuracy(records, saved, threshold=800, n=300).collect()}
    shares = [{}, {}]
    for held, threshold in zip(shares, (10**9, 800), strict=True):
        for r in vw.distribution_batch(records, saved, limit=10**9, threshold=threshold, n=300).collect():
            held[r.view_id, r.category] = r.pct / 100
    large = {r.view_id for r in vw.selection_status(records, saved).collect() if r.n_matched > 800} & {v for v, _ in shares[0]}
    assert found.keys() == large and large
    for view, row in found.items():
        gaps = {c: abs(x - shares[1].get((view, c), 0)) for (v, c), x in shares[0].items() if v == view}
        assert row.max_gap == pytest.approx(max(gaps.values())) == pytest.approx(gaps[row.category])
        assert row.exact_share == pytest.approx(shares[0][view, row.category])
