"""Saved-view batches on the copy of the tables full of nulls, repeats and
padding, against a pandas evaluation of the same rules.

No selection there matches more than the sampling threshold, so every
view is exact.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest

from catlens.constants import DIMENSIONS
from catlens.plans import jobs
from conftest import data_root


def _label(v) -> str:
    return ("None" if v is None or (isinstance(v, float) and pd.isna(v)) else str(v)).strip()


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows dataset")
    return path


@pytest.fixture(scope="module")
def frames(odd_dir):
    records = pd.read_parquet(os.path.join(odd_dir, "enrolment_records.parquet"), columns=list(DIMENSIONS))
    for d in DIMENSIONS:
        records[d] = records[d].map(_label)
    views = pd.read_parquet(os.path.join(odd_dir, "dashboard_views.parquet"))
    return records, views


def _as_list(v):
    return None if v is None or (not hasattr(v, "__len__")) else list(v)


def _matched(records, terms, majors):
    t_ok = records["academic_period"] != "" if terms is None else records["academic_period"].isin(terms)
    m_ok = records["major"] != "" if majors is None else records["major"].isin(majors)
    return records[t_ok & m_ok]


def _usable(records, view):
    terms, majors = _as_list(view["terms"]), _as_list(view["majors"])
    if (terms is not None and not terms) or (majors is not None and not majors):
        return None
    rows = _matched(records, terms, majors)
    return None if rows.empty else rows


def test_distribution_batch_on_odd_rows(spark, odd_dir, frames):
    records, views = frames
    got = {}
    for r in jobs.view_distribution_batch(spark, odd_dir).collect():
        got.setdefault(r["view_id"], []).append(
            (r["position"], r["category"], r["n"], None if r["pct"] is None else round(r["pct"], 9)))
    want = {}
    for _, v in views.iterrows():
        rows = _usable(records, v)
        col = v["analysis_column"] if v["analysis_column"] is not None else "academic_period"
        if rows is None or col not in DIMENSIONS:
            continue
        counts = rows.groupby(col).size().reset_index(name="n").rename(columns={col: "category"})
        if v["sort_by"] is None or v["sort_by"] == "Name":
            counts = counts.sort_values("category")
        else:
            counts = counts.sort_values(["n", "category"], ascending=[False, True])
        counts = counts.head(20)
        total = counts["n"].sum()
        pct_on = bool(v["show_percentages"]) if v["show_percentages"] is not None else False
        want[v["view_id"]] = [
            (i + 1, c, int(k), round(float(k / total * 100), 9) if pct_on else None)
            for i, (c, k) in enumerate(zip(counts["category"], counts["n"]))]
    assert set(got) == set(want)
    for vid, rows in want.items():
        if any(v["view_id"] == vid and v["sort_by"] not in (None, "Name")
               for _, v in views.iterrows()):
            # ties in count order are open: compare the label sets per count
            assert sorted((k, c) for _, c, k, _ in got[vid]) == sorted((k, c) for _, c, k, _ in rows)
        else:
            assert sorted(got[vid]) == sorted(rows), vid


def test_cross_batch_on_odd_rows(spark, odd_dir, frames):
    records, views = frames
    got = {}
    for r in jobs.view_cross_batch(spark, odd_dir).collect():
        got.setdefault(r["view_id"], {})[(r["row_value"], r["col_value"])] = r["n"]
    want = {}
    for _, v in views.iterrows():
        rows = _usable(records, v)
        rdim = v["cross_row"] if v["cross_row"] is not None else "academic_period"
        cdim = v["cross_col"] if v["cross_col"] is not None else "gender"
        if rows is None or rdim not in DIMENSIONS or cdim not in DIMENSIONS or rdim == cdim:
            continue
        if len(rows) > 110_000:
            continue
        rl, cl = sorted(rows[rdim].unique()), sorted(rows[cdim].unique())
        if len(rl) * len(cl) > 1000:
            continue
        counts = rows.groupby([rdim, cdim]).size()
        want[v["view_id"]] = {(a, b): int(counts.get((a, b), 0)) for a in rl[:10] for b in cl[:10]}
    assert got == want
