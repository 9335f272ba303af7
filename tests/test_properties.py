"""Laws that hold on the real small dataset, whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catlens.constants import DIMENSIONS, MAJOR, TERM
from catlens.operators import crosstab as xt
from catlens.operators import frequency as fq
from catlens.operators import multi
from catlens.plans import jobs, reports


@pytest.fixture(scope="module")
def k(spark, sf_small):
    return jobs.selected(spark, sf_small)


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_counts_sum_to_rows(k):
    total = k.count()
    for d in DIMENSIONS:
        assert fq.value_counts(k, d).agg(F.sum("n")).first()[0] == total


def test_unclipped_margins_equal_value_counts(k):
    cells = xt.crosstab_cells(k, TERM, "gender")
    margins = _as_dict(cells.groupBy("row_value").agg(F.sum("n").alias("n")), "row_value", "n")
    assert margins == _as_dict(fq.value_counts(k, TERM), "category", "n")


def test_repartitioning_changes_nothing(k):
    a = multi.dimension_distributions(k, DIMENSIONS).collect()
    b = multi.dimension_distributions(k.repartition(7, MAJOR), DIMENSIONS).collect()
    assert sorted(a) == sorted(b)


def test_compacted_equals_row_level(spark, sf_small, k):
    weighted = jobs.selected_counts(spark, sf_small, *DIMENSIONS)
    a = multi.dimension_distributions(k, DIMENSIONS).collect()
    b = multi.dimension_distributions(weighted, DIMENSIONS, weight="n").collect()
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("sort_by", ["Name", "Count"])
def test_charted_shares_sum_to_100(k, sort_by):
    rows = reports.charted(k, MAJOR, sort_by).collect()
    assert len(rows) == 20
    assert sum(r["pct"] for r in rows) == pytest.approx(100.0)
    positions = sorted(r["position"] for r in rows)
    assert positions == list(range(1, 21))


def test_top_by_count_never_omits_a_larger_label(k):
    counts = fq.value_counts(k, MAJOR)
    top = fq.top_categories(counts, "Count", 20)
    smallest_kept = top.agg(F.min("n")).first()[0]
    omitted = counts.join(top.select("category"), "category", "left_anti")
    assert omitted.where(F.col("n") > smallest_kept).count() == 0
