"""Exact-size repeatable samples, checked against a brute-force draw."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from catlens.constants import DIMENSIONS
from catlens.operators import sampling as sm
from catlens.plans import jobs


@pytest.fixture(scope="module")
def population(spark):
    return (spark.range(0, 50_000)
            .select(F.col("id").cast("string").alias("_row_id"),
                    (F.col("id") % 7).cast("string").alias("g"),
                    F.when(F.col("id") % 10 == 0, "hot").otherwise("cold").alias("h")))


def test_exact_size_and_distinct(population):
    sample = sm.sample_exact(population, n=1000)
    rows = sample.collect()
    assert len(rows) == 1000
    assert len({r["_row_id"] for r in rows}) == 1000


def test_matches_brute_force(population):
    ids = {r["_row_id"] for r in sm.sample_exact(population, n=1000).collect()}
    draws = population.select("_row_id", sm.draw(["_row_id"], 42).alias("u")).toPandas()
    expected = set(draws.sort_values(["u", "_row_id"]).head(1000)["_row_id"])
    assert ids == expected


def test_repeatable_whatever_the_partitioning(population):
    a = {r["_row_id"] for r in sm.sample_exact(population.repartition(3), n=500).collect()}
    b = {r["_row_id"] for r in sm.sample_exact(population.repartition(17, "g"), n=500).collect()}
    assert a == b


def test_shares_close_to_population(population):
    sample = sm.sample_exact(population, n=5000)
    share = sample.where(F.col("h") == "hot").count() / 5000
    assert abs(share - 0.1) < 0.02


def test_small_input_is_returned_whole(population):
    small = population.limit(300)
    assert sm.sample_exact(small, n=1000).count() == 300


def test_sample_if_large_threshold(population):
    assert sm.sample_if_large(population, threshold=50_000, n=100).count() == 50_000
    assert sm.sample_if_large(population, threshold=49_999, n=100).count() == 100
    assert sm.sample_if_large(population, opt_in=False, threshold=10, n=100).count() == 50_000


def test_needs_row_identity(spark):
    with pytest.raises(ValueError):
        sm.sample_exact(spark.range(10).select(F.col("id").alias("x")), n=5)


def test_fine_histogram_gives_same_sample(population):
    coarse = {r["_row_id"] for r in sm.sample_exact(population, n=1000).collect()}
    plan = sm.plan_sample(population, n=1000, max_candidates=1)
    assert plan.sampled and plan.n_rows == 50_000
    fine = {r["_row_id"] for r in plan.frame.collect()}
    assert fine == coarse


def test_sample_of_selected_records_keeps_label_shares(spark, sf_mid):
    k = jobs.filter_select_all(spark, sf_mid).toPandas()
    sample = jobs.sample_exact(spark, sf_mid).toPandas()
    assert len(sample) == min(10_000, len(k))
    for d in DIMENSIONS:
        population = k[d].value_counts(normalize=True)
        drawn = sample[d].value_counts(normalize=True)
        for label, share in population.items():
            assert abs(drawn.get(label, 0.0) - share) <= 0.02, (d, label)
    k_rows = Counter(map(tuple, k.itertuples(index=False)))
    s_rows = Counter(map(tuple, sample.itertuples(index=False)))
    assert all(k_rows[row] >= n for row, n in s_rows.items())


def test_sampling_by_content_draws_the_same_rows(spark, sf_small):
    old = sm.sample_exact(jobs.selected(spark, sf_small, with_row_id=True), 3000).drop("_row_id")
    new = sm.sample_records(jobs._hashed(spark, sf_small), "_content", 3000)
    assert sorted(map(str, new.collect())) == sorted(map(str, old.collect()))
