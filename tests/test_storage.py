"""Published tables: count table and the term-partitioned record table."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from catlens.constants import DIMENSIONS
from catlens.operators import multi
from catlens.operators import selection as sel
from catlens.sources import storage
from catlens.sources.records import normalize_dimensions
from fixtures import tiny
from plan import plan_text


def test_count_table_answers_equal_direct_answers(spark):
    norm = normalize_dimensions(tiny(spark), DIMENSIONS)
    root = tempfile.mkdtemp(prefix="catlens-test-")
    storage.store_count_table(norm, root)
    stored = storage.read_count_table(spark, root)
    assert stored.agg(F.sum("n")).first()[0] == 12
    direct = multi.dimension_distributions(sel.select_all(norm), DIMENSIONS)
    answered = multi.dimension_distributions(sel.select_all(stored), DIMENSIONS, weight="n")
    assert sorted(direct.collect()) == sorted(answered.collect())


def test_normalized_round_trip_and_rerun(spark):
    rows = [("", "F"), ("None", "M"), ("a/b=c%d", "F"), ("202410", "F"), ("x y", "F"),
            ("202410", "M")]
    df = spark.createDataFrame(rows, "academic_period string, gender string")
    root = tempfile.mkdtemp(prefix="catlens-test-")
    storage.write_normalized(df, root, "academic_period", ["academic_period", "gender"])
    back = storage.read_normalized(spark, root, "academic_period", ["academic_period", "gender"])
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    storage.write_normalized(df.limit(2), root, "academic_period", ["academic_period", "gender"])
    again = storage.read_normalized(spark, root, "academic_period", ["academic_period", "gender"])
    assert again.count() == 2


def test_partition_filter_prunes(spark):
    df = spark.createDataFrame([("202410", "F"), ("202420", "M")],
                               "academic_period string, gender string")
    root = tempfile.mkdtemp(prefix="catlens-test-")
    storage.write_normalized(df, root, "academic_period", ["academic_period", "gender"])
    back = storage.read_normalized(spark, root, "academic_period", ["academic_period", "gender"])
    plan = plan_text(back.where(F.col("academic_period") == "202410"))
    assert "PartitionFilters: [" in plan and "202410" in plan
