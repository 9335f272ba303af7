"""Samples depend on the records alone, not on how they are stored."""

import os

import pytest
from pyspark.sql import functions as F

from catlens.constants import DIMENSIONS
from catlens.operators import crosstab, sampling
from catlens.plans import jobs
from catlens.sources.records import hashed_columns, scan_columns


def test_a_sample_does_not_depend_on_files_or_folders(spark, sf_small, tmp_path):
    source = jobs.table_path(sf_small, jobs.RECORDS)
    raw = spark.read.parquet(source)
    raw.repartition(5).write.parquet(str(tmp_path / "five"))
    raw.write.partitionBy("full_part_time").parquet(str(tmp_path / "folders"))
    samples = []
    for path in (source, str(tmp_path / "five"), str(tmp_path / "folders")):
        rows = scan_columns(spark, path, DIMENSIONS, with_row_id=True)
        assert rows.count() == rows.select("_row_id").distinct().count() == raw.count()
        samples.append(sorted(map(str, sampling.sample_exact(rows, 500).drop("_row_id").collect())))
    assert samples[0] == samples[1] == samples[2]


def test_one_repeated_record_keeps_its_share(spark, sf_small, tmp_path):
    raw = spark.read.parquet(jobs.table_path(sf_small, jobs.RECORDS))
    n = raw.count()
    one = raw.where("major is not null").limit(1).withColumn("major", F.lit("Repeated"))
    raw.union(one.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 9)))).drop("col")).write.parquet(str(tmp_path / "t"))
    rows = scan_columns(spark, str(tmp_path / "t"), DIMENSIONS, with_row_id=True)
    share = sampling.sample_exact(rows, 3000).where("major = 'Repeated'").count() / 3000
    assert abs(share - 0.1) < 0.02


def test_sampled_jobs_match_the_exact_shares(spark, sf_mid):
    shares = lambda df: {r[0]: r[1] for r in df.collect()}
    exact = shares(jobs.value_counts(spark, sf_mid))
    sampled = shares(jobs.sampled_distribution(spark, sf_mid))
    assert sum(sampled.values()) == 10_000
    assert sampled.keys() <= exact.keys()
    total = sum(exact.values())
    assert all(abs(exact[k] / total - sampled.get(k, 0) / 10_000) < 0.02 for k in exact)
    cells = jobs.sampled_crosstab(spark, sf_mid).toPandas()
    assert cells.n.sum() == 10_000
    assert len(cells) == cells.row_value.nunique() * cells.col_value.nunique()


def test_a_crosstab_with_more_than_10000_columns(spark):
    pairs = spark.range(10_001).select(F.lit("a").alias("row_value"), F.col("id").cast("string").alias("col_value"), F.lit(1).alias("n"))
    pairs = pairs.union(spark.createDataFrame([("b", "0", 2)], "row_value string, col_value string, n int"))
    cells = crosstab.dense_cells(pairs)
    assert cells.count() == 2 * 10_001
    assert cells.agg(F.sum("n")).first()[0] == 10_003


def test_the_count_table_is_read_again(spark, sf_small):
    jobs.count_table(spark, sf_small)
    stored = jobs.stored_count_table(spark, sf_small).inputFiles()
    assert stored == jobs.stored_count_table(spark, sf_small).inputFiles()
    report = jobs.reports_from_count_table(spark, sf_small)
    assert not any(jobs.RECORDS in x for x in report.inputFiles())
    assert sorted(report.collect()) == sorted(jobs.all_dimension_distributions(spark, sf_small).collect())


def test_changed_record_files_are_counted_again(spark, sf_small, tmp_path):
    folder = tmp_path / f"{jobs.RECORDS}.parquet"
    spark.read.parquet(jobs.table_path(sf_small, jobs.RECORDS)).limit(600).repartition(3).write.parquet(str(folder))
    for checksum in folder.glob(".*.crc"):
        checksum.unlink()

    def check():
        report = jobs.reports_from_count_table(spark, str(tmp_path)).collect()
        assert sorted(report) == sorted(jobs.all_dimension_distributions(spark, str(tmp_path)).collect())

    check()
    first, second, _ = sorted(folder.glob("*.parquet"))
    content = first.read_bytes()
    first.unlink()
    check()
    (folder / "late.parquet").write_bytes(content)
    os.utime(folder / "late.parquet", (1, 1))  # older than the stored table
    check()
    second.write_bytes(content)
    check()


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_low_draws_are_found_without_shuffling_all_records(spark, tmp_path, monkeypatch, few):
    """Made-up records: 3,000 that occur once, 40 that occur 50 times."""
    monkeypatch.setattr(sampling, "FEW_HASHES", few)
    once, often = spark.range(3000), spark.range(3000, 3040).join(spark.range(50).select())
    rows = once.union(often).select(*[F.concat(F.lit(d), F.col("id") % 7).alias(d) for d in DIMENSIONS], "id")
    rows.repartition(5).write.parquet(f"{tmp_path}/t")
    every = scan_columns(spark, f"{tmp_path}/t", DIMENSIONS, with_row_id=True)
    want = every.where(sampling.draw(["_row_id"], 42) < 0.1)
    found = sampling.rows_below(hashed_columns(spark, f"{tmp_path}/t"), 0.1)
    assert sorted(found.select(*want.columns).collect()) == sorted(want.collect())
    assert want.where("_row_id not like '%:0'").count() > 100
