"""Source checks and loading: each rejection reason, and a clean load."""

from __future__ import annotations

import os
import tempfile

import pytest

from catlens.constants import DIMENSIONS
from catlens.sources import records as src
from fixtures import TINY_SCHEMA, tiny


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="catlens-src-")


def test_not_found(spark, folder):
    check = src.check_source(spark, os.path.join(folder, "absent.parquet"))
    assert (check.status, check.n_rows) == ("not_found", None)


def test_unreadable(spark, folder):
    path = os.path.join(folder, "broken.parquet")
    with open(path, "w") as f:
        f.write("this text is made up for the test and is not Parquet")
    assert src.check_source(spark, path).status == "unreadable"


def test_missing_columns(spark, folder):
    path = os.path.join(folder, "narrow.parquet")
    tiny(spark).drop("gender", "major").write.parquet(path)
    check = src.check_source(spark, path)
    assert check.status == "missing_columns"
    assert check.missing_columns == ["gender", "major"]
    assert check.n_rows == 12


def test_empty(spark, folder):
    path = os.path.join(folder, "empty.parquet")
    spark.createDataFrame([], TINY_SCHEMA).write.parquet(path)
    assert src.check_source(spark, path).status == "empty"


def test_ok_frame_and_checked_load(spark, folder):
    path = os.path.join(folder, "ok.parquet")
    tiny(spark).write.parquet(path)
    row = src.validate_source(spark, path).first()
    assert (row["status"], row["missing_columns"], row["n_rows"]) == ("ok", [], 12)
    loaded = src.load_checked(spark, path)
    assert loaded.columns == list(DIMENSIONS)
    assert loaded.count() == 12


def test_checked_load_stops_on_failure(spark, folder):
    with pytest.raises(src.SourceError):
        src.load_checked(spark, os.path.join(folder, "absent.parquet"))


def test_compact_counts_equal_row_counts(spark):
    raw = tiny(spark)
    weighted = src.compact(raw, ["gender", "major"])
    direct = src.normalize_dimensions(raw, ["gender", "major"]).groupBy("gender").count()
    summed = weighted.groupBy("gender").sum("n")
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, summed.collect()))
