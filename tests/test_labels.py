"""Label normalisation, stripping and display formats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from catlens.constants import DIMENSIONS, WHITESPACE, WHITESPACE_CODE_POINTS
from catlens.functions import labels as lb
from catlens.sources.records import normalize_dimensions
from fixtures import tiny


def test_whitespace_set_matches_python_strip():
    assert len(WHITESPACE_CODE_POINTS) == 29
    every = "".join(chr(c) for c in range(0x3001))
    stripped_by_python = {ch for ch in every if (ch + "x").strip() == "x"}
    assert stripped_by_python == set(WHITESPACE)


def test_strip_each_code_point(spark):
    rows = [(f"{ch}a b{ch}",) for ch in WHITESPACE] + [(None,), ("  ",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(lb.strip_label("c")).collect()]
    assert got[:29] == ["a b"] * 29
    assert got[29] is None
    assert got[30] == ""


def test_normalize_is_idempotent_and_never_null(spark):
    df = normalize_dimensions(tiny(spark), DIMENSIONS)
    twice = normalize_dimensions(df, DIMENSIONS)
    assert sorted(df.collect()) == sorted(twice.collect())
    for d in DIMENSIONS:
        assert df.where(F.col(d).isNull()).count() == 0


def test_null_and_literal_none_merge(spark):
    df = spark.createDataFrame([(None,), ("None",), (" None ",)], "major string")
    got = {r[0] for r in normalize_dimensions(df, ["major"]).collect()}
    assert got == {"None"}


def test_mixed_types_to_label(spark):
    df = spark.createDataFrame(
        [(202410, 1.5, True, Decimal("1.50"), dt.date(2024, 1, 1)),
         (None, None, None, None, None)],
        "i int, d double, b boolean, m decimal(4,2), t date")
    got = normalize_dimensions(df).collect()
    assert tuple(got[0]) == ("202410", "1.5", "True", "1.50", "2024-01-01")
    assert tuple(got[1]) == ("None",) * 5


def test_percent_text_rounds_exact_binary_value(spark):
    df = spark.createDataFrame([(6.25,), (0.15,), (100.0,), (12.345,)], "p double")
    got = [r[0] for r in df.select(lb.percent_text("p")).collect()]
    assert got == ["6.2", "0.1", "100.0", f"{12.345:.1f}"]


def test_round_percent_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(6.25,), (0.15,), (1 / 16 * 100,), (3 / 2000 * 100,)], "p double")
    got = [r[0] for r in df.select(lb.round_percent("p")).collect()]
    assert got == [6.2, 0.2, round(6.25 * 10) / 10, round(0.15 * 10) / 10]


def test_format_count(spark):
    df = spark.createDataFrame([(1234567,), (999,), (0,)], "n long")
    got = [tuple(r) for r in df.select(lb.format_count("n"), lb.plain_count("n")).collect()]
    assert got == [("1,234,567", "1234567"), ("999", "999"), ("0", "0")]


def test_bar_label_only_up_to_limit(spark):
    df = spark.createDataFrame([(4, 50.0, 3), (4, 50.0, 16)], "n long, pct double, bars int")
    got = [r[0] for r in df.select(lb.bar_label("n", "pct", "bars", 15)).collect()]
    assert got == ["4<br>(50.0%)", None]


def test_prefix_label(spark):
    df = spark.createDataFrame([(2024,), (None,)], "y int")
    got = [r[0] for r in df.select(lb.prefix_label("y", "Year")).collect()]
    assert got == ["Year2024", "YearNone"]
