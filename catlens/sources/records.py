"""Reading, checking, profiling and normalising a record table.

A record table is any Parquet dataset whose categorical dimensions are
analysed. Reads select only the requested columns, so the Parquet scan's
``ReadSchema`` holds nothing else.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from catlens.constants import CONTENT, DIMENSIONS, NULL_LABEL, ROW_ID
from catlens.functions.labels import normalize_label

log = logging.getLogger(__name__)

SOURCE_STATUS_SCHEMA = StructType([
    StructField("status", StringType(), False),
    StructField("missing_columns", ArrayType(StringType(), False), False),
    StructField("n_rows", LongType(), True),
])


#: Copies of one repeated record that are expanded from one row.
COPIES_AT_ONCE = 10_000


class SourceError(ValueError):
    """Raised when a record source fails validation."""

    def __init__(self, check: "SourceCheck"):
        super().__init__(f"record source rejected: {check.status}"
                         + (f" (missing {', '.join(check.missing_columns)})"
                            if check.missing_columns else ""))
        self.check = check


@dataclass(frozen=True)
class SourceCheck:
    """Outcome of :func:`check_source`."""

    status: str
    missing_columns: list[str] = field(default_factory=list)
    n_rows: int | None = None

    @property
    def ok(self) -> bool:
        return self.status == "ok"

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.status, list(self.missing_columns), self.n_rows)],
            SOURCE_STATUS_SCHEMA)


def scan_columns(spark: SparkSession, path: str,
                 columns: Sequence[str] = DIMENSIONS,
                 with_row_id: bool = False) -> DataFrame:
    """Read the named columns of a Parquet dataset, values as stored.

    With ``with_row_id`` every record gets a unique identity ``_row_id``: a
    hash of all its stored columns and a copy number among exact repeats. It
    does not depend on files, folders or partitions, so samples drawn from it
    are the same for the same records. Repeats are counted with map-side
    combining and then expanded again, so no task has to number them.
    """
    df = spark.read.parquet(path)
    if not with_row_id:
        return df.select(*[df[c] for c in columns])
    repeats = (df.select(*[df[c] for c in columns], content_hash(df).alias(ROW_ID))
               .groupBy(*columns, ROW_ID).agg(F.count(F.lit(1)).alias("_copies")))
    return number_copies(repeats)


def content_hash(df: DataFrame) -> Column:
    """A hash of all stored columns of a record, 128 bits as text."""
    return F.concat_ws(":", *[F.hex(h) for h in content_numbers(df)])


def content_numbers(df: DataFrame) -> list[Column]:
    """The two numbers that :func:`content_hash` writes as text."""
    stored = [df[c] for c in sorted(df.columns)]
    stored += [c.isNull() for c in stored]
    return [F.xxhash64(F.lit(k), *stored) for k in (0, 1)]


def hashed_columns(spark: SparkSession, path: str, columns: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The named columns as stored, and ``_content``: the hashes that ``_row_id`` is made of."""
    df = spark.read.parquet(path)
    first, second = content_numbers(df)
    return df.select(*[df[c] for c in columns], F.struct(first.alias("a"), second.alias("b")).alias(CONTENT))


def number_copies(repeats: DataFrame) -> DataFrame:
    """A row for each of ``_copies``, whose number becomes part of ``_row_id``."""
    others = [c for c in repeats.columns if c not in (ROW_ID, "_copies")]
    first = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES_AT_ONCE)))
    last = F.least(F.col("_first") + COPIES_AT_ONCE, F.col("_copies")) - 1
    return (repeats.select("*", first.alias("_first"))
            .select(*others, ROW_ID, F.explode(F.sequence("_first", last)).alias("_copy"))
            .select(*others, F.concat_ws(":", ROW_ID, "_copy").alias(ROW_ID)))


def check_source(spark: SparkSession, path: str,
                 columns: Sequence[str] = DIMENSIONS) -> SourceCheck:
    """Check a record source before any analysis.

    Checks in order: the path exists (``not_found``), it reads as Parquet
    (``unreadable``), every named column is present with its exact name
    (``missing_columns``), it has rows (``empty``); otherwise ``ok``. The
    row count comes from Parquet metadata where Spark can use it.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        condition = exc.getCondition() or ""
        status = "not_found" if "PATH_NOT_FOUND" in condition else "unreadable"
        log.warning("record source %s: %s", path, status)
        return SourceCheck(status)
    except Exception:  # any other failure to read the footers
        log.warning("record source %s: unreadable", path, exc_info=True)
        return SourceCheck("unreadable")
    try:
        n_rows = df.select().count()
    except Exception:
        log.warning("record source %s: unreadable", path, exc_info=True)
        return SourceCheck("unreadable")
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        return SourceCheck("missing_columns", missing, n_rows)
    if n_rows == 0:
        return SourceCheck("empty", [], 0)
    return SourceCheck("ok", [], n_rows)


def require_source(spark: SparkSession, path: str, columns: Sequence[str]) -> str:
    """``path``, if it is fit for analysis; raises :class:`SourceError` otherwise.

    The checks of :func:`check_source`, but only one row is looked for, so the
    cost does not grow with the number of files.
    """
    try:
        df = spark.read.parquet(path)
        missing = [c for c in columns if c not in df.columns]
        if not missing and not df.select(*[df[c] for c in columns]).isEmpty():
            return path
    except Exception:  # check_source tells what is wrong
        log.warning("record source %s cannot be read", path, exc_info=True)
    raise SourceError(check_source(spark, path, columns))


def validate_source(spark: SparkSession, path: str,
                    columns: Sequence[str] = DIMENSIONS) -> DataFrame:
    """One-row ``(status, missing_columns, n_rows)`` table for a source."""
    return check_source(spark, path, columns).to_frame(spark)


def load_checked(spark: SparkSession, path: str,
                 columns: Sequence[str] = DIMENSIONS,
                 null_label: str | None = NULL_LABEL,
                 with_row_id: bool = False) -> DataFrame:
    """Validate a source, then scan and normalise its dimensions.

    Raises :class:`SourceError` when the source fails a check, so nothing
    downstream runs on a bad input.
    """
    check = check_source(spark, path, columns)
    if not check.ok:
        raise SourceError(check)
    return normalize_dimensions(
        scan_columns(spark, path, columns, with_row_id), columns, null_label)


def normalize_dimensions(df: DataFrame, columns: Sequence[str] | None = None,
                         null_label: str | None = NULL_LABEL) -> DataFrame:
    """Turn each dimension into a stripped text label, keeping its name.

    Nulls become ``null_label`` (so a stored ``"None"`` merges with them),
    then the 29 Unicode whitespace code points are removed from both ends.
    Columns not listed pass through unchanged. Applying it twice changes
    nothing.
    """
    columns = list(df.columns if columns is None else columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        normalize_label(df[c], null_label, types[c]).alias(c) if c in columns
        else df[c]
        for c in df.columns])


def compact(df: DataFrame, columns: Sequence[str],
            null_label: str | None = NULL_LABEL, weight: str = "n") -> DataFrame:
    """Records grouped by their stored values of ``columns``, as labels.

    One row per distinct combination of stored values, with ``weight``
    holding how many records it stands for; the label columns are then
    normalised. A label depends only on the stored value, so counting this
    table with ``weight`` gives exactly the counts over the records, while
    labels are computed once per distinct stored value instead of once per
    record. Spark combines the grouping on the map side, so only distinct
    stored values are shuffled. Rows whose stored values differ only in
    padding keep separate rows with the same labels.
    """
    cols = list(dict.fromkeys(columns))
    grouped = (df.groupBy(*[df[c] for c in cols])
               .agg(F.count(F.lit(1)).cast("long").alias(weight)))
    return normalize_dimensions(grouped, cols, null_label)


def categorical_columns(df: DataFrame,
                        order: Sequence[str] | None = None) -> list[str]:
    """Names of the text columns of ``df``, in ``order`` when given."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if order is None:
        return text
    return [c for c in order if c in text]


def categorical_columns_frame(df: DataFrame,
                              order: Sequence[str] = DIMENSIONS) -> DataFrame:
    """``(column_name, position)`` for each text column among ``order``.

    ``position`` is the 0-based place in ``order``. The rows come from the
    table's schema; a one-row aggregate over the table carries them so the
    result is a Spark job over that table.
    """
    text = set(categorical_columns(df))
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"))
            for i, c in enumerate(order) if c in text]
    return (df.agg(F.count(F.lit(1)).alias("_rows"))
            .select(F.inline(F.array(*rows))))


def dataset_profile(df: DataFrame,
                    order: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Total rows, loaded columns and which of them are categorical.

    One row per column in ``order`` that is loaded: ``column_name``,
    ``position`` (0-based), ``is_categorical`` (text after normalisation)
    and ``total_records`` (rows, repeats counted). One aggregate scans the
    table; the column facts come from its schema.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.lit(i).alias("position"),
                     F.lit(isinstance(types[c], StringType)).alias("is_categorical"),
                     F.col("total_records"))
            for i, c in enumerate(order) if c in types]
    return (df.agg(F.count(F.lit(1)).alias("total_records"))
            .select(F.inline(F.array(*rows))))


def clean_records(df: DataFrame, dims: Sequence[str], terms: DataFrame, term: str) -> DataFrame:
    """Records with normalised labels, one row for each set of equal ones.

    All columns of ``df``, ``copies`` (records the row stands for) and ``known``
    (whether its term is a ``term_code`` of ``terms``). Nulls equal nulls.
    Few records repeat, so they are dealt by a hash before they are grouped: no task
    that reads a file has to hold its records.
    """
    labelled = normalize_dimensions(df, dims)
    dealt = labelled.withColumn("_content", F.xxhash64(*df.columns)).repartition("_content")
    same = dealt.groupBy("_content", *df.columns).agg(F.count(F.lit(1)).alias("copies"))
    codes = terms.select(F.col("term_code").alias(term), F.lit(True).alias("known")).distinct()
    return same.join(F.broadcast(codes), term, "left").select(*df.columns, "copies", F.coalesce("known", F.lit(False)).alias("known"))
