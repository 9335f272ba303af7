"""Frequency distributions of one dimension: counts, orderings, top-N,
shares of the charted rows, the summary table and the "most common" row.

Counting is a ``groupBy``, so Spark combines partial counts on the map side
before the shuffle; a label holding a third of all rows costs one partial
row per task. Everything after the count runs on one row per label, and
everything after the top-N cut on at most ``limit`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catlens.constants import (
    BAR_LABEL_SEPARATOR,
    FREQUENCY_TABLE_ROWS,
    MAX_CATEGORIES,
    MAX_LABELLED_BARS,
)
from catlens.functions.labels import bar_label, plain_count, round_percent

SORT_BY_NAME = "Name"


def value_counts(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """``(category, n)``: records per distinct label of ``column``.

    With ``weight`` the records are pre-aggregated rows (such as a count
    table) and ``n`` sums that column instead of counting rows.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    out = (df.groupBy(df[column].alias("category"))
           .agg(measure.cast("long").alias("n")))
    return out if weight is None else out.where(F.col("n") > 0)


def _order(sort_by: str) -> list[Column]:
    """Sort keys for a frequency table.

    ``"Name"`` orders by label (code-point order); any other choice orders
    by decreasing count, ties by label so the result is repeatable.
    """
    if sort_by == SORT_BY_NAME:
        return [F.col("category").asc()]
    return [F.col("n").desc(), F.col("category").asc()]


def ordered_counts(counts: DataFrame, sort_by: str = SORT_BY_NAME) -> DataFrame:
    """Every label with its 1-based ``position`` in the chosen order.

    The numbering window covers the distinct labels of one dimension.
    """
    return counts.withColumn(
        "position", F.row_number().over(Window.orderBy(*_order(sort_by))))


def top_categories(counts: DataFrame, sort_by: str = SORT_BY_NAME,
                   limit: int = MAX_CATEGORIES) -> DataFrame:
    """First ``limit`` labels in the chosen order, with ``position``,
    ``n_categories`` (labels before the cut) and ``truncated``.

    The cut plans as a top-N (``TakeOrderedAndProject``): each task keeps
    its best ``limit`` rows, so at most ``limit`` rows per task move. The
    full label count is a scalar subquery, not a join.
    """
    n_categories = counts.agg(F.count(F.lit(1)).cast("long")).scalar()
    return (counts.orderBy(*_order(sort_by)).limit(limit)
            .withColumn("position", F.row_number().over(Window.orderBy(*_order(sort_by))))
            .withColumn("n_categories", n_categories)
            .withColumn("truncated", F.col("n_categories") > limit))


def with_percent(charted: DataFrame, denominator: str = "shown",
                 total: Column | None = None) -> DataFrame:
    """Add ``pct``: ``n`` divided by the charted total, times 100.

    ``denominator="shown"`` divides by the sum over the given rows (so the
    charted bars sum to 100); ``"all"`` divides by ``total``. The division
    comes first, then the multiplication, so every share is exactly the
    double ``n / total * 100``.
    """
    if denominator == "shown":
        base = F.sum("n").over(Window.partitionBy())
    elif denominator == "all":
        if total is None:
            raise ValueError("denominator='all' needs total=")
        base = total
    else:
        raise ValueError(f"unknown denominator {denominator!r}")
    return charted.withColumn("pct", F.try_divide(F.col("n"), base) * 100)


def frequency_table(charted: DataFrame, rows: int = FREQUENCY_TABLE_ROWS) -> DataFrame:
    """First ``rows`` charted rows with ``pct_rounded`` (one decimal, half even)."""
    return (charted.where(F.col("position") <= rows)
            .withColumn("pct_rounded", round_percent("pct")))


def frequency_transposed(table: DataFrame, rows: int = FREQUENCY_TABLE_ROWS) -> DataFrame:
    """The frequency table turned sideways.

    Two rows, ``measure`` ``"Category"`` and ``"Count"``, and one column per
    position, ``p01`` ... Columns follow position, never label text, so
    labels such as ``X`` and ``x``, ``""`` or a backtick cannot clash.
    Positions without a row are null.
    """
    width = max(2, len(str(rows)))
    names = [f"p{i:0{width}d}" for i in range(1, rows + 1)]
    long = table.select("position", F.inline(F.array(
        F.struct(F.lit("Category").alias("measure"), F.col("category").alias("value")),
        F.struct(F.lit("Count").alias("measure"), plain_count("n").alias("value")))))
    return long.groupBy("measure").agg(*[
        F.max(F.when(F.col("position") == i, F.col("value"))).alias(name)
        for i, name in enumerate(names, start=1)])


def most_common(counts: DataFrame, sort_by: str = SORT_BY_NAME,
                empty_label: str = "N/A") -> DataFrame:
    """Leading row of the ordered counts: ``(category, n)``.

    By name this is the first row of the name-ordered counts, the smallest
    label; by count it is the mode, ties by label. An empty input gives ``(empty_label, 0)``: an aggregate
    without grouping always returns one row.
    """
    if sort_by == SORT_BY_NAME:
        lead = F.min_by(F.struct("category", "n"), F.col("category"))
    else:
        lead = F.min_by(F.struct("category", "n"),
                        F.struct(-F.col("n"), F.col("category")))
    return (counts.agg(lead.alias("lead"))
            .select(F.coalesce(F.col("lead.category"), F.lit(empty_label)).alias("category"),
                    F.coalesce(F.col("lead.n"), F.lit(0)).cast("long").alias("n")))


def bar_labels(charted: DataFrame, show_percentages: bool = True,
               max_labelled: int = MAX_LABELLED_BARS,
               separator: str = BAR_LABEL_SEPARATOR) -> DataFrame:
    """Add ``label``: text on each bar, null when too many bars are drawn."""
    n_bars = F.count(F.lit(1)).over(Window.partitionBy())
    pct = F.col("pct") if show_percentages else None
    return charted.withColumn("label", bar_label("n", pct, n_bars, max_labelled, separator))


def bar_series(charted: DataFrame, show_percentages: bool = True) -> DataFrame:
    """Chart-ready bars ``(category, position, value)``: pct or n as double."""
    value = F.col("pct") if show_percentages else F.col("n").cast("double")
    return charted.select("category", "position", value.alias("value"))


def grouped_bars(counts: DataFrame, charted: DataFrame, colour: str | None = None) -> DataFrame:
    """Bars split by a colour group: ``(category, colour_group, position, value)``.

    ``counts`` is ``(category, n)`` and, with ``colour``, that column: the records
    of each category and group. ``charted`` are the categories to keep, with their
    ``position``. Without a colour column each category is one bar.
    """
    group = F.lit(None).cast("string") if colour is None else F.col(colour)
    return (counts.join(charted.select("category", "position"), "category")
            .select("category", group.alias("colour_group"), "position", F.col("n").alias("value")))
