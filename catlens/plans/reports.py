"""The dashboard's two reports as single Spark plans.

``distribution_report`` charts one dimension; ``cross_report`` tabulates two.
Both take records that are already normalised and selected (and sampled,
if the caller opted in), so they compose with the selection and sampling
operators.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from catlens.constants import (
    BAR_LABEL_SEPARATOR,
    CROSSTAB_AXIS,
    MAX_CATEGORIES,
    MAX_CROSSTAB_CELLS,
    MAX_LABELLED_BARS,
)
from catlens.operators import crosstab as xt
from catlens.operators import frequency as fq
from catlens.operators.series import heatmap_cells, stacked_series

log = logging.getLogger(__name__)

CROSS_REPORT_SCHEMA = StructType([
    StructField("row_value", StringType()),
    StructField("col_value", StringType()),
    StructField("n", LongType()),
    StructField("row_index", IntegerType()),
    StructField("col_index", IntegerType()),
    StructField("above_half", BooleanType()),
    StructField("seg_start", LongType()),
    StructField("seg_end", LongType()),
    StructField("n_row_labels", LongType()),
    StructField("n_col_labels", LongType()),
    StructField("n_records", LongType()),
])


def charted(records: DataFrame, column: str, sort_by: str = fq.SORT_BY_NAME,
            limit: int = MAX_CATEGORIES, show_percentages: bool = True,
            weight: str | None = None) -> DataFrame:
    """The charted rows of one dimension: ``(category, n, position,
    n_categories, truncated[, pct])``, pct over the charted rows. With
    ``weight`` the records are pre-aggregated rows."""
    top = fq.top_categories(fq.value_counts(records, column, weight), sort_by, limit)
    return fq.with_percent(top) if show_percentages else top


def distribution_report(records: DataFrame, column: str,
                        sort_by: str = fq.SORT_BY_NAME,
                        show_percentages: bool = True,
                        max_categories: int = MAX_CATEGORIES,
                        max_labelled: int = MAX_LABELLED_BARS,
                        separator: str = BAR_LABEL_SEPARATOR,
                        weight: str | None = None) -> DataFrame:
    """One-dimension report.

    One row per charted category - the first ``max_categories`` labels in
    the chosen order - with ``n``, ``position``, ``pct`` (share of the
    charted rows, null with percentages off), ``label`` (bar text, null
    above ``max_labelled`` bars), ``total_records`` (rows of the input) and
    ``n_categories`` (labels before the cut).

    Plan: one scan feeding a partial and final count per label, a top-N,
    and scalar subqueries over the label counts for the totals.
    """
    counts = fq.value_counts(records, column, weight)
    top = fq.top_categories(counts, sort_by, max_categories)
    rows = (fq.with_percent(top) if show_percentages
            else top.withColumn("pct", F.lit(None).cast("double")))
    total = counts.agg(F.sum("n")).scalar()
    return (fq.bar_labels(rows, show_percentages, max_labelled, separator)
            .select("category", "n", "position", "pct", "label",
                    total.alias("total_records"), "n_categories"))


def cross_cells(records: DataFrame, row: str, col: str,
                axis: int = CROSSTAB_AXIS, weight: str | None = None) -> DataFrame:
    """Clipped cells with heatmap, stacked-bar and summary columns.

    The summary columns are windows over the clipped cells (at most
    ``axis * axis`` rows), so the records are not read again.
    """
    cells = xt.crosstab_cells(records, row, col, axis, axis, weight)
    heat = heatmap_cells(cells).drop("cell_text")
    stack = stacked_series(cells).select(
        F.col("segment").alias("row_value"), F.col("bar").alias("col_value"),
        "seg_start", "seg_end")
    everything = Window.partitionBy()
    return (heat.join(stack, ["row_value", "col_value"])
            .withColumn("n_row_labels", (F.max("row_index").over(everything) + 1).cast("long"))
            .withColumn("n_col_labels", (F.max("col_index").over(everything) + 1).cast("long"))
            .withColumn("n_records", F.sum("n").over(everything).cast("long"))
            .select(*CROSS_REPORT_SCHEMA.fieldNames()))


def cross_report(records: DataFrame, row: str, col: str,
                 max_cells: int | None = MAX_CROSSTAB_CELLS,
                 max_records: int | None = None,
                 axis: int = CROSSTAB_AXIS,
                 n_dimensions: int = 7,
                 weight: str | None = None) -> tuple[xt.Feasibility, DataFrame]:
    """Two-dimension report, guarded.

    The admission checks run first (one aggregate). A refused crosstab
    returns its :class:`Feasibility` and an empty frame; otherwise the
    frame holds one row per pair of the first ``axis`` labels of each axis
    with ``n``, heatmap indexes and flag, stacked-bar bounds and the
    summary (``n_row_labels``, ``n_col_labels``, ``n_records``) on every
    row. The row limit is off unless ``max_records`` is given: it exists
    to protect a single machine, not a cluster.
    """
    check = xt.feasibility(records, row, col, n_dimensions, max_records, max_cells, weight)
    if not check.ok:
        log.warning("crosstab %s x %s refused: %s (%d x %d labels, %d records)",
                    row, col, check.status, check.n_rows, check.n_cols,
                    check.n_records)
        empty = records.sparkSession.createDataFrame([], CROSS_REPORT_SCHEMA)
        return check, empty
    return check, cross_cells(records, row, col, axis, weight)
