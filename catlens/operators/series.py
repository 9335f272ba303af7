"""Chart-ready tables built from clipped crosstab cells or wide tables.

The windows here are unpartitioned or partitioned by one axis; they run on
clipped cells (at most ``axis * axis`` rows), never on records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catlens.functions.labels import plain_count


def heatmap_cells(cells: DataFrame) -> DataFrame:
    """Cell positions, counts, text and the "above half the maximum" flag.

    ``row_index``/``col_index`` are 0-based places of the labels in
    code-point order; ``cell_text`` is ``n`` in plain digits; ``above_half``
    is true when ``n`` is strictly above half the largest ``n`` (compared
    as ``2n > max``, exactly).
    """
    everything = Window.partitionBy()
    return cells.select(
        "row_value", "col_value", "n",
        (F.dense_rank().over(Window.orderBy("row_value")) - 1).alias("row_index"),
        (F.dense_rank().over(Window.orderBy("col_value")) - 1).alias("col_index"),
        plain_count("n").alias("cell_text"),
        (F.col("n") * 2 > F.max("n").over(everything)).alias("above_half"))


def stacked_series(cells: DataFrame) -> DataFrame:
    """One bar per column label, one segment per row label, stacked in
    code-point order of the row labels: ``(bar, segment, n, seg_start, seg_end)``.

    Zero segments are kept with ``seg_start == seg_end``; the largest
    ``seg_end`` of a bar is its total.
    """
    running = (Window.partitionBy("col_value").orderBy("row_value")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seg_end = F.sum("n").over(running)
    return cells.select(F.col("col_value").alias("bar"),
                        F.col("row_value").alias("segment"), "n",
                        (seg_end - F.col("n")).cast("long").alias("seg_start"),
                        seg_end.cast("long").alias("seg_end"))


def grouped_series(wide: DataFrame, x_col: str, y_cols: Sequence[str],
                   series_name: str = "series", value_name: str = "value") -> DataFrame:
    """Turn a wide table into one row per bar: ``(x, series, value)``."""
    return (wide.unpivot(x_col, list(y_cols), series_name, value_name)
            .withColumnRenamed(x_col, "x"))


def count_columns(df: DataFrame, x_col: str, y_col: str,
                  y_values: Sequence[str], weight: str | None = None) -> DataFrame:
    """Wide table of counts: one row per ``x_col`` label, one column per
    listed ``y_col`` label holding its records (0 if none).

    Built with conditional counts in one aggregation, so the column set is
    fixed by ``y_values`` and other labels are ignored.
    """
    def measure(v: str):
        if weight is None:
            return F.count_if(df[y_col] == v)
        return F.coalesce(F.sum(F.when(df[y_col] == v, df[weight])), F.lit(0))
    out = df.groupBy(df[x_col].alias(x_col)).agg(
        *[measure(v).cast("long").alias(v) for v in y_values],
        *([] if weight is None else [F.sum(weight).alias("_total")]))
    return out if weight is None else out.where(F.col("_total") > 0).drop("_total")
