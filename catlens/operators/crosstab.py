"""Two-way contingency tables in long form ``(row_value, col_value, n)``.

Cells are built from the pair counts - one ``groupBy(row, col)`` over the
records - so the record table is scanned and shuffled once, already
combined on the map side. Zeros are added afterwards on the label axes:

* clipped tables keep the first ``k`` labels per axis; both axes are
  ``limit(k)`` relations, so the grid has at most ``k * k`` cells;
* unclipped tables pair every row label with every column label, however
  many there are; callers check the cell limit with :func:`feasibility` first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catlens.constants import (
    CROSSTAB_AXIS,
    LARGE_SELECTION_ROWS,
    MAX_CROSSTAB_CELLS,
    PREVIEW_ABOVE_CELLS,
    PREVIEW_AXIS,
)


CELL_COLUMNS = ("row_value", "col_value", "n")


def pair_counts(df: DataFrame, row: str, col: str, weight: str | None = None) -> DataFrame:
    """Observed pairs only: ``(row_value, col_value, n)`` with ``n > 0``."""
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    out = (df.groupBy(df[row].alias("row_value"), df[col].alias("col_value"))
           .agg(measure.cast("long").alias("n")))
    return out if weight is None else out.where(F.col("n") > 0)


def _axis(pairs: DataFrame, side: str, limit: int | None) -> DataFrame:
    """Labels of one axis that hold records, first ``limit`` in label order.

    Built on the pair counts themselves (not a pruned copy), so Spark
    reuses the pair counts' shuffle instead of scanning the records again.
    """
    labels = (pairs.groupBy(side).agg(F.sum("n").alias("_records"))
              .where(F.col("_records") > 0).select(side))
    return labels if limit is None else labels.orderBy(side).limit(limit)


def clipped_cells(pairs: DataFrame, max_rows: int = CROSSTAB_AXIS,
                  max_cols: int = CROSSTAB_AXIS) -> DataFrame:
    """Every pair of the first ``max_rows`` row labels and the first
    ``max_cols`` column labels, in code-point order, zeros included.

    The axes are chosen separately from the unclipped pair counts, so a row
    or column that is all zero inside the clip stays. Both axes are top-N
    relations, which bounds the grid at ``max_rows * max_cols`` cells. The
    axes and the kept cells are all read off the same pair counts, so the
    records are scanned and shuffled once.
    """
    rows = _axis(pairs, "row_value", max_rows)
    cols = _axis(pairs, "col_value", max_cols)
    grid = rows.crossJoin(F.broadcast(cols))
    kept = pairs.join(F.broadcast(grid), ["row_value", "col_value"]).select(*CELL_COLUMNS)
    return (grid.join(F.broadcast(kept), ["row_value", "col_value"], "left")
            .select("row_value", "col_value",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def dense_cells(pairs: DataFrame, max_rows: int | None = None,
                max_cols: int | None = None) -> DataFrame:
    """The whole matrix: every observed row label with every observed
    column label, zeros included; optionally the first labels of an axis only.

    The product of the two label lists is the result's own size. The counts
    join it on both labels.
    """
    grid = _axis(pairs, "row_value", max_rows).crossJoin(_axis(pairs, "col_value", max_cols))
    return (grid.join(pairs.select(*CELL_COLUMNS), ["row_value", "col_value"], "left")
            .select("row_value", "col_value",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def crosstab_cells(df: DataFrame, row: str, col: str,
                   max_rows: int | None = None, max_cols: int | None = None,
                   weight: str | None = None) -> DataFrame:
    """Counts for every pair of observed labels of ``row`` and ``col``.

    With ``max_rows``/``max_cols`` the axes are clipped to their first
    labels (see :func:`clipped_cells`); without, the whole matrix is built.
    """
    pairs = pair_counts(df, row, col, weight)
    if max_rows is None or max_cols is None:
        return dense_cells(pairs, max_rows, max_cols)
    return clipped_cells(pairs, max_rows, max_cols)


def clip(cells: DataFrame, max_rows: int = CROSSTAB_AXIS,
         max_cols: int = CROSSTAB_AXIS) -> DataFrame:
    """Clip existing dense cells to their first labels per axis."""
    rows = _axis(cells, "row_value", max_rows)
    cols = _axis(cells, "col_value", max_cols)
    return (cells.join(F.broadcast(rows), "row_value", "left_semi")
            .join(F.broadcast(cols), "col_value", "left_semi")
            .select(*cells.columns))


def transposed(cells: DataFrame) -> DataFrame:
    """Swap the axes: column labels become rows and the reverse."""
    return cells.select(F.col("col_value").alias("row_value"),
                        F.col("row_value").alias("col_value"), "n")


def summary(cells: DataFrame) -> DataFrame:
    """``(n_row_labels, n_col_labels, n_records)`` of a set of cells.

    ``n_records`` sums the cells, so it counts records, not cells; all-zero
    rows and columns still count as labels.
    """
    return cells.agg(F.count_distinct("row_value").alias("n_row_labels"),
                     F.count_distinct("col_value").alias("n_col_labels"),
                     F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_records"))


def columns_by_total(cells: DataFrame) -> DataFrame:
    """Column labels by decreasing total: ``(col_value, total, position)``.

    Equal totals are ordered by label. The numbering window spans the
    column labels of one dimension.
    """
    totals = cells.groupBy("col_value").agg(F.sum("n").cast("long").alias("total"))
    return totals.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("total").desc(), F.col("col_value"))))


def wide(cells: DataFrame) -> DataFrame:
    """Cells as a matrix: one row per row label, one column per column label.

    Column labels are collected to name the columns; empty labels become ``(blank)`` and names that would clash ignoring case
    get a ``#k`` suffix. Rows are sorted by label.
    """
    labels = [r[0] for r in cells.select("col_value").distinct()
              .orderBy("col_value").collect()]
    names, seen = ["row_value"], {"row_value"}
    for label in labels:
        name = label if label != "" else "(blank)"
        base, k = name, 1
        while name.lower() in seen:
            k += 1
            name = f"{base}#{k}"
        seen.add(name.lower())
        names.append(name)
    matrix = (cells.groupBy("row_value").pivot("col_value", labels)
              .agg(F.first("n")).na.fill(0))
    return matrix.toDF(*names).orderBy("row_value")


@dataclass(frozen=True)
class Feasibility:
    """Admission decision for one crosstab."""

    status: str
    n_records: int
    n_rows: int
    n_cols: int

    @property
    def n_cells(self) -> int:
        return self.n_rows * self.n_cols

    @property
    def ok(self) -> bool:
        return self.status == "ok"


def status_expr(n_records: Column, n_cells: Column, same: Column,
                n_dimensions: int, max_records: int | None,
                max_cells: int | None) -> Column:
    """First failing admission check, in order: row limit, number of
    dimensions, distinct axes, cell limit."""
    checks = []
    if max_records is not None:
        checks.append((n_records > max_records, "too_many_rows"))
    checks.append((F.lit(n_dimensions < 2), "too_few_dimensions"))
    checks.append((same, "same_dimension"))
    if max_cells is not None:
        checks.append((n_cells > max_cells, "too_many_cells"))
    expr = F.lit("ok")
    for cond, status in reversed(checks):
        expr = F.when(cond, status).otherwise(expr)
    return expr


def feasibility_frame(df: DataFrame | None, pairs: list[tuple[str, str]],
                      n_dimensions: int = 7,
                      max_records: int | None = LARGE_SELECTION_ROWS,
                      max_cells: int | None = MAX_CROSSTAB_CELLS,
                      weight: str | None = None,
                      label_counts: DataFrame | None = None) -> DataFrame:
    """Admission checks for several (row, col) pairs.

    One row per pair: ``row_dimension``, ``col_dimension``, ``n_records``,
    ``n_rows`` and ``n_cols`` (distinct labels per axis), ``n_cells`` and
    ``status``: ``too_many_rows``, ``too_few_dimensions``,
    ``same_dimension``, ``too_many_cells`` or ``ok``. All limits are strict.

    The records are unpivoted into ``(dimension, label)`` rows and counted
    per label, which Spark combines on the map side; the per-dimension
    label counts and the record total then come from that small table, so
    no record is expanded once per distinct count. ``label_counts`` may give
    that table as ``(column_name, category, n)``; ``df`` is not read then.
    """
    dims = list(dict.fromkeys([d for p in pairs for d in p]))
    if label_counts is None:
        measure = F.count(F.lit(1)) if weight is None else F.sum("_w")
        extra = [] if weight is None else [df[weight].alias("_w")]
        labels = (df.select(*extra, F.inline(F.array(*[
            F.struct(F.lit(i).alias("_dim"), df[d].alias("_label")) for i, d in enumerate(dims)])))
            .groupBy("_dim", "_label").agg(measure.alias("_n"))
            .where(F.col("_n") > 0))
    else:
        place = F.array_position(F.array(*map(F.lit, dims)), F.col("column_name")) - 1
        labels = label_counts.select(place.alias("_dim"), F.col("n").alias("_n"))
    agg = labels.agg(
        F.coalesce(F.sum(F.when(F.col("_dim") == 0, F.col("_n"))), F.lit(0))
        .cast("long").alias("_records"),
        *[F.count_if(F.col("_dim") == i).cast("long").alias(f"_d{i}") for i in range(len(dims))])
    rows = []
    for r, c in pairs:
        n_rows = F.col(f"_d{dims.index(r)}")
        n_cols = F.col(f"_d{dims.index(c)}")
        n_cells = n_rows * n_cols
        rows.append(F.struct(
            F.lit(r).alias("row_dimension"), F.lit(c).alias("col_dimension"),
            F.col("_records").alias("n_records"),
            n_rows.alias("n_rows"), n_cols.alias("n_cols"),
            n_cells.alias("n_cells"),
            status_expr(F.col("_records"), n_cells, F.lit(r == c), n_dimensions,
                        max_records, max_cells).alias("status")))
    return agg.select(F.inline(F.array(*rows)))


def feasibility(df: DataFrame, row: str, col: str, n_dimensions: int = 7,
                max_records: int | None = LARGE_SELECTION_ROWS,
                max_cells: int | None = MAX_CROSSTAB_CELLS,
                weight: str | None = None) -> Feasibility:
    """Run the admission checks for one crosstab and return the decision."""
    r = feasibility_frame(df, [(row, col)], n_dimensions, max_records,
                          max_cells, weight).first()
    return Feasibility(r["status"], r["n_records"], r["n_rows"], r["n_cols"])


def preview(cells: DataFrame, above_cells: int = PREVIEW_ABOVE_CELLS,
            axis: int = PREVIEW_AXIS) -> DataFrame:
    """Top-left ``axis`` x ``axis`` corner of a matrix above ``above_cells``
    cells; otherwise the whole matrix.

    One small aggregate sizes the matrix; the corner is a clip of the cells.
    """
    size = summary(cells).first()
    if size["n_row_labels"] * size["n_col_labels"] > above_cells:
        return clip(cells, axis, axis)
    return cells
