"""Filter options and multi-value selections over normalised dimensions.

A *selection* maps a dimension to one of:

* :data:`ALL` - every non-empty label (the "select all" default; rows with
  an empty label drop out);
* a list of labels - rows whose label is exactly one of them (an empty
  list selects nothing);
* a one-column ``DataFrame`` of labels - the same, as a semi join, for
  selections too large to inline in the plan.

Dimensions absent from the selection are not filtered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Union

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catlens.constants import MAJOR, TERM


class _All:
    def __repr__(self) -> str:
        return "ALL"


ALL = _All()

SelectionValue = Union[_All, Sequence[str], DataFrame]
Selection = Mapping[str, SelectionValue]

SELECT_ALL: Selection = {TERM: ALL, MAJOR: ALL}


def options(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-empty labels of ``column``: ``(value, position)``.

    ``position`` is the 1-based rank in code-point order. The numbering
    window runs over the distinct labels only, which a categorical
    dimension keeps small.
    """
    return (df.select(df[column].alias("value"))
            .where(F.col("value") != "")
            .distinct()
            .withColumn("position", F.row_number().over(Window.orderBy("value"))))


def options_for(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Options of several dimensions in one job: ``(column_name, value, position)``.

    The dimensions are unpivoted so a single aggregation builds every list;
    positions are numbered per dimension.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), df[c].alias("value"))
        for c in columns])))
    return (long.where(F.col("value") != "")
            .distinct()
            .withColumn("position", F.row_number().over(
                Window.partitionBy("column_name").orderBy("value"))))


def selection_predicate(df: DataFrame, column: str, value: SelectionValue) -> Column | None:
    """Row predicate for one dimension, or ``None`` for a DataFrame selection."""
    if isinstance(value, _All):
        return df[column] != ""
    if isinstance(value, DataFrame):
        return None
    values = list(dict.fromkeys(value))
    if not values:
        return F.lit(False)
    return df[column].isin(values)


def apply_selection(df: DataFrame, selection: Selection) -> DataFrame:
    """Keep rows whose labels satisfy every dimension of ``selection``."""
    out = df
    for column, value in selection.items():
        pred = selection_predicate(out, column, value)
        if pred is not None:
            out = out.where(pred)
        else:
            values = value.select(value.columns[0]).distinct()
            out = out.join(values.withColumnRenamed(values.columns[0], column),
                           on=column, how="left_semi")
    return out


def select_all(df: DataFrame, columns: Sequence[str] = (TERM, MAJOR)) -> DataFrame:
    """"Select all" on the filter dimensions: drop rows with an empty label."""
    return apply_selection(df, {c: ALL for c in columns})


def is_empty_selection(selection: Selection) -> bool:
    """True when some dimension of the selection is an empty list."""
    return any(not isinstance(v, (_All, DataFrame)) and len(list(v)) == 0
               for v in selection.values())


def selection_status(df: DataFrame, selections: Mapping[str, Selection],
                     weight: str | None = None) -> DataFrame:
    """Tell empty selections from selections that match nothing.

    One row per named selection: ``case_name``, ``n_matched`` and
    ``status`` - ``empty_selection`` when a list is empty (``n_matched`` 0),
    ``no_match`` when nothing matches, else ``ok``. Every selection is
    counted in the same single aggregate over ``df``; with ``weight`` the
    rows are pre-aggregated and their weights are summed.
    """
    aggs, rows = [], []
    for i, (name, sel) in enumerate(selections.items()):
        if is_empty_selection(sel):
            n = F.lit(0).cast("long")
        else:
            preds = [selection_predicate(df, c, v) for c, v in sel.items()]
            if any(p is None for p in preds):
                raise ValueError("selection_status takes list or ALL selections")
            pred = F.lit(True)
            for p in preds:
                pred = pred & p
            measure = (F.count_if(pred) if weight is None
                       else F.coalesce(F.sum(F.when(pred, df[weight])), F.lit(0)))
            aggs.append(measure.cast("long").alias(f"_n{i}"))
            n = F.col(f"_n{i}")
        status = (F.lit("empty_selection") if is_empty_selection(sel)
                  else F.when(n == 0, "no_match").otherwise("ok"))
        rows.append(F.struct(F.lit(name).alias("case_name"),
                             n.alias("n_matched"), status.alias("status")))
    base = df.agg(*aggs) if aggs else df.agg(F.count(F.lit(1)).alias("_rows"))
    return base.select(F.inline(F.array(*rows)))
