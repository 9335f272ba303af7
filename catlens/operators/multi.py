"""Frequencies and crosstabs for many dimensions in one job.

Each record is unpivoted into one row per dimension (or per dimension
pair) with ``inline``; Spark plans this as an ``Expand``/``Generate``
feeding a partial aggregate in the same stage, so the table is scanned
once and only combined counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catlens.constants import FREQUENCY_TABLE_ROWS, MAX_CATEGORIES, MAX_CROSSTAB_CELLS
from catlens.functions.labels import normalize_label, plain_count, round_percent
from catlens.operators.crosstab import feasibility_frame


def unpivot_dimensions(df: DataFrame, dims: Sequence[str],
                       keep: Sequence[str] = ()) -> DataFrame:
    """One row per record and dimension: ``(*keep, column_name, category)``."""
    return df.select(*[df[k] for k in keep], F.inline(F.array(*[
        F.struct(F.lit(d).alias("column_name"), df[d].alias("category"))
        for d in dims])))


def dimension_distributions(df: DataFrame, dims: Sequence[str],
                            weight: str | None = None,
                            keep: Sequence[str] = ()) -> DataFrame:
    """``(*keep, column_name, category, n)`` for every dimension at once.

    With ``weight``, rows are pre-aggregated and ``n`` sums that column;
    labels whose total is 0 are dropped.
    """
    extra = list(keep) + ([weight] if weight else [])
    long = unpivot_dimensions(df, dims, extra)
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    out = (long.groupBy(*keep, "column_name", "category")
           .agg(measure.cast("long").alias("n")))
    return out if weight is None else out.where(F.col("n") > 0)


def stored_distributions(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """:func:`dimension_distributions` of text columns as stored.

    Stored values are counted first, with map-side combining, and only the few
    different ones become labels. No exchange holds more than one dimension.
    """
    stored = dimension_distributions(df, dims)
    return (stored.select("column_name", normalize_label(F.col("category")).alias("category"), "n")
            .groupBy("column_name", "category").agg(F.sum("n").alias("n")))


def ordered_pairs(dims: Sequence[str]) -> list[tuple[str, str]]:
    """Every ordered pair of dimensions, each with itself included."""
    return [(r, c) for r in dims for c in dims]


def pair_feasibility(df: DataFrame, dims: Sequence[str],
                     max_records: int | None, max_cells: int | None,
                     pairs: Sequence[tuple[str, str]] | None = None,
                     weight: str | None = None) -> DataFrame:
    """Crosstab admission checks for many pairs (all ordered pairs by default)."""
    pairs = list(pairs) if pairs is not None else ordered_pairs(dims)
    return feasibility_frame(df, pairs, len(dims), max_records, max_cells, weight)


def pair_crosstabs(df: DataFrame, dims: Sequence[str],
                   max_cells: int = MAX_CROSSTAB_CELLS,
                   weight: str | None = None) -> DataFrame:
    """Unclipped crosstabs of every unordered pair of different dimensions
    whose matrix fits ``max_cells``: ``(row_dimension, col_dimension,
    row_value, col_value, n)``, zeros included.

    The earlier dimension of ``dims`` is the row axis. Pair counts come from
    one unpivot and aggregate; each dimension's labels are read off the
    pair counts, so the records are scanned once. The zero cells are generated only for
    admitted pairs, by joining each admitted pair with its two label lists;
    the admission check bounds that at ``max_cells`` rows per pair.
    """
    spark = df.sparkSession
    pairs = list(combinations(dims, 2))
    extra = [] if weight is None else [df[weight].alias("_w")]
    long = df.select(*extra, F.inline(F.array(*[
        F.struct(F.lit(r).alias("row_dimension"), F.lit(c).alias("col_dimension"),
                 df[r].alias("row_value"), df[c].alias("col_value"))
        for r, c in pairs])))
    measure = F.count(F.lit(1)) if weight is None else F.sum("_w")
    counts = (long.groupBy("row_dimension", "col_dimension", "row_value", "col_value")
              .agg(measure.cast("long").alias("n"))
              .where(F.col("n") > 0))
    labels = (counts.select(F.col("row_dimension").alias("column_name"),
                            F.col("row_value").alias("category"))
              .unionByName(counts.select(F.col("col_dimension").alias("column_name"),
                                         F.col("col_value").alias("category")))
              .distinct())
    sizes = labels.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"))
    pair_table = spark.createDataFrame(pairs, "row_dimension string, col_dimension string")
    admitted = (pair_table
                .join(sizes.toDF("row_dimension", "k_rows"), "row_dimension")
                .join(sizes.toDF("col_dimension", "k_cols"), "col_dimension")
                .where(F.col("k_rows") * F.col("k_cols") <= max_cells)
                .select("row_dimension", "col_dimension"))
    grid = (F.broadcast(admitted)
            .join(labels.toDF("row_dimension", "row_value"), "row_dimension")
            .join(labels.toDF("col_dimension", "col_value"), "col_dimension"))
    return (grid.join(counts, ["row_dimension", "col_dimension", "row_value", "col_value"], "left")
            .select("row_dimension", "col_dimension", "row_value", "col_value",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def pair_association(df: DataFrame, dims: Sequence[str], weight: str) -> DataFrame:
    """How strongly every two dimensions are related: chi-squared and Cramer's V.

    ``(row_dimension, col_dimension, n_records, n_rows, n_cols, chi2,
    cramers_v)``, the earlier dimension of ``dims`` first. Pairs of labels that
    never meet are not built: together they add all records less those expected
    in the pairs that do. ``cramers_v`` is null if a dimension has one label.
    """
    long = df.select(df[weight].alias("_w"), F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pair"), df[r].alias("_row"), df[c].alias("_col")) for i, (r, c) in enumerate(combinations(dims, 2))])))
    n, every = F.col("n"), Window.partitionBy("_pair")
    cells = long.groupBy("_pair", "_row", "_col").agg(F.sum("_w").cast("double").alias("n")).where("n > 0")
    expected = F.sum("n").over(Window.partitionBy("_pair", "_row")) * F.sum("n").over(Window.partitionBy("_pair", "_col")) / F.sum("n").over(every)
    found = (cells.withColumn("e", expected).groupBy("_pair").agg(
        F.sum("n").alias("all"), F.countDistinct("_row").alias("n_rows"), F.countDistinct("_col").alias("n_cols"),
        (F.sum((n - F.col("e")) ** 2 / F.col("e")) + F.sum("n") - F.sum("e")).alias("chi2")))
    names = [F.array(*[F.lit(p[k]) for p in combinations(dims, 2)])[F.col("_pair")] for k in (0, 1)]
    least = F.least("n_rows", "n_cols")
    return found.select(names[0].alias("row_dimension"), names[1].alias("col_dimension"), F.col("all").cast("long").alias("n_records"), "n_rows", "n_cols",
                        F.greatest("chi2", F.lit(0.0)).alias("chi2"),
                        F.when(least > 1, F.sqrt(F.greatest("chi2", F.lit(0.0)) / (F.col("all") * (least - 1)))).alias("cramers_v"))


def summary_sheet(counts: DataFrame, rows: int = FREQUENCY_TABLE_ROWS, limit: int = MAX_CATEGORIES) -> DataFrame:
    """The sideways frequency tables of several dimensions, with percentages.

    ``counts`` is ``(column_name, category, n)``. Three rows per dimension,
    ``measure`` ``"Category"``, ``"Count"`` and ``"Percentage"`` (of the first
    ``limit`` labels by name, one decimal), and a column per label, ``p01`` ...
    """
    part = Window.partitionBy("column_name")
    charted = (counts.withColumn("position", F.row_number().over(part.orderBy("category"))).where(F.col("position") <= limit)
               .withColumn("pct", F.col("n") / F.sum("n").over(part) * 100))
    cells = charted.select("column_name", "position", F.inline(F.array(*[
        F.struct(F.lit(measure).alias("measure"), value.alias("value")) for measure, value in (
            ("Category", F.col("category")), ("Count", plain_count("n")), ("Percentage", F.format_string("%.1f", round_percent("pct"))))])))
    return cells.groupBy("column_name", "measure").agg(*[
        F.max(F.when(F.col("position") == i, F.col("value"))).alias(f"p{i:02d}") for i in range(1, rows + 1)])


def per_group_distributions(df: DataFrame, group: str, dims: Sequence[str],
                            limit: int = MAX_CATEGORIES,
                            weight: str | None = None) -> DataFrame:
    """Name-ordered distribution of each dimension within each ``group`` label.

    ``(group, column_name, category, n, position, pct)``: the first ``limit``
    labels per group and dimension in code-point order, ``pct`` the share of
    those charted rows. The ranking window is partitioned by group and
    dimension, and Spark applies the ``position <= limit`` cut inside each
    partition before the final window.
    """
    counts = dimension_distributions(df, dims, weight=weight, keep=[group])
    part = Window.partitionBy(group, "column_name")
    ranked = (counts.withColumn("position", F.row_number().over(part.orderBy("category")))
              .where(F.col("position") <= limit))
    return ranked.withColumn(
        "pct", F.try_divide(F.col("n"), F.sum("n").over(part)) * 100)


def label_variants(df: DataFrame, dims: Sequence[str], null_label: str = "None") -> DataFrame:
    """Stored spellings that normalise to the same label.

    ``(column_name, category, stored, n)``: for each dimension and each
    label reached from more than one stored value (padding, a null beside
    a stored ``"None"``), one row per stored value (null for a missing
    value) with its records. Stored values are counted first, so labels
    are computed once per distinct stored value; the window spans the
    spellings of one label.
    """
    stored = (unpivot_dimensions(df, dims)
              .groupBy("column_name", F.col("category").alias("stored"))
              .agg(F.count(F.lit(1)).cast("long").alias("n")))
    labelled = stored.withColumn("category", normalize_label("stored", null_label))
    spellings = Window.partitionBy("column_name", "category")
    return (labelled.withColumn("_spellings", F.count(F.lit(1)).over(spellings))
            .where(F.col("_spellings") > 1)
            .select("column_name", "category", "stored", "n"))
