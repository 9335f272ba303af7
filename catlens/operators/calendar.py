"""Term-calendar views of the records: enrolment per term in calendar
order, and how late records arrive after their term starts.

The calendar is a lookup with one row per term code; it does not grow
with the records, so Spark broadcasts it by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Last two digits of the codes of regular terms.
REGULAR = ("10", "20", "30")


def ordered_terms(calendar: DataFrame) -> DataFrame:
    """``(term, position)`` of the calendar's term codes, by start date and then code."""
    first = calendar.groupBy(F.col("term_code").alias("term")).agg(F.min("starts_on").alias("starts_on"))
    return first.select("term", F.row_number().over(Window.orderBy("starts_on", "term")).alias("position"))


def term_changes(counts: DataFrame, calendar: DataFrame, term: str = "academic_period") -> DataFrame:
    """Records of every label per calendar term, and the change since the last regular term.

    ``counts`` is ``(term, column_name, category, n)``. Returns ``(column_name,
    category, term, n, previous_term, change)`` for each label and each calendar
    term with any record, zeros included. Terms of other kinds, such as a short
    extra term, have rows but nothing is compared with them.
    """
    known = ordered_terms(calendar).join(counts.select(F.col(term).alias("term")).distinct(), "term")
    grid = counts.select("column_name", "category").distinct().crossJoin(known)  # the size of the result
    held = grid.join(counts.withColumnRenamed(term, "term"), ["term", "column_name", "category"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    before = Window.partitionBy("column_name", "category").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    regular = F.when(F.right("term", F.lit(2)).isin(*REGULAR), F.struct("term", "n"))
    return (held.withColumn("last", F.last(regular, ignorenulls=True).over(before))
            .select("column_name", "category", "term", "n", F.col("last.term").alias("previous_term"), (F.col("n") - F.col("last.n")).alias("change")))


def term_trend(term_counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Records per term label in calendar order.

    ``term_counts`` is ``(category, n)`` over the term labels. Returns
    ``(term, term_name, starts_on, n, position, pct)``: ``position`` orders
    terms by their start date, labels missing from the calendar last (by
    label); ``pct`` is each term's share of all counted records. The
    numbering window covers the term labels only.
    """
    terms = calendar.select(F.col("term_code").alias("term"), "term_name", "starts_on")
    joined = term_counts.withColumnRenamed("category", "term").join(terms, "term", "left")
    order = Window.orderBy(F.col("starts_on").asc_nulls_last(), F.col("term"))
    return joined.select(
        "term", "term_name", "starts_on", "n",
        F.row_number().over(order).alias("position"),
        (F.try_divide(F.col("n"), F.sum("n").over(Window.partitionBy())) * 100).alias("pct"))


def late_loads(records: DataFrame, calendar: DataFrame, term: str = "academic_period",
               loaded_at: str = "loaded_at", days: int = 30) -> DataFrame:
    """Per calendar term, the records loaded more than ``days`` after it started.

    ``(term, n_records, n_late, late_share)`` for every term code of the
    calendar that labels some record; a record is late when its load time
    is after midnight of ``starts_on + days``. Terms missing from the
    calendar have no start date and are left out.
    """
    terms = calendar.select(F.col("term_code").alias(term), "starts_on")
    late = F.col(loaded_at) > F.date_add(F.col("starts_on"), days)
    return (records.join(terms, term)
            .groupBy(F.col(term).alias("term"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(late).alias("n_late"))
            .withColumn("late_share", F.try_divide(F.col("n_late"), F.col("n_records"))))
