"""Watching and merging the extracts that deliver the records, one per month of loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catlens.constants import DIMENSIONS, NULL_LABEL, TERM
from catlens.functions.labels import normalize_label
from catlens.operators.multi import dimension_distributions
from catlens.operators.students import STUDENT
from catlens.sources.records import content_numbers


def extract_month(loaded_at: str = "loaded_at") -> Column:
    """The first day of the month in which a record was loaded."""
    return F.trunc(loaded_at, "month")


def extract_quality(stored: DataFrame, dims: Sequence[str] = DIMENSIONS, loaded_at: str = "loaded_at") -> DataFrame:
    """What is wrong or new in each extract, per text dimension.

    ``stored`` holds the records as delivered. Returns ``(load_month,
    column_name, n_records, n_repeated, n_null, n_blank, n_padded,
    n_new_labels)``: records, those that repeat another one in all columns,
    values that are null, blank or padded with whitespace, and labels that no
    earlier extract had. Records without a load time belong to no extract.

    Stored values are counted with map-side combining; labels are made once for
    each different value of an extract. Repeats are found by 128-bit hashes, so no
    whole record is shuffled.
    """
    delivered = stored.where(F.col(loaded_at).isNotNull()).withColumn("load_month", extract_month(loaded_at))
    first, second = content_numbers(stored)
    repeats = (delivered.groupBy("load_month", first.alias("_first"), second.alias("_second")).agg(F.count(F.lit(1)).alias("copies"))
               .groupBy("load_month").agg(F.sum(F.col("copies") - 1).alias("n_repeated")))
    values = dimension_distributions(delivered, dims, keep=["load_month"])
    label = normalize_label("category", None)
    padded = F.when((label != "") & (label != F.col("category")), F.col("n")).otherwise(0)
    labels = (values.groupBy("load_month", "column_name", label.alias("label"))
              .agg(F.sum("n").alias("n"), F.sum(padded).alias("padded")))
    # at most one row per month in each partition
    new = F.col("load_month") == F.min("load_month").over(Window.partitionBy("column_name", "label"))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    found = labels.withColumn("new", new & (F.col("label") != "")).groupBy("load_month", "column_name").agg(
        F.sum("n").alias("n_records"), total(F.col("label").isNull()).alias("n_null"),
        total(F.col("label") == "").alias("n_blank"), F.sum("padded").alias("n_padded"), F.count_if("new").alias("n_new_labels"))
    return found.join(repeats, "load_month").select(
        "load_month", "column_name", "n_records", "n_repeated", "n_null", "n_blank", "n_padded", "n_new_labels")


def names_student_and_term(student: str = STUDENT, term: str = TERM) -> Column:
    """Whether a record can be merged: it has a student, and a term that is neither blank nor missing."""
    return F.col(student).isNotNull() & ~F.col(term).isin("", NULL_LABEL)


def latest_records(records: DataFrame, order: Sequence[str], student: str = STUDENT, term: str = TERM,
                   loaded_at: str = "loaded_at") -> DataFrame:
    """The record delivered last for each student and term, taken whole.

    Among equally late ones the smallest wins, compared by the columns of
    ``order``, nulls first; all columns but the three named ones should be in it. The result does not depend on the order of the rows,
    and merging it again with any of them changes nothing. A student has few
    records in a term, so these are brought together before they are compared.
    """
    others = [c for c in order if c not in (student, term, loaded_at)]
    age = F.expr("timestamp_ntz'9999-01-01'") - F.col(loaded_at)  # smallest for the latest load
    best = F.min(F.struct(F.col(loaded_at).isNull().alias("_undated"), age.alias("_age"), *others, loaded_at)).alias("_best")
    return records.repartition(student, term).groupBy(student, term).agg(best).select(*[F.col(c) if c in (student, term) else F.col(f"_best.{c}") for c in records.columns])


def extract_states(records: DataFrame, loaded_at: str = "loaded_at") -> DataFrame:
    """``(load_month, state)``: what tells one content of an extract from another, in whatever order it comes."""
    row = F.xxhash64(*records.columns, *[F.col(c).isNull() for c in records.columns]).cast("decimal(38,0)")
    return records.groupBy(extract_month(loaded_at).alias("load_month")).agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(row)).alias("state"))
