"""Students behind the records: headcounts, retention and moves between majors.

Records hold a student once for each term, and again for every major, repeat or
late delivery. These operators count students. They first reduce the records to
distinct facts with map-side combining, so neither a student, a term nor a label
that holds a large share of the rows has to fit in one task.

Terms are ordered by a calendar with one row per term code. Records of terms it
does not hold, and records without a student, say nothing about a student's path.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catlens.constants import MAJOR, TERM
from catlens.operators.calendar import ordered_terms
from catlens.operators.multi import dimension_distributions
from catlens.sources.storage import materialize

STUDENT = "student_id"


def headcount(records: DataFrame, dims: Sequence[str], student: str = STUDENT, term: str = TERM) -> DataFrame:
    """Records and different students of every label, per term.

    ``(term, column_name, category, n_records, n_students)``. Students are
    counted exactly; a record without one counts as a record only.

    The different records of a student in a term are brought together once, and only
    then taken apart into labels, which are counted where they are.
    """
    group = ["term", "column_name", "category"]
    named = records.withColumn("term", F.col(term))
    n_records = dimension_distributions(named, dims, keep=["term"]).withColumnRenamed("n", "n_records")
    held = (named.where(F.col(student).isNotNull()).select("term", student, F.struct(*dims).alias("labels")).repartition("term", student)
            .groupBy("term", student).agg(F.collect_set("labels").alias("held")))

    def labels(row: Column) -> Column:
        return F.array(*[F.struct(F.lit(d).alias("column_name"), row[d].alias("category")) for d in dims])

    each = F.when(F.size("held") == 1, labels(F.col("held")[0])).otherwise(F.array_distinct(F.flatten(F.transform("held", labels))))
    n_students = held.select("term", F.inline(each)).groupBy(*group).agg(F.count(F.lit(1)).alias("n_students"))
    return n_records.join(n_students, group, "left").select(*group, "n_records", F.coalesce("n_students", F.lit(0)).alias("n_students"))


def _enrolled(records: DataFrame, calendar: DataFrame, student: str, term: str) -> DataFrame:
    """Records of known students in calendar terms, with the term's ``position``."""
    return records.where(F.col(student).isNotNull()).join(ordered_terms(calendar).withColumnRenamed("term", term), term)


def cohort_retention(records: DataFrame, calendar: DataFrame, student: str = STUDENT, term: str = TERM) -> DataFrame:
    """How many students of each cohort are enrolled in its first and every later term.

    ``(cohort_term, term, n_cohort, n_enrolled, share)``. A cohort is the
    students whose first term it is. Terms without any record have no rows;
    terms without a student of the cohort count 0.

    A student becomes the set of their terms. There are far fewer different sets
    than students, so only counts of sets are expanded again.
    """
    terms = ordered_terms(calendar)
    sets = (_enrolled(records, calendar, student, term).groupBy(student).agg(F.array_sort(F.collect_set("position")).alias("terms"))
            .groupBy("terms").agg(F.count(F.lit(1)).alias("n")))
    counts = (sets.select(F.col("terms")[0].alias("first"), F.explode("terms").alias("position"), "n")
              .groupBy("first", "position").agg(F.sum("n").alias("n_enrolled")))
    cohorts = counts.where("first = position").select("first", F.col("n_enrolled").alias("n_cohort"))
    later = cohorts.join(counts.select("position").distinct(), F.col("position") >= F.col("first"))
    return (later.join(counts, ["first", "position"], "left")
            .join(terms, "position")
            .join(terms.select(F.col("position").alias("first"), F.col("term").alias("cohort_term")), "first")
            .select("cohort_term", "term", "n_cohort", F.coalesce("n_enrolled", F.lit(0)).alias("n_enrolled"),
                    (F.coalesce("n_enrolled", F.lit(0)) / F.col("n_cohort")).alias("share")))


def major_flows(records: DataFrame, calendar: DataFrame, student: str = STUDENT, term: str = TERM, major: str = MAJOR) -> DataFrame:
    """Steps from each major to each major in a student's next enrolled term.

    ``(from_major, to_major, n_steps, share)``; ``share`` is of all steps from
    that major. A student with several majors in a term takes every pair once.
    Equal steps between sets of majors are counted before they are expanded.
    """
    held = (_enrolled(records, calendar, student, term).groupBy(student, "position")
            .agg(F.array_sort(F.collect_set(major)).alias("from")))
    steps = (held.withColumn("to", F.lead("from").over(Window.partitionBy(student).orderBy("position")))
             .where(F.col("to").isNotNull()).groupBy("from", "to").agg(F.count(F.lit(1)).alias("n")))
    flows = (steps.select(F.explode("from").alias("from_major"), "to", "n")
             .select("from_major", F.explode("to").alias("to_major"), "n")
             .groupBy("from_major", "to_major").agg(F.sum("n").alias("n_steps")))
    return flows.withColumn("share", F.col("n_steps") / F.sum("n_steps").over(Window.partitionBy("from_major")))


def recognisable_students(records: DataFrame, dims: Sequence[str], student: str = STUDENT) -> DataFrame:
    """For every set of dimensions, how many students share their labels with nobody.

    ``(dimensions, n_combinations, n_single, n_exposed)`` for each non-empty set:
    its different label combinations, those held by one student only, and the
    students who hold such a combination. Records without a student are left out.

    A combination belongs to one student if its smallest and largest student are
    equal. Records are reduced to that pair per full combination first, so the
    sets are built from different combinations, not from records: first some
    dimensions are left out of copies, then the others. The last copies, by far the
    most, are told apart by 128-bit hashes of their labels.
    Students are numbered, as Spark sorts rows to find the smallest text but not
    the smallest number.
    """
    known = records.where(F.col(student).isNotNull()).select(student, *dims)
    numbers = materialize(known.select(student).distinct().withColumn("low", F.monotonically_increasing_id()))
    bounds = F.min("low").alias("low"), F.max("high").alias("high")
    held = known.join(numbers, student).withColumn("high", F.col("low")).groupBy(*dims).agg(*bounds)

    def with_copies(held: DataFrame, left_out: Sequence[str]) -> DataFrame:
        for d in left_out:
            kept_or_not = F.explode(F.array(F.col(d), F.lit(None))).alias(d)  # labels are never null
            held = held.select(*[kept_or_not if c == d else c for c in held.columns])
        return held

    some = len(dims) // 2
    held = with_copies(held, dims[:some]).groupBy(*dims).agg(*bounds)
    chosen = F.concat_ws(",", *[F.when(F.col(d).isNotNull(), F.lit(d)) for d in dims]).alias("dimensions")
    numbers_of_labels = [F.xxhash64(F.lit(k), *[F.struct(F.lit(i), F.col(d)) for i, d in enumerate(dims)]).alias(f"_labels{k}") for k in (0, 1)]
    held = (with_copies(held, dims[some:]).select(chosen, *numbers_of_labels, "low", "high")
            .groupBy("dimensions", "_labels0", "_labels1").agg(*bounds))
    only = F.when(F.col("low") == F.col("high"), F.col("low"))
    per_student = held.groupBy("dimensions", only.alias("only")).agg(F.count(F.lit(1)).alias("n"))
    found = per_student.groupBy("dimensions").agg(
        F.sum("n").alias("n_combinations"), F.sum(F.when(F.col("only").isNotNull(), F.col("n"))).alias("n_single"), F.count("only").alias("n_exposed"))
    sets = [(",".join(some),) for size in range(1, len(dims) + 1) for some in combinations(dims, size)]
    every = records.sparkSession.createDataFrame(sets, "dimensions string")
    return every.join(found, "dimensions", "left").na.fill(0)
