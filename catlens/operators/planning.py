"""Enrolment planning: how a term fills week by week, and how large the next one will be.

Records are first reduced to distinct students, or to counts per term and
major. What follows works on these small tables, so its cost depends on the
number of terms and majors only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catlens.constants import MAJOR, TERM
from catlens.operators.calendar import REGULAR
from catlens.operators.students import STUDENT

#: Terms whose records give a major its share of the forecast.
SHARE_TERMS = 3
#: Part of the last change of all records that is expected to happen again.
MOMENTUM = 0.8


def _with_year_before(calendar: DataFrame) -> DataFrame:
    """``(term, starts_on, last_week, year_before)`` of every term code.

    The code of the year before has a first four digits lower by one and the same rest.
    """
    terms = calendar.select(
        F.col("term_code").alias("term"), "starts_on",
        F.greatest(F.lit(0), F.floor(F.datediff("ends_on", "starts_on") / 7)).cast("int").alias("last_week"),
        F.when(F.col("term_code").rlike("^[0-9]{4}"), F.substring("term_code", 1, 4).try_cast("int")).alias("year"),
        F.expr("substring(term_code, 5)").alias("rest"))
    before = terms.select(F.col("term").alias("year_before"), (F.col("year") + 1).alias("year"), "rest")
    return terms.join(before, ["year", "rest"], "left").select("term", "starts_on", "last_week", "year_before")


def enrolment_pace(records: DataFrame, calendar: DataFrame, student: str = STUDENT, term: str = TERM,
                   major: str = MAJOR, loaded_at: str = "loaded_at") -> DataFrame:
    """Students of each major by the end of every week of a term, beside the year before.

    ``(term, major, week, n_students, year_before, n_year_before)``. Week 0
    starts on the term's first day and includes all earlier loads; the last week
    is the one in which the term ends. ``n_year_before`` counts the same week
    after the earlier term's own start, and is null if the calendar has no such
    term. Records without a student or of terms outside the calendar are left
    out. Term codes are unique.
    """
    terms = _with_year_before(calendar)
    first = (records.where(F.col(student).isNotNull()).groupBy(F.col(term).alias("term"), F.col(major).alias("major"), student)
             .agg(F.min(loaded_at).alias("first")))
    week = F.greatest(F.lit(0), F.floor(F.datediff("first", "starts_on") / 7)).cast("int")
    arrived = first.join(terms, "term").groupBy("term", "major", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))
    own = arrived.select("term", "major", "week", "n", F.lit(0).alias("n_before"))
    held = terms.join(arrived.select("term").distinct(), "term")
    before = (held.select("term", F.col("year_before").alias("before"))
              .join(arrived.withColumnRenamed("term", "before"), "before")
              .select("term", "major", "week", F.lit(0).alias("n"), F.col("n").alias("n_before")))
    known = own.unionByName(before)
    weeks = (known.select("term", "major").distinct().join(held, "term")
             .select("term", "major", F.explode(F.sequence(F.lit(0), "last_week")).alias("week"), F.lit(0).alias("n"), F.lit(0).alias("n_before")))
    so_far = Window.partitionBy("term", "major").orderBy("week")
    return (known.unionByName(weeks).groupBy("term", "major", "week").agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))
            .select("term", "major", "week", F.sum("n").over(so_far).alias("n_students"), F.sum("n_before").over(so_far).alias("n_before"))
            .join(held, "term").where(F.col("week") <= F.col("last_week"))
            .select("term", "major", "week", "n_students", "year_before", F.when(F.col("year_before").isNotNull(), F.col("n_before")).alias("n_year_before")))


def enrolment_forecast(counts: DataFrame, calendar: DataFrame, term: str = TERM, major: str = MAJOR) -> DataFrame:
    """Expected records of each major in the coming regular term, and in past ones for comparison.

    ``counts`` is ``(term, major, n)``. Returns ``(term, major, expected,
    actual)`` from the fourth regular term with records to the one after the
    last; ``actual`` is null for that one. A forecast uses earlier terms only:
    the total goes on changing by a part of its last change, and each major
    keeps its share of the last three terms.
    """
    everything = Window.orderBy("starts_on", "term")  # one row per term code
    totals = counts.groupBy(F.col(term).alias("term")).agg(F.sum("n").alias("total"))
    regular = (calendar.select(F.col("term_code").alias("term"), "starts_on").where(F.right("term", F.lit(2)).isin(*REGULAR))
               .join(totals, "term", "left")
               .withColumn("known", F.max(F.col("total").isNotNull()).over(everything)).where("known")
               .withColumn("position", F.row_number().over(everything))
               .withColumn("last", F.max(F.when(F.col("total").isNotNull(), F.col("position"))).over(Window.partitionBy()))
               .where("position <= last + 1").withColumn("total", F.coalesce("total", F.lit(0))))
    latest, recent = F.lag("total", 1).over(everything), everything.rowsBetween(-SHARE_TERMS, -1)
    terms = regular.select("term", "position", "last",
                           F.greatest(F.lit(0.0), latest + MOMENTUM * (latest - F.lag("total", 2).over(everything))).alias("expected_total"),
                           F.sum("total").over(recent).alias("recent_total"))
    panel = counts.select(F.col(major).alias("major")).distinct().crossJoin(terms)  # the size of the result
    held = panel.join(counts.select(F.col(term).alias("term"), F.col(major).alias("major"), "n"), ["term", "major"], "left")
    own = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("major").orderBy("position").rowsBetween(-SHARE_TERMS, -1))
    share = F.coalesce(F.try_divide(own, F.col("recent_total")), F.lit(0.0))
    return (held.withColumn("expected", F.col("expected_total") * share).where("position > 3")
            .select("term", "major", "expected", F.when(F.col("position") <= F.col("last"), F.coalesce("n", F.lit(0))).alias("actual")))
