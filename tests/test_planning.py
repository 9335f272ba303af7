"""Weekly pace, forecast and recognisable students on small tables worked out by hand. All rows are invented."""

import datetime

from pyspark.sql import functions as F

from catlens.operators.planning import enrolment_forecast, enrolment_pace
from catlens.operators.students import recognisable_students
from catlens.plans import jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_pace(spark):
    day = datetime.datetime
    records = spark.createDataFrame([
        ("a", "202410", "Art", day(2023, 12, 1)), ("a", "202410", "Art", day(2024, 1, 20)),  # counts from its first load
        ("b", "202410", "Art", day(2024, 1, 8)), ("c", "202410", "Law", day(2024, 3, 1)),  # c: after the term's end
        ("a", "202310", "Art", day(2023, 1, 16, 23, 59)), ("d", "202310", "Zoo", day(2023, 1, 2)),
        (None, "202410", "Art", day(2024, 1, 1)), ("e", "None", "Art", day(2024, 1, 1)),
    ], "student_id string, academic_period string, major string, loaded_at timestamp_ntz")
    calendar = spark.createDataFrame(
        [("202310", datetime.date(2023, 1, 3), datetime.date(2023, 1, 9)), ("202410", datetime.date(2024, 1, 1), datetime.date(2024, 1, 14)),
         ("Extra", datetime.date(2024, 1, 1), datetime.date(2024, 1, 14))], "term_code string, starts_on date, ends_on date")
    assert rows(enrolment_pace(records, calendar)) == [
        ("202310", "Art", 0, 0, None, None), ("202310", "Zoo", 0, 1, None, None),
        ("202410", "Art", 0, 1, "202310", 0), ("202410", "Art", 1, 2, "202310", 1),
        ("202410", "Law", 0, 0, "202310", 0), ("202410", "Law", 1, 0, "202310", 0),
        ("202410", "Zoo", 0, 0, "202310", 1), ("202410", "Zoo", 1, 0, "202310", 1)]


def test_forecast(spark):
    codes = ["202010", "202020", "202025", "202030", "202110", "202120", "202130", "202210"]
    calendar = spark.createDataFrame([(c, datetime.date(2020, 1, 1) + datetime.timedelta(90 * i)) for i, c in enumerate(codes)],
                                     "term_code string, starts_on date")
    counts = [("202020", "Art", 10), ("202025", "Art", 99), ("202030", "Art", 10), ("202030", "Law", 10), ("202110", "Art", 10), ("202110", "Law", 20),
              ("202120", "Law", 5)]
    found = enrolment_forecast(spark.createDataFrame(counts, "academic_period string, major string, n long"), calendar)
    # 202120: 30 + 0.8 x 10 records, of which Art has 30 / 60; 202130: 5 - 0.8 x 25 is below zero
    assert rows(found) == [("202120", "Art", 19.0, 0), ("202120", "Law", 19.0, 5), ("202130", "Art", 0.0, None), ("202130", "Law", 0.0, None)]


def test_forecast_beats_the_last_count_and_knows_no_later_record(spark, sf_small):
    found = jobs.enrolment_forecast(spark, sf_small).toPandas()
    known = found.dropna(subset="actual").merge(
        jobs.selected_counts(spark, sf_small).groupBy("academic_period", "major").agg(F.sum("n").alias("counted")).toPandas(),
        how="left", left_on=["term", "major"], right_on=["academic_period", "major"])
    assert (known.counted.fillna(0) == known.actual).all() and not found.expected.isna().any() and (found.expected >= 0).all()
    terms = sorted(found.term.unique())
    last = dict(zip(terms[1:], terms))
    counts = {(t, m): n for t, m, n in zip(found.term, found.major, found.actual)}
    later = known[known.term.isin(last)]
    naive = [counts[last[t], m] for t, m in zip(later.term, later.major)]
    assert ((later.expected - later.actual) ** 2).sum() < ((naive - later.actual) ** 2).sum()

    calendar = spark.read.parquet(f"{sf_small}/term_calendar.parquet")
    pairs = jobs.selected_counts(spark, sf_small).groupBy("academic_period", "major").agg(F.sum("n").alias("n"))
    cut = terms[len(terms) // 2]
    changed = enrolment_forecast(pairs.withColumn("n", F.when(F.col("academic_period") < cut, F.col("n")).otherwise(F.col("n") * 7)), calendar)
    both = found.merge(changed.toPandas(), on=["term", "major"])
    until = both[both.term <= cut]
    assert len(until) and (until.expected_x == until.expected_y).all()


def test_recognisable_students(spark):
    held = [("a", "x", "1"), ("a", "x", "1"), ("b", "x", "2"), ("c", "y", "2"), ("c", "y", ""), (None, "z", "9")]
    assert rows(recognisable_students(spark.createDataFrame(held, "student_id string, g string, m string"), ["g", "m"])) == [
        ("g", 2, 1, 1), ("g,m", 4, 4, 3), ("m", 3, 2, 2)]
    none = recognisable_students(spark.createDataFrame([], "student_id string, g string, m string"), ["g", "m"])
    assert rows(none) == [("g", 0, 0, 0), ("g,m", 0, 0, 0), ("m", 0, 0, 0)]
