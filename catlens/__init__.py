"""catlens: categorical exploration of record tables on Apache Spark.

Loads a Parquet record table, normalises its category columns, lists filter
options, applies multi-value selections and repeatable exact-size samples,
and computes frequency distributions, top-N shares, summary counts and
two-way crosstabs with chart-ready series - all as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
