"""Ready-to-run jobs over an enrolment dataset folder.

Each job takes a ``SparkSession`` and the folder holding the dataset's
Parquet tables (``enrolment_records``, ``dashboard_views``,
``term_calendar``) and returns a lazy ``DataFrame``. The jobs run the
reports with their default settings: "select all" on term
and major, the seven dimensions, 20 charted categories, 10 x 10 crosstabs,
10,000-row samples with seed 42.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catlens.constants import (
    CROSSTAB_AXIS,
    DIMENSIONS,
    LARGE_SELECTION_ROWS,
    MAJOR,
    MAX_CATEGORIES,
    MAX_CROSSTAB_CELLS,
    TERM,
)
from catlens.functions import labels as lb
from catlens.operators import calendar as cal
from catlens.operators import crosstab as xt
from catlens.operators import extracts as ex
from catlens.operators import frequency as fq
from catlens.operators import multi
from catlens.operators import planning as pl
from catlens.operators import sampling as sm
from catlens.operators import selection as sel
from catlens.operators import series as sr
from catlens.operators import students as st
from catlens.plans import reports, views
from catlens.plans.page import PageSettings, build_page
from catlens.sources import records as src
from catlens.sources import storage

log = logging.getLogger(__name__)

RECORDS = "enrolment_records"
VIEWS = "dashboard_views"
CALENDAR = "term_calendar"

LOADED_AT = "loaded_at"
GENDER = "gender"
AGE_GROUP = "age_group"
FULL_PART_TIME = "full_part_time"
STUDENT_TYPE = "student_type"
CALENDAR_YEAR = "calendar_year"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def record_source(spark: SparkSession, data_dir: str, columns: Sequence[str] = DIMENSIONS) -> str:
    """Path of the record file; a source that cannot be analysed stops the job."""
    return src.require_source(spark, table_path(data_dir, RECORDS), columns)


def records(spark: SparkSession, data_dir: str, with_row_id: bool = False) -> DataFrame:
    """The seven dimensions of every record, normalised."""
    raw = src.scan_columns(spark, record_source(spark, data_dir), DIMENSIONS, with_row_id)
    return src.normalize_dimensions(raw, DIMENSIONS)


def selected(spark: SparkSession, data_dir: str, with_row_id: bool = False) -> DataFrame:
    """Records kept by "select all" on term and major."""
    return sel.select_all(records(spark, data_dir, with_row_id))


def compacted(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Records grouped by their stored values of ``columns``, as labels
    with a weight ``n`` (see :func:`catlens.sources.records.compact`).

    Counting jobs read only the columns they need and compute labels once
    per distinct stored value.
    """
    cols = list(dict.fromkeys(columns))
    return src.compact(src.scan_columns(spark, record_source(spark, data_dir, cols), cols), cols)


def selected_counts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Weighted records of ``columns`` kept by "select all" on term and major."""
    return sel.select_all(compacted(spark, data_dir, [TERM, MAJOR, *columns]))


def _dims(df: DataFrame) -> DataFrame:
    return df.select(*DIMENSIONS)


# -- loading and checking ---------------------------------------------------

def scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven dimension columns as stored, nothing else."""
    return src.scan_columns(spark, table_path(data_dir, RECORDS), DIMENSIONS)


def validate_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of the record file: ok, not_found, unreadable, missing_columns or empty."""
    return src.validate_source(spark, table_path(data_dir, RECORDS), DIMENSIONS)


def normalize_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its seven dimensions as stripped text labels."""
    return records(spark, data_dir)


def categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns of the normalised records, with their 0-based position."""
    return src.categorical_columns_frame(records(spark, data_dir), DIMENSIONS)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded columns, whether each is categorical, and the row total."""
    return src.dataset_profile(records(spark, data_dir), DIMENSIONS)


def load_and_list_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, load and normalise the records, then list the term and
    major filter options. A failed check stops the job with no rows."""
    path = table_path(data_dir, RECORDS)
    check = src.check_source(spark, path, DIMENSIONS)
    if not check.ok:
        log.warning("record file rejected: %s", check.status)
        return spark.createDataFrame(
            [], "column_name string, value string, position int")
    normalized = src.compact(src.scan_columns(spark, path, DIMENSIONS), DIMENSIONS)
    profile = src.categorical_columns(normalized, DIMENSIONS)
    log.info("loaded %d records; categorical columns: %s", check.n_rows, profile)
    return sel.options_for(normalized, [TERM, MAJOR])


# -- labels -----------------------------------------------------------------

def to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored term and calendar year as text, nulls as None, no trimming."""
    raw = spark.read.parquet(record_source(spark, data_dir, [TERM, MAJOR, "loaded_at"]))
    return raw.select(lb.to_label(raw[TERM]).alias("academic_period_label"),
                      lb.to_label(raw[CALENDAR_YEAR]).alias("calendar_year_label"))


def strip_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major as stored beside major without surrounding Unicode whitespace."""
    raw = spark.read.parquet(record_source(spark, data_dir, [TERM, MAJOR, "loaded_at"]))
    return raw.select(raw[MAJOR].alias("major"),
                      lb.strip_label(raw[MAJOR]).alias("major_stripped"))


def prefix_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year as a text category such as Year2024 (YearNone for nulls)."""
    raw = spark.read.parquet(record_source(spark, data_dir, [TERM, MAJOR, "loaded_at"]))
    return raw.select(lb.prefix_label(raw[CALENDAR_YEAR], "Year").alias("calendar_year"))


# -- options and selections -------------------------------------------------

def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted, blank-free options of the term and major filters."""
    return sel.options_for(compacted(spark, data_dir, [TERM, MAJOR]), [TERM, MAJOR])


def options_for_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted, blank-free options of all seven dimensions."""
    return sel.options_for(compacted(spark, data_dir, DIMENSIONS), DIMENSIONS)


def filter_select_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose term and major labels are both non-empty."""
    return _dims(selected(spark, data_dir))


FILTER_MEMBERS_TERMS = ["202410", "202430"]
FILTER_MEMBERS_MAJORS = ["General Studies", "Undeclared", "art", "Café & Culinary Arts"]


def filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records in two chosen terms and four chosen majors, matched exactly."""
    return _dims(sel.apply_selection(records(spark, data_dir), {
        TERM: FILTER_MEMBERS_TERMS, MAJOR: FILTER_MEMBERS_MAJORS}))


def selection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches and status of three selections: some terms, none chosen,
    and a selection that matches nothing."""
    return sel.selection_status(compacted(spark, data_dir, [TERM, MAJOR]), {
        "some": {TERM: ["202410"], MAJOR: sel.ALL},
        "none_chosen": {TERM: [], MAJOR: sel.ALL},
        "no_match": {TERM: ["202830"], MAJOR: ["General Studies"]},
    }, weight="n")


def filter_terms_by_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Records in the terms the term calendar places in ``year``, all majors.

    The calendar is a fixed-size lookup; its codes for the year become a
    semi join, broadcast once its size is checked.
    """
    calendar = spark.read.parquet(table_path(data_dir, CALENDAR))
    codes = (calendar.where(F.col("calendar_year") == year)
             .select(F.col("term_code").alias(TERM)).distinct())
    kept = (records(spark, data_dir)
            .where(F.col(MAJOR) != "")
            .join(codes, TERM, "left_semi"))
    return _dims(kept)


# -- one-dimension distributions --------------------------------------------

def _major_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fq.value_counts(selected_counts(spark, data_dir), MAJOR, weight="n")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per major label among the selected records."""
    return _major_counts(spark, data_dir)


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after "select all", before any category cut."""
    return selected_counts(spark, data_dir).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_records"))


def unique_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct major labels among the selected records."""
    return selected_counts(spark, data_dir).agg(
        F.count_distinct(MAJOR).cast("long").alias("n_categories"))


def most_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row of the name-ordered major counts (N/A, 0 when empty)."""
    return fq.most_common(_major_counts(spark, data_dir))


def counts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major counts numbered in label order."""
    return fq.ordered_counts(_major_counts(spark, data_dir), fq.SORT_BY_NAME)


def counts_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major counts numbered by decreasing count."""
    return fq.ordered_counts(_major_counts(spark, data_dir), "Count")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 major labels by name, with the full label count."""
    return fq.top_categories(_major_counts(spark, data_dir)).select(
        "category", "n", "position", "n_categories", "truncated")


def _charted_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.charted(selected_counts(spark, data_dir), MAJOR, weight="n")


def percent_of_shown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each charted major among the charted rows."""
    return _charted_majors(spark, data_dir).select("category", "n", "position", "pct")


def round_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charted major shares rounded to one decimal, halves to even."""
    return _charted_majors(spark, data_dir).select(
        "category", "pct", lb.round_percent("pct").alias("pct_rounded"))


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten charted majors with rounded shares."""
    return fq.frequency_table(_charted_majors(spark, data_dir)).select(
        "category", "n", "position", "pct_rounded")


def frequency_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequency table sideways: a Category row and a Count row."""
    return fq.frequency_transposed(fq.frequency_table(_charted_majors(spark, data_dir)))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary panel for major: totals and the ten-row frequency table."""
    counts = fq.value_counts(selected(spark, data_dir), MAJOR)
    charted = fq.with_percent(fq.top_categories(counts)).withColumn(
        "out_of", F.count(F.lit(1)).over(Window.partitionBy()).cast("int"))
    return fq.frequency_table(charted).select(
        "category", "n", "position", "pct_rounded",
        counts.agg(F.sum("n")).scalar().alias("total_records"),
        "n_categories", "out_of")


def bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart bars for the charted majors, valued by share."""
    return fq.bar_series(_charted_majors(spark, data_dir), show_percentages=True)


def bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar text for the age groups: count and share when at most 15 bars."""
    rows = reports.charted(selected_counts(spark, data_dir, AGE_GROUP), AGE_GROUP, weight="n")
    return fq.bar_labels(rows).select("category", "n", "pct", "label")


def format_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected row total with and without thousands separators."""
    total = selected_counts(spark, data_dir).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_records"))
    return total.select("total_records",
                        lb.format_count("total_records").alias("total_text"),
                        lb.plain_count("total_records").alias("plain_text"))


def colour_grouped_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the charted majors, each split by student type."""
    counts = selected_counts(spark, data_dir, STUDENT_TYPE).groupBy(F.col(MAJOR).alias("category"), STUDENT_TYPE).agg(F.sum("n").cast("long").alias("n"))
    charted = fq.top_categories(counts.groupBy("category").agg(F.sum("n").alias("n")))
    return fq.grouped_bars(counts, charted, STUDENT_TYPE)


def calendar_year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected records per calendar year label, such as Year2024."""
    raw = src.scan_columns(spark, table_path(data_dir, RECORDS), [TERM, MAJOR, CALENDAR_YEAR])
    k = sel.select_all(src.compact(raw, [TERM, MAJOR, CALENDAR_YEAR]).select(
        TERM, MAJOR, "n", F.concat(F.lit("Year"), F.col(CALENDAR_YEAR)).alias("year_label")))
    return fq.value_counts(k, "year_label", weight="n")


def distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-dimension report for major, first 20 labels by name."""
    return reports.distribution_report(selected_counts(spark, data_dir), MAJOR, weight="n")


def top_majors_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 majors with the most selected records and each one's share
    of the records charted."""
    top = fq.top_categories(_major_counts(spark, data_dir), sort_by="Count",
                            limit=MAX_CATEGORIES)
    return fq.with_percent(top).select("category", "n", "position", "pct")


# -- crosstabs --------------------------------------------------------------

def _term_gender_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return xt.pair_counts(selected_counts(spark, data_dir, GENDER), TERM, GENDER, weight="n")


def crosstab_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term by gender counts over every observed label pair, zeros included.

    The pair counts are computed once and kept: the pivot first reads
    them for the column labels, then again for the cells.
    """
    return xt.dense_cells(storage.materialize(_term_gender_pairs(spark, data_dir)))


def crosstab_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term by gender counts on the first 10 labels of each axis."""
    return xt.clipped_cells(_term_gender_pairs(spark, data_dir), CROSSTAB_AXIS, CROSSTAB_AXIS)


def crosstab_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The term by gender crosstab as a matrix, rows and columns sorted."""
    return xt.wide(storage.materialize(crosstab_cells(spark, data_dir)))


def crosstab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and record total of the clipped term by gender crosstab."""
    return xt.summary(crosstab_clip(spark, data_dir))


def crosstab_transposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clipped crosstab with gender labels as rows."""
    return xt.transposed(crosstab_clip(spark, data_dir))


def crosstab_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-left 5 x 5 of the term by gender crosstab when it exceeds 100 cells."""
    return xt.preview(storage.materialize(crosstab_cells(spark, data_dir)))


def crosstab_columns_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender columns of the crosstab by decreasing record total."""
    return xt.columns_by_total(_term_gender_pairs(spark, data_dir))


def crosstab_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission checks for term x gender, term x major and major x major."""
    return xt.feasibility_frame(
        selected_counts(spark, data_dir, GENDER),
        [(TERM, GENDER), (TERM, MAJOR), (MAJOR, MAJOR)],
        n_dimensions=len(DIMENSIONS), weight="n")


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap data for the clipped term by gender crosstab."""
    return sr.heatmap_cells(crosstab_clip(spark, data_dir))


def stacked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked bars for the clipped crosstab: a bar per gender, a segment per term."""
    return sr.stacked_series(crosstab_clip(spark, data_dir))


def cross_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guarded term by gender report, clipped to 10 x 10."""
    # The admission check and the cells both read the compacted records,
    # which hold one row per distinct stored (term, major, gender).
    compacted_k = storage.materialize(selected_counts(spark, data_dir, GENDER))
    _, frame = reports.cross_report(compacted_k, TERM, GENDER,
                                    max_cells=MAX_CROSSTAB_CELLS,
                                    n_dimensions=len(DIMENSIONS), weight="n")
    return frame


def grouped_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-time and part-time counts per age group, one row per bar."""
    wide = sr.count_columns(selected_counts(spark, data_dir, AGE_GROUP, FULL_PART_TIME),
                            AGE_GROUP, FULL_PART_TIME, ["FT", "PT"], weight="n")
    return sr.grouped_series(wide, AGE_GROUP, ["FT", "PT"])


# -- sampling ---------------------------------------------------------------

def _hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected records with a hash of their stored columns, to sample them by."""
    raw = spark.read.parquet(record_source(spark, data_dir))
    hashed = raw.select(*[raw[d] for d in DIMENSIONS], src.content_hash(raw).alias("_content"))
    return sel.select_all(src.normalize_dimensions(hashed, DIMENSIONS))


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 10,000-row uniform sample of the selected records."""
    return sm.sample_records(_hashed(spark, data_dir), "_content")


def sample_if_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """With sampling opted in: a sample above 110,000 selected records, else all."""
    return sm.sample_records(_hashed(spark, data_dir), "_content", threshold=LARGE_SELECTION_ROWS)


def sampled_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major counts over the 10,000-record sample."""
    return fq.value_counts(sample_exact(spark, data_dir), MAJOR)


def sampled_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender by age group counts over the 10,000-record sample, zeros included."""
    pairs = storage.materialize(xt.pair_counts(sample_exact(spark, data_dir), GENDER, AGE_GROUP))
    return xt.dense_cells(pairs)


# -- many dimensions at once ------------------------------------------------

def all_dimension_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of all seven dimensions over the selected records, one job."""
    raw = src.scan_columns(spark, record_source(spark, data_dir), DIMENSIONS)
    kept = raw.where((lb.normalize_label(raw[TERM]) != "") & (lb.normalize_label(raw[MAJOR]) != ""))
    return multi.stored_distributions(kept, DIMENSIONS)


def all_pair_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosstab admission checks for all 49 ordered dimension pairs."""
    return xt.feasibility_frame(None, multi.ordered_pairs(DIMENSIONS), len(DIMENSIONS),
                                label_counts=all_dimension_distributions(spark, data_dir))


def all_pair_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclipped crosstabs of every dimension pair within the cell limit."""
    return multi.pair_crosstabs(selected_counts(spark, data_dir, *DIMENSIONS), DIMENSIONS,
                                MAX_CROSSTAB_CELLS, weight="n")


def per_term_distribution_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-ordered top-20 distribution of each other dimension, per term."""
    others = [d for d in DIMENSIONS if d != TERM]
    return (multi.per_group_distributions(selected_counts(spark, data_dir, *DIMENSIONS),
                                          TERM, others, weight="n")
            .withColumnRenamed(TERM, "term")
            .select("term", "column_name", "category", "n", "position", "pct"))


def dimension_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared and Cramer's V of every two dimensions over the selected records."""
    return multi.pair_association(selected_counts(spark, data_dir, *DIMENSIONS), DIMENSIONS, weight="n")


def summary_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sideways summary tables of all seven dimensions: categories, counts and percentages."""
    return multi.summary_sheet(all_dimension_distributions(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored spellings of each dimension that merge into one label."""
    raw = src.scan_columns(spark, record_source(spark, data_dir), DIMENSIONS)
    return multi.label_variants(raw, DIMENSIONS)


# -- stored tables -------------------------------------------------------------

def count_table_root(spark: SparkSession, data_dir: str) -> str:
    """Where the count table of the record files in their present state belongs."""
    state = storage.file_state(spark, table_path(data_dir, RECORDS))
    return storage.table_root(spark, f"count_table/{state}", data_dir)


def stored_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset's published count table; made again if any record file was added, replaced or removed."""
    root = count_table_root(spark, data_dir)
    return storage.read_count_table(spark, root) if storage.has_version(spark, root) else count_table(spark, data_dir)


def count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per combination of the seven labels, published for later counts."""
    root = count_table_root(spark, data_dir)  # before the files are read
    return spark.read.parquet(storage.store_count_table(
        compacted(spark, data_dir, DIMENSIONS), root, DIMENSIONS, weight="n"))


def reports_from_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven distributions over the selected records, answered from the
    stored count table rather than the records."""
    stored = sel.select_all(stored_count_table(spark, data_dir))
    return multi.dimension_distributions(stored, DIMENSIONS, weight="n")


def write_normalized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the normalised records partitioned by term, and read them back."""
    root = storage.table_root(spark, "normalized_records", data_dir)
    version = storage.write_normalized(records(spark, data_dir), root, TERM, DIMENSIONS)
    return storage.read_normalized(spark, root, TERM, DIMENSIONS, version)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records with clean labels and without repeats; those of unknown terms go to a table of their own.

    Returns the cleaned table. A rerun replaces what readers of both tables see.
    """
    raw = spark.read.parquet(record_source(spark, data_dir))
    same = storage.materialize(src.clean_records(raw, DIMENSIONS, _calendar(spark, data_dir), TERM))
    paths = {known: storage.publish(same.where(F.col("known") == known).select(*raw.columns), storage.table_root(spark, name, data_dir))
             for known, name in ((False, "quarantined_records"), (True, "clean_records"))}
    kept, quarantined, repeats = same.agg(F.count_if("known"), F.count_if(~F.col("known")), F.sum(F.col("copies") - 1)).first()
    log.info("records kept: %d, quarantined: %d, removed as repeats: %d", kept, quarantined, repeats)
    return spark.read.parquet(paths[True])


# -- saved views -----------------------------------------------------------

def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, VIEWS))


def _sampled_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's labels and hashes, for the samples that saved views show."""
    return src.normalize_dimensions(src.hashed_columns(spark, record_source(spark, data_dir)), DIMENSIONS)


def view_selection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records matched by each saved view's selection, and its status."""
    combos = compacted(spark, data_dir, [TERM, MAJOR])
    return views.selection_status(combos, _views(spark, data_dir), combos)


def view_distribution_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-dimension report of every saved view."""
    return views.distribution_batch(_sampled_from(spark, data_dir),
                                    _views(spark, data_dir),
                                    combos=compacted(spark, data_dir, DIMENSIONS))


def view_sample_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved view answered from a sample, the label whose share is furthest from the exact one."""
    return views.sample_accuracy(_sampled_from(spark, data_dir), _views(spark, data_dir),
                                 combos=compacted(spark, data_dir, DIMENSIONS))


def view_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved view, how far its shares have moved since it was saved."""
    columns = [*DIMENSIONS, LOADED_AT]
    raw = src.scan_columns(spark, record_source(spark, data_dir, columns), columns)
    return views.drift(src.normalize_dimensions(raw, DIMENSIONS), _views(spark, data_dir))


def view_cross_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guarded, clipped crosstab of every saved view; refused views are published with their reason."""
    cells, refused = views.cross_batch(_sampled_from(spark, data_dir),
                                       _views(spark, data_dir),
                                       combos=compacted(spark, data_dir, DIMENSIONS))
    stored = spark.read.parquet(storage.publish(refused, storage.table_root(spark, "view_cross_refusals", data_dir)))
    for r in stored.groupBy("reason").count().collect():
        log.info("views refused a crosstab: %d %s", r["count"], r["reason"])
    return cells


def view_cross_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved views with a fine selection whose crosstab is refused, and why."""
    _, refused = views.cross_batch(_sampled_from(spark, data_dir),
                                   _views(spark, data_dir),
                                   combos=compacted(spark, data_dir, DIMENSIONS))
    return refused


def view_owner_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per analyst: saved views by selection status, sampled and stale ones."""
    combos = compacted(spark, data_dir, [TERM, MAJOR])
    return views.owner_summary(combos, _views(spark, data_dir), combos=combos)


def view_stale_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved term and major list values that are not filter options."""
    return views.stale_selections(compacted(spark, data_dir, [TERM, MAJOR]),
                                  _views(spark, data_dir))


# -- term calendar ---------------------------------------------------------

def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, CALENDAR))


def term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected records per term, in the calendar's term order, with shares."""
    counts = fq.value_counts(selected_counts(spark, data_dir), TERM, weight="n")
    return cal.term_trend(counts, _calendar(spark, data_dir))


def late_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term, the selected records loaded more than 30 days after it started."""
    raw = spark.read.parquet(record_source(spark, data_dir, [TERM, MAJOR, "loaded_at"]))
    k = sel.select_all(raw.select(lb.normalize_label(raw[TERM]).alias(TERM),
                                  lb.normalize_label(raw[MAJOR]).alias(MAJOR),
                                  raw["loaded_at"]))
    return cal.late_loads(k, _calendar(spark, data_dir), TERM, "loaded_at", days=30)


def term_over_term_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected records of every label per term, and the change since the last regular term."""
    others = [d for d in DIMENSIONS if d != TERM]
    counts = multi.dimension_distributions(selected_counts(spark, data_dir, *DIMENSIONS), others, weight="n", keep=[TERM])
    return cal.term_changes(storage.materialize(counts), _calendar(spark, data_dir))


# -- students ----------------------------------------------------------------

def student_records(spark: SparkSession, data_dir: str, dims: Sequence[str]) -> DataFrame:
    """Selected records with their student and the labels of ``dims``."""
    columns = [st.STUDENT, *dims]
    return sel.select_all(src.normalize_dimensions(src.scan_columns(spark, record_source(spark, data_dir, columns), columns), dims))


def unduplicated_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and different students of every label of each dimension, per term."""
    return st.headcount(student_records(spark, data_dir, DIMENSIONS), DIMENSIONS)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many students of each starting term are enrolled in every later one."""
    return st.cohort_retention(student_records(spark, data_dir, [TERM, MAJOR]), _calendar(spark, data_dir))


def major_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How students move between majors from one enrolled term to their next."""
    return st.major_flows(student_records(spark, data_dir, [TERM, MAJOR]), _calendar(spark, data_dir))


def disclosure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every set of dimensions, how many students could be recognised by their labels."""
    return st.recognisable_students(student_records(spark, data_dir, DIMENSIONS), DIMENSIONS)


# -- planning ------------------------------------------------------------------

def enrolment_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students of each major week by week in a term, beside the same week a year before."""
    columns = [TERM, MAJOR, st.STUDENT, LOADED_AT]
    raw = src.scan_columns(spark, record_source(spark, data_dir, columns), columns)
    return pl.enrolment_pace(sel.select_all(src.normalize_dimensions(raw, [TERM, MAJOR])), _calendar(spark, data_dir))


def enrolment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected records of each major in the coming term, and in past terms beside the actual ones."""
    counts = selected_counts(spark, data_dir).groupBy(TERM, MAJOR).agg(F.sum("n").alias("n"))
    return pl.enrolment_forecast(storage.materialize(counts), _calendar(spark, data_dir))


# -- monthly extracts ------------------------------------------------------------

def extract_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, blank, padded, repeated and new values of every monthly extract, per dimension."""
    return ex.extract_quality(spark.read.parquet(record_source(spark, data_dir, [*DIMENSIONS, LOADED_AT])))


def _stored(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    """The current table under ``root``, or no rows of the form of ``like``."""
    return spark.read.parquet(storage.current_version(spark, root)) if storage.has_version(spark, root) else like.limit(0)


def merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored merged file up to date: the record delivered last for each student and term.

    Only extracts that are new or have changed since the last run are merged into
    it; the first run merges all there are. Their records without a student or
    term go to a table of their own. The list of merged extracts is published
    last, so a run that was stopped is made up for by the next one.
    """
    columns = [st.STUDENT, TERM, CALENDAR_YEAR, *[d for d in DIMENSIONS if d != TERM], LOADED_AT]
    rows = src.normalize_dimensions(src.scan_columns(spark, record_source(spark, data_dir, columns), columns), DIMENSIONS)
    merged, aside, done = (storage.table_root(spark, name, data_dir) for name in ("merged_records", "unmerged_records", "merged_extracts"))
    states = storage.materialize(ex.extract_states(rows))  # one row per month
    earlier = _stored(spark, done, states)
    waiting = storage.materialize(states.join(earlier, ["load_month", "state"], "left_anti"))
    if not waiting.isEmpty():
        month, named = ex.extract_month(LOADED_AT), ex.names_student_and_term()
        new = rows.withColumn("load_month", month).join(waiting.select("load_month"), "load_month", "left_semi").select(*columns)
        order = [*[d for d in DIMENSIONS if d != TERM], CALENDAR_YEAR]
        kept_aside = _stored(spark, aside, rows).withColumn("load_month", month).join(waiting, "load_month", "left_anti").select(*columns)
        storage.publish(ex.latest_records(_stored(spark, merged, rows).unionByName(new.where(named)), order), merged)
        storage.publish(kept_aside.unionByName(new.where(~named)), aside)
        storage.publish(earlier.join(waiting, "load_month", "left_anti").unionByName(waiting), done)
    return spark.read.parquet(storage.current_version(spark, merged))


# -- the dashboard page --------------------------------------------------------

def dashboard_page(spark: SparkSession, data_dir: str, settings: PageSettings = PageSettings()) -> DataFrame:
    """The chart and crosstab of one set of choices; the log tells why either is missing."""
    page = build_page(spark, table_path(data_dir, RECORDS), settings)
    log.info("page: selection %s, %d records, crosstab %s", page.status, page.n_records, page.crosstab)
    for reason in (page.status, page.crosstab):
        if reason not in (None, "ok"):
            log.warning("nothing to show: %s", reason)
    return page.rows


def ethnicity_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page for the three terms of 2024: ethnicities by count with shares, and gender by age group."""
    return dashboard_page(spark, data_dir, PageSettings(
        column="ethnicity", sort_by="Count", terms=("202410", "202420", "202430"), show_percentages=True,
        cross_row=GENDER, cross_col=AGE_GROUP))
