"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes one job's result over the tables
``enrolment_records``, ``dashboard_views`` and ``term_calendar`` registered
as views. The test suite runs them in DuckDB and compares the Spark jobs'
output row for row. Jobs whose result is open (samples, the wide matrix)
have no reference SQL.
"""

from __future__ import annotations

from catlens.constants import DIMENSIONS, WHITESPACE_CODE_POINTS

# The 29 whitespace code points stripped from labels, as a DuckDB string.
_WS = " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS)


def _label(c: str) -> str:
    return f"trim(coalesce(CAST({c} AS VARCHAR), 'None'), {_WS})"


_NORM_COLS = ",\n    ".join(f"{_label(d)} AS {d}" for d in DIMENSIONS)
_DIMS = ", ".join(DIMENSIONS)

# Normalised records (norm) and the "select all" selection (k).
_BASE = f"""WITH norm AS (
  SELECT {_NORM_COLS}
  FROM enrolment_records
), k AS (
  SELECT * FROM norm WHERE academic_period <> '' AND major <> ''
)"""


def _unpivot(source: str, dims=DIMENSIONS) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT '{d}' AS column_name, {d} AS category FROM {source}" for d in dims)


SCAN_COLUMNS = f"SELECT {_DIMS} FROM enrolment_records"

NORMALIZE_DIMENSIONS = f"{_BASE}\nSELECT * FROM norm"

WRITE_NORMALIZED_RECORDS = NORMALIZE_DIMENSIONS

FILTER_SELECT_ALL = f"{_BASE}\nSELECT * FROM k"

STRIP_LABEL = f"SELECT major, trim(major, {_WS}) AS major_stripped FROM enrolment_records"

TO_LABEL = """SELECT coalesce(academic_period, 'None') AS academic_period_label,
  coalesce(CAST(calendar_year AS VARCHAR), 'None') AS calendar_year_label
FROM enrolment_records"""

PREFIX_LABEL = """SELECT 'Year' || coalesce(CAST(calendar_year AS VARCHAR), 'None') AS calendar_year
FROM enrolment_records"""

VALIDATE_SOURCE = """SELECT 'ok' AS status, CAST([] AS VARCHAR[]) AS missing_columns,
  count(*) AS n_rows FROM enrolment_records"""

_DIM_POSITIONS = ", ".join(f"('{d}', {i})" for i, d in enumerate(DIMENSIONS))

CATEGORICAL_COLUMNS = f"""SELECT column_name, CAST(position AS INTEGER) AS position
FROM (VALUES {_DIM_POSITIONS}) t(column_name, position)"""

DATASET_PROFILE = f"""SELECT column_name, CAST(position AS INTEGER) AS position,
  true AS is_categorical, (SELECT count(*) FROM enrolment_records) AS total_records
FROM (VALUES {_DIM_POSITIONS}) t(column_name, position)"""


def _options(dims) -> str:
    return f"""{_BASE}, labels AS (
  {_unpivot('norm', dims)}
)
SELECT column_name, category AS value,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) AS INTEGER) AS position
FROM (SELECT DISTINCT column_name, category FROM labels WHERE category <> '')"""


FILTER_OPTIONS = _options(["academic_period", "major"])
LOAD_AND_LIST_OPTIONS = FILTER_OPTIONS
OPTIONS_FOR_ALL_DIMENSIONS = _options(DIMENSIONS)

FILTER_MEMBERS = f"""{_BASE}
SELECT * FROM norm
WHERE academic_period IN ('202410', '202430')
  AND major IN ('General Studies', 'Undeclared', 'art', 'Café & Culinary Arts')"""

SELECTION_STATUS = f"""{_BASE}, c AS (
  SELECT count(*) FILTER (WHERE academic_period = '202410' AND major <> '') AS n_some,
         count(*) FILTER (WHERE academic_period = '202830' AND major = 'General Studies') AS n_nomatch
  FROM norm
)
SELECT 'some' AS case_name, CAST(n_some AS BIGINT) AS n_matched,
  CASE WHEN n_some = 0 THEN 'no_match' ELSE 'ok' END AS status FROM c
UNION ALL SELECT 'none_chosen', CAST(0 AS BIGINT), 'empty_selection'
UNION ALL SELECT 'no_match', CAST(n_nomatch AS BIGINT),
  CASE WHEN n_nomatch = 0 THEN 'no_match' ELSE 'ok' END FROM c"""

FILTER_TERMS_BY_YEAR = f"""{_BASE}
SELECT * FROM norm
WHERE major <> ''
  AND academic_period IN (SELECT term_code FROM term_calendar WHERE calendar_year = 2024)"""

_MAJOR_COUNTS = f"""{_BASE}, vc AS (
  SELECT major AS category, count(*) AS n FROM k GROUP BY major
)"""

VALUE_COUNTS = f"{_MAJOR_COUNTS}\nSELECT category, CAST(n AS BIGINT) AS n FROM vc"

TOTAL_RECORDS = f"{_BASE}\nSELECT count(*) AS total_records FROM k"

UNIQUE_CATEGORIES = f"{_BASE}\nSELECT count(DISTINCT major) AS n_categories FROM k"

MOST_COMMON = f"""{_MAJOR_COUNTS}
SELECT coalesce((SELECT category FROM vc ORDER BY category LIMIT 1), 'N/A') AS category,
  CAST(coalesce((SELECT n FROM vc ORDER BY category LIMIT 1), 0) AS BIGINT) AS n"""

COUNTS_BY_NAME = f"""{_MAJOR_COUNTS}
SELECT category, CAST(n AS BIGINT) AS n,
  CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position FROM vc"""

COUNTS_BY_COUNT = f"""{_MAJOR_COUNTS}
SELECT category, CAST(n AS BIGINT) AS n,
  CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS position FROM vc"""

_CHARTED = f"""{_MAJOR_COUNTS}, top AS (
  SELECT category, n, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position
  FROM vc ORDER BY category LIMIT 20
), charted AS (
  SELECT category, CAST(n AS BIGINT) AS n, position,
    CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) * 100 AS pct
  FROM top
)"""

TOP_CATEGORIES = f"""{_MAJOR_COUNTS}
SELECT category, CAST(n AS BIGINT) AS n, position,
  (SELECT count(*) FROM vc) AS n_categories, (SELECT count(*) FROM vc) > 20 AS truncated
FROM (SELECT category, n, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position
      FROM vc) WHERE position <= 20"""

PERCENT_OF_SHOWN = f"{_CHARTED}\nSELECT category, n, position, pct FROM charted"

ROUND_PERCENT = f"""{_CHARTED}
SELECT category, pct, round_even(pct * 10, 0) / 10 AS pct_rounded FROM charted"""

FREQUENCY_TABLE = f"""{_CHARTED}
SELECT category, n, position, round_even(pct * 10, 0) / 10 AS pct_rounded
FROM charted WHERE position <= 10"""

_P_COLS = ",\n  ".join(
    f"max(CASE WHEN position = {i} THEN value END) AS p{i:02d}" for i in range(1, 11))

FREQUENCY_TRANSPOSED = f"""{_CHARTED}, cells AS (
  SELECT 'Category' AS measure, position, category AS value FROM charted WHERE position <= 10
  UNION ALL
  SELECT 'Count', position, CAST(n AS VARCHAR) FROM charted WHERE position <= 10
)
SELECT measure,
  {_P_COLS}
FROM cells GROUP BY measure"""

SUMMARY_STATS = f"""{_CHARTED}
SELECT category, n, position, round_even(pct * 10, 0) / 10 AS pct_rounded,
  (SELECT count(*) FROM k) AS total_records,
  (SELECT count(*) FROM vc) AS n_categories,
  CAST((SELECT count(*) FROM charted) AS INTEGER) AS out_of
FROM charted WHERE position <= 10"""

BAR_SERIES = f"{_CHARTED}\nSELECT category, position, pct AS value FROM charted"

BAR_LABELS = f"""{_BASE}, vc AS (
  SELECT age_group AS category, count(*) AS n FROM k GROUP BY age_group
), top AS (
  SELECT category, n FROM vc ORDER BY category LIMIT 20
), charted AS (
  SELECT category, CAST(n AS BIGINT) AS n,
    CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) * 100 AS pct,
    count(*) OVER () AS shown
  FROM top
)
SELECT category, n, pct,
  CASE WHEN shown <= 15 THEN CAST(n AS VARCHAR) || '<br>(' || printf('%.1f', pct) || '%)' END AS label
FROM charted"""

FORMAT_COUNT = f"""{_BASE}
SELECT count(*) AS total_records, format('{{:,}}', count(*)) AS total_text,
  CAST(count(*) AS VARCHAR) AS plain_text
FROM k"""

CALENDAR_YEAR_DISTRIBUTION = f"""SELECT 'Year' || coalesce(CAST(calendar_year AS VARCHAR), 'None') AS category,
  count(*) AS n
FROM enrolment_records
WHERE {_label('academic_period')} <> '' AND {_label('major')} <> ''
GROUP BY 1"""

DISTRIBUTION_REPORT = f"""{_CHARTED}
SELECT category, n, position, pct,
  CASE WHEN (SELECT count(*) FROM charted) <= 15
       THEN CAST(n AS VARCHAR) || '<br>(' || printf('%.1f', pct) || '%)' END AS label,
  (SELECT count(*) FROM k) AS total_records,
  (SELECT count(*) FROM vc) AS n_categories
FROM charted"""

TOP_MAJORS_SHARE = f"""{_MAJOR_COUNTS}, top AS (
  SELECT category, n, CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS position
  FROM vc ORDER BY n DESC, category LIMIT 20
)
SELECT category, CAST(n AS BIGINT) AS n, position,
  CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) * 100 AS pct
FROM top"""

_PAIRS = f"""{_BASE}, pairs AS (
  SELECT academic_period AS row_value, gender AS col_value, count(*) AS n
  FROM k GROUP BY 1, 2
)"""

CROSSTAB_CELLS = f"""{_PAIRS}
SELECT r.row_value, c.col_value, CAST(coalesce(p.n, 0) AS BIGINT) AS n
FROM (SELECT DISTINCT row_value FROM pairs) r
CROSS JOIN (SELECT DISTINCT col_value FROM pairs) c
LEFT JOIN pairs p ON p.row_value = r.row_value AND p.col_value = c.col_value"""


def _clip(axis: int) -> str:
    return f"""{_PAIRS}, clip AS (
  SELECT r.row_value, c.col_value, CAST(coalesce(p.n, 0) AS BIGINT) AS n
  FROM (SELECT DISTINCT row_value FROM pairs ORDER BY row_value LIMIT {axis}) r
  CROSS JOIN (SELECT DISTINCT col_value FROM pairs ORDER BY col_value LIMIT {axis}) c
  LEFT JOIN pairs p ON p.row_value = r.row_value AND p.col_value = c.col_value
)"""


CROSSTAB_CLIP = f"{_clip(10)}\nSELECT * FROM clip"

CROSSTAB_SUMMARY = f"""{_clip(10)}
SELECT count(DISTINCT row_value) AS n_row_labels, count(DISTINCT col_value) AS n_col_labels,
  CAST(sum(n) AS BIGINT) AS n_records FROM clip"""

CROSSTAB_TRANSPOSED = f"""{_clip(10)}
SELECT col_value AS row_value, row_value AS col_value, n FROM clip"""

CROSSTAB_PREVIEW = f"""{_PAIRS}, dense AS (
  SELECT r.row_value, c.col_value, CAST(coalesce(p.n, 0) AS BIGINT) AS n,
    dense_rank() OVER (ORDER BY r.row_value) AS ri, dense_rank() OVER (ORDER BY c.col_value) AS ci
  FROM (SELECT DISTINCT row_value FROM pairs) r
  CROSS JOIN (SELECT DISTINCT col_value FROM pairs) c
  LEFT JOIN pairs p ON p.row_value = r.row_value AND p.col_value = c.col_value
), size AS (
  SELECT count(DISTINCT row_value) * count(DISTINCT col_value) AS cells FROM pairs
)
SELECT row_value, col_value, n FROM dense
WHERE (SELECT cells FROM size) <= 100 OR (ri <= 5 AND ci <= 5)"""

CROSSTAB_COLUMNS_BY_TOTAL = f"""{_PAIRS}
SELECT col_value, CAST(sum(n) AS BIGINT) AS total,
  CAST(row_number() OVER (ORDER BY sum(n) DESC, col_value) AS INTEGER) AS position
FROM pairs GROUP BY col_value"""


def _feasibility_row(r: str, c: str) -> str:
    same = "true" if r == c else "false"
    return f"""SELECT '{r}' AS row_dimension, '{c}' AS col_dimension,
    count(*) AS n_records, count(DISTINCT {r}) AS n_rows, count(DISTINCT {c}) AS n_cols,
    count(DISTINCT {r}) * count(DISTINCT {c}) AS n_cells, {same} AS same
  FROM k"""


def _feasibility(pairs) -> str:
    rows = "\n  UNION ALL ".join(_feasibility_row(r, c) for r, c in pairs)
    return f"""{_BASE}, f AS (
  {rows}
)
SELECT row_dimension, col_dimension, n_records, n_rows, n_cols, n_cells,
  CASE WHEN n_records > 110000 THEN 'too_many_rows'
       WHEN same THEN 'same_dimension'
       WHEN n_cells > 1000 THEN 'too_many_cells'
       ELSE 'ok' END AS status
FROM f"""


CROSSTAB_FEASIBILITY = _feasibility(
    [("academic_period", "gender"), ("academic_period", "major"), ("major", "major")])

ALL_PAIR_FEASIBILITY = _feasibility([(r, c) for r in DIMENSIONS for c in DIMENSIONS])

HEATMAP_CELLS = f"""{_clip(10)}
SELECT row_value, col_value, n,
  CAST(dense_rank() OVER (ORDER BY row_value) - 1 AS INTEGER) AS row_index,
  CAST(dense_rank() OVER (ORDER BY col_value) - 1 AS INTEGER) AS col_index,
  CAST(n AS VARCHAR) AS cell_text,
  n * 2 > max(n) OVER () AS above_half
FROM clip"""

STACKED_SERIES = f"""{_clip(10)}
SELECT col_value AS bar, row_value AS segment, n,
  CAST(sum(n) OVER (PARTITION BY col_value ORDER BY row_value
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS BIGINT) AS seg_start,
  CAST(sum(n) OVER (PARTITION BY col_value ORDER BY row_value
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS seg_end
FROM clip"""

CROSS_REPORT = f"""{_clip(10)}, guard AS (
  SELECT count(DISTINCT academic_period) * count(DISTINCT gender) AS cells FROM k
)
SELECT row_value, col_value, n,
  CAST(dense_rank() OVER (ORDER BY row_value) - 1 AS INTEGER) AS row_index,
  CAST(dense_rank() OVER (ORDER BY col_value) - 1 AS INTEGER) AS col_index,
  n * 2 > max(n) OVER () AS above_half,
  CAST(sum(n) OVER (PARTITION BY col_value ORDER BY row_value
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS BIGINT) AS seg_start,
  CAST(sum(n) OVER (PARTITION BY col_value ORDER BY row_value
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS seg_end,
  (SELECT count(DISTINCT row_value) FROM clip) AS n_row_labels,
  (SELECT count(DISTINCT col_value) FROM clip) AS n_col_labels,
  (SELECT CAST(sum(n) AS BIGINT) FROM clip) AS n_records
FROM clip WHERE (SELECT cells FROM guard) <= 1000"""

GROUPED_SERIES = f"""{_BASE}, w AS (
  SELECT age_group AS x,
    count(*) FILTER (WHERE full_part_time = 'FT') AS ft,
    count(*) FILTER (WHERE full_part_time = 'PT') AS pt
  FROM k GROUP BY age_group
)
SELECT x, 'FT' AS series, CAST(ft AS BIGINT) AS value FROM w
UNION ALL SELECT x, 'PT', CAST(pt AS BIGINT) FROM w"""

ALL_DIMENSION_DISTRIBUTIONS = f"""{_BASE}, labels AS (
  {_unpivot('k')}
)
SELECT column_name, category, count(*) AS n FROM labels GROUP BY 1, 2"""

REPORTS_FROM_COUNT_TABLE = ALL_DIMENSION_DISTRIBUTIONS


def _pair_cells(r: str, c: str) -> str:
    return f"""SELECT '{r}' AS row_dimension, '{c}' AS col_dimension, rv.v AS row_value,
    cv.v AS col_value, CAST(coalesce(p.n, 0) AS BIGINT) AS n
  FROM (SELECT DISTINCT {r} AS v FROM k) rv
  CROSS JOIN (SELECT DISTINCT {c} AS v FROM k) cv
  LEFT JOIN (SELECT {r} AS a, {c} AS b, count(*) AS n FROM k GROUP BY 1, 2) p
    ON p.a = rv.v AND p.b = cv.v
  WHERE (SELECT count(DISTINCT {r}) * count(DISTINCT {c}) FROM k) <= 1000"""


ALL_PAIR_CROSSTABS = _BASE + "\n" + "\nUNION ALL\n".join(
    _pair_cells(DIMENSIONS[i], DIMENSIONS[j])
    for i in range(len(DIMENSIONS)) for j in range(i + 1, len(DIMENSIONS)))

_OTHER_DIMS = [d for d in DIMENSIONS if d != "academic_period"]

PER_TERM_DISTRIBUTION_REPORTS = f"""{_BASE}, labels AS (
  {" UNION ALL ".join(
      f"SELECT academic_period AS term, '{d}' AS column_name, {d} AS category FROM k"
      for d in _OTHER_DIMS)}
), counts AS (
  SELECT term, column_name, category, count(*) AS n FROM labels GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY term, column_name ORDER BY category)
                 AS INTEGER) AS position
  FROM counts
)
SELECT term, column_name, category, CAST(n AS BIGINT) AS n, position,
  CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY term, column_name) AS DOUBLE) * 100 AS pct
FROM ranked WHERE position <= 20"""

COUNT_TABLE = f"""{_BASE}
SELECT {_DIMS}, count(*) AS n FROM norm GROUP BY ALL"""

STREAMING_COUNT_TABLE = COUNT_TABLE

VIEW_SELECTION_STATUS = f"""{_BASE}, v AS (
  SELECT view_id, terms, majors,
    (terms IS NOT NULL AND len(terms) = 0) OR (majors IS NOT NULL AND len(majors) = 0) AS empty
  FROM dashboard_views
), m AS (
  SELECT v.view_id, count(n.academic_period) AS n
  FROM v LEFT JOIN norm n
    ON (CASE WHEN v.terms IS NULL THEN n.academic_period <> ''
             ELSE list_contains(v.terms, n.academic_period) END)
   AND (CASE WHEN v.majors IS NULL THEN n.major <> ''
             ELSE list_contains(v.majors, n.major) END)
  WHERE NOT v.empty
  GROUP BY v.view_id
)
SELECT v.view_id,
  CAST(CASE WHEN v.empty THEN 0 ELSE coalesce(m.n, 0) END AS BIGINT) AS n_matched,
  CASE WHEN v.empty THEN 'empty_selection'
       WHEN coalesce(m.n, 0) = 0 THEN 'no_match' ELSE 'ok' END AS status
FROM v LEFT JOIN m ON m.view_id = v.view_id"""

VIEW_STALE_SELECTIONS = f"""{_BASE}, opts AS (
  SELECT DISTINCT 'academic_period' AS dimension, academic_period AS value
  FROM norm WHERE academic_period <> ''
  UNION ALL
  SELECT DISTINCT 'major', major FROM norm WHERE major <> ''
), listed AS (
  SELECT view_id, 'academic_period' AS dimension, unnest(terms) AS value
  FROM dashboard_views WHERE terms IS NOT NULL
  UNION ALL
  SELECT view_id, 'major', unnest(majors) FROM dashboard_views WHERE majors IS NOT NULL
)
SELECT view_id, dimension, value, CAST(count(*) AS INTEGER) AS occurrences
FROM listed
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM opts o WHERE o.dimension = listed.dimension
                                       AND o.value = listed.value)
GROUP BY 1, 2, 3"""

TERM_TREND = f"""{_BASE}, c AS (
  SELECT academic_period AS term, count(*) AS n FROM k GROUP BY 1
), t AS (
  SELECT c.term, cal.term_name, cal.starts_on, c.n
  FROM c LEFT JOIN term_calendar cal ON cal.term_code = c.term
)
SELECT term, term_name, starts_on, CAST(n AS BIGINT) AS n,
  CAST(row_number() OVER (ORDER BY starts_on NULLS LAST, term) AS INTEGER) AS position,
  CAST(n AS DOUBLE) / CAST(sum(n) OVER () AS DOUBLE) * 100 AS pct
FROM t"""

LATE_LOAD_SHARE = f"""WITH k AS (
  SELECT {_label('academic_period')} AS academic_period, loaded_at
  FROM enrolment_records
  WHERE {_label('academic_period')} <> '' AND {_label('major')} <> ''
)
SELECT cal.term_code AS term, count(*) AS n_records,
  count(*) FILTER (WHERE k.loaded_at > cal.starts_on + INTERVAL 30 DAY) AS n_late,
  CAST(count(*) FILTER (WHERE k.loaded_at > cal.starts_on + INTERVAL 30 DAY) AS DOUBLE)
    / CAST(count(*) AS DOUBLE) AS late_share
FROM k JOIN term_calendar cal ON cal.term_code = k.academic_period
GROUP BY 1"""

LABEL_VARIANTS = f"""WITH stored AS (
  {_unpivot('enrolment_records')}
), counted AS (
  SELECT column_name, category AS stored, count(*) AS n FROM stored GROUP BY 1, 2
), labelled AS (
  SELECT column_name, {_label('stored')} AS category, stored, n,
    count(*) OVER (PARTITION BY column_name, {_label('stored')}) AS spellings
  FROM counted
)
SELECT column_name, category, stored, CAST(n AS BIGINT) AS n
FROM labelled WHERE spellings > 1"""

VIEW_OWNER_SUMMARY = f"""SELECT v.owner, count(*) AS n_views,
  count(*) FILTER (WHERE st.status = 'empty_selection') AS n_empty_selection,
  count(*) FILTER (WHERE st.status = 'no_match') AS n_no_match,
  count(*) FILTER (WHERE st.status = 'ok') AS n_ok,
  count(*) FILTER (WHERE st.status = 'ok' AND coalesce(v.use_sampling, false)
                   AND st.n_matched > 110000) AS n_sampled,
  count(*) FILTER (WHERE sl.view_id IS NOT NULL) AS n_with_stale
FROM dashboard_views v
LEFT JOIN ({VIEW_SELECTION_STATUS}) st ON st.view_id = v.view_id
LEFT JOIN (SELECT DISTINCT view_id FROM ({VIEW_STALE_SELECTIONS})) sl ON sl.view_id = v.view_id
GROUP BY v.owner"""


# Selected records with their student, in calendar terms where ``position`` is set.
_STUDENTS = f"""WITH k AS (
  SELECT * FROM (SELECT student_id, {_NORM_COLS} FROM enrolment_records)
  WHERE academic_period <> '' AND major <> ''
), terms AS (
  SELECT term_code AS term, row_number() OVER (ORDER BY starts_on, term_code) AS position FROM term_calendar
), e AS (
  SELECT DISTINCT student_id, position, major
  FROM k JOIN terms ON term = academic_period WHERE student_id IS NOT NULL
)"""

UNDUPLICATED_HEADCOUNT = _STUDENTS + "\n" + "\nUNION ALL ".join(
    f"""SELECT academic_period AS term, '{d}' AS column_name, {d} AS category,
  count(*) AS n_records, count(DISTINCT student_id) AS n_students FROM k GROUP BY academic_period, {d}""" for d in DIMENSIONS)

COHORT_RETENTION = f"""{_STUDENTS}, p AS (
  SELECT DISTINCT student_id, position, min(position) OVER (PARTITION BY student_id) AS cohort FROM e
), c AS (SELECT cohort, count(DISTINCT student_id) AS n_cohort FROM p GROUP BY cohort)
SELECT *, n_enrolled / n_cohort AS share FROM (
  SELECT a.term AS cohort_term, b.term, n_cohort,
    (SELECT count(*) FROM p WHERE p.cohort = c.cohort AND p.position = b.position) AS n_enrolled
  FROM c JOIN terms a ON a.position = cohort JOIN terms b ON b.position >= cohort
  WHERE b.position IN (SELECT position FROM p))"""

MAJOR_FLOWS = f"""{_STUDENTS}, t AS (
  SELECT student_id, position, lead(position) OVER (PARTITION BY student_id ORDER BY position) AS next
  FROM (SELECT DISTINCT student_id, position FROM e)
), f AS (
  SELECT a.major AS from_major, b.major AS to_major, count(*) AS n_steps
  FROM t JOIN e a USING (student_id, position) JOIN e b ON b.student_id = t.student_id AND b.position = t.next
  GROUP BY 1, 2
)
SELECT *, n_steps / sum(n_steps) OVER (PARTITION BY from_major) AS share FROM f"""

TERM_OVER_TERM_CHANGE = f"""{_STUDENTS}, long AS (
  {" UNION ALL ".join(f"SELECT academic_period AS term, '{d}' AS column_name, {d} AS category FROM k" for d in DIMENSIONS[1:])}
), present AS (
  SELECT term, position, (SELECT max_by(p.term, p.position) FROM terms p
    WHERE p.position < terms.position AND p.term IN (SELECT academic_period FROM k)
      AND right(p.term, 2) IN ('10', '20', '30')) AS previous_term
  FROM terms WHERE term IN (SELECT academic_period FROM k)
), n AS (SELECT term, column_name, category, count(*) AS n FROM long GROUP BY ALL)
SELECT l.column_name, l.category, p.term, coalesce(n.n, 0) AS n, previous_term,
  CASE WHEN previous_term IS NOT NULL THEN coalesce(n.n, 0) - coalesce(m.n, 0) END AS change
FROM (SELECT DISTINCT column_name, category FROM long) l CROSS JOIN present p
LEFT JOIN n ON (n.term, n.column_name, n.category) = (p.term, l.column_name, l.category)
LEFT JOIN n m ON (m.term, m.column_name, m.category) = (previous_term, l.column_name, l.category)"""


def _association(r: str, c: str) -> str:
    return f"""SELECT '{r}' AS row_dimension, '{c}' AS col_dimension, any_value(t) AS n_records,
  count(DISTINCT a) AS n_rows, count(DISTINCT b) AS n_cols, sum((n - e) ** 2 / e) AS chi2,
  CASE WHEN least(n_rows, n_cols) > 1 THEN sqrt(chi2 / (n_records * (least(n_rows, n_cols) - 1))) END AS cramers_v
FROM (
  SELECT a, b, t, coalesce(n, 0) AS n, na * nb / t AS e
  FROM (SELECT {r} AS a, count(*) AS na FROM k GROUP BY 1) CROSS JOIN (SELECT {c} AS b, count(*) AS nb FROM k GROUP BY 1)
  CROSS JOIN (SELECT count(*) AS t FROM k)
  LEFT JOIN (SELECT {r} AS a, {c} AS b, count(*) AS n FROM k GROUP BY 1, 2) USING (a, b))"""


DIMENSION_ASSOCIATION = _BASE + "\n" + "\nUNION ALL ".join(
    _association(r, c) for i, r in enumerate(DIMENSIONS) for c in DIMENSIONS[i + 1:])

CLEAN_RECORDS = f"""SELECT DISTINCT student_id, n.academic_period, calendar_year, {", ".join(f"n.{d}" for d in DIMENSIONS[1:])}, loaded_at
FROM (SELECT student_id, calendar_year, loaded_at, {_NORM_COLS} FROM enrolment_records) n
WHERE academic_period IN (SELECT term_code FROM term_calendar)"""

_SHEET_COLS = ", ".join(f"max(value) FILTER (WHERE position = {i}) AS p{i:02d}" for i in range(1, 11))
SUMMARY_SHEET = f"""{_BASE}, c AS (
  SELECT column_name, category, count(*) AS n, row_number() OVER (PARTITION BY column_name ORDER BY category) AS position
  FROM ({_unpivot('k')}) GROUP BY 1, 2
), t AS (
  SELECT *, n / sum(n) OVER (PARTITION BY column_name) * 100 AS pct FROM c WHERE position <= 20
), long AS (
  SELECT column_name, position, 'Category' AS measure, category AS value FROM t
  UNION ALL SELECT column_name, position, 'Count', CAST(n AS VARCHAR) FROM t
  UNION ALL SELECT column_name, position, 'Percentage', printf('%.1f', round_even(pct * 10, 0) / 10) FROM t
)
SELECT column_name, measure, {_SHEET_COLS} FROM long GROUP BY 1, 2"""

COLOUR_GROUPED_BARS = f"""{_BASE}, charted AS (
  SELECT major, row_number() OVER (ORDER BY major) AS position FROM (SELECT DISTINCT major FROM k) QUALIFY position <= 20
)
SELECT major AS category, student_type AS colour_group, position, count(*) AS value
FROM k JOIN charted USING (major) GROUP BY ALL"""

ETHNICITY_PAGE = f"""{_BASE.replace("academic_period <> ''", "academic_period IN ('202410', '202420', '202430')")}, chart AS (
  SELECT ethnicity, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, ethnicity) AS position
  FROM k GROUP BY 1 QUALIFY position <= 20
)
SELECT 'chart' AS section, ethnicity AS row_value, '' AS col_value, n, position, n / sum(n) OVER () * 100 AS pct FROM chart
UNION ALL
SELECT 'crosstab', gender, age_group, (SELECT count(*) FROM k WHERE k.gender = g.gender AND k.age_group = a.age_group), NULL, NULL
FROM (SELECT DISTINCT gender FROM k ORDER BY 1 LIMIT 10) g CROSS JOIN (SELECT DISTINCT age_group FROM k ORDER BY 1 LIMIT 10) a
WHERE (SELECT count(DISTINCT gender) * count(DISTINCT age_group) FROM k) <= 1000"""


_LOADED = f"""WITH k AS (
  SELECT student_id, loaded_at, {_NORM_COLS} FROM enrolment_records
  WHERE {_label('academic_period')} <> '' AND {_label('major')} <> ''
)"""

DISCLOSURE_CHECK = f"""{_LOADED}, g AS (
  SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in DIMENSIONS)}) AS dimensions,
    count(DISTINCT student_id) AS students, min(student_id) AS student
  FROM k WHERE student_id IS NOT NULL GROUP BY CUBE ({_DIMS})
)
SELECT dimensions, count(*) AS n_combinations, count(*) FILTER (WHERE students = 1) AS n_single,
  count(DISTINCT student) FILTER (WHERE students = 1) AS n_exposed
FROM g WHERE dimensions <> '' GROUP BY 1"""

ENROLMENT_PACE = f"""{_LOADED}, c AS (
  SELECT t.*, b.term_code AS year_before, b.starts_on AS started_before FROM term_calendar t
  LEFT JOIN term_calendar b ON CAST(left(b.term_code, 4) AS INT) = CAST(left(t.term_code, 4) AS INT) - 1 AND b.term_code[5:] = t.term_code[5:]
), s AS (
  SELECT academic_period AS term, major, student_id, min(loaded_at) AS first FROM k WHERE student_id IS NOT NULL GROUP BY ALL
), m AS (
  SELECT term, major FROM s UNION SELECT c.term_code, s.major FROM c JOIN s ON s.term = c.year_before
), w AS (
  SELECT m.term, m.major, CAST(unnest(range(0, (ends_on - starts_on) // 7 + 1)) AS INT) AS week, c.* FROM m JOIN c ON c.term_code = m.term
  WHERE m.term IN (SELECT term FROM s)
)
SELECT w.term, w.major, week, count(*) FILTER (WHERE s.term = w.term AND first < w.starts_on + INTERVAL 7 DAY * (week + 1)) AS n_students,
  year_before, CASE WHEN year_before IS NOT NULL THEN
    count(*) FILTER (WHERE s.term = year_before AND first < w.started_before + INTERVAL 7 DAY * (week + 1)) END AS n_year_before
FROM w LEFT JOIN s ON s.major = w.major AND s.term IN (w.term, w.year_before)
GROUP BY w.term, w.major, week, year_before"""

_STORED = "\n  UNION ALL ".join(f"""SELECT date_trunc('month', loaded_at)::DATE AS load_month, '{d}' AS column_name,
    {d} AS value, trim({d}, {_WS}) AS label, repeated FROM numbered""" for d in DIMENSIONS)
EXTRACT_QUALITY = f"""WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, calendar_year, loaded_at, {_DIMS}) > 1 AS repeated FROM enrolment_records
), long AS ({_STORED}
), first AS (SELECT column_name, label, min(load_month) AS load_month FROM long WHERE label <> '' GROUP BY 1, 2
), new AS (SELECT load_month, column_name, count(*) AS n FROM first GROUP BY 1, 2)
SELECT l.load_month, l.column_name, count(*) AS n_records, count(*) FILTER (WHERE repeated) AS n_repeated,
  count(*) FILTER (WHERE value IS NULL) AS n_null, count(*) FILTER (WHERE label = '') AS n_blank,
  count(*) FILTER (WHERE label <> '' AND label <> value) AS n_padded, coalesce(any_value(new.n), 0) AS n_new_labels
FROM long l LEFT JOIN new ON (new.load_month, new.column_name) = (l.load_month, l.column_name) GROUP BY 1, 2"""

# The changes of saved views' shares; which of several equally changed labels is named is open.
VIEW_GAPS = f"""{_LOADED}, v AS (
  SELECT view_id, saved_at, terms, majors, coalesce(analysis_column, 'academic_period') AS column_name FROM dashboard_views
), long AS (
  SELECT v.view_id, v.column_name, loaded_at <= saved_at AS known,
    CASE column_name {" ".join(f"WHEN '{d}' THEN n.{d}" for d in DIMENSIONS)} END AS category
  FROM v JOIN (SELECT loaded_at, {_NORM_COLS} FROM enrolment_records) n
    ON CASE WHEN terms IS NULL THEN n.academic_period <> '' ELSE list_contains(terms, n.academic_period) END
    AND CASE WHEN majors IS NULL THEN n.major <> '' ELSE list_contains(majors, n.major) END
  WHERE column_name IN ({", ".join(f"'{d}'" for d in DIMENSIONS)})
), c AS (
  SELECT view_id, column_name, category, count(*) AS n, count(*) FILTER (WHERE known) AS n0 FROM long GROUP BY ALL
), s AS (SELECT *, sum(n) OVER w AS n_now, sum(n0) OVER w AS n_then FROM c WINDOW w AS (PARTITION BY view_id))
SELECT view_id, column_name, CAST(n_then AS BIGINT) AS n_then, CAST(n_now AS BIGINT) AS n_now,
  max(CASE WHEN n_then > 0 THEN abs(n / n_now - n0 / n_then) END) AS max_gap
FROM s GROUP BY ALL"""

_MERGED_ORDER = ", ".join(f"{c} NULLS FIRST" for c in (*DIMENSIONS[1:], "calendar_year"))
MERGE_EXTRACTS = f"""SELECT student_id, academic_period, calendar_year, {", ".join(DIMENSIONS[1:])}, loaded_at
FROM (SELECT student_id, calendar_year, loaded_at, {_NORM_COLS} FROM enrolment_records)
WHERE student_id IS NOT NULL AND academic_period NOT IN ('', 'None')
QUALIFY row_number() OVER (PARTITION BY student_id, academic_period ORDER BY loaded_at DESC, {_MERGED_ORDER}) = 1"""
