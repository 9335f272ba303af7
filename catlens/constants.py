"""Names, limits and character sets shared by every catlens operator.

The limits are defaults suited to an interactive dashboard; every operator
takes them as parameters, so a caller can raise them for a cluster-sized
selection.
"""

from __future__ import annotations

# The seven categorical dimensions of an enrolment record, in display order.
DIMENSIONS: tuple[str, ...] = (
    "academic_period",
    "gender",
    "student_type",
    "full_part_time",
    "ethnicity",
    "major",
    "age_group",
)

# The two dimensions the dashboard offers as sidebar filters.
TERM = "academic_period"
MAJOR = "major"

# Label given to a missing value; a stored text "None" merges with it.
NULL_LABEL = "None"

# Whitespace removed from both ends of a label: the 29 code points Python's
# str.strip() treats as whitespace, U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CODE_POINTS: tuple[int, ...] = (
    0x0009, 0x000A, 0x000B, 0x000C, 0x000D,
    0x001C, 0x001D, 0x001E, 0x001F, 0x0020,
    0x0085, 0x00A0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005,
    0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# Dashboard limits.
LARGE_SELECTION_ROWS = 110_000   # rows above which sampling is offered / crosstab refused
MAX_CATEGORIES = 20              # categories charted
MAX_LABELLED_BARS = 15           # bars that still get a text label
FREQUENCY_TABLE_ROWS = 10        # rows of the summary frequency table
MAX_CROSSTAB_CELLS = 1_000       # largest crosstab, distinct(row) x distinct(col)
CROSSTAB_AXIS = 10               # labels kept per crosstab axis
PREVIEW_AXIS = 5                 # labels per axis of the crosstab preview
PREVIEW_ABOVE_CELLS = 100        # matrices above this many cells get a preview
SAMPLE_SIZE = 10_000             # rows in a sample
SAMPLE_SEED = 42                 # seed of the sample

# Row-identity column attached by the loader, used to draw repeatable samples.
ROW_ID = "_row_id"
# Two hashes of all stored columns of a record, from which its row identity can be made.
CONTENT = "_content"

# Text between a bar's count and its percentage.
BAR_LABEL_SEPARATOR = "<br>"
