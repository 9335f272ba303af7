"""Column expressions that turn stored values into category labels and
format counts and shares for display.

Every function here returns a ``Column`` built from Spark's own functions,
so it stays inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType

from catlens.constants import BAR_LABEL_SEPARATOR, NULL_LABEL, WHITESPACE

_WHITESPACE_CHARS = list(WHITESPACE)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_label(c: str | Column, null_label: str | None = NULL_LABEL,
             data_type: DataType | None = None) -> Column:
    """Any stored value as text; a null becomes ``null_label``.

    Integers print as plain digits, text passes unchanged (padding included).
    Booleans print as ``True``/``False`` when ``data_type`` says the column is
    boolean. With ``null_label=None`` nulls stay null.
    """
    text = _col(c).cast("string")
    if isinstance(data_type, BooleanType):
        text = F.initcap(text)
    if null_label is None:
        return text
    return F.coalesce(text, F.lit(null_label))


def strip_label(c: str | Column) -> Column:
    """Remove the 29 Unicode whitespace code points from both ends.

    Case, inner whitespace and every other character are kept; null stays
    null. Spark's one-argument ``trim`` removes only U+0020, so the full set
    is passed explicitly. Most labels have no whitespace at either end, so
    the set-based trim runs only when the first or last character is one
    of the 29; the result is the same, at about half the cost.
    """
    value = _col(c)
    edge = (F.substring(value, 1, 1).isin(_WHITESPACE_CHARS)
            | F.substring(value, -1, 1).isin(_WHITESPACE_CHARS))
    return F.when(edge, F.btrim(value, F.lit(WHITESPACE))).otherwise(value)


def normalize_label(c: str | Column, null_label: str | None = NULL_LABEL,
                    data_type: DataType | None = None) -> Column:
    """Text label of a dimension value: ``to_label`` then ``strip_label``."""
    return strip_label(to_label(c, null_label, data_type))


def prefix_label(c: str | Column, prefix: str, null_label: str = NULL_LABEL) -> Column:
    """Make a value a text category by prefixing its label, as in ``Year2024``."""
    return F.concat(F.lit(prefix), to_label(c, null_label))


def format_count(n: str | Column) -> Column:
    """Count with a comma between groups of three digits: 1234567 -> 1,234,567."""
    return F.format_number(_col(n), 0)


def plain_count(n: str | Column) -> Column:
    """Count in plain digits, as heatmap cells show it."""
    return _col(n).cast("string")


def round_percent(pct: str | Column) -> Column:
    """Round to one decimal with halves to even on the scaled value.

    ``pct * 10`` is rounded in double arithmetic, so 6.25 gives 6.2 and 0.15
    (whose double times 10 is exactly 1.5) gives 0.2.
    """
    return F.rint(_col(pct) * 10) / 10


def percent_text(pct: str | Column) -> Column:
    """Percentage with one decimal, rounded from its exact binary value.

    ``format_number`` rounds the exact double half-even, so 6.25 gives
    ``6.2`` and 0.15 (stored just below 0.15) gives ``0.1``. Shares never
    reach 1,000, so no group separator appears.
    """
    return F.format_number(_col(pct), 1)


def bar_label(n: str | Column, pct: str | Column | None, n_bars: str | Column,
              max_labelled: int, separator: str = BAR_LABEL_SEPARATOR) -> Column:
    """Text shown on a bar, or null when more than ``max_labelled`` bars are drawn.

    With a percentage: ``123<br>(45.6%)``; without: ``123``.
    """
    count = plain_count(n)
    text = count if pct is None else F.concat(
        count, F.lit(separator + "("), percent_text(pct), F.lit("%)"))
    return F.when(_col(n_bars) <= max_labelled, text)
