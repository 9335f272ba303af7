"""Small hand-built inputs. All values are invented for the tests."""

from __future__ import annotations

from catlens.constants import DIMENSIONS

# Twelve enrolment records with padding, blanks, nulls and a repeated row.
TINY_ROWS = [
    ("202410", "F", "New", "FT", "Hispanic", "Biology", "18-21"),
    ("202410", "M", "New", "PT", "White", " Biology ", "18-21"),
    ("202410", "F", "Continuing", "FT", "Black", "Biology\t", "22-24"),
    ("202410", "F", "Continuing", "PT", "Hispanic", "Nursing", "25-34"),
    ("202420", "M", "Transfer", "FT", "Asian", "Nursing", "22-24"),
    ("202420", None, "New", "FT", "Hispanic", "Nursing\xa0", "18-21"),
    ("202420", "", "Continuing", "PT", "White", "art", "35+"),
    ("202420", "F", "New", "PT", "White", None, "18-21"),
    ("202430", "M", "New", "FT", "Black", "  ", "18-21"),
    ("", "F", "Transfer", "FT", "Asian", "Biology", "25-34"),
    ("202410", "F", "New", "FT", "Hispanic", "Biology", "18-21"),
    ("202420", "M", "Continuing", "FT", "Hispanic", "Comp. Sci.", "22-24"),
]

TINY_SCHEMA = ", ".join(f"{d} string" for d in DIMENSIONS)


def tiny(spark, with_id: bool = False):
    if not with_id:
        return spark.createDataFrame(TINY_ROWS, TINY_SCHEMA)
    rows = [(f"r{i:02d}",) + r for i, r in enumerate(TINY_ROWS)]
    return spark.createDataFrame(rows, "_row_id string, " + TINY_SCHEMA)
