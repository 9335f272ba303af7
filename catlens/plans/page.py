"""The dashboard page: a chart and a crosstab for one set of choices.

:class:`PageSettings` holds what a user can choose; what they leave out takes the
page's defaults. :func:`build_page` checks the source first, tells an empty
selection from one that matches nothing, and says why a crosstab is refused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlens.constants import DIMENSIONS, MAJOR, MAX_CROSSTAB_CELLS, TERM
from catlens.operators import crosstab as xt
from catlens.operators import frequency as fq
from catlens.operators import sampling as sm
from catlens.operators import selection as sel
from catlens.plans import reports
from catlens.sources import records as src
from catlens.sources import storage

PAGE_SCHEMA = "section string, row_value string, col_value string, n long, position int, pct double"


@dataclass(frozen=True)
class PageSettings:
    """Choices of one page. ``terms`` and ``majors`` are lists of labels, or None for all."""

    column: str = DIMENSIONS[0]
    sort_by: str = fq.SORT_BY_NAME
    terms: tuple[str, ...] | None = None
    majors: tuple[str, ...] | None = None
    show_percentages: bool = False
    use_sampling: bool = False
    cross_row: str = DIMENSIONS[0]
    cross_col: str = DIMENSIONS[1]

    def __post_init__(self):
        for name in ("column", "cross_row", "cross_col"):
            if getattr(self, name) not in DIMENSIONS:
                raise ValueError(f"{name} must be one of {', '.join(DIMENSIONS)}, not {getattr(self, name)!r}")
        if self.sort_by not in (fq.SORT_BY_NAME, "Count"):
            raise ValueError(f"sort_by must be Name or Count, not {self.sort_by!r}")
        for name in ("terms", "majors"):
            if isinstance(getattr(self, name), str):
                raise ValueError(f"{name} must be a list of labels")

    @property
    def selection(self) -> sel.Selection:
        return {column: sel.ALL if chosen is None else list(chosen)
                for column, chosen in ((TERM, self.terms), (MAJOR, self.majors))}


@dataclass(frozen=True)
class Page:
    """A page's results.

    ``status`` is ``ok``, ``empty_selection`` (a list without labels) or
    ``no_match``; ``crosstab`` is ``ok``, the reason for a refusal, or None if
    there are no records to tabulate. ``rows`` holds the sections ``chart`` and
    ``crosstab`` and is empty unless ``status`` is ``ok``.
    """

    status: str
    n_records: int
    crosstab: str | None
    rows: DataFrame


def build_page(spark: SparkSession, path: str, settings: PageSettings = PageSettings()) -> Page:
    """Chart one dimension and tabulate two over the chosen records in ``path``.

    Raises :class:`catlens.sources.records.SourceError` for a source that cannot
    be analysed. With sampling, a selection above the limit is answered from the
    same sample in both sections.
    """
    src.require_source(spark, path, DIMENSIONS)
    nothing = spark.createDataFrame([], PAGE_SCHEMA)
    if sel.is_empty_selection(settings.selection):
        return Page("empty_selection", 0, None, nothing)
    used = list(dict.fromkeys([TERM, MAJOR, settings.column, settings.cross_row, settings.cross_col]))
    if settings.use_sampling:
        records = src.normalize_dimensions(src.scan_columns(spark, path, used, with_row_id=True), used)
        chosen = sm.sample_if_large(sel.apply_selection(records, settings.selection)).groupBy(*used).agg(F.count(F.lit(1)).alias("n"))
    else:
        chosen = sel.apply_selection(src.compact(src.scan_columns(spark, path, used), used), settings.selection)
    chosen = storage.materialize(chosen)
    check = xt.feasibility(chosen, settings.cross_row, settings.cross_col, len(DIMENSIONS), None, MAX_CROSSTAB_CELLS, weight="n")
    if not check.n_records:
        return Page("no_match", 0, None, nothing)
    chart = reports.charted(chosen, settings.column, settings.sort_by, show_percentages=settings.show_percentages, weight="n")
    pct = F.col("pct") if settings.show_percentages else F.lit(None).cast("double")
    rows = chart.select(F.lit("chart").alias("section"), F.col("category").alias("row_value"), F.lit("").alias("col_value"), "n", "position", pct.alias("pct"))
    if check.ok:
        cells = reports.cross_cells(chosen, settings.cross_row, settings.cross_col, weight="n")
        rows = rows.union(cells.select(F.lit("crosstab"), "row_value", "col_value", "n", F.lit(None).cast("int"), F.lit(None).cast("double")))
    return Page("ok", check.n_records, check.status, rows)
