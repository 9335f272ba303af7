"""Batch evaluation of saved dashboard views.

A saved view holds the widget values one analyst chose: a term list and a
major list (null meaning "select all"), the charted column, sort order,
percentage and sampling toggles, and two crosstab axes.

Evaluating views one by one would rescan the records per view. Instead the
records are aggregated once into counts per combination of labels. Views are
then answered in up to four groups, by equi-joins on what they list:

* term list and major list: counts per (term, major) pair that some view lists;
* term list, all majors: counts per listed term, over non-empty majors;
* all terms, major list: counts per listed major, over non-empty terms;
* all terms, all majors: counts over both.

Combinations grow with the distinct labels, not with the records, so the
per-view work does not grow with the table.

Views that opt in to sampling and match more than the sampling threshold
are evaluated on a sample instead: the ``n`` matched records with the
smallest seeded draws, as :mod:`catlens.operators.sampling` defines it.
Views with the same selection share one sample.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from catlens.constants import (
    CONTENT,
    CROSSTAB_AXIS,
    DIMENSIONS,
    LARGE_SELECTION_ROWS,
    MAJOR,
    MAX_CATEGORIES,
    MAX_CROSSTAB_CELLS,
    ROW_ID,
    SAMPLE_SEED,
    SAMPLE_SIZE,
    TERM,
)
from catlens.operators.multi import unpivot_dimensions
from catlens.operators.sampling import draw, rows_below
from catlens.operators.selection import options_for
from catlens.sources.storage import materialize


DEFAULT_COLUMN = DIMENSIONS[0]
DEFAULT_CROSS = (DIMENSIONS[0], DIMENSIONS[1])
SAMPLE_BUCKETS = 1024
#: Ranges of draws in which the candidates of a sample are counted.
SAMPLE_SLOTS = 64
#: Entries of views' lists that are sent to every task.
SMALL_LIST = 100_000


def _distinct_list(c: str) -> Column:
    return F.array_distinct(F.col(c))


def parse_views(views: DataFrame) -> DataFrame:
    """Saved views with their selection flags.

    ``t_all``/``m_all``: the list is null ("select all"); ``empty``: a list
    is present but has no element; the lists are de-duplicated (a null
    element stays and matches nothing).
    """
    return views.select(
        "view_id",
        F.col("terms").isNull().alias("t_all"),
        F.col("majors").isNull().alias("m_all"),
        _distinct_list("terms").alias("terms"),
        _distinct_list("majors").alias("majors"),
        (F.coalesce(F.size("terms") == 0, F.lit(False))
         | F.coalesce(F.size("majors") == 0, F.lit(False))).alias("empty"),
        "analysis_column", "sort_by",
        F.coalesce(F.col("show_percentages"), F.lit(False)).alias("show_percentages"),
        F.coalesce(F.col("use_sampling"), F.lit(False)).alias("use_sampling"),
        "cross_row", "cross_col")


def _value_of(dim: Column, dims: Sequence[str]) -> Column:
    """The value of the dimension named by ``dim`` on each row."""
    return F.coalesce(*[F.when(dim == d, F.col(d)) for d in dims])


def match_views(sel: DataFrame, combos: DataFrame, named: Mapping[str, str] | None = None,
                dims: Sequence[str] = DIMENSIONS, keep: Sequence[str] = ()) -> DataFrame:
    """Sum counts over each view's selection.

    ``sel`` has one row per view: ``view_id``, ``t_all``, ``m_all``, ``terms``,
    ``majors``, and columns that name one of ``dims`` each. ``named`` maps these
    to the columns that hold the label of that dimension in the result:
    ``(view_id, *keep, *labels, n)``. ``combos`` has ``dims``, ``keep`` and ``n``;
    all cases read it, so it should be stored.

    Every case first joins the combinations with what its views ask of them, so
    nothing is counted that no view shows, and sums them per label before any view
    is looked at. What views ask goes to every task while their lists hold at most
    :data:`SMALL_LIST` entries; Spark shuffles longer ones. A case without views is
    not planned.
    """
    by, group = list(named or ()), [*keep, *(named or {}).values()]
    n_terms, n_majors = (F.when(every, 1).otherwise(F.size(listed)).cast("long") for every, listed in (
        (F.col("t_all"), "terms"), (F.col("m_all"), "majors")))
    lists = {(r["t_all"], r["m_all"]): r["entries"] for r in
             sel.groupBy("t_all", "m_all").agg(F.sum(n_terms * n_majors).alias("entries")).collect()}
    parts = []
    for (t_all, m_all), entries in lists.items():
        views = sel.where((F.col("t_all") == t_all) & (F.col("m_all") == m_all))
        wanted, rows, labels = views.select("view_id", *by), combos, []
        for label, listed, every in ((TERM, "terms", t_all), (MAJOR, "majors", m_all)):
            if every:
                rows = rows.where(F.col(label) != "")
            else:
                labels.append(label)
                wanted = wanted.join(views.select("view_id", F.explode(listed).alias(label)), "view_id")
        asked = wanted.select(*labels, *by).distinct()
        if labels:
            rows = rows.join(F.broadcast(asked) if entries <= SMALL_LIST else asked, labels)
        elif by:  # at most as many as there are dimensions, or pairs of them
            rows = rows.select("*", F.inline(F.array(*[F.struct(*[F.lit(r[c]).alias(c) for c in by]) for r in asked.collect()])))
        else:
            parts.append(wanted.withColumn("n", rows.agg(F.sum("n")).scalar()))
            continue
        shown = [_value_of(F.col(c), dims).alias(label) for c, label in (named or {}).items()]
        counts = (rows.select(*[F.col(c).alias(f"of_{c}") for c in labels], *by, *keep, *shown, "n")
                  .groupBy(*[f"of_{c}" for c in labels], *by, *group).agg(F.sum("n").alias("n")))
        wanted = wanted.withColumnsRenamed({c: f"of_{c}" for c in labels})
        parts.append(wanted.join(counts, [*[f"of_{c}" for c in labels], *by]).select("view_id", *group, "n"))
    if not parts:
        fields = [sel.schema["view_id"], *[combos.schema[c] for c in keep],
                  *[StructField(c, StringType()) for c in group[len(keep):]], StructField("n", LongType())]
        return combos.sparkSession.createDataFrame([], StructType(fields))
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("view_id", *group).agg(F.sum("n").cast("long").alias("n")))


def combination_counts(records: DataFrame, dims: Sequence[str] = DIMENSIONS,
                       weight: str | None = None) -> DataFrame:
    """Records per combination of the dimension labels: ``(*dims, n)``.

    Every exact per-view answer is a sum over this table, so the records
    are scanned once for all views. With ``weight`` the input rows are
    pre-aggregated.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return records.groupBy(*dims).agg(measure.cast("long").alias("n"))


def selection_status(records: DataFrame, views: DataFrame,
                     combos: DataFrame | None = None) -> DataFrame:
    """``(view_id, n_matched, status)`` for every saved view.

    ``status``: ``empty_selection`` when a list is empty (``n_matched`` 0),
    ``no_match`` when nothing matches, else ``ok``. ``combos`` may pass a
    precomputed :func:`combination_counts` table.
    """
    sel = parse_views(views)
    source = records.select(TERM, MAJOR).withColumn("n", F.lit(1)) if combos is None else combos
    pairs = materialize(source.groupBy(TERM, MAJOR).agg(F.sum("n").alias("n")))
    matched = match_views(sel.where(~F.col("empty")), pairs)
    return (sel.select("view_id", "empty")
            .join(matched, "view_id", "left")
            .select("view_id",
                    F.when(F.col("empty"), F.lit(0))
                    .otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("n_matched"),
                    F.when(F.col("empty"), "empty_selection")
                    .when(F.coalesce(F.col("n"), F.lit(0)) == 0, "no_match")
                    .otherwise("ok").alias("status")))


def _ok_views(views: DataFrame, combos: DataFrame, threshold: int) -> DataFrame:
    """Views whose selection matches records, with ``n_matched`` and
    whether they are sampled; one row per view, computed once."""
    status = selection_status(combos, views, combos).where(F.col("status") == "ok")
    return materialize(
        parse_views(views).join(status, "view_id")
        .withColumn("sampled", F.col("use_sampling") & (F.col("n_matched") > threshold)))


def sample_selections(records: DataFrame, sel: DataFrame, n: int = SAMPLE_SIZE,
                      seed: int = SAMPLE_SEED, buckets: int = SAMPLE_BUCKETS,
                      max_rounds: int = 8) -> DataFrame:
    """The ``n`` matched records with the smallest draws, per selection.

    ``sel``: one row per selection with ``sel_id``, ``t_all``, ``m_all``,
    ``terms``, ``majors`` and ``n_matched``. Returns ``(sel_id, *records
    columns)``: ``min(n, n_matched)`` rows per selection. ``records`` have
    ``_row_id``, or ``_content`` from which it is made for low draws.

    Each selection only needs records whose draw is below a cut ``tau``
    expected to hold a little more than ``n`` matches. The draws are split
    into ``buckets`` ranges, and a selection is joined only with the
    records in its ranges - on ``(term, bucket)``, ``(major, bucket)`` or
    ``bucket`` - so candidates stay near ``n`` per selection. A selection
    whose candidates fall short of ``n`` is retried with four times the
    cut; a cut of 1 takes every matched record and so is always complete,
    and the last round uses it. Records above the highest cut
    any selection needs are filtered out before the joins, and the rest is kept,
    as all three joins read it. Candidates are counted in :data:`SAMPLE_SLOTS`
    ranges of draws, so only those in the range of the n-th have to be ranked.
    """
    key = [ROW_ID]
    columns = [ROW_ID if c == CONTENT else c for c in records.columns]
    margin = n + 8 * math.sqrt(n) + 64
    pending = materialize(
        sel.withColumn("_tau", F.least(F.lit(1.0), F.lit(margin) / F.col("n_matched"))))
    done: list[DataFrame] = []
    for rnd in range(max_rounds):
        if rnd == max_rounds - 1:
            pending = pending.withColumn("_tau", F.lit(1.0))
        last = F.least(F.floor(F.col("_tau") * buckets).cast("int"), F.lit(buckets - 1))
        top_bucket = pending.agg(F.max(last)).first()[0]
        if top_bucket is None:
            break
        ranges = pending.select("*", F.explode(F.sequence(F.lit(0), last)).alias("_b"))
        rows = rows_below(records, (top_bucket + 1) / buckets, seed) if CONTENT in records.columns else records
        low = materialize(rows.withColumn("_u", draw(key, seed))
                          .withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
                          .where(F.col("_b") <= F.lit(top_bucket)))
        by_term = (ranges.where(~F.col("t_all"))
                   .select("sel_id", "_tau", "m_all", "majors", "_b",
                           F.explode("terms").alias(TERM))
                   .join(low, [TERM, "_b"])
                   .where(F.when(F.col("m_all"), F.col(MAJOR) != "")
                          .otherwise(F.coalesce(F.array_contains("majors", F.col(MAJOR)),
                                                F.lit(False)))))
        by_major = (ranges.where(F.col("t_all") & ~F.col("m_all"))
                    .select("sel_id", "_tau", "_b", F.explode("majors").alias(MAJOR))
                    .join(low, [MAJOR, "_b"])
                    .where(F.col(TERM) != ""))
        by_bucket = (ranges.where(F.col("t_all") & F.col("m_all"))
                     .select("sel_id", "_tau", "_b")
                     .join(low, "_b")
                     .where((F.col(TERM) != "") & (F.col(MAJOR) != "")))
        cols = ["sel_id", "_u", *columns]
        cand = None
        for part in (by_term, by_major, by_bucket):
            part = part.where(F.col("_u") < F.col("_tau")).select(*cols)
            cand = part if cand is None else cand.unionByName(part)
        cand = materialize(cand)
        found = cand.groupBy("sel_id").agg(F.count(F.lit(1)).alias("_found"))
        checked = materialize(pending.join(found, "sel_id", "left").withColumn(
            "_full", (F.coalesce(F.col("_found"), F.lit(0))
                      >= F.least(F.lit(n).cast("long"), F.col("n_matched")))
            | (F.col("_tau") >= 1.0)))
        full = checked.where(F.col("_full")).select("sel_id", "_tau")
        done.append(cand.join(F.broadcast(full), "sel_id")
                    .withColumn("_slot", F.floor(F.col("_u") / F.col("_tau") * SAMPLE_SLOTS)).drop("_tau"))
        pending = materialize(
            checked.where(~F.col("_full")).drop("_found", "_full")
            .withColumn("_tau", F.least(F.lit(1.0), F.col("_tau") * 4)))
        if pending.isEmpty():
            break
    if not done:
        return records.sparkSession.createDataFrame(
            [], records.withColumn("sel_id", F.lit(None).cast(sel.schema["sel_id"].dataType))
            .select("sel_id", *records.columns).schema)
    cand = done[0]
    for d in done[1:]:
        cand = cand.unionByName(d)
    so_far = F.sum("_held").over(Window.partitionBy("sel_id").orderBy("_slot"))
    edge = (cand.groupBy("sel_id", "_slot").agg(F.count(F.lit(1)).alias("_held"))
            .select("sel_id", F.col("_slot").alias("_last"), so_far.alias("_upto"), (n - so_far + F.col("_held")).alias("_room"))
            .where((F.col("_upto") >= n) & (F.col("_room") > 0)))
    cand = cand.join(F.broadcast(materialize(edge)), "sel_id", "left")
    order = Window.partitionBy("sel_id").orderBy("_u", *key)
    ranked = (cand.where(F.col("_slot") == F.col("_last")).withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") <= F.col("_room")))
    return (cand.where(F.col("_last").isNull() | (F.col("_slot") < F.col("_last"))).select("sel_id", *columns)
            .unionByName(ranked.select("sel_id", *columns)))


def _shared_samples(records: DataFrame, views: DataFrame, n: int,
                    seed: int) -> tuple[DataFrame, DataFrame]:
    """Samples of the sampled views, one per distinct selection.

    Returns ``(sample, owners)``: ``sample`` is ``(sel_id, *records
    columns)``, ``owners`` maps ``view_id`` to ``sel_id``. Views with the
    same selection share one sample, and callers aggregate a sample before
    joining it to its views, so many views on one selection cost one
    sample and one small join.
    """
    sig = F.sha2(F.to_json(F.struct(
        "t_all", "m_all", F.array_sort("terms"), F.array_sort("majors"))), 256)
    keyed = views.withColumn("sel_id", sig)
    owners = materialize(keyed.select("view_id", "sel_id"))
    if owners.isEmpty():
        empty = records.sparkSession.createDataFrame(
            [], records.withColumn("sel_id", F.lit(""))
            .select("sel_id", *records.columns).schema)
        return empty, owners
    sels = materialize(
        keyed.groupBy("sel_id")
        .agg(F.first("t_all").alias("t_all"), F.first("m_all").alias("m_all"),
             F.first("terms").alias("terms"), F.first("majors").alias("majors"),
             F.first("n_matched").alias("n_matched")))
    return sample_selections(records, sels, n, seed), owners


def distribution_batch(records: DataFrame, views: DataFrame,
                       dims: Sequence[str] = DIMENSIONS,
                       limit: int = MAX_CATEGORIES,
                       threshold: int = LARGE_SELECTION_ROWS,
                       n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED,
                       combos: DataFrame | None = None) -> DataFrame:
    """The one-dimension report of every usable saved view.

    ``(view_id, category, n, position, pct)``: for each view whose selection
    status is ``ok`` and whose column (null meaning the first dimension)
    is one of ``dims``, the first ``limit`` labels by name (``sort_by``
    null or ``"Name"``) or by decreasing count, ``pct`` the share of the
    charted rows when percentages are on. ``records`` must carry
    ``_row_id`` for sampled views. ``combos`` may give the records
    pre-aggregated (dimension labels and a weight ``n``, label combinations
    may repeat); exact views are answered from it.
    """
    combos = materialize(combination_counts(records, dims) if combos is None
                         else combos.select(*dims, "n"))
    ok = (_ok_views(views, combos, threshold)
          .withColumn("column_name", F.coalesce(F.col("analysis_column"), F.lit(DEFAULT_COLUMN)))
          .where(F.col("column_name").isin(list(dims))))
    exact = match_views(ok.where(~F.col("sampled")), combos, {"column_name": "category"}, dims)
    sampled_views = ok.where(F.col("sampled"))
    sample, owners = _shared_samples(records, sampled_views, n, seed)
    wanted = sampled_views.select("view_id", "column_name").join(owners, "view_id")
    per_sel = (unpivot_dimensions(sample, dims, keep=["sel_id"])
               .join(wanted.select("sel_id", "column_name").distinct(), ["sel_id", "column_name"])
               .groupBy("sel_id", "column_name", "category")
               .agg(F.count(F.lit(1)).cast("long").alias("n")))
    approx = (wanted.join(per_sel, ["sel_id", "column_name"])
              .select("view_id", "category", "n"))
    counts = materialize(exact.unionByName(approx)).join(
        ok.select("view_id", "sort_by", "show_percentages"), "view_id")
    by_name = F.col("sort_by").isNull() | (F.col("sort_by") == "Name")
    order = Window.partitionBy("view_id").orderBy(
        F.when(by_name, F.lit(0)).otherwise(-F.col("n")), F.col("category"))
    charted = (counts.withColumn("position", F.row_number().over(order))
               .where(F.col("position") <= limit))
    share = F.try_divide(F.col("n"), F.sum("n").over(Window.partitionBy("view_id"))) * 100
    return charted.select("view_id", "category", "n", "position",
                          F.when(F.col("show_percentages"), share).alias("pct"))


def sample_accuracy(records: DataFrame, views: DataFrame, dims: Sequence[str] = DIMENSIONS,
                    threshold: int = LARGE_SELECTION_ROWS, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED,
                    combos: DataFrame | None = None) -> DataFrame:
    """How far the shares of sampled views are from the exact ones.

    ``(view_id, column_name, n_matched, category, exact_share, sampled_share,
    max_gap)`` for every view that :func:`distribution_batch` answers from a
    sample: the label of the charted column whose share of the sample differs
    most from its share of all matched records. Views with the same selection and
    column are compared once.
    """
    combos = materialize(combination_counts(records, dims) if combos is None else combos.select(*dims, "n"))
    charted = F.coalesce(F.col("analysis_column"), F.lit(DEFAULT_COLUMN))
    ok = _ok_views(views, combos, threshold).withColumn("column_name", charted).where(F.col("sampled") & charted.isin(list(dims)))
    sample, owners = _shared_samples(records, ok, n, seed)
    owned = ok.join(owners, "view_id")
    one = ["sel_id", "column_name"]
    wanted = materialize(owned.groupBy(*one).agg(F.min("view_id").alias("view_id")))
    exact = match_views(ok.join(wanted.select("view_id"), "view_id"), combos, {"column_name": "category"}, dims).join(wanted, "view_id")
    drawn = unpivot_dimensions(sample, dims, keep=["sel_id"]).groupBy(*one, "category").agg(F.count(F.lit(1)).alias("drawn"))
    every = Window.partitionBy(*one)
    shares = (exact.join(drawn, [*one, "category"], "left")
              .withColumn("exact_share", F.col("n") / F.sum("n").over(every))
              .withColumn("sampled_share", F.coalesce("drawn", F.lit(0)) / F.sum("drawn").over(every)))
    gap = F.abs(F.col("exact_share") - F.col("sampled_share"))
    worst = shares.groupBy(*one).agg(F.max(F.struct(gap.alias("max_gap"), "category", "exact_share", "sampled_share")).alias("worst"))
    return owned.join(worst, one).select("view_id", "column_name", "n_matched", "worst.category", "worst.exact_share", "worst.sampled_share", "worst.max_gap")


def _known_when_saved(records: DataFrame, views: DataFrame, dims: Sequence[str], loaded_at: str, t_all: bool, m_all: bool) -> DataFrame:
    """``(view_id, category, now, then)``: records of each label that views match today, and when they were saved.

    ``views`` all choose their terms, or take all (``t_all``), and the same with majors.
    Records are counted per chosen term and major up to the next time at which a view
    that chose these was saved, so the counts grow with labels and views, not with
    records. One running total per label then answers all views, in the order of their times.
    """
    listed = [(label, values) for label, values, every in ((TERM, "terms", t_all), (MAJOR, "majors", m_all)) if not every]
    asked, keys = views.select("view_id", "column_name", F.col("saved_at").alias("at")), [f"of_{label}" for label, _ in listed]
    known = records.select("*", *[F.col(label).alias(f"of_{label}") for label, _ in listed])
    for label, values in listed:
        asked = asked.join(views.select("view_id", F.explode(values).alias(f"of_{label}")), "view_id")
    for label, every in ((TERM, t_all), (MAJOR, m_all)):
        known = known.where(F.col(label) != "") if every else known
    # few views choose the same majors, so a month has few of their times
    unit, length = ("day", "1 day") if m_all else ("month", "1 month")
    times = asked.groupBy(*keys, F.date_trunc(unit, "at").alias("_span")).agg(F.collect_set("at").alias("_saved"))
    if keys:
        known = known.join(F.broadcast(asked.select(*keys).distinct()), keys)
    known = known.withColumn("_span", F.date_trunc(unit, loaded_at)).join(F.broadcast(times), [*keys, "_span"], "left")
    saved = F.array_min(F.filter("_saved", lambda t: t >= F.col(loaded_at)))
    until = F.coalesce(saved, (F.col("_span") + F.expr(f"interval {length}")).cast("timestamp_ntz"))
    group = [*keys, "column_name", "category"]
    counts = materialize(unpivot_dimensions(known.withColumn("at", until), dims, [*keys, "at"])
                         .groupBy(*group, "at").agg(F.count(F.lit(1)).alias("n")))
    shown = asked.join(counts.select(*group).distinct(), group[:-1])
    label = Window.partitionBy(*group)
    so_far = label.orderBy(F.col("at").asc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.unionByName(shown, allowMissingColumns=True)
            .select("view_id", "category", F.coalesce(F.sum("n").over(label), F.lit(0)).alias("now"), F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("then"))
            .where(F.col("view_id").isNotNull()))


def drift(records: DataFrame, views: DataFrame, dims: Sequence[str] = DIMENSIONS, loaded_at: str = "loaded_at") -> DataFrame:
    """How far the shares that a saved view shows have moved since it was saved.

    ``(view_id, column_name, n_then, n_now, category, max_gap)`` for every view
    whose selection matches records and whose column is one of ``dims``: its
    records loaded until it was saved, those of today, and the label whose share
    of them changed most. Nothing is sampled. Label and gap are null where no
    record had been loaded yet. ``records`` holds labels and load times.
    """
    charted = F.coalesce(F.col("analysis_column"), F.lit(DEFAULT_COLUMN))
    sel = materialize(parse_views(views).where(~F.col("empty")).withColumn("column_name", charted).where(charted.isin(list(dims)))
                      .join(views.select("view_id", "saved_at"), "view_id"))
    cases = [(r["t_all"], r["m_all"]) for r in sel.select("t_all", "m_all").distinct().collect()] or [(True, True)]
    counts = reduce(DataFrame.unionByName, [
        _known_when_saved(records.select(*dims, loaded_at), sel.where((F.col("t_all") == t) & (F.col("m_all") == m)), dims, loaded_at, t, m)
        for t, m in cases]).groupBy("view_id", "category").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    totals = counts.groupBy("view_id").agg(F.sum("then").alias("n_then"), F.sum("now").alias("n_now"))
    gap = F.abs(F.col("now") / F.col("n_now") - F.try_divide("then", "n_then"))
    return (counts.join(totals, "view_id").withColumn("gap", gap).groupBy("view_id", "n_then", "n_now")
            .agg(F.max_by("category", "gap").alias("category"), F.max("gap").alias("max_gap"))
            .join(sel.select("view_id", "column_name"), "view_id")
            .select("view_id", "column_name", "n_then", "n_now", "category", "max_gap"))


def cross_batch(records: DataFrame, views: DataFrame,
                dims: Sequence[str] = DIMENSIONS,
                axis: int = CROSSTAB_AXIS,
                threshold: int = LARGE_SELECTION_ROWS,
                max_cells: int = MAX_CROSSTAB_CELLS,
                n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED,
                combos: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The guarded, clipped crosstab of every usable saved view.

    Returns ``(cells, refused)``. ``cells``: ``(view_id, row_value,
    col_value, n)`` on the first ``axis`` labels per axis, zeros included.
    ``refused``: ``(view_id, reason)`` for views whose selection is ``ok``
    but whose crosstab is not shown: ``bad_dimension``, ``same_dimension``,
    ``too_many_rows`` or ``too_many_cells``. ``combos`` may give the
    records pre-aggregated, as for :func:`distribution_batch`.
    """
    combos = materialize(combination_counts(records, dims) if combos is None
                         else combos.select(*dims, "n"))
    ok = (_ok_views(views, combos, threshold)
          .withColumn("row_dimension", F.coalesce(F.col("cross_row"), F.lit(DEFAULT_CROSS[0])))
          .withColumn("col_dimension", F.coalesce(F.col("cross_col"), F.lit(DEFAULT_CROSS[1]))))
    valid_names = F.col("row_dimension").isin(list(dims)) & F.col("col_dimension").isin(list(dims))
    early = (F.when(~valid_names, "bad_dimension")
             .when(F.col("row_dimension") == F.col("col_dimension"), "same_dimension")
             .when(~F.col("sampled") & (F.col("n_matched") > threshold), "too_many_rows"))
    ok = ok.withColumn("reason", early)
    usable = ok.where(F.col("reason").isNull())

    exact = match_views(usable.where(~F.col("sampled")), combos,
                        {"row_dimension": "row_value", "col_dimension": "col_value"}, dims)
    sampled_views = usable.where(F.col("sampled"))
    sample, owners = _shared_samples(records, sampled_views, n, seed)
    axes = ["row_dimension", "col_dimension"]
    wanted = sampled_views.select("view_id", *axes).join(owners, "view_id")
    per_sel = (sample.join(wanted.select("sel_id", *axes).distinct(), "sel_id")
               .groupBy("sel_id", *axes,
                        _value_of(F.col("row_dimension"), dims).alias("row_value"),
                        _value_of(F.col("col_dimension"), dims).alias("col_value"))
               .agg(F.count(F.lit(1)).cast("long").alias("n")))
    approx = (wanted.join(per_sel, ["sel_id", *axes])
              .select("view_id", "row_value", "col_value", "n"))
    pairs = materialize(exact.unionByName(approx))

    row_labels = pairs.select("view_id", "row_value").distinct()
    col_labels = pairs.select("view_id", "col_value").distinct()
    sizes = (row_labels.groupBy("view_id").agg(F.count(F.lit(1)).alias("k_rows"))
             .join(col_labels.groupBy("view_id").agg(F.count(F.lit(1)).alias("k_cols")),
                   "view_id"))
    too_big = sizes.where(F.col("k_rows") * F.col("k_cols") > max_cells).select("view_id")
    refused = (ok.where(F.col("reason").isNotNull()).select("view_id", "reason")
               .unionByName(too_big.withColumn("reason", F.lit("too_many_cells"))))

    def first(labels: DataFrame, col: str) -> DataFrame:
        w = Window.partitionBy("view_id").orderBy(col)
        return (labels.join(too_big, "view_id", "left_anti")
                .withColumn("_k", F.row_number().over(w))
                .where(F.col("_k") <= axis).drop("_k"))

    grid = first(row_labels, "row_value").join(first(col_labels, "col_value"), "view_id")
    cells = (grid.join(pairs, ["view_id", "row_value", "col_value"], "left")
             .select("view_id", "row_value", "col_value",
                     F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
    return cells, refused


def stale_selections(records: DataFrame, views: DataFrame) -> DataFrame:
    """Saved list values that are not filter options.

    ``(view_id, dimension, value, occurrences)``: each distinct value of a
    view's term list (``academic_period``) or major list (``major``) that is
    not among that dimension's options, with how often the list holds it.
    """
    listed = views.select("view_id", F.inline(F.array(
        F.struct(F.lit(TERM).alias("dimension"), F.col("terms").alias("vals")),
        F.struct(F.lit(MAJOR).alias("dimension"), F.col("majors").alias("vals")))))
    values = (listed.select("view_id", "dimension", F.explode("vals").alias("value"))
              .where(F.col("value").isNotNull())
              .groupBy("view_id", "dimension", "value")
              .agg(F.count(F.lit(1)).cast("int").alias("occurrences")))
    opts = options_for(records, [TERM, MAJOR]).select(
        F.col("column_name").alias("dimension"), "value")
    return values.join(opts, ["dimension", "value"], "left_anti").select(
        "view_id", "dimension", "value", "occurrences")


def owner_summary(records: DataFrame, views: DataFrame,
                  threshold: int = LARGE_SELECTION_ROWS,
                  combos: DataFrame | None = None) -> DataFrame:
    """Health of each analyst's saved views.

    ``(owner, n_views, n_empty_selection, n_no_match, n_ok, n_sampled,
    n_with_stale)``: views per status, views that would be sampled (opted
    in and matching more than ``threshold`` records), and views holding at
    least one stale list value. One aggregation per input; the owners'
    rows are grouped once.
    """
    status = selection_status(records, views, combos)
    stale = stale_selections(records if combos is None else combos, views) \
        .select("view_id").distinct().withColumn("has_stale", F.lit(True))
    per_view = (views.select("view_id", "owner",
                             F.coalesce(F.col("use_sampling"), F.lit(False)).alias("opt_in"))
                .join(status, "view_id", "left")
                .join(stale, "view_id", "left"))
    return per_view.groupBy("owner").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.count_if(F.col("status") == "empty_selection").alias("n_empty_selection"),
        F.count_if(F.col("status") == "no_match").alias("n_no_match"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if((F.col("status") == "ok") & F.col("opt_in")
                   & (F.col("n_matched") > threshold)).alias("n_sampled"),
        F.count_if(F.coalesce(F.col("has_stale"), F.lit(False))).alias("n_with_stale"))
