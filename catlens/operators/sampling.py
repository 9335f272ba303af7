"""Exact-size, repeatable uniform samples without replacement.

Every row gets a pseudo-random draw ``u`` in [0, 1): a seeded 64-bit hash
of the row's identity. The sample is the ``n`` rows with the smallest draws,
so it depends only on the rows and the seed, never on partitioning.

Taking the ``n`` smallest draws with a plain ``orderBy(u).limit(n)`` would
send ``n`` rows from every partition into one task. Instead one aggregate
builds a histogram of the draws over :data:`HISTOGRAM_BUCKETS` equal
buckets (a bounded table, which also yields the row count); the cut bucket
is where the cumulative count reaches ``n``, and a large cut bucket is
split again. Only rows below the cut - about ``n`` - reach the final
top-``n``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catlens.constants import CONTENT, LARGE_SELECTION_ROWS, ROW_ID, SAMPLE_SEED, SAMPLE_SIZE
from catlens.sources.records import number_copies
from catlens.sources.storage import materialize

log = logging.getLogger(__name__)

HISTOGRAM_BUCKETS = 1 << 16
_DRAW = "_draw"
#: Hashes of records that are sent to every task.
FEW_HASHES = 1_000_000


def draw(key: Sequence[str | Column], seed: int) -> Column:
    """Uniform draw in [0, 1) from a seeded 64-bit hash of the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11)
    return bits.cast("double") / float(1 << 53)


def _resolve_key(df: DataFrame, key: Sequence[str] | str | None) -> list[str]:
    if key is None:
        if ROW_ID in df.columns:
            return [ROW_ID]
        raise ValueError(
            "sampling needs a row identity: load with with_row_id=True or pass key=")
    return [key] if isinstance(key, str) else list(key)


@dataclass(frozen=True)
class SamplePlan:
    """Row count of the input and the rows to keep."""

    n_rows: int
    sampled: bool
    frame: DataFrame


def _cut(hist: list[tuple[int, int]], n: int, before: int = 0) -> tuple[int, int] | None:
    """First bucket where the running count (from ``before``) reaches ``n``,
    with the count below that bucket."""
    running = before
    for bucket, count in hist:
        if running + count >= n:
            return bucket, running
        running += count
    return None


def plan_sample(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED,
                key: Sequence[str] | str | None = None,
                threshold: int | None = None,
                max_candidates: int | None = None) -> SamplePlan:
    """Histogram the draws and decide what to return.

    The input is returned whole when it has at most ``threshold`` rows
    (``threshold`` defaults to ``n``); otherwise the ``n`` rows with the
    smallest draws, ties broken by the key.

    A first aggregate counts the draws in :data:`HISTOGRAM_BUCKETS` equal
    buckets. When the bucket holding the ``n``-th draw is itself large
    (more than ``max_candidates``, default ``max(4n, 100_000)``), a second
    aggregate splits just that bucket as finely again, so the final top-N
    task receives about ``n`` rows however large the input is.
    """
    key_cols = _resolve_key(df, key)
    threshold = n if threshold is None else threshold
    max_candidates = max(4 * n, 100_000) if max_candidates is None else max_candidates
    with_draw = df.withColumn(_DRAW, draw(key_cols, seed))
    scaled = F.col(_DRAW) * HISTOGRAM_BUCKETS
    coarse = [(r[0], r[1]) for r in
              with_draw.groupBy(F.floor(scaled).cast("long").alias("b")).count()
              .orderBy("b").collect()]
    n_rows = sum(c for _, c in coarse)
    if n_rows <= threshold or n_rows <= n:
        return SamplePlan(n_rows, False, df)
    bucket, below = _cut(coarse, n)
    width = 1.0 / HISTOGRAM_BUCKETS
    low, high = bucket * width, (bucket + 1) * width
    in_bucket = dict(coarse)[bucket]
    if in_bucket > max_candidates:
        fine_scaled = (F.col(_DRAW) - F.lit(low)) * (HISTOGRAM_BUCKETS * HISTOGRAM_BUCKETS)
        fine = [(r[0], r[1]) for r in
                with_draw.where((F.col(_DRAW) >= low) & (F.col(_DRAW) < high))
                .groupBy(F.floor(fine_scaled).cast("long").alias("b")).count()
                .orderBy("b").collect()]
        sub, _ = _cut(fine, n, below)
        high = low + (sub + 1) * width / HISTOGRAM_BUCKETS
    frame = (with_draw.where(F.col(_DRAW) < F.lit(high))
             .orderBy(_DRAW, *key_cols)
             .limit(n)
             .drop(_DRAW))
    return SamplePlan(n_rows, True, frame)


def sample_exact(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED,
                 key: Sequence[str] | str | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniform without replacement, repeatable.

    ``key`` names columns identifying a row; by default the loader's
    ``_row_id``. Rows with equal keys get equal draws, so the key should be
    unique for a uniform sample.
    """
    return plan_sample(df, n, seed, key).frame


def sample_if_large(df: DataFrame, opt_in: bool = True,
                    threshold: int = LARGE_SELECTION_ROWS, n: int = SAMPLE_SIZE,
                    seed: int = SAMPLE_SEED,
                    key: Sequence[str] | str | None = None) -> DataFrame:
    """Sample only when opted in and the input has more than ``threshold`` rows."""
    if not opt_in:
        return df
    plan = plan_sample(df, n, seed, key, threshold)
    if plan.sampled:
        log.info("sampled %d of %d rows (seed %d)", n, plan.n_rows, seed)
    return plan.frame


def sample_records(df: DataFrame, content: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED,
                   threshold: int | None = None) -> DataFrame:
    """The sample that :func:`plan_sample` draws, taken by hashes of the records.

    ``content`` names a column that is equal for equal records only. Just that
    column is shuffled: its repeats are numbered, the n smallest draws are picked,
    and these at most n hashes find their records in a second scan. The records
    come back without ``content``; all of them if there are no more than
    ``threshold`` (by default n).
    """
    columns = [c for c in df.columns if c != content]
    copies = materialize(df.groupBy(F.col(content).alias(ROW_ID)).agg(F.count(F.lit(1)).alias("_copies")))
    plan = plan_sample(number_copies(copies.withColumn(content, F.col(ROW_ID))), n, seed, threshold=threshold)
    if not plan.sampled:
        return df.select(*columns)
    log.info("sampled %d of %d rows (seed %d)", n, plan.n_rows, seed)
    taken = plan.frame.groupBy(content).agg(F.count(F.lit(1)).cast("int").alias("_taken"))
    found = df.join(F.broadcast(taken), content).groupBy(content, "_taken").agg(F.first(F.struct(*columns)).alias("_row"))
    return found.select(F.explode(F.array_repeat("_row", F.col("_taken"))).alias("_row")).select("_row.*")


def rows_below(df: DataFrame, cut: float, seed: int = SAMPLE_SEED) -> DataFrame:
    """The records whose draw is below ``cut``, with ``_row_id`` in place of ``_content``.

    A draw depends on the record's number among equal ones. Records whose first draw
    is low are shuffled to be numbered. Of all others only the hashes are, to find
    those that repeat: a later copy may have a low draw.
    """
    text = F.concat_ws(":", F.hex(f"{CONTENT}.a"), F.hex(f"{CONTENT}.b"))
    early = draw([F.concat(text, F.lit(":0"))], seed) < cut
    copies = F.count(F.lit(1)).alias("_copies")

    def numbered(repeats: DataFrame) -> DataFrame:
        return number_copies(repeats.withColumn(ROW_ID, text)).where(draw([ROW_ID], seed) < cut)

    others = df.where(~early)
    later = materialize(numbered(others.groupBy(CONTENT).agg(copies).where("_copies > 1")))
    hashes = later.select(CONTENT).distinct()
    repeated = others.join(F.broadcast(hashes) if later.count() <= FEW_HASHES else hashes, CONTENT, "left_semi").distinct()
    return numbered(df.where(early).groupBy(*df.columns).agg(copies)).unionByName(repeated.join(later, CONTENT)).drop(CONTENT)
