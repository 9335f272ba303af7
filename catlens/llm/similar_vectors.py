"""Near duplicates among vectors, by iterative quantisation.

A rotation, learned from a bounded sample, turns vectors into binary codes with
balanced bits of small quantisation error. Each code is cut into five pieces,
and two vectors meet if one piece differs in at most one bit: an index holds
every piece as it is, and each vector looks up its own pieces and all
neighbours of these. Pairs whose whole codes differ in few bits are then
compared by the cosine of their original vectors.

Equal vectors are one class, so copies are never paired with each other. The
sample has no part in what is compared: every vector is coded and looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catlens.llm.graph import components
from catlens.llm.vectors import by_size, matrix, sample
from catlens.sources.storage import materialize

PIECES = 5
#: Codes of near duplicates differ in about 4 of 64 bits at a cosine of 0.98.
MOST_BITS = 20


def learn_codes(x: np.ndarray, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the code: principal axes, rotated to lie close to the signs."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    mean, bits = x.mean(0), min(60, x.shape[1])
    axes = np.linalg.eigh(np.cov((x - mean).T).reshape(x.shape[1], -1))[1][:, ::-1][:, :bits]
    flat = (x - mean) @ axes
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(bits, bits)))[0]
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.sign(flat @ rotation).T @ flat)
        rotation = (u @ v).T
    return mean, axes @ rotation


def _coded(vectors: DataFrame, mean: np.ndarray, projection: np.ndarray) -> DataFrame:
    powers = 1 << np.arange(projection.shape[1], dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(2))
            code = ((x / np.linalg.norm(x, axis=1, keepdims=True) - mean) @ projection > 0) @ powers if len(x) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(code)], names=["label", "vec", "code"])

    kinds = dict(vectors.dtypes)
    return vectors.select("label", "vec", "vector").mapInArrow(run, f"label {kinds['label']}, vec {kinds['vec']}, code long")


def _close(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of classes whose vectors have a cosine of ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = matrix(batch.column(2)), matrix(batch.column(3))
            cosine = (x * y).sum(1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(cosine >= least))

    one, kind = classes.select("vec", "vector"), dict(classes.dtypes)["vec"]
    both = pairs.join(one.toDF("a", "x"), "a").join(one.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(run, f"a {kind}, b {kind}")


def _linked(vectors: DataFrame, least: float, fitted_on: int) -> DataFrame:
    """(label, vector, n_links, component_id) for each different vector of a label; all have the same length."""
    classes = materialize(vectors.groupBy("label", "vector").agg(F.min("vec").alias("vec"), F.count(F.lit(1)).alias("n")))
    known = sample(classes, "vector", fitted_on)
    if len(known) < 2:
        known = np.eye(2, max(2, known.shape[1]))[:, : known.shape[1]] + 1
    mean, projection = learn_codes(known)
    width = -(-projection.shape[1] // PIECES)
    coded = materialize(_coded(classes, mean, projection))
    piece = F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.shiftright("code", k * width).bitwiseAND((1 << width) - 1).alias("piece")) for k in range(PIECES)]))
    index = coded.select("label", F.col("vec").alias("a"), F.col("code").alias("code_a"), piece.alias("p")).select("label", "a", "code_a", "p.*")
    flips = F.explode(F.array(*[F.lit(x).cast("long") for x in [0, *(1 << k for k in range(width))]]))
    looked_up = (coded.select("label", F.col("vec").alias("b"), F.col("code").alias("code_b"), piece.alias("p"))
                 .select("label", "b", "code_b", "p.*", flips.alias("flip")).withColumn("piece", F.col("piece").bitwiseXOR(F.col("flip"))))
    near = F.bit_count(F.col("code_a").bitwiseXOR(F.col("code_b"))) <= MOST_BITS
    pairs = index.join(looked_up, ["label", "k", "piece"]).where(F.col("a") < F.col("b")).where(near).select("a", "b").distinct()
    links = materialize(_close(pairs, classes, least))
    size = classes.select("vec", "n")
    both = links.union(links.select("b", "a"))
    linked = both.join(size.toDF("b", "n"), "b").groupBy("a").agg(F.sum("n").alias("others"))
    return (classes.join(linked, F.col("vec") == F.col("a"), "left").join(components(links), F.col("vec") == F.col("node"), "left")
            .select("label", "vector", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "vec").alias("component_id")))


def link(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label", fitted_on: int = 10_000) -> DataFrame:
    """Link vectors of the same label and length with a cosine of at least ``least``.

    One row per input row: the id, n_links (other vectors linked directly),
    component_id (smallest id reachable over links) and kept (id =
    component_id). Rows without a label, and vectors that are null, zero or not
    finite, link with nothing. An empty table gives no rows. Ids should be unique.
    """
    rows = vectors.select(F.col(id_col).alias("vec"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    found = reduce(DataFrame.union, [_linked(some, least, fitted_on) for some in by_size(rows.where("label is not null and vec is not null"), "vector")])
    return rows.join(found, ["label", "vector"], "left").select(
        F.col("vec").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec") == F.col("vec"), F.lit(True)).alias("kept"))
