"""Approximate nearest neighbours over learned partitions.

On a bounded sample of different vectors, a graph joins each with its nearest neighbours.
The graph is cut into parts of equal size with few edges between them, and a
small network learns in which parts the neighbours of a vector lie. It then
puts every vector of the table into its most probable part, and sends a query
to as many of its most probable parts as held-out vectors of the sample needed
to find their own neighbours. Distances within the parts are exact.

Parts are searched in blocks of bounded size, so a part that holds most of the
vectors is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catlens.llm.vectors import by_size, matrix, sample
from catlens.sources.storage import materialize

#: Most vectors, and most queries, compared in one task.
BLOCK = 4096


def neighbours(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of every row."""
    k, out = min(k, len(x) - 1), []
    for i in range(0, len(x), 128):
        d = (x**2).sum(1) - 2 * x[i : i + 128] @ x.T
        d[np.arange(len(d)), np.arange(i, i + len(d))] = np.inf
        out.append(np.argpartition(d, k - 1, 1)[:, :k] if k else np.zeros((len(d), 0), int))
    return np.concatenate(out)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Parts of equal size: halves along principal axes first, then rows move to where their neighbours are."""
    held = [np.arange(len(x))]
    while len(held) < parts:
        axes = [np.linalg.svd(x[own] - x[own].mean(0), full_matrices=False)[2][0] for own in held]
        ordered = [own[np.argsort(x[own] @ axis, kind="stable")] for own, axis in zip(held, axes, strict=True)]
        held = [half for own in ordered for half in (own[: len(own) // 2], own[len(own) // 2 :])]
    part = np.zeros(len(x), int)
    for k, own in enumerate(held):
        part[own] = k
    most = -(-len(x) * 21 // (20 * parts))
    for _ in range(rounds):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        gain = votes.max(1) - votes[np.arange(len(x)), part]
        size = np.bincount(part, minlength=parts)
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            to = votes[i].argmax()
            if size[to] < most:
                size[part[i]] -= 1
                size[to] += 1
                part[i] = to
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives the probability of each part."""

    weights: list[np.ndarray]
    scale: float
    probes: int = 1

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(0, x / self.scale @ self.weights[0] + self.weights[1])

    def parts(self, x: np.ndarray) -> np.ndarray:
        """Every part, the most probable first, for each row."""
        return np.argsort(-(self.hidden(x) @ self.weights[2] + self.weights[3]), axis=1, kind="stable")


def learn(x: np.ndarray, parts: int = 32, k: int = 10, recall: float = 0.95, epochs: int = 30) -> Router:
    """A router fitted on the rows of x, in any order; parts are fewer where there are few rows.

    The rows should differ: copies find each other in one part, which says
    nothing about how many parts other vectors need.
    """
    r = np.random.default_rng(5)
    while parts > 1 and len(x) < 64 * parts:
        parts //= 2
    scale, hidden = float(np.sqrt((x**2).sum(1).mean() / x.shape[1])) if len(x) else 1.0, 128
    w = [r.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), r.normal(0, 0.05, (hidden, parts)), np.zeros(parts)]
    router = Router(w, scale)
    if parts == 1:
        return router
    x = r.permutation(x)
    fitted = x[: len(x) * 4 // 5]
    graph = neighbours(fitted, k)
    part = balanced_parts(fitted, graph, parts)
    target = np.zeros((len(fitted), parts))
    np.add.at(target, (np.repeat(np.arange(len(fitted)), graph.shape[1] + 1), part[np.column_stack([np.arange(len(fitted)), graph])].ravel()), 1 / (graph.shape[1] + 1))
    means, squares = ([np.zeros_like(a) for a in w] for _ in range(2))
    batches = [some for _ in range(epochs) for some in np.array_split(r.permutation(len(fitted)), -(-len(fitted) // 128))]
    for step, some in enumerate(batches, 1):
        h = router.hidden(fitted[some])
        z = h @ w[2] + w[3]
        e = np.exp(z - z.max(1, keepdims=True))
        d = (e / e.sum(1, keepdims=True) - target[some]) / len(some)
        back = d @ w[2].T * (h > 0)
        for a, g, m, s in zip(w, (fitted[some].T / scale @ back, back.sum(0), h.T @ d, d.sum(0)), means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            a -= 0.003 * (1 - step / (len(batches) + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    place = router.parts(x)
    near = neighbours(x, k)[len(fitted) :]
    wanted = place[near, 0]  # the parts of the held-out rows' neighbours
    rank = np.argsort(place[len(fitted) :], 1)[np.arange(len(near))[:, None], wanted]
    router.probes = int(np.quantile(rank, recall, method="higher")) + 1
    return router


def _placed(rows: DataFrame, router: Router, probes: int) -> DataFrame:
    """The rows, once for each of their most probable parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = router.parts(matrix(batch.column(1)))[:, :probes] if len(batch) else np.zeros((0, 1), int)
            again = batch.take(pa.array(np.repeat(np.arange(len(batch)), part.shape[1])))
            yield pa.RecordBatch.from_arrays([*again.columns, pa.array(part.ravel().astype(np.int32))], names=["vec", "vector", "part"])

    kinds = dict(rows.dtypes)
    return rows.select("vec", "vector").mapInArrow(run, f"vec {kinds['vec']}, vector {kinds['vector']}, part int")


def _nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k nearest rows of each query, ties to the smaller id."""
    q, x = (matrix(t.column("vector").combine_chunks()) for t in (queries, rows))
    q_id, x_id = (t.column("vec").to_numpy() for t in (queries, rows))
    out: list[list] = [[], [], []]
    for i in range(0, len(q) if len(x) else 0, 256):
        rough = (x**2).sum(1) - 2 * q[i : i + 256] @ x.T
        rough[q_id[i : i + 256, None] == x_id] = np.inf
        last = np.partition(rough, min(k, len(x)) - 1, 1)[:, min(k, len(x)) - 1]
        slack = 1e-9 * ((x**2).sum(1).max() + (q[i : i + 256] ** 2).sum(1))
        for j, row in enumerate(rough):
            some = np.flatnonzero((row <= last[j] + slack[j]) & (row < np.inf))
            exact = np.sqrt(((x[some] - q[i + j]) ** 2).sum(1))
            best = np.lexsort((x_id[some], exact))[:k]
            for column, value in zip(out, (np.full(len(best), q_id[i + j]), x_id[some][best], exact[best]), strict=True):
                column.append(value)
    a, b, c = (np.concatenate(x) if x else np.zeros(0) for x in out)
    return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": pa.array(c, pa.float64())})


def _matched(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The k nearest rows of each query among the parts that they share."""

    def blocks(x: DataFrame, name: str) -> DataFrame:
        return x.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    def dealt(x: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other side."""
        at = F.pmod(F.xxhash64("vec"), F.col(own)).cast("int").alias(f"{own}_at")
        return x.join(size, "part").select("vec", "vector", "part", at, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_at"))

    size = materialize(blocks(queries, "asked").join(blocks(rows, "held"), "part"))
    key = ["part", "asked_at", "held_at"]
    found = (dealt(queries, "asked", "held").groupBy(*key).cogroup(dealt(rows, "held", "asked").groupBy(*key))
             .applyInArrow(lambda q, x: _nearest(q, x, k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _searched(good: DataFrame, k: int, fitted_on: int) -> DataFrame:
    """The k nearest rows found for each row that is ``asked``; all vectors have the same length."""
    good = materialize(good)
    router = learn(sample(good.select("vector").distinct(), "vector", fitted_on))
    placed = materialize(_placed(good, router, 1))
    queries = good.where("asked")
    found = materialize(_matched(_placed(queries, router, router.probes), placed, k))
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, good.count() - 1))
    short = materialize(queries.join(enough, F.col("vec") == F.col("query_id"), "left_anti"))
    if not short.isEmpty():
        again = _matched(_placed(short, router, router.weights[3].size), placed, k)
        found = found.join(short.select("vec"), F.col("query_id") == F.col("vec"), "left_anti").unionByName(again)
    return found.select("query_id", "rank", "vec_id", "score")


def search(vectors: DataFrame, asked, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
           fitted_on: int = 8192) -> DataFrame:
    """For each row that satisfies the condition ``asked``, the k nearest other rows found.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance of
    the original vectors in double precision; ties go to the smaller id. Ids are
    whole numbers and should be unique. Only vectors of the same length are
    compared; those that are null, zero or not finite take no part. A query whose
    parts hold fewer than k others searches all parts. An empty table gives no rows.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec"), F.col(vector_col).alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"))
    return reduce(DataFrame.union, [_searched(some, k, fitted_on) for some in by_size(rows, "vector")])
