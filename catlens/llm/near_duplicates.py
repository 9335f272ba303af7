"""Near duplicates among texts: consistent weighted sampling over word shingles.

A text is the set of its five-word shingles, each weighted by how often the
text has it and by its inverse document frequency. Improved consistent
weighted sampling draws 42 shingles from each text such that two texts draw
the same one with a probability equal to their weighted Jaccard similarity.
Texts that agree on a band of three draws meet in a bucket, and the similarity
of their full shingle sets decides.

Texts with equal sets are one class. In a bucket, every class is first compared
with one leader: the class that meets most others in all its buckets, usually
what the others were copied from. That links nearly all there is to link. In
buckets that still hold several components, the classes outside the largest one
are compared with the rest of the bucket, a block of sets against a block of
sets inside a task. Only links leave the task, never pairs that are not alike,
and no group has to fit in one task.

Shingles in a thousandth of the texts or fewer have weight 1; a shingle in all
texts has three quarters of that. Document frequencies are kept for hashed
shingles in tables of fixed size.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from catlens.llm.graph import components
from catlens.sources.storage import materialize

WORDS = 5
BANDS, ROWS = 14, 3
#: Cells of each of two tables of document frequencies.
CELLS = 1 << 16
#: Bytes of words hashed at once.
AT_ONCE = 1 << 20
#: Sets in a block, and shingles whose weights in two blocks are compared at once.
BLOCK, SHINGLES = 256, 4096

_U = np.uint64
_RANDOM = np.random.default_rng(20_011)
_BYTES = np.zeros(256, np.uint64)  # 0 for bytes that are not part of words; capitals as small letters
for _b in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    _BYTES[_b] = int(_RANDOM.integers(1, 2**63)) * 2 + 1
_BYTES[65:91] = _BYTES[97:123]
_STEP = _U(0x9E3779B97F4A7C15)
_PLACES = _RANDOM.integers(1, 2**63, WORDS).astype(np.uint64) * _U(2) + _U(1)
_DRAWS = _RANDOM.integers(1, 2**63, BANDS * ROWS).astype(np.uint64) * _U(2) + _U(1)
_R, _C = _RANDOM.gamma(2, 1, (2, 1 << 16)).astype(np.float32)
_BETA = _RANDOM.random(1 << 16, np.float32)
_COST = np.log(_C) - _R * (1 - _BETA)  # of a shingle of weight 1


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(AT_ONCE, int(_STEP))
_DOWN = _powers(AT_ONCE, pow(int(_STEP), -1, 2**64))


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each word in some bytes."""
    code = _BYTES[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[False], code > 0, [False]])))
    start, end = edge[::2], edge[1::2]
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):  # as many words at a time as the tables of powers reach
        j = max(i + 1, int(np.searchsorted(end, start[i] + len(_UP), "right")))
        size = end[j - 1] - start[i]
        up, down = (_UP, _DOWN) if size <= len(_UP) else (_powers(size, int(_STEP)), _DOWN)
        total = np.concatenate([_BYTES[:1], np.cumsum(code[start[i] : end[j - 1]] * up[:size], dtype=np.uint64)])
        out[i:j] = (total[end[i:j] - start[i]] - total[start[i:j] - start[i]]) * down[start[i:j] - start[i]]
        i = j
    return out


def shingles(text: str | None) -> np.ndarray:
    """Hashes of every five words in a row, in order; a text of fewer words has one shingle of all."""
    word = _word_hashes(np.frombuffer((text or "").encode(), np.uint8))
    n = max(1, len(word) - WORDS + 1) if len(word) else 0
    out = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(word))):
        out += word[k : k + n] * _PLACES[k]
    out ^= out >> _U(29)
    out *= _STEP
    return out ^ out >> _U(32)


def _cells(shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (shingle & _U(CELLS - 1)).astype(np.int64), (shingle >> _U(20) & _U(CELLS - 1)).astype(np.int64)


def document_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """For each cell of the two tables, the share of texts with a shingle there beyond the average cell's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, n = np.zeros(2 * CELLS, np.int64), 0
        for batch in batches:
            n += len(batch)
            some = [np.unique(shingles(x.as_py())) for x in batch.column(0)]
            for k, cell in enumerate(_cells(np.concatenate(some)) if some else ()):
                count[k * CELLS : (k + 1) * CELLS] += np.bincount(cell, minlength=CELLS)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(count[held], n))], names=["cell", "n"])

    found = docs.select(text_col).mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    texts = max(1, int(found.n[found.cell == -1].sum()))
    count = np.zeros(2 * CELLS)
    count[found.cell[found.cell >= 0]] = found.n[found.cell >= 0]
    return (np.maximum(0, count.reshape(2, CELLS) - count.reshape(2, CELLS).mean(1, keepdims=True)) / texts).astype(np.float32)


def weighted_set(text: str | None, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's different shingles, sorted, and their weights."""
    shingle, times = np.unique(shingles(text), return_counts=True)
    a, b = _cells(shingle)
    share = np.maximum(np.minimum(frequency[0, a], frequency[1, b]), 1e-3)
    return shingle, (times * (3 + np.minimum(1, np.log(share) / np.log(1e-3))) / 4).astype(np.float32)


def draws(shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One shingle for each draw (Ioffe's method); the random numbers of a shingle come from its hash."""
    best, out, every = np.full(len(_DRAWS), np.inf), np.zeros(len(_DRAWS), np.uint64), np.arange(len(_DRAWS))
    for i in range(0, len(shingle), 4096):
        some, heavy = shingle[i : i + 4096, None], weight[i : i + 4096, None]
        slot = (some * _DRAWS >> _U(48)).astype(np.int32)
        cost = _COST[slot]
        other = np.flatnonzero(heavy != 1)
        at = slot[other]
        step = np.floor(np.log(heavy[other]) / _R[at] + _BETA[at])
        cost[other] = np.log(_C[at]) - _R[at] * (step - _BETA[at] + 1)
        top = cost.argmin(0)
        level = np.zeros(len(some), np.int64)[top]
        if len(other):
            place = np.minimum(np.searchsorted(other, top), len(other) - 1)
            level = np.where(other[place] == top, step[place, every], 0).astype(np.int64)
        low = cost[top, every]
        out = np.where(low < best, some[top, 0] + level.astype(np.uint64) * _STEP, out)
        best = np.minimum(low, best)
    return out


def bands(drawn: np.ndarray) -> np.ndarray:
    """A bucket number for each band of draws."""
    x = drawn.reshape(BANDS, ROWS) * _PLACES[:ROWS]
    x = (x ^ x >> _U(31)).sum(1, dtype=np.uint64) * _STEP + np.arange(BANDS, dtype=np.uint64)
    return (x ^ x >> _U(32)).view(np.int64)


def _signed(docs: DataFrame, frequency, id_col: str, text_col: str) -> DataFrame:
    """Each text with a digest of its weighted set (of the text itself if it has no words) and its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, buckets = [], []
            for x in batch.column(1):
                text = x.as_py()
                shingle, weight = weighted_set(text, frequency.value)
                content = shingle.tobytes() + weight.tobytes() or (text or "").encode()
                digests.append(hashlib.blake2b(content, digest_size=16).digest() if content else None)
                buckets.append(bands(draws(shingle, weight)) if len(shingle) else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                                             names=["doc", "digest", "buckets"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).where(F.col(id_col).isNotNull()).mapInArrow(run, f"doc {kind}, digest binary, buckets array<long>")


def packed(found: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, bytes]:
    """A weighted set in a third of the space: half of each hash, and the weights, most of which are 1, compressed.

    Shingles of a text that agree in that half become one, with their weights added.
    """
    half, first = np.unique((found[0] >> _U(32)).astype(np.uint32), return_index=True)
    return half.tobytes(), zlib.compress(np.add.reduceat(found[1], first).tobytes(), 1)


def unpacked(shingles: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(shingles, np.uint32), np.frombuffer(zlib.decompress(weights), np.float32)


def _sets(docs: DataFrame, frequency) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [packed(weighted_set(x.as_py(), frequency.value)) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([x[k] for x in sets], pa.binary()) for k in (0, 1))],
                                             names=["doc", "shingles", "weights"])

    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, shingles binary, weights binary")


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two weighted sets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = float(np.minimum(a[1][i], b[1][j]).sum())
    return both / max(1e-9, float(a[1].sum() + b[1].sum()) - both)


def _alike(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (leader, doc) whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [similarity(*(unpacked(row[k].as_py(), row[k + 1].as_py()) for k in (0, 2))) >= threshold
                    for row in zip(*batch.columns[2:], strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["leader", "doc"]).filter(pa.array(held, pa.bool_()))

    kind = sets.schema["doc"].dataType.simpleString()
    both = pairs.join(sets, "doc").join(sets.toDF("leader", "shingles2", "weights2"), "leader")
    return both.select("leader", "doc", "shingles", "weights", "shingles2", "weights2").mapInArrow(run, f"leader {kind}, doc {kind}")


def similarities(few: list[tuple[np.ndarray, np.ndarray]], many: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Weighted Jaccard similarity of each of some sets with each of some others."""
    owner = np.repeat(np.arange(len(few) + len(many)), [len(x[0]) for x in (*few, *many)])
    weight = np.concatenate([x[1] for x in (*few, *many)])
    shingle, at, held = np.unique(np.concatenate([x[0] for x in (*few, *many)]), return_inverse=True, return_counts=True)
    total = np.bincount(owner, weight, len(few) + len(many))
    place = np.where(held > 1, np.cumsum(held > 1) - 1, -1)[at]  # shingles of one set only are in no intersection
    order = np.argsort(place, kind="stable")
    place, owner, weight = place[order], owner[order], weight[order]
    both = np.zeros((len(few), len(many)))
    for start in range(0, int((held > 1).sum()), SHINGLES):
        i, j = np.searchsorted(place, [start, start + SHINGLES])
        table = np.zeros((len(total), SHINGLES), np.float32)
        table[owner[i:j], place[i:j] - start] = weight[i:j]
        for k in range(len(few)):
            both[k] += np.minimum(table[k], table[len(few) :]).sum(1)
    return both / np.maximum(1e-9, total[: len(few), None] + total[len(few) :] - both)


def _rest(open_: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links between components that meet in a bucket: (leader, doc)."""
    size = open_.groupBy("bucket").agg(*[F.ceil(F.sum(n) / BLOCK).cast("int").alias(name) for n, name in ((F.col("outside").cast("int"), "n_few"), (F.lit(1), "n_many"))])
    held = open_.join(size, "bucket").join(sets, "doc")
    part, every = F.xxhash64("doc"), ["doc", "component", "shingles", "weights"]
    few = held.where("outside").select("bucket", F.pmod(part, "n_few").alias("i"), F.explode(F.sequence(F.lit(0), F.col("n_many") - 1)).alias("j"),
                                       F.lit(True).alias("few"), *every)
    many = held.select("bucket", F.explode(F.sequence(F.lit(0), F.col("n_few") - 1)).alias("i"), F.pmod(part, "n_many").alias("j"),
                       F.lit(False).alias("few"), *every)
    blocks = few.union(many).groupBy("bucket", "i", "j").agg(F.collect_list(F.struct("few", *every)).alias("held"))  # some 2 * BLOCK sets
    kind = sets.schema["doc"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for group in batch.column(0):
                rows = group.as_py()
                few, many = ([r for r in rows if r["few"] == which] for which in (True, False))
                if few and many:
                    alike = similarities(*([unpacked(r["shingles"], r["weights"]) for r in x] for x in (few, many))) >= threshold
                    found = {(few[a]["component"], many[b]["component"]) for a, b in zip(*np.nonzero(alike), strict=True)}
                    links += [x for x in found if x[0] != x[1]]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], doc_type) for k in (0, 1)], names=["leader", "doc"])

    doc_type = to_arrow_schema(sets.select("doc").schema).types[0]
    return blocks.select("held").mapInArrow(run, f"leader {kind}, doc {kind}")


def _met(classes: DataFrame) -> DataFrame:
    """Each bucket of several classes: (bucket, doc, n, leader), n being how many it holds."""
    member = classes.select("doc", F.explode("buckets").alias("bucket"))
    member = materialize(member.join(member.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket"))
    met = member.groupBy("doc").agg(F.sum("n").alias("met"))
    leader = member.join(met, "doc").groupBy("bucket").agg(F.max(F.struct("met", "doc"))["doc"].alias("leader"))
    return materialize(member.join(leader, "bucket"))


def _open(met: DataFrame, group_of: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, with their component and whether it is outside the largest."""
    member = (met.where("n > 2").join(group_of.withColumnRenamed("node", "doc"), "doc", "left")
              .select("bucket", "doc", F.coalesce("component", "doc").alias("component")))
    largest = (member.groupBy("bucket", "component").count().groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("held"), F.max(F.struct("count", "component"))["component"].alias("largest")).where("held > 1"))
    return member.join(largest, "bucket").select("bucket", "doc", "component", (F.col("component") != F.col("largest")).alias("outside"))


def group(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near duplicates.

    One row per input row: the id, class_id (smallest id of the texts with an
    equal weighted set), group_id (smallest id reachable over similar texts)
    and kept (id = group_id). Null and empty texts are alone; texts without
    words only match equal texts. Texts are read whole, however long. Rows with
    the same id count as one document. A row without an id is kept, with null
    class and group. An empty table gives no rows.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(document_frequencies(docs, text_col))
    signed = materialize(_signed(docs, frequency, id_col, text_col))
    classes = materialize(signed.where("digest is not null").groupBy("digest").agg(F.min("doc").alias("doc"), F.first("buckets").alias("buckets")))
    met = _met(classes)
    texts = docs.select(F.col(id_col).alias("doc"), text_col).join(met.select("doc").distinct(), "doc")
    sets = materialize(_sets(texts.dropDuplicates(["doc"]), frequency))
    links = materialize(_alike(met.where("doc != leader").select("leader", "doc").distinct(), sets, threshold))
    linked = components(links.toDF("a", "b"))
    joined = components(_rest(materialize(_open(met, linked)), sets, threshold).toDF("a", "b")).toDF("part", "whole")  # of components
    of_class = (classes.select("digest", F.col("doc").alias("class_id")).join(linked, F.col("class_id") == F.col("node"), "left")
                .withColumn("part", F.coalesce("component", "class_id")).join(joined, "part", "left")
                .select("digest", "class_id", F.coalesce("whole", "part").alias("group_id")))
    out = signed.select("doc", "digest").join(of_class, "digest", "left").select(
        F.col("doc").alias(id_col), F.coalesce("class_id", "doc").alias("class_id"), F.coalesce("group_id", "doc").alias("group_id"))
    nameless = docs.where(F.col(id_col).isNull()).select(id_col, F.col(id_col).alias("class_id"), F.col(id_col).alias("group_id"))
    return out.union(nameless).withColumn("kept", F.coalesce(F.col(id_col) == F.col("group_id"), F.lit(True)))
