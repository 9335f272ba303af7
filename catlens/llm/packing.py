"""Packing token pieces into as few fixed-size sequences as possible.

Texts are encoded and cut into pieces of at most one sequence. Best fit then
works in bulk: pieces are put in order of length, longest first, and all
pieces of one length sweep together over the gaps that are open, each time
taking the run of smallest gaps that still hold them. Pieces and gaps meet by
rank, so no two pieces get the same gap; the gaps shrink and the sweep goes
on. Pieces that no gap holds open new sequences.

There are at most as many lengths as a sequence has tokens. The sweeps
therefore run over counts per length, whose size does not depend on the
number of documents, and Spark ranks the pieces of each length and looks up
their places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catlens.llm.bpe import tokenizer
from catlens.sources.storage import materialize

#: Ranks within one length stay below this.
RANKS = 1 << 48


def pieces(docs: DataFrame, content: bytes, capacity: int, end: int = 0,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every text, each text closed by the id ``end``.

    Texts of more than ``capacity`` tokens are cut into pieces of that length;
    the last may be shorter. ``task`` and ``nth`` number the pieces of one
    length within the task that made them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "piece", "start", "length", "ids_crc32", "task", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t, task, seen = tokenizer(shared.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        close = end.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column(1)):
                ids = t.encode(text.as_py()) + close
                for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[start : start + 4 * capacity]
                    n = len(cut) // 4
                    rows.append((at, k, start // 4, n, zlib.crc32(cut), seen[n]))
                    seen[n] += 1
            at, piece, start, length, crc, nth = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.array(crc), pa.array(np.full(len(at), task, np.int32)), pa.array(nth)], names=names)

    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Returns rows (length, first rank, first sequence, offset): from that rank
    on, pieces of the length go to consecutive sequences at that offset, up to
    the next row of the same length.
    """
    places: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: runs (first sequence, how many)
    sizes: list[int] = []  # free tokens of the gaps that exist, in order
    made = 0

    def put(free: int, first: int, n: int) -> None:
        if free and n:
            if not gaps[free]:
                insort(sizes, free)
            gaps[free].append((first, n))

    for length in sorted((x for x in counts if counts[x]), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):  # as many per new sequence as it holds; a last one takes the rest
                each = capacity // length
                full, rest = divmod(left, each)
                for n, per in ((full, each), (1, rest)):
                    if n and per:
                        for k in range(per):
                            places.append((length, rank, made, k * length))
                            rank += n
                        put(capacity - per * length, made, n)
                        made += n
                break
            free = sizes[at]
            first, n = gaps[free].pop()
            if not gaps[free]:
                sizes.pop(at)
            take = min(n, left)
            places.append((length, rank, first, capacity - free))
            put(free, first + take, n - take)
            put(free - length, first, take)
            rank, left = rank + take, left - take
    return np.array(places, np.int64).reshape(-1, 4)


def pack(docs: DataFrame, content: bytes, capacity: int = 2048, end: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every text's tokens into sequences of at most ``capacity`` tokens.

    One row per piece: the id, piece (from 0), start (tokens of the text
    before it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    integers), sequence_id, and offset in that sequence. Null and empty texts
    are one closing token. Rows with equal ids are packed as documents of
    their own; an empty table gives no rows.
    """
    made = materialize(pieces(docs, content, capacity, end, id_col, text_col))
    per_task = materialize(made.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")))
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        places = places[np.lexsort((places[:, 1], places[:, 0]))]
        keys = places[:, 0] * RANKS + places[:, 1]
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            at = np.searchsorted(keys, length * RANKS + rank, "right") - 1
            _, first, sequence, offset = places[at].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + rank - first), pa.array(offset)], names=names)

    ranked = made.join(before, ["length", "task"]).select(*names[:5], (F.col("before") + F.col("nth")).alias("rank"))
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(place, schema)
