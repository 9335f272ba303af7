"""Ranked lexical search of all documents for a set of items.

Scores follow BM25: rare terms count more, repeats of a term count less and
less, and long documents need more of them. Everything but the logarithm in a
term's weight is whole numbers, so ranks do not depend on how Spark splits the
table.

A document is its bag of item terms and the length factor m; other terms
change nothing but its length. Documents with equal bags and m form a class
that is scored once. A class ranks by its first member, so the k best classes
of an item hold its k best documents, and members come back from the document
table in order of their ids.

Items are taken in blocks whose terms fit in memory; each block reads all documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from catlens.sources.storage import materialize

#: ASCII letters and digits and all bytes of other characters make terms.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BREAK = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
#: Bytes whose terms are held at once.
AT_ONCE = 1 << 20
#: Pairs of an item and a term in one block of items.
PAIRS = 1_000_000
#: Scores held at once while classes are compared.
SCORES = 1 << 21


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, A-Z lower-cased, some at a time."""
    data, start = (text or "").encode().lower(), 0  # bytes.lower changes A-Z only
    while start < len(data):
        gap = BREAK.search(data, start + AT_ONCE)
        end = gap.start() if gap else len(data)
        yield TERM.findall(data, start, end)
        start = end


def item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Each item's different terms: (item, term)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*batch.columns, strict=True):
                found = pa.array(sorted(set().union(*terms(text.as_py()))), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(found), batch.schema.types[0]), found], names=["item", "term"])

    kind = items.schema[item_col].dataType.simpleString()
    return items.select(item_col, text_col).mapInArrow(run, f"item {kind}, term binary").distinct()


def bags(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """Each document's length n in terms, and its bag: numbers of vocabulary terms, ascending, then their counts."""
    number = docs.sparkSession.sparkContext.broadcast({x: i for i, x in enumerate(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = number.value
        for batch in batches:
            length, bag = [], []
            for text in batch.column(1):
                count, n = Counter(), 0
                for some in terms(text.as_py()):
                    n += len(some)
                    count.update(filter(known.__contains__, some))
                held = sorted((known[x], c) for x, c in count.items())
                length.append(n)
                bag.append(np.array(held, np.uint32).reshape(-1, 2).T.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length, pa.int64()), pa.array(bag, pa.binary())], names=["doc", "n", "bag"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc {kind}, n long, bag binary")


def _bag(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint32).reshape(2, -1)


def document_frequencies(found: DataFrame, size: int) -> np.ndarray:
    """For each vocabulary term, how many documents hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(size, np.int64)
        for batch in batches:
            held = [_bag(x.as_py())[0] for x in batch.column(0)]
            if held:
                count += np.bincount(np.concatenate(held), minlength=size)
        at = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(count[at])], names=["term", "n"])

    out = np.zeros(size, np.int64)
    for term, n in found.select("bag").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


class Best:
    """The k highest scores of each item so far; of equal scores, the earlier row stays."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.zeros(items, np.int64)
        self.item, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, first_row: int) -> None:
        """Scores of consecutive rows (down) for all items (across)."""
        row, item = np.nonzero(scores > self.least)
        item, score, row = (np.concatenate(x) for x in (
            (self.item, item), (self.score, scores[row, item]), (self.row, row + first_row)))
        order = np.lexsort((row, -score, item))
        item, score, row = item[order], score[order], row[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.least[item[place == self.k - 1]] = score[place == self.k - 1]
        self.item, self.score, self.row = (x[place < self.k] for x in (item, score, row))


def best_classes(classes: DataFrame, postings: list[np.ndarray], weight: np.ndarray, items: int, k: int) -> DataFrame:
    """Each partition's k best classes for each item: (item, score) and the class.

    ``postings`` holds the item numbers of each vocabulary term. The rows come in
    order of their first member.
    """
    held = np.array([len(x) for x in postings])
    shared = classes.sparkSession.sparkContext.broadcast((np.concatenate(postings), np.cumsum(held) - held, held, weight))
    doc_type = to_arrow_schema(classes.select("doc").schema).types[0]
    types = [pa.int32(), pa.int64(), doc_type, pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_of, start, many, weight = shared.value
        best, kept, seen = Best(items, k), {}, 0
        step = max(1, SCORES // items)
        for whole in batches:
            for i in range(0, len(whole), step):
                batch = whole.slice(i, step)
                found = [_bag(x.as_py()) for x in batch.column(3)]
                (term, times), m = np.concatenate(found, 1).astype(np.int64), batch.column(2).to_numpy()
                row = np.repeat(np.arange(len(batch)), [x.shape[1] for x in found])
                part = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * m[row]))
                # an entry for each item that has the term; sums of whole numbers below 2**53 are exact
                each = many[term]
                at = np.repeat(start[term] - np.cumsum(each) + each, each) + np.arange(each.sum())
                cell = np.repeat(row, each) * items + item_of[at]
                scores = np.bincount(cell, np.repeat(part, each), len(batch) * items).astype(np.int64)
                best.add(scores.reshape(len(batch), items), seen)
                new = np.unique(best.row[best.row >= seen])
                picked = batch.take(pa.array(new - seen))
                kept.update(zip(new.tolist(), zip(*(c.to_pylist() for c in picked.columns), strict=True), strict=True))
                seen += len(batch)
            kept = {x: kept[x] for x in set(best.row.tolist())}
        rows = list(zip(*(kept[x] for x in best.row.tolist()), strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip((best.item, best.score, *rows), types, strict=True)],
                                         names=["item", "score", *classes_columns])

    classes_columns = ["doc", "digest", "m", "bag"]
    kind = classes.schema["doc"].dataType.simpleString()
    return classes.select(*classes_columns).mapInArrow(run, f"item int, score long, doc {kind}, digest long, m long, bag binary")


def first(rows: DataFrame, k: int, group: list[str], *order: Column, name: str = "place") -> DataFrame:
    """The first k rows of each group; Spark drops most others before it shuffles."""
    return rows.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col(name) <= k)


def _search_block(docs: DataFrame, pairs: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    """The k best documents for items whose pairs with their terms fit in memory."""
    found = pairs.toArrow()
    ids, of_term = {}, defaultdict(list)
    for item, term in zip(*(x.to_pylist() for x in found.columns), strict=True):
        of_term[term].append(ids.setdefault(item, len(ids)))
    if not ids:
        return docs.sparkSession.createDataFrame([], f"item_id {pairs.schema['item'].dataType.simpleString()}, rank int, "
                                                     f"doc_id {docs.schema[id_col].dataType.simpleString()}, score long")
    vocabulary = sorted(of_term)
    made = materialize(bags(docs, vocabulary, id_col, text_col))
    many, length = made.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.array([math.floor(1000 * math.log((2 * many + 2) / (2 * df + 1))) for df in document_frequencies(made, len(vocabulary)).tolist()])
    # decimals hold 90 * n * N where 64 bits would not
    m = F.expr(f"10 + (cast(n as decimal(19, 0)) * {90 * many}BD) div {max(1, length)}").cast("long")
    held = made.where("length(bag) > 0").withColumn("m", m).withColumn("digest", F.xxhash64("m", "bag"))
    key = ["digest", "m", "bag"]
    classes = held.groupBy(*key).agg(F.min("doc").alias("doc")).sortWithinPartitions("doc")
    best = materialize(first(best_classes(classes, [np.array(of_term[x]) for x in vocabulary], weight, len(ids), k),
                             k, ["item"], F.desc("score"), F.asc("doc")).drop("doc", "place"))
    # at most k digests of 8 bytes for each item of a block
    members = first(held.join(F.broadcast(best.select("digest").distinct()), "digest", "left_semi").select(*key, "doc"), k, key, F.asc("doc"))
    ranked = first(best.join(members.drop("place"), key), k, ["item"], F.desc("score"), F.asc("doc"), name="rank")
    names = pairs.sparkSession.createDataFrame(
        [(i, x) for x, i in ids.items()], f"item int, item_id {pairs.schema['item'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.col("doc").alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", pairs_at_once: int = PAIRS) -> DataFrame:
    """The k best documents for each item, by score and then by smaller id.

    One row per item and document: item_id, rank (from 1), doc_id, score. Only
    scores above 0 count, so an item may have fewer rows or none, as null and
    empty items do. Terms of items with the same id are put together. Null and
    empty documents are never found; rows with the same id are documents of
    their own; a null id comes first among equal scores. An empty table of
    either kind gives no rows.
    """
    pairs = materialize(item_terms(items, item_col, item_text_col))
    blocks = max(1, -(-pairs.count() // pairs_at_once))
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    return reduce(DataFrame.union, [_search_block(docs, pairs.where(block == b), k, id_col, text_col) for b in range(blocks)])
