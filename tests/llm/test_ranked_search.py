"""Ranked search against a plain scan of every document for every item."""

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from catlens.llm import jobs
from catlens.llm.ranked_search import search
from catlens.llm.reference_sql import RANKED_SEARCH


def split(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def scan(docs, items, k):
    bags = [(i, Counter(split(t))) for i, t in docs]
    held = [b for _, b in bags if b]
    n, length, df = len(held), sum(sum(b.values()) for b in held), Counter(x for b in held for x in b)
    rows = []
    for item, words in items.items():
        scores = []
        for doc, bag in bags:
            if bag:
                m = 10 + 90 * sum(bag.values()) * n // length
                score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in words if bag[w])
                scores.append((-score, doc))
        rows += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("pairs_at_once", [1_000_000, 7])
def test_equals_plain_scan(spark, pairs_at_once):
    r = random.Random(3)
    texts = [" ".join(r.choice(["Tea", "cup", "milk", "été", "x1", "no-one", "salt", "the"]) for _ in range(r.randrange(1, 9))) for _ in range(300)]
    texts += ["tea cup"] * 200 + [None, "", "?!", "filler " * 200_000 + "salt"]
    docs = list(enumerate(texts))
    r.shuffle(docs)
    items = [(1, "Tea cup?"), (2, None), (3, "ÉTÉ été salt salt"), (4, "unknown"), (5, "the milk x1 no one"), (5, "salt"), (None, "cup")]
    of_item = {i: set().union(*(split(t) for j, t in items if j == i)) for i, _ in items}
    found = search(spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, n int").repartition(5),
                   spark.createDataFrame([(*x, 1) for x in items], "item_id int, text string, m int"), 12, pairs_at_once=pairs_at_once)
    key = [(r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()]
    assert sorted(x for x in key if x[0]) == scan(docs, {i: w for i, w in of_item.items() if i}, 12)
    assert sorted(x[1:] for x in key if x[0] is None) == [x[1:] for x in scan(docs, {0: of_item[None]}, 12)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "word")], "doc_id long, item_id long, text string")
    assert search(none, some).collect() == search(some, none).collect() == []


def test_equals_sql(spark, sf_small):
    tables = duckdb.connect()
    for name in ("documents", "benchmark"):
        tables.execute(f"create view {name} as select * from '{sf_small}/{name}.parquet'")
    assert sorted(map(tuple, jobs.search_benchmark(spark, sf_small).collect())) == sorted(tables.execute(RANKED_SEARCH).fetchall())
