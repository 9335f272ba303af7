"""Resampling against a plain recount of every feature."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from catlens.llm.resampling import resample

# Invented texts with odd characters.
TEXTS = [None, "", "...", "One two THREE two one", "Été à Été", "x" * 30, "a b c d " * 300, "one two three", "one two three", "\x00tab\tÀ b-c"]


def runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_recount(spark, longest):
    docs = [(i, t, 0) for i, t in enumerate(TEXTS * 3)] + [(5, "same id twice", 0)]
    target = ["one two two", None, "Été"]
    rows = resample(spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(3),
                    spark.createDataFrame([(t,) for t in target], "text string"), 40, longest, 97, 3).collect()

    def bucket(x):
        return zlib.crc32(x.encode()) % 97

    s, t = (Counter(bucket(f) for x in texts for f in runs(x, longest)[1]) for texts in ([x[1] for x in docs], target))
    size_s, size_t, expected = sum(s.values()), sum(t.values()), []
    for doc_id, text, _ in docs:
        words, found = runs(text, longest)
        gain = [math.floor(1000 * math.log((t[b] + 1) * (size_s + 97) / ((s[b] + 1) * (size_t + 97)))) for b in map(bucket, found)]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        expected.append([doc_id, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    fit = sorted((r for r in expected if r[1] >= 3), key=lambda r: (-r[4], r[0]))
    ranks = Counter((r[0], r[4], k) for k, r in enumerate(fit[: 40 * len(fit) // 100], 1))
    assert sorted(tuple(r)[:5] for r in rows) == sorted(map(tuple, expected))
    assert Counter((r.doc_id, r.score, r["rank"]) for r in rows if r["rank"]) == ranks


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a " * 30), (None, "b " * 30)], "doc_id long, text string")
    assert resample(none, some).collect() == []
    assert {r["rank"] for r in resample(some, none, 100).collect()} == {1, 2}
