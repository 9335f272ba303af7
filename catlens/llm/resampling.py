"""Importance resampling: draw documents that look like a target collection.

Texts are lower-cased and cut into words, and every run of one to ``longest``
consecutive words is a feature. A feature's bucket is the CRC-32 of its text.
How much more often a bucket occurs in the target than in the documents is its
gain; a document's weight is the mean gain of its features. Seeded Gumbel noise
turns the highest scores into a sample without replacement in which a document's
chance grows with the exponential of its weight.

Arrow does the work on whole columns of texts: words become dictionary
indices, runs of words are pairs of an index and the index shifted by the run's
length, and only different pairs are hashed.

Bucket counts have a fixed size and cover every text of both tables.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catlens.llm.order import numbered

#: What lies between words, once A-Z are lower-case.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text whose words are held at once; a longer text is handled alone.
AT_ONCE = 1 << 23


@dataclass(frozen=True)
class Features:
    """The features of some texts: the bucket and the text of each, and every text's number of words."""

    bucket: np.ndarray
    text: np.ndarray
    words: np.ndarray


def features(texts: pa.Array, longest: int, buckets: int) -> Features:
    """All runs of 1 to ``longest`` words of each text, repeats included; null texts have none."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=GAP)
    word, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(word, "")
    coded = pc.dictionary_encode(word.filter(real))
    owner = owner.filter(real).to_numpy(zero_copy_only=False).astype(np.int64)
    first = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    names = [x.encode() for x in coded.dictionary.to_pylist()]
    run, crc = first, np.array([zlib.crc32(x) for x in names], np.int64)
    bucket, text = [crc[run] % buckets], [owner]
    for n in range(2, longest + 1):
        # a run is the run before it, shorter by a word, and the word that follows
        inside = owner[: 1 - n] == owner[n - 1 :] if len(owner) >= n else np.zeros(0, bool)
        pair = run[: len(inside)][inside] * max(1, len(names)) + first[n - 1 :][inside]
        different, at = np.unique(pair, return_inverse=True)
        crc = np.array([zlib.crc32(b" " + names[x % len(names)], int(crc[x // len(names)])) for x in different.tolist()], np.int64)
        run = np.full(len(inside), -1)
        run[inside] = at
        bucket.append(crc[at] % buckets)
        text.append(owner[: len(inside)][inside])
    return Features(np.concatenate(bucket), np.concatenate(text), np.bincount(owner, minlength=len(texts)))


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about AT_ONCE bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(texts):
        before = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, before + AT_ONCE, "right")))
        yield texts.slice(i, j - i)
        i = j


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of a one-column table of texts each bucket holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(buckets, np.int64)
        for batch in batches:
            for some in _blocks(batch.column(0)):
                count += np.bincount(features(some, longest, buckets).bucket, minlength=buckets)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held])], names=["bucket", "n"])

    found = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    count = np.zeros(buckets, np.int64)
    for bucket, n in found:
        count[bucket] = n
    return count


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the log of its share in the target over that in the source, smoothed and floored."""
    most, every = len(target), [float(x.sum()) for x in (source, target)]
    return np.array([math.floor(1000 * math.log((float(t) + 1) * (every[0] + most) / ((float(s) + 1) * (every[1] + most))))
                     for t, s in zip(target.tolist(), source.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's number of words and of features, and the floored mean gain of the features (0 for none)."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for some in _blocks(batch.column(1)):
                found = features(some, longest, len(shared.value))
                n = np.bincount(found.text, minlength=len(some))
                total = np.bincount(found.text, shared.value[found.bucket], len(some)).astype(np.int64)
                columns.append((found.words, n, total // np.maximum(1, n)))
            arrays = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*columns, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=[id_col, "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` per cent of the documents of at least ``least_words`` words, by likeness to ``target``.

    One row per document: the id, n_words, n_features, weight, score and rank
    (1 for the highest score drawn, null if not drawn). The noise depends on
    the seed and the id alone, so the same tables give the same sample; equal
    scores rank by id. Null and empty texts have no features and weight 0 and
    are drawn only if ``least_words`` is 0. Rows with the same id are documents
    of their own with the same noise; a null id counts as empty text there.
    Without documents there are no rows; an empty target draws texts of rare words.
    """
    source, wanted = (bucket_counts(x.select(text_col), longest, buckets) for x in (docs, target))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(share))).cast("long")
    long_enough = F.col("n_words") >= least_words
    rows = numbered(weigh(docs, gains(wanted, source), longest, id_col, text_col).withColumn("score", F.col("weight") + noise),
                    long_enough.desc(), F.desc("score"), F.asc(id_col))
    drawn = rows.where(long_enough).count() * percent // 100
    rank = F.when(long_enough & (F.col("position") < drawn), F.col("position") + 1)
    return rows.select(id_col, "n_words", "n_features", "weight", "score", rank.alias("rank"))
