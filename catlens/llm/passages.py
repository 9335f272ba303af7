"""Removing passages that occur more than once in a body of texts.

A byte goes if it lies in a string of 200 bytes that also starts somewhere
else, in another text or the same. Such strings are found by sorting suffixes.

Only suffixes near anchors are sorted. An anchor is a position whose next 50
bytes have the smallest hash of all in some 200 bytes, so every string of 200
bytes has an anchor, at the same place in each of its copies. Anchors whose 50
bytes occur once need no more work. Spark brings the others together by hash,
with 150 bytes before and 200 after.

Within a group of equal anchors, a mergesort puts the suffixes in order.
Prefix hashes tell in a few steps how far two suffixes agree, so the length of
a comparison grows with the logarithm of that. The order of the suffixes that
start one byte earlier follows from it by a stable sort on that byte, and so
on for all 151 strings of 200 bytes around the anchor: equal ones are
neighbours. Their bytes are then compared, so no hash decides alone.

All rows of one anchor reach one task, where equal surroundings are held once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 200
ANCHOR = 50
WIDE = SIZE - ANCHOR + 1
#: Bytes around anchors that are sorted at once, if no single group has more.
AT_ONCE = 1 << 21

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15
_LETTER = np.random.default_rng(5).integers(1, 2**63, 256).astype(np.uint64)


class Hashed:
    """Bytes with prefix hashes: the hash of any stretch takes one subtraction."""

    def __init__(self, data: np.ndarray):
        self.data = data
        step = np.full(len(data) + 1, _STEP, np.uint64)
        back = np.full(len(data) + 1, pow(_STEP, -1, 2**64), np.uint64)
        step[0] = back[0] = 1
        self.back = np.cumprod(back, dtype=np.uint64)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTER[data] * np.cumprod(step, dtype=np.uint64)[:-1], out=self.total[1:])

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.back[start]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes from a and from b on agree, by binary search, at most ``most`` (under 256)."""
        n = np.zeros(len(a), np.int64)
        for step in (128, 64, 32, 16, 8, 4, 2, 1):
            more = np.minimum(n + step, most)
            n = np.where(self.stretch(a + n, a + more) == self.stretch(b + n, b + more), more, n)
        return n


def _slide(x: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of each WIDE values in a row."""
    n = len(x) - WIDE + 1
    rows = np.pad(x, (0, -len(x) % WIDE), "edge").reshape(-1, WIDE)
    ahead = pick.accumulate(rows, 1).ravel()
    behind = pick.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return pick(behind[:n], ahead[WIDE - 1 : WIDE - 1 + n])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors of a text, and the hashes of their bytes."""
    if len(data) < SIZE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = []
    for at in range(0, len(data) - SIZE + 1, AT_ONCE):  # long texts in parts that overlap
        part = Hashed(data[max(0, at - SIZE) : at + AT_ONCE + 2 * SIZE])
        start = np.arange(len(part.data) - ANCHOR + 1)
        h = part.stretch(start, start + ANCHOR)
        h = (h ^ h >> _U(31)) * _U(0xBF58476D1CE4E5B9)
        low = _slide(h, np.minimum)
        most = np.zeros(len(h) + WIDE - 1, np.uint64)
        most[WIDE - 1 : WIDE - 1 + len(low)] = low
        held = np.flatnonzero(_slide(most, np.maximum) == h)
        found.append((held + max(0, at - SIZE), h[held].view(np.int64)))
    place, first = np.unique(np.concatenate([x for x, _ in found]), return_index=True)
    return place, np.concatenate([x for _, x in found])[first]


def suffix_order(text: Hashed, start: np.ndarray, end: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of the suffixes [start, end) within their groups (``group`` must ascend), by mergesort."""
    first = np.searchsorted(group, group)
    size = np.searchsorted(group, group, "right") - first
    order, width = np.arange(len(start)), 1

    def before(a: np.ndarray, b: np.ndarray, equal: np.ndarray) -> np.ndarray:
        """Whether suffix a comes before b; ``equal`` says so for equal ones."""
        most = np.minimum(end[a] - start[a], end[b] - start[b])
        n = text.common(start[a], start[b], most)
        x, y = (np.where(start[i] + n < end[i], text.data[np.minimum(start[i] + n, end[i] - 1)].astype(int), -1) for i in (a, b))
        return (x < y) | (x == y) & equal

    while width < size.max(initial=0):
        at = np.flatnonzero(size > width)
        run = (at - first[at]) // width
        other = first[at] + (run ^ 1) * width  # the run that this one is merged with
        low = np.minimum(other, first[at] + size[at])
        high = np.minimum(other + width, first[at] + size[at])
        floor = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            mid = (low[open_] + high[open_]) // 2
            lower = before(order[mid], order[at[open_]], run[open_] % 2 == 1)
            low[open_] = np.where(lower, mid + 1, low[open_])
            high[open_] = np.where(lower, high[open_], mid)
        place = first[at] + (run // 2) * 2 * width + (at - first[at]) % width + low - floor
        merged = order.copy()
        merged[place] = order[at]
        order, width = merged, 2 * width
    return order


def repeated(sites: list[tuple[int, int, bytes]]) -> np.ndarray:
    """Which strings of SIZE bytes around anchors occur around another anchor too.

    ``sites`` are different (group, bytes before the anchor, bytes), in order of
    group. A row for each; column k stands for the string that starts k bytes
    before the anchor.
    """
    group = np.array([x[0] for x in sites])
    size = np.array([len(x[2]) for x in sites])
    end = np.cumsum(size)
    left = np.array([x[1] for x in sites])
    anchor = end - size + left
    text = Hashed(np.frombuffer(b"".join(x[2] for x in sites), np.uint8))
    order = suffix_order(text, anchor, end, group)
    partner = np.full((len(sites), WIDE), -1)
    for k in range(WIDE):
        some = order[(left[order] >= k) & (anchor[order] - k + SIZE <= end[order])]
        at = anchor[some] - k
        h = text.stretch(at, at + SIZE)
        same = np.flatnonzero((h[1:] == h[:-1]) & (group[some[1:]] == group[some[:-1]]))
        partner[some[same], k] = some[same + 1]
        partner[some[same + 1], k] = some[same]
        previous = np.where(left > k, text.data[np.maximum(anchor - k - 1, 0)], 0)
        order = order[np.argsort(group[order] * 256 + previous[order], kind="stable")]
    return _verified(text.data, anchor, partner)


def _verified(data: np.ndarray, anchor: np.ndarray, partner: np.ndarray) -> np.ndarray:
    """Where a site has a partner whose bytes are really the same."""
    change = np.ones(partner.shape, bool)
    change[:, 1:] = partner[:, 1:] != partner[:, :-1]
    site, k = np.nonzero(change)
    last = np.append(k[1:], 0) - 1
    last[np.append(site[1:] != site[:-1], True)] = WIDE - 1
    other = partner[site, k]
    out = partner >= 0
    for i in range(0, len(site), 4096):
        i = np.arange(i, min(i + 4096, len(site)))
        i = i[other[i] >= 0]
        offset = np.arange(SIZE + WIDE)
        place = np.minimum(offset, (last[i] - k[i] + SIZE - 1)[:, None]) - last[i][:, None]
        differs = (data[anchor[site[i]][:, None] + place] != data[anchor[other[i]][:, None] + place]).any(1)
        for bad in i[differs]:
            out[site[bad], k[bad] : last[bad] + 1] = False
    return out


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans' union as maximal runs."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _bytes(x: pa.Scalar) -> np.ndarray:
    return np.frombuffer((x.as_py() or "").encode(), np.uint8)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [anchors(_bytes(x))[1] for x in batch.column(1)]
        row = np.repeat(np.arange(len(found)), [len(x) for x in found])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.zeros(0, np.int64)])), batch.column(0).take(pa.array(row))], names=["anchor", "text_key"])


def _site_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of each text's anchors that occur elsewhere; equal ones of a text in one row."""
    names = ["anchor", "before", "around", "text_key", "places"]
    for batch in batches:
        rows: list[list] = [[] for _ in names]
        for key, text, wanted in zip(batch.column("text_key"), batch.column("text"), batch.column("anchors"), strict=True):
            data, around = _bytes(text), {}
            place, h = anchors(data)
            held = np.isin(h, wanted.values.to_numpy())
            raw = data.tobytes()
            for p, x in zip(place[held].tolist(), h[held].tolist(), strict=True):
                start = max(0, p - WIDE + 1)
                around.setdefault((x, p - start, raw[start : p + SIZE]), []).append(p)
            for (x, before, some), places in around.items():
                for column, value in zip(rows, (x, before, some, key.as_py(), places), strict=True):
                    column.append(value)
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.string(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(rows, kinds, strict=True)], names=names)


def _span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from rows in order of anchor and surroundings."""

    def spans(held: list[tuple[tuple, list]]) -> pa.RecordBatch:
        found = repeated([site for site, _ in held])
        keys, starts, ends = [], [], []
        for ((_, before, around), texts), row in zip(held, found, strict=True):
            if len(texts) > 1 or len(texts[0][1]) > 1:  # the same surroundings twice
                row = (np.arange(WIDE) <= before) & (len(around) - before + np.arange(WIDE) >= SIZE)
            edge = np.flatnonzero(np.diff(np.concatenate([[False], row, [False]])))
            for key, places in texts if len(edge) else ():
                for start, end in merge([(p - b + 1, p - a + SIZE) for a, b in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True) for p in places]):
                    keys.append(key)
                    starts.append(start)
                    ends.append(end)
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names=["text_key", "start", "end"])

    rows = (row for batch in batches for row in zip(*(x.to_pylist() for x in batch.columns), strict=True))
    held, size = [], 0
    for _, group in groupby(rows, key=lambda row: row[0]):
        own = [(site, [row[3:] for row in same]) for site, same in groupby(group, key=lambda row: row[:3])]
        if len(own) > 1 or len(own[0][1]) > 1 or len(own[0][1][0][1]) > 1:
            held += own
            size += sum(len(site[2]) for site, _ in own)
        if size > AT_ONCE:
            yield spans(held)
            held, size = [], 0
    if held:
        yield spans(held)


def remove_repeats(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text", as_text: bool = False) -> DataFrame:
    """Cut every string of 200 bytes that occurs more than once out of all texts.

    One row per input row: the columns ``keep``, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept (the remaining bytes, which may begin or end
    inside a character; ``as_text`` gives a string without such halves). Null
    texts count as empty; texts under 200 bytes stay whole. Of equal texts, none
    keeps the repeated bytes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.md5(text.cast("binary")).alias("text_key"), text.alias("text"), F.struct(*keep).alias("row"))
    found = texts.select("text_key", "text").mapInArrow(_anchor_rows, "anchor long, text_key string").repartition("anchor")
    twice = found.groupBy("anchor").count().where("count > 1").select("anchor")
    wanted = found.join(twice, "anchor").groupBy("text_key").agg(F.collect_set("anchor").alias("anchors"))
    sites = texts.join(wanted, "text_key").mapInArrow(
        _site_rows, "anchor long, before int, around binary, text_key string, places array<long>")
    spans = (sites.repartition("anchor").sortWithinPartitions("anchor", "before", "around")
             .mapInArrow(_span_rows, "text_key string, start long, end long").distinct()
             .groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    content = pa.string() if as_text else pa.binary()
    kinds = texts.schema["row"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                raw = text.as_py().encode()
                runs = merge([(x["start"], x["end"]) for x in spans.as_py() or ()])
                edges = [0, *(x for run in runs for x in run), len(raw)]
                rows.append((len(raw), sum(b - a for a, b in runs), len(runs), b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
                if as_text:
                    rows[-1] = (*rows[-1][:3], rows[-1][3].decode("utf-8", "ignore"))
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), content))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], names=["row", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "text_key", "left").mapInArrow(
        cut, f"row {kinds}, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}").select("row.*", "n_bytes", "n_removed", "n_spans", "kept")
