"""Fingerprints that tell which paragraphs differ between versions of a text.

A text is a set of short paragraphs: what lies between line and sentence ends,
long stretches in pieces. Every paragraph's 64-bit digest is added to one cell in
each of three parts of a table (an invertible Bloom lookup table). A cell holds a
count, the sum of its digests and the sum of their checks. Subtracting one
text's table from another's cancels all paragraphs that both have. A cell with
one digest left gives it away; taking it out of its other cells frees the next
ones, until every differing digest is known. If the table is too small for that,
both texts get one four times as large.

The smallest table, as text, is a document's fingerprint: equal texts have equal
ones, and two stored fingerprints show small differences without the texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

PARAGRAPH = regex.compile(r"[^.!?。\n]{1,40}")
PARTS = 3
#: Cells in each part of a fingerprint, and how much larger the next table is.
CELLS, GROWTH = 8, 4
#: Characters of text, and texts, that are compared at once.
AT_ONCE, TEXTS = 1 << 21, 500

_U = np.uint64
_FIELDS = np.dtype([("count", "<i4"), ("check", "<u4"), ("digests", "<u8")])


def paragraphs(text: str | None) -> np.ndarray:
    """Digests of a text's different paragraphs; a text of sentence ends only is one paragraph."""
    found = PARAGRAPH.findall(text or "") or ([text] if text else [])
    return np.array([xxhash.xxh3_64_intdigest(x) for x in set(found)], np.uint64)


def mixed(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ _U(salt * 0x9E3779B97F4A7C15 % 2**64)) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ x >> _U(29)) * _U(0x94D049BB133111EB)
    return x ^ x >> _U(32)


class Tables:
    """One table for each of n texts, with ``size`` cells in each part."""

    def __init__(self, n: int, size: int):
        self.n, self.size = n, size
        self.count, self.digests, self.check = (np.zeros(n * PARTS * size, t) for t in (np.int64, np.uint64, np.uint64))

    def cells(self, owner: np.ndarray, digest: np.ndarray) -> list[np.ndarray]:
        return [(owner * PARTS + k) * self.size + (mixed(digest, k + 1) % _U(self.size)).astype(np.int64) for k in range(PARTS)]

    def add(self, owner: np.ndarray, digest: np.ndarray, sign: np.ndarray | int) -> list[np.ndarray]:
        """Add (sign 1) or take away (-1) digests; returns the cells they touch."""
        times, check = np.broadcast_to(np.asarray(sign, np.int64), owner.shape), mixed(digest, 9)
        signed = times.view(np.uint64) if times.flags.c_contiguous else times.astype(np.uint64)
        cells = self.cells(owner, digest)
        for cell in cells:
            np.add.at(self.count, cell, times)
            np.add.at(self.digests, cell, digest * signed)
            np.add.at(self.check, cell, check * signed)
        return cells

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The text, digest and sign of all that can be recovered, and which tables are empty then."""
        part, found, waiting = self.size * PARTS, [], [np.flatnonzero(self.count)]
        while waiting:
            cell = np.unique(np.concatenate(waiting))
            cell = cell[np.abs(self.count[cell]) == 1]
            sign = self.count[cell]
            digest = self.digests[cell] * sign.astype(np.uint64)
            alone = self.check[cell] == mixed(digest, 9) * sign.astype(np.uint64)
            owner, digest, sign = cell[alone] // part, digest[alone], sign[alone]
            # a digest may be alone in several of its cells
            order = np.lexsort((digest, owner))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(owner[order]) != 0) | (np.diff(digest[order]) != 0)
            first = order[new]
            waiting = []
            if len(first):
                found.append((owner[first], digest[first], sign[first]))
                waiting = self.add(owner[first], digest[first], -sign[first])
        left = (self.count != 0) | (self.digests != 0) | (self.check != 0)
        empty = ~left.reshape(self.n, part).any(1)
        whole = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, t) for t in (np.int64, np.uint64, np.int64)]
        return *whole, empty


def flat(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All digests in a row, and the place of the set of each."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    return owner, np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)


def fingerprints(sets: Sequence[np.ndarray]) -> list[str]:
    tables = Tables(len(sets), CELLS)
    tables.add(*flat(sets), 1)
    out = np.zeros(len(tables.count), _FIELDS)
    out["count"], out["digests"], out["check"] = tables.count, tables.digests, tables.check & _U(0xFFFFFFFF)
    return [base64.b64encode(x.tobytes()).decode() for x in out.reshape(len(sets), -1)]


def differing(old: Sequence[np.ndarray], new: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How many paragraphs each old text has that the new one lacks, and the reverse."""
    gone, come, open_, size = *(np.zeros(len(old), np.int64) for _ in range(2)), np.arange(len(old)), CELLS
    while len(open_):
        tables = Tables(len(open_), size)
        tables.add(*flat([old[i] for i in open_]), 1)
        tables.add(*flat([new[i] for i in open_]), -1)
        owner, _, sign, empty = tables.peel()
        for out, which in ((gone, 1), (come, -1)):
            out[open_] = np.where(empty, np.bincount(owner[sign == which], minlength=len(open_)), 0)
        open_, size = open_[~empty], size * GROWTH
    return gone, come


def likeness(old: Sequence[np.ndarray], new: Sequence[np.ndarray]) -> np.ndarray:
    """The share of paragraphs that two texts have in common, of those that either has; 1 if neither has any."""
    gone, come = differing(old, new)
    both = np.array([len(x) for x in old], np.int64) - gone
    return np.where(both + gone + come == 0, 1.0, both / np.maximum(1, both + gone + come))


def changed_paragraphs(old: str, new: str) -> tuple[set[int], set[int]] | None:
    """Digests that only the old and only the new text's fingerprint holds; None if they differ too much to tell."""
    a, b = (np.frombuffer(base64.b64decode(x), _FIELDS) for x in (old, new))
    table = Tables(1, CELLS)
    table.count, table.digests = a["count"].astype(np.int64) - b["count"], a["digests"] - b["digests"]
    # stored checks are halves; whole ones follow from cells that a digest has to itself
    short = a["check"] - b["check"]
    found: dict[int, int] = {}
    while True:
        alone = np.flatnonzero(np.abs(table.count) == 1)
        sign = table.count[alone]
        digest = table.digests[alone] * sign.astype(np.uint64)
        fits = (mixed(digest, 9) * sign.astype(np.uint64) & _U(0xFFFFFFFF)).astype(np.uint32) == short[alone]
        if not fits.any():
            break
        digest, sign = digest[fits][:1], sign[fits][:1]
        found[int(digest[0])] = int(sign[0])
        for cell in table.add(np.zeros(1, np.int64), digest, -sign):
            short[cell] -= (mixed(digest, 9) * sign.astype(np.uint64) & _U(0xFFFFFFFF)).astype(np.uint32)
    if table.count.any() or table.digests.any():
        return None
    return tuple({x for x, sign in found.items() if sign == which} for which in (1, -1))


def compare_versions(rows: DataFrame, text_col: str, versions: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Fingerprints of a text and its other versions in the same row, and their likeness.

    One row per input row: the columns ``keep``, then ``fingerprint``, and for
    each column v of ``versions`` ``v_fingerprint`` and ``v_likeness`` (0 to 1). A
    kept column with one of these names gives way. Null texts count as empty;
    an empty text is like empty ones only. Every text is read whole; repeated
    rows stay, and an empty table gives no rows.
    """
    texts = [text_col, *versions]
    made = ["fingerprint", *(f"{v}_{x}" for v in versions for x in ("fingerprint", "likeness"))]
    keep = [x for x in keep if x not in made]
    n = len(keep)

    def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        size, start = 0, 0
        for i, some in enumerate(zip(*batch.columns[n:], strict=True)):
            size += sum(len(x.as_py() or "") for x in some)
            if size >= AT_ONCE or i + 1 - start == TEXTS:
                yield batch.slice(start, i + 1 - start)
                size, start = 0, i + 1
        if start < len(batch):
            yield batch.slice(start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                own, *others = ([paragraphs(x.as_py()) for x in column] for column in some.columns[n:])
                out = [pa.array(fingerprints(own))]
                for other in others:
                    out += [pa.array(fingerprints(other)), pa.array(likeness(own, other))]
                yield pa.RecordBatch.from_arrays([*some.columns[:n], *out], names=[*keep, *made])

    kinds = [f"`{x}` {rows.schema[x].dataType.simpleString()}" for x in keep]
    kinds += [f"`{x}` {'double' if x.endswith('_likeness') else 'string'}" for x in made]
    return rows.select(*keep, *texts).mapInArrow(run, ", ".join(kinds))
