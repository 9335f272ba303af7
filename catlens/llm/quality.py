"""Quality of whole texts: a convolutional network over bytes, in numpy.

Learned filters run over every three bytes of a text. A text is covered by
chunks of 256 bytes that overlap by half. Each chunk gets the mean response of
each filter, each text the largest mean of any chunk, and a logistic unit
combines these into one probability.

Each byte also carries a mark: whether the eight bytes from there on stood
up to 48 bytes earlier already. No filter of fixed width could tell such
repetition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Half a chunk.
BLOCK = 128
#: How far back a repetition is marked.
BACK = 48
#: Bytes taken at once while scoring.
AT_ONCE = 1 << 20


@dataclass
class Laid:
    """Texts as bytes, filled up to whole blocks with zeros, so many that no text sees its neighbours."""

    pair: np.ndarray  # of each byte and the next
    third: np.ndarray  # the byte after these, plus 256 where the mark is set
    real: np.ndarray  # 1 for bytes of text, 0 for filling
    size: np.ndarray  # bytes of text in each block
    first: np.ndarray  # first block of each text


def lay(texts: list[str | None]) -> Laid:
    raw = [(x or "").encode() for x in texts]
    blocks = np.array([-(-(len(x) + BACK + 8) // BLOCK) for x in raw])
    first = np.cumsum(blocks) - blocks
    data = np.frombuffer(b"".join(x.ljust(n * BLOCK, b"\0") for x, n in zip(raw, blocks, strict=True)) + b"\0" * 8, np.uint8)
    n = len(data) - 8
    pair = data[:-1].astype(np.int32) * 256 + data[1:]
    eight = np.zeros(n, np.uint64)
    for k in range(0, 8, 2):
        eight = eight * np.uint64(65536) + pair[k : k + n].astype(np.uint64)
    eight = (eight * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.uint16)
    mark = np.zeros(n, bool)
    for back in range(1, BACK + 1):
        mark[back:] |= eight[back:] == eight[:-back]
    size = np.repeat([len(x) for x in raw], blocks) - BLOCK * (np.arange(blocks.sum()) - np.repeat(first, blocks))
    size = np.clip(size, 0, BLOCK)
    real = (np.arange(BLOCK) < size[:, None]).astype(np.float32)
    return Laid(pair[:n], data[2 : n + 2].astype(np.int32) + 256 * mark, real, size, first)


class QualityModel:
    """The filters and the logistic unit over them."""

    def __init__(self, filters: int = 12, seed: int = 7):
        r = np.random.default_rng(seed)
        self.bytes = r.normal(0, 0.3, (filters, 3, 256))
        self.mark = r.normal(0, 0.3, filters)
        self.bias = np.full(filters, 0.1)
        self.weights = r.normal(0, 0.3, filters)
        self.offset = np.zeros(1)

    def parameters(self) -> list[np.ndarray]:
        return [self.bytes, self.mark, self.bias, self.weights, self.offset]

    def tables(self, f: int) -> tuple[np.ndarray, np.ndarray]:
        a, b, c = self.bytes[f]
        return (a[:, None] + b + self.bias[f]).ravel().astype(np.float32), np.append(c, c + self.mark[f]).astype(np.float32)

    def pooled(self, laid: Laid, at: list | None = None) -> np.ndarray:
        """The largest chunk mean of each text and filter; ``at`` receives the block where that chunk begins."""
        last = np.append(laid.first[1:], len(laid.size)) - 1
        joined = np.ones(len(laid.size), bool)
        joined[last] = False
        size = laid.size + np.where(joined, np.append(laid.size[1:], 0), 0)
        over = ~joined
        over[last[last == laid.first]] = False  # the last block is covered already, unless it is the only one
        out = np.empty((len(laid.first), len(self.weights)))
        for f in range(out.shape[1]):
            pair, third = self.tables(f)
            z = pair[laid.pair]
            z += third[laid.third]
            np.maximum(z, 0, out=z)
            total = np.einsum("ij,ij->i", z.reshape(-1, BLOCK), laid.real)
            mean = (total + np.where(joined, np.append(total[1:], 0), 0)) / np.maximum(size, 1)
            mean[over] = -1
            out[:, f] = np.maximum.reduceat(mean, laid.first)
            if at is not None:
                top = np.flatnonzero(mean == np.repeat(out[:, f], last - laid.first + 1))
                at.append(top[np.searchsorted(top, laid.first)])
        return out

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset, -30, 30)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        out, some, size = [], [], 0
        for text in texts:
            some.append(text)
            size += len(text or "")
            if size > AT_ONCE:
                out.append(self.probability(self.pooled(lay(some))))
                some, size = [], 0
        return np.concatenate([*out, self.probability(self.pooled(lay(some)))] if some else [*out, np.empty(0)])

    def slopes(self, laid: Laid, y: np.ndarray) -> list[np.ndarray]:
        """The gradient of the mean logistic loss for each parameter."""
        at: list[np.ndarray] = []
        pooled = self.pooled(laid, at)
        wrong = (self.probability(pooled) - y) / len(y)
        out = [np.zeros_like(x) for x in self.parameters()]
        out[3][:], out[4][:] = wrong @ pooled, wrong.sum()
        last = np.append(laid.first[1:], len(laid.size)) - 1
        for f, start in enumerate(at):
            two = start < last
            size = laid.size[start] + np.where(two, laid.size[np.minimum(start + 1, last)], 0)
            real = np.arange(2 * BLOCK) < size[:, None]
            place = (start[:, None] * BLOCK + np.arange(2 * BLOCK))[real]
            own = np.repeat(wrong * self.weights[f] / np.maximum(size, 1), size)
            pair, third = self.tables(f)
            own = np.where(pair[laid.pair[place]] + third[laid.third[place]] > 0, own, 0)
            out[0][f] = [np.bincount(b, own, 256) for b in (laid.pair[place] >> 8, laid.pair[place] & 255, laid.third[place] & 255)]
            out[1][f] = own[laid.third[place] > 255].sum()
            out[2][f] = own.sum()
        return out


def fit(sample: list[tuple[str, int]], steps: int = 400, batch: int = 64, rate: float = 0.02) -> QualityModel:
    """A model from labelled texts (1: good), by Adam steps. Without texts, every score is 0.5."""
    model, r = QualityModel(), np.random.default_rng(11)
    y = np.array([label for _, label in sample], float)
    means, squares = ([np.zeros_like(x) for x in model.parameters()] for _ in range(2))
    if not len(y):
        model.weights[:] = 0
        return model
    left = r.permutation(len(y))
    for k in range(1, steps + 1):
        if not len(left):
            left = r.permutation(len(y))
        some, left = left[:batch], left[batch:]
        now = rate * min(1, 2 * (1 - k / (steps + 1)))
        for x, g, m, s in zip(model.parameters(), model.slopes(lay([sample[i][0] for i in some]), y[some]), means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            x -= now * (m / (1 - 0.9**k)) / (np.sqrt(s / (1 - 0.99**k)) + 1e-8)
    return model
