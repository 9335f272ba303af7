"""Byte-pair encoding of whole texts with public tokenizer files.

A word's symbols form a doubly linked list. A priority queue holds the
merge rank of every adjacent pair; the lowest rank merges first, leftmost on
ties, and entries whose pair has changed meanwhile are skipped when they come
up. Decoding concatenates the vocabulary's byte strings.

The driver reads the tokenizer file once and broadcasts its bytes (a few MB),
so executors need no copy of it. Each Python worker keeps the words it has
met in a dictionary of bounded size; a word is merged again after the
dictionary has been emptied, which changes the speed and never the result.

Null texts count as empty. A special token's string inside a text becomes
that token's id, as the tokenizers library does by default.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unicode white space; Python's own \s also takes the separators U+001C to U+001F.
SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
#: A word with the space before it, or a run of white space short of that space.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
EDGE = re.compile(f"[{SPACE}]")
CASED = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
UNCASED = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words that a worker remembers, some 150 MB.
REMEMBERED = 800_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Remembered(dict):
    """Results of ``make`` by key, forgotten all at once beyond ``most`` keys."""

    def __init__(self, make: Callable, most: int = REMEMBERED, known: dict | None = None):
        super().__init__(known or {})
        self.make, self.most, self.known = make, most + len(known or {}), known or {}

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= self.most:
            self.clear()
            self.update(self.known)
        self[key] = value
        return value


class Tokenizer:
    """A byte-level BPE vocabulary file of the tokenizers library.

    Files with an end-of-word suffix fold case and drop white space; the
    others keep every byte.
    """

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model = spec["model"]
        vocab = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.first = [vocab[x] for x in letters]
        self.last = [vocab[x + self.suffix] for x in letters]
        self.pairs, self.made = {}, []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.pairs.setdefault(vocab[left] << 20 | vocab[right], rank << 32)
            self.made.append(vocab[left + right])
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        number = {x: b for b, x in enumerate(letters)}
        self.strings = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, i in vocab.items():
            self.strings[i] = bytes(number[x] for x in text.removesuffix(self.suffix))
        for text, i in self.special.items():
            self.strings[i] = text.encode()
        self.words = Remembered(self._uncased if self.suffix else self._spaced)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one pre-token."""
        ids = [self.first[b] for b in word]
        ids[-1] = self.last[word[-1]]
        n, rank, made = len(ids), self.pairs.get, self.made
        queue = [r + i for i in range(n - 1) if (r := rank(ids[i] << 20 | ids[i + 1])) is not None]
        if not queue:
            return ids
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ids.append(-1)
        while queue:
            entry = heappop(queue)
            i = entry & 0xFFFFFFFF
            left, j = ids[i], after[i]
            if left < 0 or rank(left << 20 | ids[j]) != entry - i:
                continue  # stale
            ids[i], ids[j] = left, _ = made[entry >> 32], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank(left << 20 | ids[k])) is not None:
                    heappush(queue, r + i)
            if (h := before[i]) >= 0 and (r := rank(ids[h] << 20 | left)) is not None:
                heappush(queue, r + h)
        return [x for x in ids if x >= 0]

    def pre_tokens(self, word: str) -> list[str]:
        """Pre-tokens of a word without white space, for a file that folds case."""
        if not word.isascii():
            # one letter at a time: Python alone has a final form of sigma
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        return UNCASED.findall(word.lower())

    def _ids(self, token: str) -> bytes:
        return array("I", self.merge(token.encode())).tobytes()

    def _uncased(self, word: str) -> bytes:
        tokens = self.pre_tokens(word)
        return self._ids(tokens[0]) if tokens == [word] else b"".join(map(self.words.__getitem__, tokens))

    def _spaced(self, word: str) -> bytes | None:
        """Ids of a space and the word after it; None if white space around it has a say in the split."""
        if not word or EDGE.match(word[0]) or EDGE.match(word[-1]):
            return None
        tokens = CASED.findall(" " + word)
        return self._ids(tokens[0]) if len(tokens) == 1 else self._cased(tokens)

    def _cased(self, tokens: list[str]) -> bytes:
        return b"".join([self.words[x[1:]] if x[0] == " " and not x.isspace() else self._ids(x) for x in tokens])

    def split(self, text: str) -> list[str]:
        """Words between white space."""
        if any(x in text for x in "\x1c\x1d\x1e\x1f"):
            return [x for x in re.split(f"[{SPACE}]+", text) if x]
        return text.split()

    def _plain(self, text: str) -> bytes:
        if self.suffix:
            return b"".join(map(self.words.__getitem__, self.split(text)))
        start, *rest = text.split(" ")
        found = [self.words[x] for x in rest]
        if None in found or not start or EDGE.match(start[-1]):
            return b"".join(self._cased(CASED.findall(chunk)) for chunk in CHUNK.findall(text))
        return b"".join([self._cased(CASED.findall(start)), *found])

    def parts(self, text: str | None) -> Iterator[tuple[str, int | None]]:
        """Stretches of plain text, each with the special token that follows it."""
        text = text or ""
        if not self.special or not any(x in text for x in self.special):
            yield text, None
            return
        pieces = self.cut.split(text)
        for i in range(0, len(pieces), 2):
            yield pieces[i], self.special[pieces[i + 1]] if i + 1 < len(pieces) else None

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        out = []
        for plain, special in self.parts(text):
            if plain:
                out.append(self._plain(plain))
            if special is not None:
                out.append(special.to_bytes(4, "little"))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids given as ``encode`` returns them."""
        return b"".join(map(self.strings.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@lru_cache(4)
def tokenizer(content: bytes) -> Tokenizer:
    """The tokenizer of a file's bytes, built once in each Python process."""
    return Tokenizer(content)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Bytes of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_decode(docs: DataFrame, content: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    One row per input row: the id, n_tokens, ids_sha256 (ids as little-endian
    unsigned 32-bit integers) and decoded_sha256 (the decoded text in UTF-8).
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = tokenizer(shared.value)
        for batch in batches:
            n, ids_sha, text_sha = [], [], []
            for text in batch.column(1):
                ids = t.encode(text.as_py())
                n.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(t.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())], names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def whole_tokens(t: Tokenizer) -> dict[str, int]:
    """Pre-tokens proved to encode alone as one token, each with the count 1.

    A vocabulary string may be out of reach of the merges, so every one that
    can end a word is merged here, and only those that give one token count.
    """
    proved = {}
    for i, piece in enumerate(t.strings):
        if piece and i not in t.special.values():
            try:
                word = piece.decode()
            except UnicodeDecodeError:
                continue
            if t.pre_tokens(word) == [word] and t.merge(piece) == [i]:
                proved[word] = 1
    return proved


def count_tokens(docs: DataFrame, content: bytes, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts of every text under a tokenizer that splits at white space.

    Words proved to be one token are counted by look-up; only the rest are
    merged. One row per input row: the id, n_bytes (UTF-8), n_tokens and
    over_limit (more than ``limit`` tokens).
    """
    if not tokenizer(content).suffix:
        raise ValueError("the tokenizer keeps white space; its words don't stand alone")
    shared = docs.sparkSession.sparkContext.broadcast((content, whole_tokens(tokenizer(content))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, whole = shared.value
        t = tokenizer(content)
        merged = Remembered(lambda token: len(t.merge(token.encode())), known=whole)
        words = Remembered(lambda word: sum(map(merged.__getitem__, t.pre_tokens(word))), known=whole)
        for batch in batches:
            n = []
            for text in batch.column(1):
                n.append(sum(sum(map(words.__getitem__, t.split(plain))) + (special is not None) for plain, special in t.parts(text.as_py())))
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, pa.array(n, pa.int64())], names=[id_col, "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
