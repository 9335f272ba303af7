"""Encoding, decoding, counting and packing against the tokenizers library."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from catlens.llm import bpe, packing

# Made-up texts with odd spacing, scripts, contractions and special strings.
TEXTS = [None, "", " ", "a  b", "x \n y", "\n\nfoo", "it's I'LL don't", "ΑΣ Σ ς", "İstanbul ǅ", "a b　c",
         "a\x1cb\x1dc", "1234 ½ ² x²y", "é café", "<|endoftext|>", "a<|endoftext|> b <|startoftext|>c",
         "  lead", "trail  ", "tab\tx \t y", "😀😀 hi", "a" * 3000, "many words here " * 900, "x\r\ny", "_a_b_1", "ab"]


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_encode_and_decode_match_the_library(docs):
    t = library("byte_bpe_50k.json")
    rows = bpe.encode_decode(docs, bpe.tokenizer_file("byte_bpe_50k.json")).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        ids = t.encode(text, add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(t.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_counts_match_the_library(docs):
    t = library("word_bpe_49k.json")
    for r in bpe.count_tokens(docs, bpe.tokenizer_file("word_bpe_49k.json")).collect():
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.n_tokens == len(t.encode(text, add_special_tokens=False).ids)
        assert r.n_bytes == len(text.encode())
        assert r.over_limit == (r.n_tokens > 2048)


def test_whole_tokens_encode_alone():
    t, own = library("word_bpe_49k.json"), bpe.tokenizer(bpe.tokenizer_file("word_bpe_49k.json"))
    whole = sorted(bpe.whole_tokens(own))
    assert len(whole) > 30_000
    assert all(len(x.ids) == 1 for x in t.encode_batch(whole[::50], add_special_tokens=False))


def test_forgetting_words_changes_nothing():
    words = bpe.Remembered(len, most=2, known={"known": 5})
    assert [words[x] for x in ["a", "bb", "ccc", "dddd", "a", "known"]] == [1, 2, 3, 4, 1, 5]


def test_packing_is_gapless_and_keeps_every_token(docs):
    t = library("word_bpe_49k.json")
    rows = packing.pack(docs, bpe.tokenizer_file("word_bpe_49k.json"), 64).collect()
    sequences, total = {}, 0
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        ids = [*t.encode(text, add_special_tokens=False).ids, 0]
        assert r.start == 64 * r.piece
        assert r.length == len(ids[r.start : r.start + 64])
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + 64], "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        total += r.length
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= -(-total // 64) + 1


def test_best_fit_equals_one_piece_at_a_time():
    rng = np.random.default_rng(1)
    for capacity in (10, 57):
        lengths = rng.integers(1, capacity + 1, 400)
        free = []
        for x in sorted(lengths, reverse=True):
            fits = [(f, i) for i, f in enumerate(free) if f >= x]
            if fits:
                free[min(fits)[1]] -= x
            else:
                free.append(capacity - x)
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
        places = packing.best_fit(counts, capacity)
        ends = {}
        for length, n in counts.items():
            own = places[places[:, 0] == length]
            for (_, rank, first, _), after in zip(own, [*own[1:, 1], n], strict=True):
                for k in range(after - rank):
                    ends[first + k] = ends.get(first + k, 0) + length
        assert max(ends.values()) <= capacity
        assert len(ends) == len(free)


def test_an_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, bpe.tokenizer_file("word_bpe_49k.json")).count() == 0
    assert bpe.count_tokens(none, bpe.tokenizer_file("word_bpe_49k.json")).count() == 0
    assert bpe.encode_decode(none, bpe.tokenizer_file("byte_bpe_50k.json")).count() == 0
