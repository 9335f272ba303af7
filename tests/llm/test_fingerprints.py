"""Fingerprint tables against plain sets of paragraphs."""

import random

import pytest

from catlens.llm import fingerprints as fp


def invented(r, sentences):
    return ". ".join("".join(r.choice("abcdef ") for _ in range(r.randrange(1, 90))) for _ in range(sentences))


def shared(a, b):
    a, b = (set(fp.paragraphs(x).tolist()) for x in (a, b))
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_equals_sets(spark):
    r = random.Random(1)
    texts = [invented(r, r.randrange(0, 200)) for _ in range(60)] + [None, "", "...", "é。è\n" * 9, "word " * 90_000]
    rows = [(i, t, (t or "")[: len(t or "") // 2] + "new", texts[i - 1], "kept") for i, t in enumerate(texts)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string, fingerprint string").repartition(3)
    found = fp.compare_versions(docs, "text", ["edited", "other"], ["doc_id", "fingerprint"]).collect()
    assert len(found) == len(rows)
    prints = {}
    for row in found:
        _, text, edited, other, _ = rows[row.doc_id]
        assert row.edited_likeness == pytest.approx(shared(text, edited))
        assert row.other_likeness == pytest.approx(shared(text, other))
        assert prints.setdefault(text or "", row.fingerprint) == row.fingerprint
    assert len(set(prints.values())) == len(prints)
    assert fp.compare_versions(docs.limit(0), "text", ["edited"], ["doc_id"]).collect() == []


def test_stored_fingerprints_show_small_changes():
    r = random.Random(2)
    for _ in range(50):
        old = invented(r, 80)
        parts = old.split(". ")
        parts[r.randrange(80)] = "quite another sentence"
        new = ". ".join(parts)
        before, after = (fp.paragraphs(x) for x in (old, new))
        gone, come = fp.changed_paragraphs(*fp.fingerprints([before, after]))
        assert (gone, come) == (set(before.tolist()) - set(after.tolist()), set(after.tolist()) - set(before.tolist()))
    assert fp.changed_paragraphs(*fp.fingerprints([before, fp.paragraphs(invented(r, 90))])) is None
