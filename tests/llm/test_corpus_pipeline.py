"""The stages of the corpus pipeline in sequence, on documents that were delivered more than once."""

import numpy as np
import pytest

import corpus_pipeline


def test_one_row_of_each_group_keeps_its_text(spark, tmp_path):
    r = np.random.default_rng(8)
    a, b, c, d, e, f = (" ".join(f"w{x}" for x in r.integers(0, 5000, 120)) for _ in range(6))
    rows = [
        (1, a), (1, a),  # delivered twice
        (2, b), (None, b),  # once more without an id
        (None, c), (None, c),
        (3, d), (4, d + " end"), (4, e),  # one id with two texts, of which one is a near duplicate
        (5, f),
        (6, ""), (7, None),
    ]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)
    for name, stage in [("documents", lambda spark, docs, folder: docs), *corpus_pipeline.STAGES[2:4]]:
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    left = sorted(((x.doc_id or 0, x.text) for x in docs.collect()))
    assert left == sorted([(1, a), (2, b), (0, c), (3, d), (4, e), (5, f), (6, ""), (7, "")])
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    assert sorted(x.doc_id or 0 for x in packed) == [0, 1, 2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("rows", [0, 40])
def test_any_columns_and_an_empty_table(spark, tmp_path, rows):
    r = np.random.default_rng(4)
    # made-up texts for the test: those with an insult are toxic, those of symbols are poor
    texts = [" ".join([*(f"w{x}" for x in r.integers(0, 5000, 60)), *["idiot"] * 5 * (i % 4 == 0)]) if i % 5 else "|#| " * 60 for i in range(rows)]
    names = ["kept", "n_bytes", "_row", "_score", "score", "row", "place", "doc", "text_key"]
    docs = spark.createDataFrame([(i, t, *[i] * len(names)) for i, t in enumerate(texts)], "doc_id long, text string, " + ", ".join(f"{x} long" for x in names))
    labels = [(i, int(i % 5 > 0), int(i % 4 == 0)) for i in range(rows)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    before = docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.schema == before.schema
        assert all(set(x[2:]) == {x.doc_id} for x in docs.collect())
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert {x.doc_id for x in packed} == {x.doc_id for x in docs.collect()}
