"""Fitting classifiers on bounded samples of labelled texts, and scoring whole tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column | None = None,
                   most: int = 8000, longest: int = 20_000) -> list[tuple[str, int]]:
    """At most ``most`` pairs of text and 0/1 label, the same for the same tables.

    Only rows of ``labels`` for which ``learn`` holds are used. Texts of more
    than ``longest`` characters are left out, so the driver receives at most
    most * longest characters. Null labels and null texts teach nothing.
    """
    chosen = (labels.where(F.lit(True) if learn is None else learn)
              .where(F.col(label).isin(0, 1)).where(F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest)
    found = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return [(r.text, int(r.label)) for r in sorted(found.collect(), key=lambda r: str(r.doc_id))]


def scored(docs: DataFrame, model, text_col: str = "text", name: str = "score") -> DataFrame:
    """The rows of ``docs`` with ``model.score`` of each whole text in column ``name``, which replaces one of that name."""
    rows = docs.drop(name)
    shared, at = docs.sparkSession.sparkContext.broadcast(model), rows.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(shared.value.score(batch.column(at).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, name])

    return rows.mapInArrow(run, rows.select("*", F.lit(0.0).alias(name)).schema)
