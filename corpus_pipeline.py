"""From raw documents to packed training sequences.

Toxic and poor documents go, one document of each group of near duplicates
stays, repeated passages are cut out, and what is left is packed. Each stage
gets what the previous one wrote.

    python -c "import corpus_pipeline as c; c.run(spark, folder).write.parquet(out)"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlens.llm import jobs, near_duplicates, packing, passages
from catlens.llm.bpe import tokenizer_file
from catlens.llm.samples import scored
from catlens.sources.storage import materialize, scratch_path


def whole(docs: DataFrame) -> DataFrame:
    """Each row as one column beside its text, so that no name of its columns clashes with those of a stage."""
    return docs.select(F.struct("*").alias("row"), "text")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below 0.3."""
    model = jobs.toxicity_model(docs, jobs.table(spark, sf_dir, "labels"))
    return scored(whole(docs), model).where(F.col("score") < jobs.TOXIC).select("row.*")


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of good quality is at least 0.5."""
    model = jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    return scored(whole(docs), model).where(F.col("score") >= jobs.GOOD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, rows without an id last.

    Rows are told apart by their place in the files of ``docs``, as ids may be
    missing or repeated.
    """
    place = F.xxhash64("_metadata.file_path").bitwiseXOR(F.col("_metadata.row_index")).alias("place")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", "doc_id", place)
    found = near_duplicates.group(rows, id_col="place").select("place", "group_id").join(rows.select("place", "doc_id"), "place")
    group = materialize(found)
    first = group.groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "place"))["place"].alias("first"))
    others = group.join(first, "group_id").where("place != first").select("place")
    return rows.join(others, "place", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without strings of 200 bytes that occur more than once; some texts may end up empty.

    A column ``n_chars`` follows the text's new length.
    """
    found = passages.remove_repeats(whole(docs), ["row"], as_text=True)
    new = {"text": F.col("kept"), "n_chars": F.length("kept")}
    return found.select(*[new.get(x.name, F.col("row")[x.name]).cast(x.dataType).alias(x.name) for x in docs.schema])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in training sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer_file(jobs.WORD_BPE), jobs.SEQUENCE)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
