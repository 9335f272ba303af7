"""Training-data jobs over a folder of tables, with production settings.

Each job takes a ``SparkSession`` and the folder that holds ``documents``,
``labels`` and ``embeddings``, and works on the whole of its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catlens.llm import bpe, near_duplicates, nearest, packing, passages, quality, ranked_search, resampling, similar_vectors, toxicity
from catlens.llm.samples import labelled_texts, scored

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
#: Tokens of one training sequence.
SEQUENCE = 2048
#: Probabilities from which a text counts as toxic, and as good.
TOXIC, GOOD = 0.3, 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return bpe.encode_decode(table(spark, folder, "documents"), bpe.tokenizer_file(BYTE_BPE))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    return bpe.count_tokens(table(spark, folder, "documents"), bpe.tokenizer_file(WORD_BPE), SEQUENCE)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack(table(spark, folder, "documents"), bpe.tokenizer_file(WORD_BPE), SEQUENCE)


def quality_model(documents: DataFrame, labels: DataFrame, learn: Column | None = None) -> quality.QualityModel:
    """The quality network, fitted on at most 3,000 labelled documents."""
    return quality.fit(labelled_texts(documents, labels, "quality", learn, most=3000))


def toxicity_model(documents: DataFrame, labels: DataFrame, learn: Column | None = None) -> toxicity.ToxicityModel:
    """The toxicity machine, fitted on at most 4,000 labelled documents."""
    return toxicity.fit(labelled_texts(documents, labels, "toxic", learn, most=4000))


def fold(n: int) -> Column:
    """Which of n folds a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality; a third of the labels is held out."""
    documents, held = table(spark, folder, "documents").select("doc_id", "text"), F.coalesce(fold(3) == 1, F.lit(False))
    model = quality_model(documents, table(spark, folder, "labels"), ~held)
    return scored(documents, model).select("doc_id", held.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic; a quarter of the labels is held out."""
    documents, held = table(spark, folder, "documents").select("doc_id", "text"), F.coalesce(fold(4) == 2, F.lit(False))
    model = toxicity_model(documents, table(spark, folder, "labels"), ~held)
    return scored(documents, model).select("doc_id", held.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates: five-word shingles, similarity 0.8."""
    return near_duplicates.group(table(spark, folder, "documents"))


def link_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of the same label with a cosine of at least 0.98."""
    return similar_vectors.link(table(spark, folder, "embeddings"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    found = passages.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def search_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return nearest.search(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by likeness to the benchmark's texts."""
    found = resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, word by word."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
