"""Runnable jobs that prepare a text corpus for training.

Each job takes a Spark session and the folder holding ``documents``, ``labels`` and
``embeddings`` (one Parquet dataset each), covers all their rows and whole texts,
and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    fingerprints,
    importance,
    language,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    pitman_yor,
    sharding,
    substring_dedup,
    top_k,
)

SHARDS = 24
MIN_SITES = 10
NEIGHBOURS = 20
PASSAGE_WORDS = 13


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of its key as text, modulo ``folds``; NULL keys are in fold 1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(1))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 512 to 8192 tokens."""
    return packing.pack_sequences(packing.token_counts(table(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = top_k.scaled_vectors(table(spark, folder, "embeddings"))
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    return sharding.shard_documents(table(spark, folder, "documents"), SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources carry."""
    return line_dedup.remove_widespread_lines(table(spark, folder, "documents"), MIN_SITES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    samples = language.language_sample(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text"), samples).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document against those labelled good and not toxic, and the sample drawn.

    The sample holds as large a share of the documents as is of good quality among the labelled ones.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0] or 0.0
    return importance.resample(docs, labels.where("quality = 1 and toxic = 0"), share)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a stream that weighs sources by the square root of their size."""
    return mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "source"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are 85 % alike."""
    return ngram_join.link_documents(table(spark, folder, "documents"), width=4, percent=85)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy's and to the next document's."""
    return fingerprints.edit_likeness(table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learnt from six sevenths of them, beside a unigram baseline."""
    held_out = fold("doc_id", 7) == 2
    return pitman_yor.score_texts(table(spark, folder, "documents"), ~held_out).select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def passage_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those removed as part of passages of 13 words or more from earlier ones, and a digest of the rest."""
    rest = substring_dedup.remove_repeated_passages(table(spark, folder, "documents"), PASSAGE_WORDS)
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
