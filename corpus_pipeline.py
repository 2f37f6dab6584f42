"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as
Parquet and read again as the next one's ``docs``. All stages but the last keep the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import language, line_dedup, mixing, ngram_join, packing
from tickwise.llm.jobs import MIN_SITES, table
from tickwise.llm.tables import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a recognisable language; ``lang`` is filled in where it is missing."""
    labelled = language.identify_languages(docs, language.language_sample(docs))
    return labelled.where(F.col("lang_pred") != language.UNDETERMINED).select(
        *(F.coalesce("lang", "lang_pred").alias(c) if c == "lang" else F.col(c) for c in docs.columns)
    )


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sources carry; ``n_chars`` follows the text."""
    cleaned = line_dedup.remove_widespread_lines(docs, MIN_SITES)
    return cleaned.select(
        *(
            F.when(F.col("lines_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col(c)).alias(c)
            if c == "n_chars"
            else F.col(c)
            for c in docs.columns
        )
    )


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates.

    Documents are alike if they share 80 % of their five-word runs. Documents without
    an id stay, once per text.
    """
    surplus = (
        ngram_join.link_documents(docs, width=5, percent=80).where("doc_id <> component_id").select("doc_id").distinct()
    )
    kept = docs.join(surplus, "doc_id", "left_anti")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents, stored in the order in which training should read them."""
    return mixing.in_stream_order(mixing.mix_sources(docs)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document lies in training sequences of several lengths; groups follow the stored stream."""
    order = mixing.STORED_ORDER
    return packing.pack_sequences(packing.token_counts(mixing.with_stored_order(docs), order=order), order=order)


STAGES = [
    ("language", known_language),
    ("boilerplate lines", without_boilerplate),
    ("near-duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
