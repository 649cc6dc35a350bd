"""From raw documents to packed training sequences.

Each stage works on the documents that the one before it kept. All but the last
return rows of ``documents`` unchanged; the last returns their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.llm import contamination, language, minhash, quality, queries
from growthlens.session import bound_batches, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts unlike every language that the documents name."""
    bound_batches(spark)
    return language.keep_identified(docs, language.fit_languages(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents, judged by what the labelled ones teach."""
    bound_batches(spark)
    return quality.keep_good(docs, quality.fit_quality(docs, queries.good_labels(spark, sf_dir)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    bound_batches(spark)
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages contaminate."""
    bound_batches(spark)
    return contamination.drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place each document's tokens in sequences of 4,096."""
    bound_batches(spark)
    return queries.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next reads it."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
