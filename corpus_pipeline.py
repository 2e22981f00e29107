"""Prepare a corpus of documents for training, stage by stage.

``run(spark, root)`` reads ``documents`` and ``benchmark`` from a folder of
Parquet tables and returns the mixed corpus.  Every stage is written to the
shared checkpoint folder and read again by the next, so a lost executor or a
failed stage never repeats the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.llm import decontaminate, exact_dedup, language, mixing, simhash
from wardline.llm.storage import stored
from wardline.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its identified language, and drop those without one: null texts and texts without letters."""
    return language.identify_languages(docs, language.train_language_model(docs))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts keep the document with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with linked SimHash fingerprints keep the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its target share of words."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
