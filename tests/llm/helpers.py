"""Small document tables for the corpus operators' tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def with_clashing_columns(df):
    """Add columns whose names the operators use themselves."""
    from pyspark.sql import functions as F

    names = ["keep_id", "kept", "group_size", "fingerprint", "component_id", "found", "row", "spans", "items", "bucket",
             "size", "copies", "taken", "target", "Score", "dropped_id", "draw", "node", "root", "n_words"]
    return df.select("*", *[F.lit("mine").alias(n) for n in names])


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
