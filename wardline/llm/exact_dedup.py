"""Exact duplicates by a minimal perfect hash over historical digests.

The history of a corpus is the set of distinct SHA-256 digests seen so far.
``build_index`` deals them into small buckets, about two digests each.  For
every bucket of k digests it searches the seed under which a hash maps them
onto the slots 0 to k-1 without a collision, so the table has exactly one slot
per digest: a minimal perfect hash.  A slot holds the full digest, the id of
the document that stays (the winner) and the number of documents that share
the text.

``look_up`` joins documents to their bucket, computes the slot and compares the
full digest, because a perfect hash also gives a slot to digests it has never
seen.  ``mark_duplicates`` groups those that are not members by themselves.

Only digests and ids are shuffled, never texts.  A text that fills a third of
the corpus puts many rows on one bucket of the document side of a plain
equi-join, which adaptive execution splits; the index side holds it once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.storage import stored

# A prime just above 2**28; digest words have 28 bits, so products stay below 2**63.
PRIME = 268435459
SEEDS_PER_TRY = 4096


@dataclass(frozen=True)
class DigestIndex:
    """The hash table (``bucket, seed, slots``) and the number of buckets it was built with."""

    table: DataFrame
    buckets: int


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text as 64 hex digits; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _digest_word(digest: Column, start: int) -> Column:
    return F.conv(F.substring(digest, start, 7), 16, 10).cast("long")


def _bucket(digest: Column, buckets: int) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % F.lit(buckets)


def _slot(first: Column, second: Column, seed: Column, slots: Column) -> Column:
    return (first + seed * second) % F.lit(PRIME) % slots


def find_seeds(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each row of k key words, the lowest seed that gives its k keys k different slots."""
    rows, k = first.shape
    seeds = np.zeros(rows, dtype=np.int64)
    if k == 1:
        return seeds
    open_rows, start = np.arange(rows), 0
    while len(open_rows):
        tried = np.arange(start, start + max(1, SEEDS_PER_TRY // len(open_rows)), dtype=np.int64)
        slots = (first[open_rows, None, :] + tried[None, :, None] * second[open_rows, None, :]) % PRIME % k
        slots.sort(axis=2)
        perfect = (slots == np.arange(k)).all(axis=2)
        found = perfect.any(axis=1)
        seeds[open_rows[found]] = tried[perfect[found].argmax(axis=1)]
        open_rows, start = open_rows[~found], start + len(tried)
        if start >= 2 ** 34:
            raise ValueError("two digests of one bucket agree in all hashed bits")
    return seeds


def _seeds(first: pa.Array, second: pa.Array) -> pa.Array:
    starts = first.offsets.to_numpy()
    sizes = np.diff(starts)
    a, b = first.values.to_numpy(), second.values.to_numpy()
    seeds = np.zeros(len(sizes), dtype=np.int64)
    for k in np.unique(sizes[sizes > 1]):
        rows = np.flatnonzero(sizes == k)
        keys = starts[rows][:, None] + np.arange(k)
        seeds[rows] = find_seeds(a[keys], b[keys])
    return pa.array(seeds)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DigestIndex:
    """Index the distinct texts of ``docs``; of equal texts the row with the largest id wins.

    An empty table gives an empty index.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"))
    buckets = max(1, docs.count() // 2)
    distinct = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entry = F.struct("digest", "keep_id", "group_size",
                     _digest_word(F.col("digest"), 16).alias("first"),
                     _digest_word(F.col("digest"), 23).alias("second"))
    grouped = (distinct.groupBy(_bucket(F.col("digest"), buckets).alias("bucket"))
               .agg(F.collect_list(entry).alias("entries"))
               .withColumn("seed", arrow_udf(_seeds, "long")("entries.first", "entries.second")))
    placed = F.sort_array(F.transform("entries", lambda e: F.struct(
        _slot(e["first"], e["second"], F.col("seed"), F.size("entries")).alias("slot"),
        e["digest"].alias("digest"), e["keep_id"].alias("keep_id"), e["group_size"].alias("group_size"))))
    return DigestIndex(grouped.select("bucket", "seed", placed.alias("slots")), buckets)


def look_up(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text_sha256, keep_id, group_size``.

    The last two are those of the indexed text, null for a text the index does
    not hold.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256"))
    rows = rows.withColumn("bucket", _bucket(F.col("text_sha256"), index.buckets))
    slot = _slot(_digest_word(F.col("text_sha256"), 16), _digest_word(F.col("text_sha256"), 23),
                 F.col("seed"), F.size("slots"))
    found = (rows.join(index.table, "bucket", "left")
             .withColumn("found", F.get("slots", slot.cast("int"))))
    member = F.col("found.digest") == F.col("text_sha256")
    return found.select("doc_id", "text_sha256",
                        F.when(member, F.col("found.keep_id")).alias("keep_id"),
                        F.when(member, F.col("found.group_size")).alias("group_size"))


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the documents of one table by exact text.

    One row per document: ``doc_id``, ``keep_id`` (largest id of the documents
    with this text), ``group_size``, ``kept`` and ``text_sha256``.  Rows that
    repeat both id and text are copies of one document: all of them are marked
    kept or none.  A null id loses to any other.
    """
    found = look_up(docs, build_index(docs, id_col, text_col), id_col, text_col)
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def mark_duplicates(arrivals: DataFrame, history: DigestIndex, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Mark which newly arrived documents repeat the history or each other.

    Same columns as ``find_duplicates`` plus ``in_history``.  A text of the
    history keeps its historical winner, so every arrival with it goes; the
    others are grouped among themselves and the largest id stays.
    """
    found = look_up(arrivals, history, id_col, text_col)
    fresh = (found.where(F.col("group_size").isNull()).groupBy("text_sha256")
             .agg(F.max("doc_id").alias("fresh_id"), F.count(F.lit(1)).alias("fresh_size")))
    known = F.col("group_size").isNotNull()
    return found.join(fresh, "text_sha256", "left").select(
        "doc_id", F.when(known, F.col("keep_id")).otherwise(F.col("fresh_id")).alias("keep_id"),
        F.coalesce("group_size", "fresh_size").alias("group_size"),
        (~known & F.col("doc_id").eqNullSafe(F.col("fresh_id"))).alias("kept"), "text_sha256",
        known.alias("in_history"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for every distinct text, that with the largest id; all columns stay.

    Of rows that repeat both id and text, any one stays.
    """
    found = stored(find_duplicates(docs, id_col, text_col).where(F.col("group_size") > 1), "exact-duplicates")
    dropped = (found.where(~F.col("kept"))
               .select(F.col("doc_id").alias("dropped_id"), F.col("text_sha256").alias("dropped_sha256"))
               .distinct())
    left = docs.join(dropped, docs[id_col].eqNullSafe(dropped["dropped_id"])
                     & (text_digest(docs[text_col]) == dropped["dropped_sha256"]), "left_anti")
    repeated = found.where("kept").groupBy("text_sha256").count().where(F.col("count") > 1)
    if repeated.isEmpty():
        return left
    # Only now are whole rows shuffled: ids that repeat with the same text are a fault of the input.
    return (left.select(F.struct("*").alias("row"), text_digest(left[text_col]).alias("digest"))
            .dropDuplicates(["digest"]).select("row.*"))


# The same result by plain grouping, for DuckDB.
REFERENCE_SQL = """
WITH digests AS (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY text_sha256) AS kept,
       text_sha256
FROM digests
"""
