"""Judge URLs by a list of allowed and blocked hosts and paths.

A rule is a host and the beginning of a path.  It fits its host, all subdomains
and every path that starts with its own; the longest rule wins.  For each URL
the possible rules are its host's suffixes combined with its path's beginnings,
of the lengths that occur in the list.  A blocked Bloom filter of the listed
rules passes the few that may be listed, and an exact hash join on the rule
removes the false positives.

The filter has a fixed largest size, whatever the length of the list: beyond it
more candidates reach the join, but the result stays the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BLOCK_WORDS = 8  # 64-bit words: one cache line
BITS_PER_KEY = 6
BYTES_PER_RULE = 2
LARGEST_FILTER_BYTES = 32 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, ASCII lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key, and its ``BITS_PER_KEY`` bit positions in the block."""
    rest = hashes // np.uint64(blocks)
    spread = rest[:, None] * np.arange(1, 2 * BITS_PER_KEY, 2, dtype=np.uint64)[None, :]
    return (hashes % np.uint64(blocks)).astype(np.int64), ((spread >> np.uint64(17)) % np.uint64(64 * BLOCK_WORDS)).astype(np.int64)


def _hashes(keys: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(k.encode()) for k in keys], dtype=np.uint64)


class BlockedBloomFilter:
    """A Bloom filter in which all bits of a key lie in one small block."""

    def __init__(self, blocks: int, words: np.ndarray | None = None):
        self.blocks = blocks
        self.words = np.zeros(blocks * BLOCK_WORDS, dtype=np.uint64) if words is None else words

    def _places(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        block, bits = _block_and_bits(_hashes(keys), self.blocks)
        return block[:, None] * BLOCK_WORDS + bits // 64, np.uint64(1) << (bits % 64).astype(np.uint64)

    def may_contain(self, keys: list[str]) -> np.ndarray:
        if not keys:
            return np.zeros(0, dtype=bool)
        word, bit = self._places(keys)
        return ((self.words[word] & bit) != 0).all(axis=1)


def build_filter(rules: DataFrame, largest_bytes: int = LARGEST_FILTER_BYTES) -> BlockedBloomFilter:
    """The filter of all values of ``rules.rule``, built by Spark and collected as words with a bit set.

    Its size follows the number of rules up to ``largest_bytes``.
    """
    blocks = max(1, min(largest_bytes, rules.count() * BYTES_PER_RULE) // (8 * BLOCK_WORDS))
    empty = BlockedBloomFilter(blocks)

    def set_bits(batches):
        for batch in batches:
            word, bit = empty._places(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(word.ravel()), pa.array(bit.ravel().view(np.int64))],
                                             names=["word", "bits"])

    merged = (rules.select("rule").mapInArrow(set_bits, "word long, bits long")
              .groupBy("word").agg(F.expr("bit_or(bits)").alias("bits")).toArrow())
    empty.words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return empty


def possible_rules(host: str, path: str, lengths: list[int], most_labels: int) -> list[str]:
    """Host suffixes of up to ``most_labels`` labels with every beginning of the path of one of the ``lengths``."""
    labels = host.rsplit(".", most_labels)[-most_labels:]
    beginnings = [path[:n] for n in lengths if n <= len(path)]
    return [".".join(labels[i:]) + b for i in range(len(labels)) if host for b in beginnings]


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """The rule and the verdict for every row of ``pages``.

    rules: ``host, path, verdict``.  Of equal rules with different verdicts
    ``block`` wins.  A URL that no rule fits, a null one included, gets the
    verdict ``otherwise``.  Returns one row per page: ``page_id, host, path,
    rule`` (host and path written together) and ``verdict``.

    Each distinct URL is judged once, so one that fills much of the table costs
    no more than any other.
    """
    listed = (rules.where(F.col("host").isNotNull())
              .select(F.concat(F.translate("host", UPPER, LOWER), F.coalesce("path", F.lit(""))).alias("rule"),
                      F.length(F.coalesce("path", F.lit(""))).alias("path_length"), "verdict")
              .groupBy("rule", "path_length").agg(F.max_by("verdict", F.col("verdict") == "block").alias("verdict")))
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())
    # No listed host has more labels than this, so a page's host needs no longer suffixes, however long it is.
    host = F.expr("left(rule, length(rule) - path_length)")
    most_labels = listed.agg(F.max(F.size(F.split(host, r"\."))).alias("n")).first()["n"] or 1
    shared = pages.sparkSession.sparkContext.broadcast((build_filter(listed), lengths, most_labels))

    @arrow_udf("array<string>")
    def listed_perhaps(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        bloom, beginnings, labels = shared.value
        keys = [possible_rules(h, p, beginnings, labels) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        ends = np.cumsum([len(k) for k in keys])
        passed = bloom.may_contain([k for ks in keys for k in ks])
        return pa.array([[k for k, ok in zip(ks, passed[end - len(ks):end]) if ok] for ks, end in zip(keys, ends)],
                        pa.list_(pa.string()))

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = rows.select("host", "path").distinct()
    hits = (urls.select("host", "path", F.explode(listed_perhaps("host", "path")).alias("rule"))
            .join(listed, "rule")
            # The path must start with the rule's own path, not only spell the same string.
            .where(F.expr("endswith(rule, left(path, path_length))")
                   & F.expr("endswith(concat('.', host), concat('.', left(rule, length(rule) - path_length)))"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")))
    judged = hits.select(F.col("host").alias("h"), F.col("path").alias("p"), "best")
    return rows.join(judged, (rows["host"] == judged["h"]) & (rows["path"] == judged["p"]), "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
