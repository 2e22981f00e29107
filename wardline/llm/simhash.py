"""Near-duplicates by SimHash fingerprints and meet-in-the-middle ball hashing.

A fingerprint has 64 bits; a bit is set if it is set in over half of the
document's shingle hashes.  Two fingerprints at most r bits apart have a common
variant at most r/2 bits from each.  So every distinct fingerprint emits all
its variants within half the radius (65 of them for r = 2), the variants are
shuffled, and fingerprints that meet on one are linked.

Exact copies share a fingerprint and emit once, so a group on one variant never
has more members than there are variants, whatever the corpus looks like.
"""

from __future__ import annotations

from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.components import connected_components
from wardline.llm.storage import stored

HASH_SEED = 42
HASHES_PER_STEP = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of one text.

    ASCII letters are lower-cased and words are split at ASCII white space.
    Repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, dtype=np.int64)
    for start in range(0, total, HASHES_PER_STEP):
        part = words[start:start + HASHES_PER_STEP + width - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED)
                           for shingle in zip(*(part[i:] for i in range(width)))], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a long; a null text counts as empty."""

    @arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())], pa.int64())

    return of_texts(text)


def _flips(distance: int) -> list[int]:
    """Every 64-bit mask with at most ``distance`` bits set, as signed integers."""
    masks = chain.from_iterable(combinations(range(64), n) for n in range(distance + 1))
    values = [sum(1 << bit for bit in mask) for mask in masks]
    return [v - (1 << 64) if v >> 63 else v for v in values]


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) at most ``max_bits`` apart.

    Fingerprints that meet on a variant are all within ``max_bits`` of each
    other, so linking them to the smallest one keeps every component whole
    without writing out all pairs.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both sides emit variants within half of it")
    flips = F.array(*[F.lit(v) for v in _flips(max_bits // 2)])
    variants = (prints.select("fingerprint", F.posexplode(flips).alias("flip", "mask"))
                .select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
                        F.col("flip").cast("short").alias("flip")))
    # The flip's number is shuffled instead of the fingerprint: it compresses, and gives it back.
    met = (variants.repartition("variant")
           .withColumn("fingerprint", F.col("variant").bitwiseXOR(F.get(flips, F.col("flip"))))
           .withColumn("lowest", F.min("fingerprint").over(Window.partitionBy("variant"))))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("lowest")))
    return (met.where((F.col("fingerprint") != F.col("lowest")) & (apart <= max_bits))
            .select("fingerprint", "lowest").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group; a document without links
    forms its own.  Documents without words share fingerprint zero and are
    linked like any others.  An empty table gives no rows.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"),
                                fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(linked_fingerprints(distinct, max_bits))
    members = roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = members.join(distinct, members["node"] == distinct["fingerprint"]).select("node", "root", "first_id")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = linked.join(lowest, "root").select(F.col("node").alias("fingerprint"), "component_id")
    classes = (distinct.join(component, "fingerprint", "left")
               .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(classes, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that come first, by id, in their group; all columns stay.

    Different texts may share an id or have none (which comes first): they are
    told apart by a hash.  Rows that repeat both id and text stay or go together.
    """
    def key(text: Column) -> Column:
        return F.struct(docs[id_col].alias("id"), F.xxhash64(text).alias("text"))

    keyed = docs.select(key(docs[text_col]).alias("key"), docs[text_col].alias("text"))
    groups = near_duplicates(keyed, shingle_words, max_bits, "key", "text")
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("dropped_key"))
    return docs.join(dropped, key(docs[text_col]) == dropped["dropped_key"], "left_anti")
