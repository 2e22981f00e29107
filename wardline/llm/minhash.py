"""Near-duplicates by word shingles, found with bottom-k sketches.

One hash function orders all shingles.  A document's sketch is its k smallest
hashes, so a document with at most k shingles is its own sketch.

1. Documents with equal shingle sets become one.
2. Similar sets share most of their retained values.  Sets most of whose values no
   other set retains have no similar one and are done.
3. Inverted lists map retained values to the other sets.  With s values of which c must
   be shared, any s - c + 1 of them include a shared one if all sets take them in the
   same order, so a set is listed under those few that the fewest sets retain.
4. Every list is compared with its most typical member only: by the bottom-k sketch
   of their union, then by the full sets.  That joins the many versions of one text
   without writing out their pairs.
5. Lists whose members are still in different groups are drawn up anew from the full
   sets, where c is exact.  Members outside a list's largest group first try a few of
   the others, which joins nearly all that belong together.  Then members that are still
   in different groups are compared, every one of them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.components import connected_components
from wardline.llm.storage import stored

SKETCH_VALUES = 64
# Chance that two sets exactly as similar as asked for share too few retained values.
MISSED = 1e-9
# Members of a list that one outside its largest group tries first.
FIRST_TRIES = 64


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles.

    ASCII letters are lower-cased and words are split at ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words has none.
    """
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in text.lower().split()], dtype=np.uint64)
    if not len(words):
        return np.zeros(0, dtype=np.int64)
    width = min(shingle_words, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = (total ^ words[i:i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return np.unique(total.view(np.int64))


@cache
def shared_values(size: int, percent: int) -> int:
    """How many of ``size`` retained values two similar sets share, but for a chance of ``MISSED``."""
    similarity, missed = percent / 100, 0.0
    for shared in range(size + 1):
        missed += comb(size, shared) * similarity ** shared * (1 - similarity) ** (size - shared)
        if missed > MISSED:
            return max(1, shared)
    return size


def shared_retained(n_shingles: Column, percent: int) -> Column:
    """How many retained values a set of this size shares with any similar one."""
    exact = F.ceil(n_shingles * percent / 100)
    return F.when(n_shingles * 100 <= SKETCH_VALUES * percent, exact).otherwise(F.lit(shared_values(SKETCH_VALUES, percent)))


def sketched(text: Column, shingle_words: int) -> Column:
    """``struct<n_shingles, set_id, sketch>``; equal shingle sets have the same ``set_id``."""

    @arrow_udf("struct<n_shingles: long, set_id: binary, sketch: array<long>>")
    def of_texts(texts: pa.Array) -> pa.Array:
        sets = [shingle_hashes(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())]
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
             pa.array([s[:SKETCH_VALUES] for s in sets], pa.list_(pa.int64()))], names=["n_shingles", "set_id", "sketch"])

    return of_texts(text)


def inverted_lists(sets: DataFrame, shared: Column) -> DataFrame:
    """List each set under the values that lead to all sets sharing ``shared`` values with it.

    sets: ``node, size, values``.  Returns ``value, node, size, at, met``: ``at`` is the
    value's position in the common order, ``met`` the number of the set's values that
    other sets hold.  Sets with too few of these are on no list, nor are values of one set.
    """
    held = sets.select("node", F.explode("values").alias("value"))
    counts = held.groupBy("value").count().where(F.col("count") > 1)
    ordered = F.array_sort(F.collect_list(F.struct("count", "value")))
    met = held.join(counts, "value").groupBy("node").agg(ordered.alias("met"))  # at most one set's values
    own = sets.select("node", "size", F.size("values").alias("all"), shared.alias("shared")).join(met, "node")
    alone = F.col("all") - F.size("met")  # values of no other set come first in the order
    return (own.where(F.size("met") >= F.col("shared"))
            .select("node", "size", F.size("met").alias("n_met"), alone.alias("alone"),
                    F.posexplode(F.slice("met", F.lit(1), (F.size("met") - F.col("shared") + 1).cast("int"))).alias("at", "entry"))
            .select("entry.value", "node", "size", (F.col("at") + F.col("alone") + 1).alias("at"), F.col("n_met").alias("met")))


def _both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add size and values of both sets to each pair."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("size").alias(f"{side}_size"), F.col("values").alias(f"{side}_values")), side)
    return pairs


def may_be_similar(percent: int) -> Column:
    """Judge a pair by the bottom-k sketch of its union, made from both sketches."""

    @arrow_udf("boolean")
    def judge(ones: pa.Array, others: pa.Array, sizes: pa.Array, other_sizes: pa.Array) -> pa.Array:
        out = []
        for a, b, n, m in zip(ones, others, sizes.to_pylist(), other_sizes.to_pylist()):
            both, times = np.unique(np.concatenate([a.values.to_numpy(), b.values.to_numpy()]), return_counts=True)
            if max(n, m) <= SKETCH_VALUES:  # nothing is estimated
                out.append(100 * int((times == 2).sum()) >= percent * len(both))
            else:
                out.append(int((times[:SKETCH_VALUES] == 2).sum()) >= shared_values(SKETCH_VALUES, percent))
        return pa.array(out, pa.bool_())

    near_in_size = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent
    return near_in_size & judge("a_values", "b_values", "a_size", "b_size")


def verified(pairs: DataFrame, sketches: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a, b``) that pass the estimate and whose full sets are similar enough."""
    likely = stored(_both(pairs, sketches).where(may_be_similar(percent)).select("a", "b"), "likely-pairs")
    common = F.size(F.array_intersect("a_values", "b_values"))
    return stored(_both(likely, full).where(100 * common >= percent * (F.col("a_size") + F.col("b_size") - common))
                  .select("a", "b"), "similar-pairs")


def pairs_between_groups(lists: DataFrame, groups: DataFrame, percent: int, tries: int | None = None) -> DataFrame:
    """Pairs on one list (``a, b``) that are in different groups and can be similar by their sizes and positions.

    Members of a list's largest group are not compared with each other.  With ``tries``
    each of the others meets about so many members only, drawn by hash.
    """
    placed = stored(lists.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed-lists")
    largest = (placed.groupBy("value", "root").count().groupBy("value")
               .agg(F.max(F.struct("count", "root"))["root"].alias("largest"), F.count("root").alias("roots"), F.sum("count").alias("n"))
               .where(F.col("roots") > 1).drop("roots"))
    draws = F.ceil(F.col("n") / tries) if tries else F.lit(1)
    members = placed.join(largest, "value").withColumn("draw", F.pmod(F.xxhash64("node"), draws))
    probes = members.where(F.col("root") != F.col("largest")).select(
        "value", F.pmod(F.xxhash64("value", "node"), draws).alias("draw"), *[F.col(c).alias(f"a_{c}") for c in ("node", "root", "size", "at")])
    once = (F.col("root") == F.col("largest")) | (F.col("node") < F.col("a_node")) | F.lit(bool(tries))
    still = F.least(F.col("size") - F.col("at"), F.col("a_size") - F.col("a_at")) + 1  # values that can still be shared
    enough = still * (100 + percent) >= (F.col("size") + F.col("a_size")) * percent
    return (probes.join(members, ["value", "draw"]).where((F.col("root") != F.col("a_root")) & once & enough)
            .select(F.least("node", "a_node").alias("a"), F.greatest("node", "a_node").alias("b")).distinct())


def similar_sets(sketches: DataFrame, full_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The group of every set that is similar to another: ``node, root``.

    sketches: ``node, size, values``; ``full_sets`` gives the same with all values for a table of nodes.
    """
    lists = stored(inverted_lists(sketches, shared_retained(F.col("size"), percent)), "inverted-lists")
    typical = (lists.groupBy("value").agg(F.max(F.struct("met", "node"))["node"].alias("b"), F.count("node").alias("n"))
               .where(F.col("n") > 1).drop("n"))
    stars = stored(lists.join(typical, "value").select("value", F.col("node").alias("a"), "b"), "stars")
    full = stored(full_sets(stars.select(F.col("a").alias("node")).distinct()), "full-sets")
    links = verified(stars.where(F.col("a") != F.col("b")).select("a", "b").distinct(), sketches, full, percent)
    groups = connected_components(links)
    placed = stars.join(groups, stars["a"] == groups["node"], "left").select("value", "a", F.coalesce("root", "a").alias("root"))
    several = placed.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where(F.col("low") != F.col("high"))
    undecided = placed.join(several, "value", "left_semi").select(F.col("a").alias("node")).distinct()
    exact = stored(inverted_lists(full.join(undecided, "node", "left_semi"), F.ceil(F.col("size") * percent / 100)), "exact-lists")
    tried = stored(pairs_between_groups(exact, groups, percent, FIRST_TRIES), "first-tries")
    links = links.union(verified(tried, sketches, full, percent))
    rest = pairs_between_groups(exact, connected_components(links), percent).join(tried, ["a", "b"], "left_anti")
    return connected_components(links.union(verified(stored(rest, "pairs-between-groups"), sketches, full, percent)))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Two documents are linked if their sets have at least ``percent`` of their union
    in common.  Returns one row per document: ``doc_id``, ``n_shingles`` (size of
    its set), ``component_id`` (the smallest id of its group) and ``kept`` (whether
    that is its own).

    A null, empty or blank text has no shingles and is linked with nothing.  Rows
    that repeat a text are linked, and so are all rows with one id.  A null id comes
    last in its group.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    rows = stored(texts.select("doc_id", "text_hash", sketched(F.col("text"), shingle_words).alias("s"))
                  .select("doc_id", "text_hash", "s.*"), "sketches")
    # Sets are numbered when they are written, so the numbers stay.
    sets = stored(rows.where(F.col("n_shingles") > 0).dropDuplicates(["set_id"])
                  .select(F.monotonically_increasing_id().alias("node"), "set_id", "text_hash", F.col("n_shingles").alias("size"),
                          F.col("sketch").alias("values")), "shingle-sets")

    @arrow_udf("array<long>")
    def all_hashes(column: pa.Array) -> pa.Array:
        return pa.array([shingle_hashes(t.as_py(), shingle_words) for t in column.cast(pa.binary())], pa.list_(pa.int64()))

    def full_sets(nodes: DataFrame) -> DataFrame:
        """Whole sets, made again from one text each."""
        wanted = sets.join(nodes, "node", "left_semi").select("node", "size", "text_hash")
        return texts.join(wanted, "text_hash").dropDuplicates(["node"]).select("node", "size", all_hashes("text").alias("values"))

    groups = similar_sets(sets.select("node", "size", "values"), full_sets, percent)
    firsts = rows.where(F.col("n_shingles") > 0).groupBy("set_id").agg(F.min("doc_id").alias("first"))
    placed = stored(sets.select("set_id", "node").join(firsts, "set_id").join(groups, "node", "left")
                    .select("set_id", "first", F.coalesce("root", "node").alias("root")), "set-groups")
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = placed.join(lowest, "root").select("set_id", "component_id")
    found = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
