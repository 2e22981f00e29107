"""Mix sources to target shares by entropy balancing.

Every document gets a rate: how often the mix takes it on average.  Of all
rates that give each source its target number of words, those wanted stay
closest to 1 in relative entropy, weighted by words:

    minimise  sum n_i (r_i ln r_i - r_i + 1)   subject to   sum of n_i r_i over source s = T_s

Its convex dual has one variable per source, and the rates are exponentially
tilted: r_i = exp(lambda_s).  A document belongs to one source, so the Hessian
is diagonal and Newton's method runs for all sources side by side, on totals
that were aggregated from the documents beforehand.

Rates become whole copies by carrying the rounding error from one document to
the next smaller one, in small groups of documents of one source.  The groups
split a large source over many tasks, and each ends within a few words of its
share.  A document that fills much of its source cannot be evened out by one
such group.  So the longest documents are settled first, and what they take too
much or too little is balanced again over all others of the source.  Everything
is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.storage import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 64
GROUP_DOCUMENTS = 200
# Documents with more than this part of their source's words are settled first; there are fewer than 1,000.
LONG_SHARE = 0.001
MAX_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, repeating, over the sources in code point order, null last.

    sources: one row per source.  Numbers them in one task, one short row each.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source", ((F.row_number().over(order) - 1) % cycle + 1).cast("double").alias("weight"))


def capped_targets(totals: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share all words over the sources by weight, no target above ``max_copies`` times its source.

    totals: ``source, source_size, weight``.  What a capped source cannot take
    goes to the others by weight until none is above its cap.  The result is
    min(cap, level * weight) for one common level.  Sources reach their cap in
    order of cap per weight, so running sums over that order find the level.
    """
    cap = F.col("source_size") * F.lit(float(max_copies))
    reached = Window.orderBy("full_at")
    everything = Window.partitionBy(F.lit(1))
    full = (totals.withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("taken_by_full", F.sum("cap").over(reached))
            .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(reached))
            .withColumn("all_words", F.sum("source_size").over(everything))
            .withColumn("is_full", F.col("taken_by_full") + F.col("full_at") * F.col("open_weight") <= F.col("all_words")))
    left = F.col("all_words") - F.coalesce(F.sum(F.when(F.col("is_full"), F.col("cap"))).over(everything), F.lit(0.0))
    weights = F.sum(F.when(~F.col("is_full"), F.col("weight"))).over(everything)
    return full.select("source", "source_size", "documents", F.when(F.col("is_full"), F.col("cap"))
                       .otherwise(F.least("cap", F.col("weight") * left / weights)).alias("target"))


def tilted_rate(size: Column, target: Column, max_copies: int = MAX_COPIES) -> Column:
    """exp(lambda) with lambda from Newton's method on target * lambda - size * (exp(lambda) - 1)."""
    target = F.least(target, size * F.lit(float(max_copies)))
    newton = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0),
                         lambda dual, _: dual + (target - size * F.exp(dual)) / (size * F.exp(dual)))
    return F.when((size > 0) & (target > 0), F.least(F.exp(newton), F.lit(float(max_copies)))).otherwise(F.lit(0.0))


def _copies(units: Column, rate: Column) -> Column:
    """Copies for each unit (``words``: words it adds per copy), carrying the error onwards.

    A unit gets its rate rounded down or up: up if the words still owed, its own
    part included, are at least half of what one more copy adds.
    """
    whole = F.floor(rate)
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<bigint>").alias("copies"))

    def step(state, unit):
        owed = state["owed"] + (rate - whole) * unit["words"]
        extra = F.when((rate > whole) & (unit["words"] > 0) & (owed * 2 >= unit["words"]), 1).otherwise(0)
        return F.struct((owed - extra * unit["words"]).alias("owed"),
                        F.concat(state["copies"], F.array(whole + extra)).alias("copies"))

    return F.aggregate(units, start, step, lambda state: state["copies"])


def _whole_copies(rated: DataFrame) -> DataFrame:
    """Copies for the documents of each ``part`` of a source: ``units`` and ``copies``, in the same order."""
    unit = F.struct("words", F.xxhash64("doc_id").alias("mixed"), "doc_id", "size", "repeats")
    return (rated.groupBy("source", "source_size", "target", "rate", "part")
            .agg(F.sort_array(F.collect_list(unit), asc=False).alias("units"))
            .withColumn("copies", _copies(F.col("units"), F.col("rate"))))


def mix(docs: DataFrame, weights: DataFrame | None = None, max_copies: int = MAX_COPIES,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How many copies of each document a mix takes whose size is that of ``docs``.

    weights: ``source, weight`` with a weight above zero for every source; by
    default ``cycled_weights``.  Returns one row per document: ``doc_id,
    source, size, source_size, target, copies, taken`` (words taken, repeats
    counted).  A null source is a source of its own.  Rows that agree in id,
    source and size get the same number of copies.  Documents without words are
    taken as often as their source's rate says, rounded down.  The result
    depends on the rows alone, not on their order or partitions.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    rows = stored(sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("repeats"))
                  .withColumn("words", F.col("size") * F.col("repeats")), "mix")
    totals = rows.groupBy("source").agg(F.sum("words").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    weights = (cycled_weights(totals.select("source")) if weights is None else weights).select(
        F.col("source").alias("weighted"), "weight")
    weighted = totals.join(weights, totals["source"].eqNullSafe(weights["weighted"])).drop("weighted")
    # Several steps below read the rates and the settled documents: one row per source, and few more.
    rates = stored(capped_targets(weighted, max_copies)
                   .withColumn("rate", tilted_rate(F.col("source_size"), F.col("target"), max_copies))
                   .withColumnRenamed("source", "rated"), "mix")
    group = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("documents") / GROUP_DOCUMENTS))
    is_long = F.col("words") > F.col("source_size") * LONG_SHARE
    rated = (rows.join(rates, rows["source"].eqNullSafe(rates["rated"])).drop("rated")
             .withColumn("part", F.when(is_long, -1).otherwise(group)))
    long = stored(_whole_copies(rated.where("part < 0")), "mix")
    settled = long.select(F.col("source").alias("settled"),
                          F.expr("aggregate(units, 0L, (n, u) -> n + u.words)").alias("long_words"),
                          F.expr("aggregate(zip_with(units, copies, (u, c) -> u.words * c), 0L, (n, w) -> n + w)").alias("long_taken"))
    open_words = F.col("source_size") - F.coalesce("long_words", F.lit(0))
    open_target = F.col("target") - F.coalesce("long_taken", F.lit(0))
    others = (rated.where("part >= 0").join(settled, rated["source"].eqNullSafe(settled["settled"]), "left")
              .withColumn("rate", tilted_rate(open_words, open_target, max_copies)))
    taken = (long.unionByName(_whole_copies(others))
             .select("source", "source_size", "target", F.explode(F.arrays_zip("units", "copies")).alias("pair"))
             .select("pair.units.doc_id", "source", "pair.units.size", "source_size", "target",
                     F.col("pair.copies").alias("copies"), "pair.units.repeats"))
    return (taken.withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, max_copies: int = MAX_COPIES,
                    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix`` takes it, all columns kept."""
    taken = (mix(docs, weights, max_copies, id_col, source_col, text_col).where(F.col("copies") > 0)
             .select(F.struct("doc_id", "source", "size").alias("taken_key"), "copies").distinct())
    key = F.struct(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                   word_count(F.col(text_col)).alias("size"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key"))
    return (rows.join(taken, F.col("row_key").eqNullSafe(F.col("taken_key")))
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"))
            .select("row.*"))
