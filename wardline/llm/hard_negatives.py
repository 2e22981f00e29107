"""Hard negatives for contrastive training: near misses of every anchor's positives.

For an anchor, a positive with score s asks for the best rows of other labels whose
score lies in a window below s.  The windows of one anchor overlap.  The upper
limits of its windows cut the scores into disjoint slots, and every row falls into
one slot at most.  Tasks keep the best k rows of each slot (a combiner, merged by
one shuffle), and a window's answer is found among the slots from its own upper
limit down: slots are disjoint, so their best rows stand in order one after the
other, and the first k of that suffix are the best of the window.

Anchors are a stated query set.  They are sent to the tasks in blocks of bounded size,
and each block is compared with all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.storage import stored

ANCHORS_PER_BLOCK = 16_384
ANCHORS_PER_STEP = 1024
ROWS_PER_STEP = 2048
LARGEST_SCORE = 1 << 56
EXACT = 2.0 ** 53  # floating-point numbers hold every integer below this
BEST = "anchor_id long, upper long, score long, id long"


def whole_vectors(vectors: pa.Array, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; shorter vectors are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    filled = np.zeros((len(lengths), width))
    filled[np.arange(width)[None, :] < lengths[:, None]] = values
    return filled


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``, held within ``LARGEST_SCORE``."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, width) < EXACT:
        return a @ b.T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)


class BestOfSlots:
    """The best ``k`` rows of each anchor and slot among the rows seen so far.

    lowest, highest: for every anchor the score range of each of its slots.
    """

    def __init__(self, lowest: np.ndarray, highest: np.ndarray, k: int):
        self.lowest, self.highest, self.k = lowest, highest, k
        none = np.zeros(0, dtype=np.int64)
        self.group, self.score, self.id = none, none, none
        # Score and id of the k-th row, once there are so many.
        self.last_score = np.full(lowest.size, -2 * LARGEST_SCORE)
        self.last_id = np.full(lowest.size, np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        """Take in the scores (anchors by rows) where ``fits``; equal scores go by smaller id."""
        anchors, slots = self.lowest.shape
        groups, found, rows = [self.group], [self.score], [self.id]
        for slot in range(slots):
            group = np.arange(anchors) * slots + slot
            least = np.maximum(self.lowest[:, slot], self.last_score[group])
            a, r = np.nonzero(fits & (scores >= least[:, None]) & (scores <= self.highest[:, slot, None]))
            s = scores[a, r].astype(np.int64)
            better = (s > self.last_score[group[a]]) | (ids[r] < self.last_id[group[a]])
            groups.append(group[a[better]])
            found.append(s[better])
            rows.append(ids[r[better]])
        group, score, row = np.concatenate(groups), np.concatenate(found), np.concatenate(rows)
        order = np.lexsort((row, -score, group))
        group, score, row = group[order], score[order], row[order]
        first = np.searchsorted(group, group)
        place = np.arange(len(group)) - first
        keep = place < self.k
        last = place == self.k - 1
        self.last_score[group[last]], self.last_id[group[last]] = score[last], row[last]
        self.group, self.score, self.id = group[keep], score[keep], row[keep]


def best_rows(rows: DataFrame, anchors: pa.Table, lowest: np.ndarray, highest: np.ndarray, k: int, same_label: bool,
              scale: int) -> DataFrame:
    """The best ``k`` rows with the anchor's label (or with another) for each anchor and slot.

    Returns ``anchor_id, upper, score, id``; a slot is named by its upper limit.
    """
    vectors = whole_vectors(anchors["vector"].combine_chunks(), scale)
    anchor_ids = anchors["id"].to_numpy()
    known = pc.unique(anchors["label"])
    labels = pc.index_in(anchors["label"], known).to_numpy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [slice(i, i + ANCHORS_PER_STEP) for i in range(0, len(anchor_ids), ANCHORS_PER_STEP)]
        best = [BestOfSlots(lowest[p], highest[p], k) for p in parts]
        step = 4 * k  # small at first: most rows are among the best at the beginning
        for batch in batches:
            ids, others = batch.column(0).to_numpy(), whole_vectors(batch.column(2), scale)
            codes = pc.fill_null(pc.index_in(batch.column(1), known), -1).to_numpy()
            start = 0
            while start < len(ids):
                some = slice(start, start + step)
                for part, tops in zip(parts, best):
                    fits = (labels[part, None] == codes[None, some]) == same_label
                    if same_label:
                        fits &= anchor_ids[part, None] != ids[None, some]
                    tops.add(products(vectors[part], others[some]), ids[some], fits)
                start, step = start + step, min(2 * step, ROWS_PER_STEP)
        for part, tops in zip(parts, best):
            slots = lowest.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor_ids[part][tops.group // slots]), pa.array(highest[part].ravel()[tops.group]),
                 pa.array(tops.score), pa.array(tops.id)], names=["anchor_id", "upper", "score", "id"])

    place = F.row_number().over(Window.partitionBy("anchor_id", "upper").orderBy(F.desc("score"), "id"))
    return rows.select("id", "label", "vector").mapInArrow(search, BEST).withColumn("place", place).where(F.col("place") <= k)


def slots_below(anchor_ids: np.ndarray, positives: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The score ranges of each anchor's slots, highest first; unused slots are empty ranges.

    positives: ``anchor_id`` with the limits ``lower`` and ``upper`` of each window.
    """
    row = np.searchsorted(anchor_ids, positives["anchor_id"].to_numpy())
    lower, upper = positives["lower"].to_numpy(), positives["upper"].to_numpy()
    order = np.lexsort((lower, -upper, row))
    row, lower, upper = row[order], lower[order], upper[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (upper[1:] != upper[:-1])
    row, lower, upper = row[new], lower[new], upper[new]
    slot = np.arange(len(row)) - np.searchsorted(row, row)
    shape = (len(anchor_ids), int(slot.max(initial=0)) + 1)
    lowest, highest = np.ones(shape, dtype=np.int64), np.zeros(shape, dtype=np.int64)
    # A slot ends above the next lower limit of the same anchor.
    below = np.full(len(row), -LARGEST_SCORE)
    same = row[1:] == row[:-1]
    below[:-1][same] = upper[1:][same] + 1
    lowest[row, slot], highest[row, slot] = np.maximum(lower, below), upper
    return lowest, highest


def _usable(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")))


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id",
                        label_col: str = "label", vector_col: str = "embedding",
                        anchors_per_block: int = ANCHORS_PER_BLOCK) -> DataFrame:
    """For each anchor and positive the best rows of other labels, a certain way below the positive.

    A score is the inner product of two vectors whose components were multiplied by
    ``scale`` and rounded down.  Higher scores come first, equal ones by smaller id.
    An anchor's positives are its best rows of the same label other than itself.
    A negative's score is between ``percent[0]`` and ``percent[1]`` percent of the
    positive's.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; a positive without negatives gives no row.

    Rows without an id or a label, and those whose vector is null or has a null or
    non-finite component, take no part.  Shorter vectors are filled up with zeros,
    and scores beyond 2^56 count as 2^56.  A row that is repeated counts each
    time; of anchors with one id only one is used.  Empty tables give no rows.
    """
    spark = rows.sparkSession
    rows = _usable(rows, id_col, label_col, vector_col)
    queries = stored(_usable(anchors, id_col, label_col, vector_col).groupBy("id")
                     .agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*"), "anchors")
    blocks = max(1, -(-queries.count() // anchors_per_block))
    found = []
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        everything = np.full((some.num_rows, 1), LARGEST_SCORE)
        own = stored(best_rows(rows, some, -everything, everything, positives, True, scale).where(F.col("score") >= 0).select(
            "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
            F.expr(f"(score * {percent[0]} + 99) div 100").alias("lower"), F.expr(f"score * {percent[1]} div 100").alias("upper")), "positives")
        lowest, highest = slots_below(some["id"].to_numpy(), own.select("anchor_id", "lower", "upper").toArrow())
        best = best_rows(rows, some, lowest, highest, negatives, False, scale)
        # At most k rows for each of a few slots: one short list per anchor.
        slots = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(
            F.struct((-F.col("score")).alias("order"), "id", F.col("upper").alias("slot")))).alias("best"))
        suffix = F.slice(F.filter("best", lambda row: row["slot"] <= F.col("upper")), 1, negatives)
        found.append(stored(own.join(slots, "anchor_id").select(
            "anchor_id", "positive_id", "positive_score",
            F.posexplode(F.filter(suffix, lambda row: -row["order"] >= F.col("lower"))).alias("at", "row"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.id").alias("negative_id"),
                    "positive_score", (-F.col("row.order")).alias("negative_score")), "hard-negatives"))
    return reduce(DataFrame.union, found)
