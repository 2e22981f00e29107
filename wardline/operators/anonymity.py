"""Coarsen patient records until every released combination is shared by at least k patients.

Records are points in three dimensions: birth date, gender and postcode.  As in the
Mondrian method, the space is cut in two between two values of one column, again and again,
as long as both sides keep k records.  What is left are boxes that can't be cut any more.

Equal combinations are counted once.  Large boxes are cut by Spark, all at the same time,
near the median of a column.  With more than 6k distinct combinations such a cut always
exists: if less than k lay on either side of the median value in all three columns, all
but 6k combinations would be one and the same.  A box that fits one task is finished there.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.patients import dedup_patients
from wardline.session import checkpoint_root

COLUMNS = ["birth", "gender", "postcode"]
RANGES = "birth_from date, birth_to date, gender_from string, gender_to string, postcode_from string, postcode_to string"
TASK_COMBINATIONS = 50_000
# Up to this many rows (some 1 MB in memory) are sent to every task, so that what they are joined with needn't be shuffled.
ROWS_TO_BROADCAST = 10_000


def finest_boxes(places: np.ndarray, counts: np.ndarray, k: int) -> list[np.ndarray]:
    """Cut points (rows of ``places``) into groups of at least ``k`` records until no cut is left.

    The most even cut of all columns is taken each time.
    """
    done, open_ = [], [np.arange(len(places))]
    while open_:
        rows = open_.pop()
        best = None
        for column in range(places.shape[1]):
            order = rows[np.argsort(places[rows, column], kind="stable")]
            value, below = places[order, column], np.cumsum(counts[order])
            smaller = np.minimum(below, below[-1] - below)
            smaller[:-1][value[1:] == value[:-1]] = 0
            at = int(smaller.argmax())
            if smaller[at] >= k and (best is None or smaller[at] > best[0]):
                best = smaller[at], order[:at + 1], order[at + 1:]
        if best:
            open_ += best[1:]
        else:
            done.append(rows)
    return done


def _numbered(values: DataFrame, column: str) -> DataFrame:
    """Distinct values with numbers in code-point order, marked for broadcast if they are few."""
    numbers = values.select(column).distinct().orderBy(column).select(column, F.monotonically_increasing_id().alias(f"{column}_at")).checkpoint()
    return F.broadcast(numbers) if numbers.count() <= ROWS_TO_BROADCAST else numbers


def _cut_large_boxes(points: DataFrame, k: int, task_combinations: int) -> DataFrame:
    """Cut every box with more than ``task_combinations`` combinations in two until there are none.

    The points stay where they are: the cuts, one for each large box, are sent to them.
    """
    places = [f"{c}_at" for c in COLUMNS]
    while True:
        large = (points.groupBy("box").agg(F.count(F.lit(1)).alias("points"), F.sum("n").alias("all"),
                                           *[F.percentile_approx(p, 0.5).alias(f"mid_{p}") for p in places])
                 .where(F.col("points") > task_combinations).drop("points").checkpoint())
        boxes = large.count()
        if not boxes:
            return points
        few = boxes <= ROWS_TO_BROADCAST
        # Of the value in the middle, a cut before it and one behind it are tried.
        cuts = [(p, edge) for p in places for edge in (0, 1)]
        below = [F.sum(F.when(F.col(p) < F.col(f"mid_{p}") + edge, F.col("n")).otherwise(0)) for p, edge in cuts]
        sides = points.join(F.broadcast(large) if few else large, "box").groupBy("box", "all", *[f"mid_{p}" for p in places]).agg(*[b.alias(f"below_{i}") for i, b in enumerate(below)])
        options = [F.struct(F.least(f"below_{i}", F.col("all") - F.col(f"below_{i}")).alias("smaller"), F.lit(p).alias("place"),
                            (F.col(f"mid_{p}") + edge).alias("edge")) for i, (p, edge) in enumerate(cuts)]
        chosen = sides.select("box", F.greatest(*options).alias("cut")).where(F.col("cut.smaller") >= k)
        here = reduce(lambda other, p: F.when(F.col("cut.place") == p, F.col(p)).otherwise(other), places, F.lit(None).cast("long"))
        side = F.when(F.col("cut").isNull(), 0).when(here < F.col("cut.edge"), 1).otherwise(2)
        points = points.join(F.broadcast(chosen) if few else chosen, "box", "left").withColumn("box", F.col("box") * 3 + side).drop("cut").checkpoint()


def k_anonymous_ranges(people: DataFrame, k: int, task_combinations: int = TASK_COMBINATIONS) -> DataFrame:
    """The ranges of every distinct combination of ``birth, gender, postcode`` in ``people``."""
    points = people.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    points = points.withColumn("birth_at", F.unix_date("birth").cast("long"))
    for column in ("gender", "postcode"):
        points = points.join(_numbered(people, column), column)
    points = points.withColumn("box", F.lit(1).cast("decimal(38,0)")).checkpoint()
    points = _cut_large_boxes(points, k, max(task_combinations, 6 * k + 1))

    def finish(box: pd.DataFrame) -> pd.DataFrame:
        places = box[[f"{c}_at" for c in COLUMNS]].to_numpy()
        groups = finest_boxes(places, box["n"].to_numpy(), k)
        sizes = [len(rows) for rows in groups]
        rows, group = np.concatenate(groups), np.repeat(np.arange(len(groups)), sizes)
        ends = np.cumsum(sizes)
        out = box[COLUMNS].iloc[rows].reset_index(drop=True)
        for i, column in enumerate(COLUMNS):
            # Sorted by place within each group, its first and last rows hold the ends of the range.
            ordered = box[column].to_numpy()[rows[np.lexsort((places[rows, i], group))]]
            out[f"{column}_from"], out[f"{column}_to"] = ordered[ends - sizes][group], ordered[ends - 1][group]
        return out

    return points.groupBy("box").applyInPandas(finish, f"birth date, gender string, postcode string, {RANGES}")


def k_anonymous_release(patients: DataFrame, admissions: DataFrame, k: int = 10,
                        task_combinations: int = TASK_COMBINATIONS) -> DataFrame:
    """One row per patient: ranges that hold birth date, gender and postcode, and the number of admissions.

    Of records that share a national number the one with the lowest id counts.  A
    null postcode or gender counts as empty; records without a birth date can't be
    placed and are left out.  With fewer than ``k`` records nothing is released.
    """
    checkpoint_root(patients.sparkSession)
    people = dedup_patients(patients).where(F.col("date_of_birth").isNotNull()).select(
        "patient_id", F.col("date_of_birth").alias("birth"), F.coalesce("gender", F.lit("")).alias("gender"),
        F.coalesce("postcode", F.lit("")).alias("postcode")).checkpoint()
    stays = admissions.select("patient_id", "admission_id").distinct().groupBy("patient_id").agg(F.count("admission_id").alias("admissions"))
    enough = people.agg((F.count(F.lit(1)) >= k).alias("enough")).scalar()
    # The stays come first: their rows are narrower than those with ranges.
    return (people.where(enough).join(stays, "patient_id", "left").join(k_anonymous_ranges(people, k, task_combinations), COLUMNS)
            .select("birth_from", "birth_to", "gender_from", "gender_to", "postcode_from", "postcode_to",
                    F.coalesce("admissions", F.lit(0).cast("long")).alias("admissions")))
