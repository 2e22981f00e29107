"""The bucketed sequence equals a single window per key, also for one very hot key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardline.operators.sequence import ordered_sequence


def made_up_rows(n=3000, seed=7):
    # Made-up stays: key 1 holds a third of the rows; dates repeat; some ends are null.
    rnd = random.Random(seed)
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(n):
        key = 1 if i % 3 == 0 else rnd.randint(2, 60)
        start = base + dt.timedelta(days=rnd.randint(0, 90))
        end = None if rnd.random() < 0.15 else start + dt.timedelta(days=rnd.randint(-2, 20))
        rows.append((key, i // 2, start, end))
    return rows


def test_matches_single_window(spark):
    df = spark.createDataFrame(made_up_rows(), "k long, id long, s date, e date")
    got = ordered_sequence(df, ["k"], "s", ["id", "e"], position="pos",
                           previous={"prev_e": "e"}, following={"next_s": "s"},
                           max_before={"max_e": F.coalesce(F.col("e"), F.lit("9999-12-31").cast("date"))})
    w = Window.partitionBy("k").orderBy("s", "id", F.col("e").asc_nulls_last())
    expected = df.select(
        "k", "id", "s", "e",
        F.row_number().over(w).alias("pos"),
        F.lag("e").over(w).alias("prev_e"),
        F.lead("s").over(w).alias("next_s"),
        F.max(F.coalesce(F.col("e"), F.lit("9999-12-31").cast("date")))
        .over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("max_e"))
    cols = ["k", "id", "s", "e", "pos", "prev_e", "next_s", "max_e"]
    def by_position(r):
        return (r.k, r.pos)

    assert sorted(got.select(*cols).collect(), key=by_position) == \
        sorted(expected.select(*cols).collect(), key=by_position)


def test_rows_are_partitioned_by_key_and_bucket(spark):
    import contextlib
    import io
    df = spark.createDataFrame(made_up_rows(300), "k long, id long, s date, e date")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        ordered_sequence(df, ["k"], "s", ["id"], position="pos").explain()
    plan = out.getvalue()
    assert "hashpartitioning(k#" in plan and "Python" not in plan and "CartesianProduct" not in plan


def test_copies_keep_their_own_positions(spark):
    from wardline.operators import sequence as S
    rows = made_up_rows(600)
    # Made-up repeats: one row copied many times, beyond one expansion chunk.
    rows = rows + [rows[0]] * 25 + [rows[5]] * 3
    df = spark.createDataFrame(rows, "k long, id long, s date, e date")
    old_chunk = S._COPY_CHUNK
    S._COPY_CHUNK = 7
    try:
        got = S.ordered_sequence_with_copies(
            df, ["k"], "s", ["id", "e"], position="pos", previous={"prev_e": "e"},
            following={"next_s": "s"},
            max_before={"max_e": F.coalesce(F.col("e"), F.lit("9999-12-31").cast("date"))})
        got_rows = sorted(got.select("k", "id", "s", "e", "pos", "prev_e", "next_s", "max_e").collect(),
                          key=lambda r: (r.k, r.pos))
    finally:
        S._COPY_CHUNK = old_chunk
    w = Window.partitionBy("k").orderBy("s", "id", F.col("e").asc_nulls_last())
    expected = df.select(
        "k", "id", "s", "e", F.row_number().over(w).alias("pos"), F.lag("e").over(w).alias("prev_e"),
        F.lead("s").over(w).alias("next_s"),
        F.max(F.coalesce(F.col("e"), F.lit("9999-12-31").cast("date")))
        .over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("max_e"))
    assert got_rows == sorted(expected.collect(), key=lambda r: (r.k, r.pos))
