"""A key holding a third of all rows is spread over many tasks, and repeats are combined early."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from wardline.operators.sequence import ordered_sequence, ordered_sequence_with_copies


def hot_key_rows(n=30000):
    # Made-up stays: patient 1 holds a third of the rows, spread over 90 days.
    base = dt.date(2024, 1, 1)
    return [(1 if i % 3 == 0 else 2 + i % 997, i, base + dt.timedelta(days=i % 90)) for i in range(n)]


def test_hot_key_is_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(hot_key_rows(), "k long, id long, s date")
        seq = ordered_sequence(df, ["k"], "s", ["id"], position="pos")
        sizes = [r["n"] for r in seq.groupBy(F.spark_partition_id().alias("p"))
                 .agg(F.count(F.lit(1)).alias("n")).collect()]
        assert len(sizes) > 4
        assert max(sizes) < 0.2 * sum(sizes)
        hot = seq.where("k = 1").agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first()
        assert tuple(hot) == (1, 10000, 10000)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_repeats_are_combined_before_the_shuffle(spark):
    # Made-up table of one row repeated many times.
    df = spark.createDataFrame([(1, 7, dt.date(2024, 1, 1))] * 500, "k long, id long, s date")
    seq = ordered_sequence_with_copies(df, ["k"], "s", ["id"], position="pos")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        seq.explain()
    plan = out.getvalue()
    assert "functions=[partial_count(1)]" in plan
    assert sorted(r.pos for r in seq.collect()) == list(range(1, 501))
