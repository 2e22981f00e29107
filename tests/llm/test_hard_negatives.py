from __future__ import annotations

import math
import random

import pytest

from wardline.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label string, score string, upper string"


def plain_search(rows, anchors, positives, negatives, low, high, scale):
    usable = [(i, [math.floor(scale * x) for x in v], label) for i, v, label, *_ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, vector, label in usable:
        if i not in anchors:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, v, other in usable)
        for s, positive, _ in [r for r in ranked if r[2] == label and r[1] != i][:positives]:
            window = [r for r in ranked if r[2] != label and low * -s <= 100 * -r[0] <= high * -s][:negatives]
            out += [(i, positive, at + 1, r[1], -s, -r[0]) for at, r in enumerate(window)]
    return sorted(out)


def vectors(n=300):
    """Made-up vectors near a few directions; a tenth are one vector, so scores tie."""
    rng = random.Random(2)
    rows = []
    for i in range(n):
        v = [0.5, 0.25, 0.1, 0.0] if i % 10 == 0 else [rng.random() for _ in range(4)]
        rows.append((i, v, rng.choice("abc"), "mine", "mine"))
    return rows


@pytest.mark.parametrize("per_block", [1000, 7])
def test_windows_match_sorting_all_rows(spark, per_block):
    odd = [(900, None, "a", "", ""), (901, [1.0, None, 0.0, 0.0], "a", "", ""), (902, [float("nan")] * 4, "b", "", ""),
           (903, [float("inf"), 0.0, 0.0, 0.0], "b", "", ""), (904, [0.9] * 4, None, "", ""), (905, [0.9, 0.9], "c", "", ""), (906, [], "c", "", "")]
    rows = vectors() + odd
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    anchors = {i for i, *_ in rows if i % 15 == 0 or i >= 900}
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id % 15 = 0 or vec_id >= 900"), 3, 4, scale=64, anchors_per_block=per_block)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, anchors, 3, 4, 30, 90, 64)


def test_large_components_stay_exact(spark):
    rows = [(0, [3e7, 1.0], "a", "", ""), (1, [3e7, 2.0], "a", "", ""), (2, [2e7, 1.0], "b", "", ""), (3, [2e7, 3.0], "b", "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id = 0"), scale=2)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, {0}, 5, 10, 30, 90, 2)


def test_empty_tables(spark):
    table = spark.createDataFrame(vectors(5), SCHEMA)
    none = table.where("false")
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0
    assert hard_negatives.mine_hard_negatives(table, none).count() == 0
