from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.llm.helpers import documents, with_clashing_columns
from wardline.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def plain_targets(sizes: dict, cycle=3, most=3):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % cycle + 1 for i, s in enumerate(order)}
    capped = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        open_weight = sum(w for s, w in weight.items() if s not in capped)
        targets = {s: most * sizes[s] if s in capped else rest * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in capped and targets[s] > most * sizes[s]}
        if not above:
            return targets
        capped |= above


def uneven_sources():
    """Made-up texts: sources of very different sizes, one without a name and one without words."""
    rng, rows = random.Random(1), []
    for source, count in [("a", 900), ("b", 40), ("c", 60), ("é", 80), (None, 50), ("z", 3)]:
        for _ in range(count):
            rows.append((len(rows), "w " * int(rng.paretovariate(1.2) * 20 % 3000), source))
    return rows + [(len(rows) + i, None, "none") for i in range(3)]


def test_sources_reach_their_targets(spark):
    rows = uneven_sources()
    found = mixing.mix(documents(spark, rows, SCHEMA)).collect()
    assert sorted(r["doc_id"] for r in found) == [r[0] for r in rows]
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
    assert target == pytest.approx(plain_targets(sizes))
    assert all(r["source_size"] == sizes[r["source"]] for r in found)
    for source in sizes:
        assert taken[source] == pytest.approx(target[source], rel=0.02, abs=30)


def test_a_document_that_fills_most_of_its_source_is_evened_out(spark):
    rows = [(i, "w " * 20, "ab"[i % 2]) for i in range(2400)] + [(5000, "w " * 40_000, "a"), (5001, "w " * 40_000, "b")]
    found = mixing.mix(documents(spark, rows, SCHEMA)).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    for source, *words in found:
        assert words[0] == pytest.approx(words[1], rel=0.005)


def test_same_result_for_other_partitions(spark):
    docs = documents(spark, uneven_sources(), SCHEMA)
    assert sorted(mixing.mix(docs).collect(), key=str) == sorted(mixing.mix(docs.repartition(7).sort("text")).collect(), key=str)


def test_mixed_rows_repeat_and_keep_their_columns(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, "d", None), (3, None, "y")]
    docs = with_clashing_columns(documents(spark, rows, SCHEMA))
    copies = {(r["doc_id"], r["copies"]) for r in mixing.mix(docs).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = [r["doc_id"] for r in mixed.collect()]
    assert all(found.count(i) == n * sum(r[0] == i for r in rows) for i, n in copies)


def test_given_weights_and_empty_table(spark):
    docs = documents(spark, [(i, "w w", "ab"[i % 2]) for i in range(400)], SCHEMA)
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    taken = {r["source"]: r["words"] for r in mixing.mix(docs, weights).groupBy("source").agg({"taken": "sum"}).toDF("source", "words").collect()}
    assert taken == {"a": 600, "b": 200}
    assert mixing.mix(documents(spark, [], SCHEMA)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = mixing.mixed_documents(documents(spark, [(1, "a", "x")], SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
