"""The whole pipeline on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.helpers import SCHEMA

PASSAGE = "the first boat of the morning carries thirteen heavy boxes over the bar"


def text(alphabet: str, seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(words))


def test_every_stage_takes_effect(spark, scratch):
    latin, greek = "abcdefghij", "αβγδεζηθικ"
    rows = [(i, text(latin, i), "one", "a") for i in range(20)] + [(i, text(greek, i), "two", "b") for i in range(20, 40)]
    rows += [(40, text(latin, 1), "one", "a"),  # repeats document 1
             (41, text(latin, 2).upper(), "one", "a"),  # document 2 but for case
             (42, f"{text(latin, 42)} {PASSAGE}", "one", "a"),
             (43, text(greek, 43), None, "b"), (44, text(greek, 44), "one", "b"),  # no language, and a wrong one
             (45, "12 34", "one", "a"), (46, None, "two", "b")]
    spark.createDataFrame([(*row, None) for row in rows], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("x", PASSAGE)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    gone = [{45, 46}, {1}, {41}, {42}]
    left = {row[0] for row in rows}
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, gone):
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns, name
        left -= dropped
        assert {r["doc_id"] for r in after.collect()} == left, name
        docs = spark.createDataFrame(after.collect(), SCHEMA)
    assert {r["doc_id"]: r["lang"] for r in docs.collect()} == {i: "two" if 20 <= i < 40 or i > 42 else "one" for i in left}
    mixed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in mixed} <= left and {r["source"] for r in mixed} == {"a", "b"}
