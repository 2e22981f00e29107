from __future__ import annotations

import random
import re

import pytest

from tests.llm.helpers import by_id, documents, with_clashing_columns
from wardline.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_overlap(text, items, window=13):
    words, hit, found = WORD.findall((text or "").translate(ASCII_LOWER)), set(), set()
    for item, passage in items:
        wanted = WORD.findall((passage or "").translate(ASCII_LOWER))
        for start in range(max(1, len(wanted) - window + 1) if wanted else 0):
            part = wanted[start:start + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def texts_of_few_words():
    """Made-up texts over a tiny vocabulary, so that windows overlap, repeat and nearly match."""
    rng = random.Random(5)
    items = [(i, " ".join(rng.choice(["a", "b", "é"]) for _ in range(n))) for i, n in enumerate([3, 5, 13, 14, 20, 30])]
    docs = [" ".join(rng.choice(["a", "B", "é"]) for _ in range(rng.randint(0, 80))) for _ in range(40)]
    docs += [f"x y {t.upper()}, z" for _, t in items] + [None, "", "?!", "word " * 5000 + items[4][1]]
    return items, list(enumerate(docs))


@pytest.mark.parametrize("pass_words", [decontaminate.PASS_WORDS, 10])
def test_hits_match_comparing_every_position(spark, pass_words):
    items, docs = texts_of_few_words()
    benchmark = spark.createDataFrame(items + [(7, None), (8, "")], "item_id long, text string")
    found = by_id(decontaminate.benchmark_overlap(documents(spark, docs), benchmark, pass_words=pass_words))
    for doc_id, text in docs:
        row = found[doc_id]
        n_words, n_hit, hit_items = plain_overlap(text, items)
        assert (row["n_words"], row["n_hit"], row["items"]) == (n_words, n_hit, hit_items)
        assert row["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)


def test_text_that_ends_in_the_shorter_of_two_items(spark):
    items = [(1, "hello world"), (2, "hello world and all of the people who live on it")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, [(1, "word " * 98 + "hello world")])
    row = decontaminate.benchmark_overlap(docs, benchmark).first()
    assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == (100, 2, ["1"], False)
    assert decontaminate.drop_contaminated(docs, benchmark).count() == 1


def test_clean_rows_keep_all_their_columns(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = with_clashing_columns(documents(spark, [(1, passage), (2, "clean"), (3, None), (4, passage + " x" * 500)]))
    for pass_words in (decontaminate.PASS_WORDS, 3):
        left = decontaminate.drop_contaminated(docs, benchmark, pass_words=pass_words)
        assert left.columns == docs.columns
        assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 4]


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    row = decontaminate.benchmark_overlap(documents(spark, [(1, "two words")]), nothing).first()
    assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == (2, 0, [], False)
    assert decontaminate.drop_contaminated(documents(spark, [(1, "a")]), nothing).count() == 1
    assert decontaminate.benchmark_overlap(documents(spark, []), nothing).count() == 0
