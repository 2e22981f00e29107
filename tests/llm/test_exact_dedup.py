from __future__ import annotations

import hashlib

import duckdb
import numpy as np
import pytest

from tests.conftest import tables_dir
from tests.llm.helpers import by_id, documents, with_clashing_columns
from tests.reference_sql import as_multiset, spark_rows
from wardline.llm import exact_dedup, queries

ROWS = [(1, "a"), (2, "a"), (3, "a "), (4, None), (5, ""), (6, "x" * 300_000), (7, "x" * 300_000), (8, "A")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_groups_match_plain_grouping(spark, folder):
    root = tables_dir(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
    expected = con.execute(exact_dedup.REFERENCE_SQL).fetchall()
    assert as_multiset(spark_rows(queries.exact_duplicate_groups(spark, root))) == as_multiset(expected)


def test_null_counts_as_empty_and_largest_id_stays(spark):
    found = by_id(exact_dedup.find_duplicates(documents(spark, ROWS)))
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in found.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True),
        6: (7, 2, False), 7: (7, 2, True), 8: (8, 1, True)}
    assert found[4]["text_sha256"] == hashlib.sha256(b"").hexdigest()


def test_rows_that_stay_keep_all_their_columns(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 5, 7, 8]


def test_repeated_rows_and_null_ids(spark):
    found = exact_dedup.find_duplicates(documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((r["doc_id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        (0, 1, True), (0, 3, False), (1, 3, True), (1, 3, True)]


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (None, "c"), (None, "c"), (None, None), (3, "")]
    docs = with_clashing_columns(documents(spark, rows))
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == [(0, "c"), (2, "a"), (2, "b"), (3, "")]


def test_empty_table(spark):
    assert exact_dedup.find_duplicates(documents(spark, [])).count() == 0
    assert exact_dedup.drop_duplicates(documents(spark, [])).count() == 0


def test_arrivals_are_held_against_the_history(spark):
    history = exact_dedup.build_index(documents(spark, [(1, "old"), (2, "older")]))
    arrivals = documents(spark, [(10, "old"), (11, "new"), (12, "new"), (13, "newer")])
    found = by_id(exact_dedup.mark_duplicates(arrivals, history))
    assert {i: (r["keep_id"], r["kept"], r["in_history"]) for i, r in found.items()} == {
        10: (1, False, True), 11: (12, False, False), 12: (12, True, False), 13: (13, True, False)}


@pytest.mark.parametrize("keys", [1, 2, 5, 9, 12])
def test_seeds_give_every_key_its_own_slot(keys):
    random = np.random.default_rng(keys)
    first, second = random.integers(0, 1 << 28, (2, 20, keys))
    seeds = exact_dedup.find_seeds(first, second)
    slots = (first + seeds[:, None] * second) % exact_dedup.PRIME % keys
    assert (np.sort(slots, axis=1) == np.arange(keys)).all()
