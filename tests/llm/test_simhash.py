from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.helpers import by_id, documents, with_clashing_columns
from wardline.llm import simhash
from wardline.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    words = text.lower().split(" ")
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def near_copies():
    """Made-up word lists: families of texts that differ in a word or two."""
    rng, rows = random.Random(3), []
    for family in range(12):
        words = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 5) for _ in range(400)]
        for _ in range(5):
            words[rng.randrange(400)] = "changed"
            rows.append((len(rows) + 1, " ".join(words)))
    return rows


def test_groups_match_comparing_all_pairs(spark):
    rows = near_copies()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in rows:  # spread the smallest id along the links until nothing changes
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    found = by_id(simhash.near_duplicates(documents(spark, rows)))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {
        i: (format(prints[i], "016x"), group[i]) for i in prints}
    assert len(set(group.values())) < len(rows)


def test_texts_without_words_are_linked(spark):
    rows = [(3, None), (4, ""), (5, " \n "), (6, "one"), (7, "ONE"), (8, "one two")]
    found = by_id(simhash.near_duplicates(documents(spark, rows)))
    assert {i: r["component_id"] for i, r in found.items()} == {3: 3, 4: 3, 5: 3, 6: 6, 7: 6, 8: 8}
    assert found[3]["fingerprint"] == "0" * 16


def test_long_text_is_hashed_whole():
    words = [f"w{i}" for i in range(simhash.HASHES_PER_STEP + 50)]
    assert simhash.simhash(" ".join(words).encode(), 3) % (1 << 64) == plain_fingerprint(" ".join(words))


def test_rows_that_stay_keep_all_their_columns(spark):
    docs = with_clashing_columns(documents(spark, [(1, "a b c d"), (2, "a b c d"), (3, "e f g")]))
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3]


def test_texts_that_share_an_id_or_have_none(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "something else"), (None, "no id"), (3, "no id"), (None, "x y z"), (None, "X y z")]
    left = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in left) == [
        (0, "no id"), (0, "x y z"), (1, "a b c d"), (2, "something else")]


def test_empty_table_and_odd_distance(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(documents(spark, []), max_bits=3)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (5, 4)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 31)} | {i: 100 for i in range(101, 120)}
