from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.helpers import by_id, documents, with_clashing_columns
from wardline.llm import minhash


def plain_groups(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[a:a + width]) for a in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:  # spread the smallest id along the links until nothing changes
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def versions_of_texts():
    """Made-up texts of several lengths in many versions, all with one passage in common."""
    rng, rows = random.Random(8), []
    common = " ".join(f"common{i}" for i in range(15))
    for length in (6, 25, 70, 150, 600):
        for _ in range(3):
            base = [f"w{rng.randrange(100_000)}" for _ in range(length)]
            for _ in range(12):
                words = list(base)
                for _ in range(rng.randint(0, max(1, length // 15))):
                    words[rng.randrange(length)] = f"x{rng.randrange(100_000)}"
                rows.append((len(rows) + 1, " ".join(words) + (" " + common if length > 25 else "")))
    return rows


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_groups_match_comparing_all_sets(spark, width, percent):
    rows = versions_of_texts()
    rows += [(1000 + i, text) for i, text in enumerate([None, "", " \n", "one", "ONE", "one two", rows[40][1].upper(), rows[40][1]])]
    expected = plain_groups(rows, width, percent)
    found = by_id(minhash.near_duplicates(with_clashing_columns(documents(spark, rows)), width, percent))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == expected
    assert 20 < sum(kept for *_, kept in expected.values()) < len(rows) - 20


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "e f g h"), (None, None)]
    found = sorted(map(str, minhash.near_duplicates(documents(spark, rows), 3, 85).collect()))
    assert found == sorted(map(str, [*[minhash_row(1, 2, 1, True)] * 2, minhash_row(None, 2, 1, False), minhash_row(None, 2, None, True), minhash_row(None, 0, None, True)]))
    assert minhash.near_duplicates(documents(spark, [])).count() == 0


def minhash_row(doc_id, n, component, kept):
    from pyspark.sql import Row

    return Row(doc_id=doc_id, n_shingles=n, component_id=component, kept=kept)
