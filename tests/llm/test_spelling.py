from __future__ import annotations

import random
from collections import Counter

from tests.llm.helpers import documents, with_clashing_columns
from wardline.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_forms(texts, shortest=3, fewest=2, times=3):
    counts = Counter(w for t in texts if t for w in spelling.WORD.findall("".join(c.lower() if c.isascii() else c for c in t)))
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= fewest}
    near = {w: [o for o in words if is_near(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        if best and words[best] >= times * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}


def misspelt_texts():
    """Made-up words over few letters, so that many are near each other."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé", k=rng.randint(2, 6))) for _ in range(250)]
    return [" ".join(rng.choices(words, weights=[3 ** (i % 7) for i in range(250)], k=400)) for _ in range(40)]


def found(docs, **how):
    rows = spelling.spelling_forms(docs, shortest=3, fewest=2, times_as_common=3, **how).collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {(r["word"], r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in rows}


def test_forms_match_comparing_all_words(spark):
    texts = [*misspelt_texts(), None, "", "12 !", "ABC Abc Éab Éab", "x" * 70_000, "x" * 70_000, "x" * 69_999 + " " + "x" * 69_999]
    expected = plain_forms(texts)
    docs = with_clashing_columns(documents(spark, list(enumerate(texts))))
    assert found(docs) == expected
    assert sum(row[3] is not None for row in expected) > 20
    assert found(docs, largest_filter_bytes=200) == expected  # several passes


def test_no_words(spark):
    assert spelling.spelling_forms(documents(spark, [])).count() == 0
    assert spelling.spelling_forms(documents(spark, [(1, None), (2, "short words")])).count() == 0
