from __future__ import annotations

import pytest

from tests.llm.helpers import by_id
from wardline.llm import url_filter

RULES = [("org", "/", "allow"), ("bad.org", "", "block"), ("bad.org", "/ok/", "allow"), ("Com", "/a", "block"),
         ("com", "/a", "allow"), (None, "/", "block"), ("x.net", "/é", "block")]
URLS = ["http://www.BAD.org/x", "http://bad.org", "http://notbad.org/x", "https://bad.org/ok/1?q", "http://bad.org/ok", "http://a.com/ab#c",
        "http://com/a", "http://com?x=/a", "http://x.net/été", "http://x.net/e", "no scheme org/", "", None, "http:///a", "a://b://c.org/d",
        "http://org/" + "y" * 50_000, "http://" + "a." * 50_000 + "bad.org/x", "http://" + "." * 100_000, "http://ok.org/a\nb"]


def plain_judgement(url):
    before, sep, rest = (url or "").partition("://")
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = (rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]) if sep else ("", "")
    fits = [(len(h + p), (h + p).lower() if p.isascii() else h + p, v == "block", v) for h, p, v in RULES if h
            and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    best = max(fits, default=(0, None, None, "allow"))
    return host, path, best[1], best[3]


@pytest.mark.parametrize("largest", [url_filter.LARGEST_FILTER_BYTES, 64])
def test_longest_rule_wins(spark, monkeypatch, largest):
    monkeypatch.setattr(url_filter, "LARGEST_FILTER_BYTES", largest)
    pages = spark.createDataFrame(list(enumerate(URLS + URLS[:2])), "page_id long, url string").selectExpr("*", "'mine' rule", "'mine' host")
    found = by_id(url_filter.judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")), "page_id")
    for i, url in enumerate(URLS + URLS[:2]):
        row = found[i]
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == plain_judgement(url), url


def test_long_hosts_need_no_more_rules_than_listed_ones():
    assert url_filter.possible_rules("a." * 50_000 + "bad.org", "/x", [0, 1], 2) == ["bad.org", "bad.org/", "org", "org/"]


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert url_filter.judge_urls(pages, rules, otherwise="block").first()["verdict"] == "block"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    listed = [f"host{i}.org/" for i in range(2000)]
    bloom = url_filter.build_filter(spark.createDataFrame([(x,) for x in listed], "rule string"))
    assert bloom.may_contain(listed).all()
    assert bloom.may_contain([f"other{i}.org/" for i in range(2000)]).mean() < 0.05
