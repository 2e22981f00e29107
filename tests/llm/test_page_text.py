from __future__ import annotations

import random
import time

import pytest

from tests.llm.helpers import by_id
from wardline.llm import page_text

# Made-up pages: (html, main text).
PAGES = {
    "landmarks": ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav>"
                  "<article><h1>One</h1><p>Two  <b>th</b>ree &amp;amp; &eacute;&nbsp;x<br>y</p><p>Z.</p></article>"
                  "<footer>&copy; me, all rights reserved for a very long time</footer></body></html>", "One\n\nTwo three &amp; é x y\n\nZ."),
    "advert inside": ("<body><article><p>First.</p><div class='ad'>Buy many cheap things here today, now, at once</div>"
                      "<p>Last.</p></article></body>", "First.\n\nLast."),
    "comments after": ("<body><article><h1>A</h1><p>b c d</p></article><section id='comments'><article class='comment'><p>I like it "
                       "very much indeed</p></article></section></body>", "A\n\nb c d"),
    "no landmarks": ("<body><div id=menu><a>x</a></div><div><h2>Title here</h2><p>Some text that goes on.</p><p>More of the text.</p></div>"
                     "<div class='sidebar'>Other things</div><div class=footer>Imprint and so on</div></body>",
                     "Title here\n\nSome text that goes on.\n\nMore of the text."),
    "unclosed": ("<body><article><p>One<p>Two <b>bold<p class='ad'>Buy<p>Three<!-- open comment", "One\n\nTwo bold\n\nThree"),
    "form and notice": ("<body><div class='cookie-notice'>We use cookies on this site</div><article><p>Real.</p><form>Join us now "
                        "<button>Go</button></form></article></body>", "Real."),
    "layout names": ("<body><div class='page has-sidebar'><article><p>Real text.</p></article><div class='sidebar'>Other</div></div></body>",
                     "Real text."),
    "landmark in a comment": ("<head><script>var a='<main>';</script></head><body><!-- <article> --><div class='content'><p>Real text.</p>"
                              "</div></body>", "Real text."),
    "short end after rare elements": ("<body><article><p>First of all.</p><section><div><dl><dt>Term</dt></dl></div></section></article>"
                                      "<footer>Imprint</footer></body>", "First of all.\n\nTerm"),
    "all in one form": ("<body><form id='aspnetForm'><nav>Menu</nav><aside><article>Teaser of another page</article></aside><article><h1>One</h1>"
                        "<p>Real text.</p><div class='share'>Share this</div></article><section class='comments'><article><p>I like it very "
                        "much</p></article></section></form><footer>Imprint</footer></body>", "One\n\nReal text."),
    "layout element named after its sidebar": ("<body><div class='content-sidebar-wrap'><main class='content'><p>Real text.</p></main>"
                                               "<div class='sidebar'>Other</div></div></body>", "Real text."),
    "form without landmarks": ("<body><form><div id='menu'>Menu</div><div><p>Real text.</p><p>And more.</p></div></form></body>",
                               "Real text.\n\nAnd more."),
    "layout element without landmarks": ("<body><div id='content-sidebar-wrap'><div id='content'><p>Real text.</p></div>"
                                         "<div id='sidebar'>Other</div></div></body>", "Real text."),
    "form beside text": ("<body><p>Real text.</p><form><p>Your name</p></form></body>", "Real text."),
    "article classes that name its subject": ("<body><article class='post category-search'><p>Real text.</p></article></body>", "Real text."),
    "article id made from its title": ("<body><article id='how-to-login'><h1 id='the-login-menu'>Log in</h1><p>Real text.</p></article></body>",
                                       "Log in\n\nReal text."),
    "text element with a subject": ("<body><div class='post tag-cookies'><p>Real text.</p></div><div class='cookie-notice'>We use them</div></body>",
                                    "Real text."),
    "hidden as a value": ("<body><article><p title='a hidden gem'>One.</p><p data-x=none hidden>Two.</p><p style='color:red; display: none'>Three.</p>"
                          "<p title='display:none'>Four.</p></article></body>", "One.\n\nFour."),
    "short title and list": ("<body><div id=menu><a>x</a></div><div><h1>Bread</h1><ul><li>Flour</li><li>Water</li></ul><p>Mix the flour with the "
                             "water and let it rest.</p></div><div class=footer>Imprint</div></body>",
                             "Bread\n\nFlour\n\nWater\n\nMix the flour with the water and let it rest."),
    "nothing": ("<body><nav>Only a menu</nav></body>", ""),
    "empty": ("", ""),
    "plain": ("just words 1 < 2", "just words 1 < 2"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, expected = PAGES[name]
    assert page_text.main_text(page) == expected


def test_long_pages_are_read_to_the_end():
    words = " ".join(f"<p>w{i}</p>" for i in range(50_000))
    assert page_text.main_text(f"<body><article>{words}</article></body>").count("\n\n") == 49_999
    assert page_text.main_text("<a href=\"" * 20_000) is not None


# Made-up attribute values and broken quotes.
@pytest.mark.parametrize("image", [
    f"<img src=\"data:image/png;base64,{'iVBOR/+=' * 12_500}\">",
    f"<img alt='{'a > b ' * 20_000}' src=x>",
    "<img alt=\"never closed>",
    "<img alt='never closed src=\"x\">",
    "<img alt=\"a > b\"src=\"x\"/>",
    "<img alt=5\">",
])
def test_text_after_any_attribute_value_stays(image):
    text = "More of the text. " * 200
    page = f"<body><article>{image}<p class=\"a\">First.</p><p class=\"b\">Second.</p><p>{text}</p></article></body>"
    assert page_text.main_text(page) == f"First.\n\nSecond.\n\n{text.strip()}"


@pytest.mark.parametrize("part", ["<a href=\"", "<a t=\"<b>\" ", "<a t='\" ", "<a b=", "<a "])
def test_broken_tags_take_linear_time(part):
    started = time.process_time()
    page_text.main_text(part * 50_000)
    assert time.process_time() - started < 5


def test_rows_with_nulls_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, None, "<p>a b</p>"), (2, "u", None), (2, "u", None)], "page_id long, url string, html string")
    found = page_text.extract_pages(pages.selectExpr("*", "'mine' text", "1 n_chars")).collect()
    assert sorted((r["page_id"], r["url"] or "", r["text"], r["n_chars"]) for r in found) == [(1, "", "a b", 3), (2, "u", "", 0), (2, "u", "", 0)]
    assert page_text.extract_pages(pages.limit(0)).count() == 0


def test_weights_follow_the_labelled_pages():
    weights = page_text.default_weights()
    assert weights.words["article"] > 0 > weights.words["outside"]
    assert all(cost > 0 for cost in weights.tags.values())


def test_run_is_the_best_of_all_on_pages_without_landmarks():
    """Made-up pages of random elements, against every contiguous run of blocks."""
    rng, weights = random.Random(11), page_text.default_weights()
    for _ in range(300):
        names = rng.choices(["p", "div", "li", "h2", "td", "section", "dd"], k=rng.randint(1, 9))
        page = "".join(f"<{n}>{'word ' * rng.choice([0, 1, 1, 2, 5])}{i}</{n}>" for i, n in enumerate(names))
        blocks = [b for b in page_text.page_blocks(page) if b.place != "side"]
        best = 0.0
        for first in range(len(blocks)):
            for last in range(first, len(blocks)):
                run = blocks[first:last + 1]
                gain = sum(weights.words.get(b.place, 0.0) * len(b.text.split()) for b in run)
                best = max(best, gain - sum(weights.cost(t) for b in run[1:] for t in b.tags))
        chosen = page_text.main_text(page).split("\n\n")
        texts = [b.text for b in blocks]
        run = blocks[texts.index(chosen[0]):texts.index(chosen[-1]) + 1]
        gain = sum(weights.words.get(b.place, 0.0) * len(b.text.split()) for b in run) - sum(weights.cost(t) for b in run[1:] for t in b.tags)
        assert gain == pytest.approx(best)
