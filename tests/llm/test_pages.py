"""Main texts of web pages.  All pages are made up for the tests."""

from __future__ import annotations

import pytest

from ledgerscore.llm import pages

ARTICLE = "<h1>On &amp; off</h1><p>One  two\n<b>th</b>ree.<br>Four</p><p>Five<p>Six &lt;b&gt; &#8364;</p>"
TEXT = "On & off\n\nOne two three. Four\n\nFive\n\nSix <b> €"
BEFORE = """<!DOCTYPE html><html class="no-sidebar"><head><title>Title words</title><style>p{margin:0}</style><script>var t="</p><p>not text";</script></head>
<body class="has-sidebar"><header><h2>Site name and motto</h2></header><nav><ul><li><a href="/a>b">One</a></li><li>Two</li></ul></nav><!-- <p>hidden</p> -->"""
AFTER = """<section id="comments"><div><p>A reader says a lot of words here, more than the article has.</p></div></section>
<form><p>Your name</p></form><footer>&copy; all of us</footer>"""


def page(body: str, before: str = BEFORE, after: str = AFTER) -> str:
    return f"{before}{body}{after}</body></html>"


PAGES = {
    "marked": (page(f"<article>{ARTICLE}</article>"), TEXT),
    "cut off": (f"{BEFORE}<article>{ARTICLE}", TEXT),
    "advert within": (page(f"<article>{ARTICLE}<div class='ad-box'>Buy <div>now</div></div><aside>More</aside><p>End</p></article>"), TEXT + "\n\nEnd"),
    "own header": (page(f"<article><header><h1>Head</h1></header><p>Body</p></article>"), "Head\n\nBody"),
    "unmarked": (page(f"<div id=content>{ARTICLE}</div>"), TEXT),
    "table": (page("<article><table><tr><td>a</td><td>b</td></tr><tr><td>c</td></tr></table></article>"), "a b\n\nc"),
    "open quote": (page("<article><p title=\"x>Words</p></article>", after=""), "Words"),
    "plain text": ("only words", "only words"),
    "no words": (page("<article></article>", after=""), ""),
    "empty": ("", ""),
    "null": (None, ""),
    "long": (page("<article>" + "<p>word word</p>" * 20_000 + "</article>"), "\n\n".join(["word word"] * 20_000)),
}


def test_articles_of_all_kinds_of_pages(spark):
    rows = [(name, html, "x") for name, (html, _) in PAGES.items()]
    table = spark.createDataFrame([*rows, rows[0], (None, rows[0][1], None)], "page_id string, html string, text string")
    scores = pages.learn_scores(table)
    assert scores.word >= 1 and max(scores.tags.values()) <= 0
    found = pages.extract_articles(table, scores)
    assert found.columns == ["page_id", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([*((n, t) for n, (_, t) in PAGES.items()), ("marked", TEXT), (None, TEXT)], key=str)
    assert pages.extract_articles(table.where("false"), pages.learn_scores(table.where("false"))).collect() == []


def test_best_part_equals_brute_force():
    scores = pages.Scores(word=2.0, tags={"p": 0.0, "div": -5.0, "/div": -3.0}, other_tag=-4.0)
    tokens = pages.read_page("<div>a b</div><div>c d e<p>f</div><table>g</table><div>h i j k l")
    total = lambda begin, end: sum(scores.of(*t) for t in tokens[begin:end])
    best = max(total(i, j) for i in range(len(tokens)) for j in range(i, len(tokens) + 1))
    assert total(*pages.best_part(tokens, scores)) == pytest.approx(best)


def test_teasers_without_markup_of_their_own_are_told_apart_by_learned_scores():
    words = "word " * 60
    scores = pages.Scores(1.5, {"p": 0.0, "/p": 0.0, "div": -6.0, "/div": -6.0, "li": -2.0, "/li": -2.0})
    teasers = "<ul>" + "<li>Read this</li>" * 9 + "</ul>"
    text = pages.article_text(f"<div>{teasers}</div><div><p>{words}</p><p>{words}</p></div><div>{teasers}</div>", scores)
    assert text == f"{words.strip()}\n\n{words.strip()}"
