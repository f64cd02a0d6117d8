"""Main text of made-up pages with different layouts."""

import html

import pytest

from tillroll.llm import queries
from tillroll.llm.html_extraction import main_text, surges

PARTS = ["This is the first long paragraph of the story, with many words in it.", "Short.",
         "Another paragraph &amp; more text\n  follows, long enough\tto count for&nbsp;something.", "The end."]
BODY = "".join(f"<p>{part}</p>" for part in PARTS)
AT = BODY.index("<p>Another")
STORY = "Title here " + " ".join(html.unescape(" ".join(PARTS)).split())
LONG = "words that others wrote or sell, " * 60

PAGES = {
    "marked article": f"<html><head><title>Title</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>{LONG}</div>"
                      f"<article><header><h1>Title here</h1></header>{BODY}<footer>Tags</footer></article><footer>&copy; shop</footer>",
    "named sections": f"<header><h1>Shop</h1></header><ul id=mainMenu><li>Home</ul><div class='cookie-notice'>{LONG}</div><div class='page has-sidebar'>"
                      f"<h1>Title here</h1>{BODY}<div class=ads>Buy!</div></div><div id=comments><p>{LONG}</p></div><div class=footer>(c)</div>",
    "plain sections": f"<body><div><a href=/>Home</a> <a href=/b>Blog</a></div><div>Buy this now!</div><div><h1>Title here</h1>{BODY}</div><div>(c)</div>",
    "several sections": f"<nav>x</nav><div><h1>Title here</h1><section>{BODY[:AT]}</section><section>{BODY[AT:]}</section></div><aside>{LONG}</aside>",
    "no sections": f"<ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul><h1>Title here</h1>{BODY}<form>{LONG}<button>Send</button></form>",
    "unclosed tags": f"<main><h1>Title here<p><b>{'<p>'.join(PARTS)}<script>var t='<p>';</script><section class=comments><article><p>{LONG}</article>",
    "text in divs": f"<div><h1 class=head>Title here</h1><div class=text>{'<br>'.join(PARTS)}</div></div><!-- left open <p>{LONG}",
}


@pytest.mark.parametrize("layout", PAGES)
def test_the_article_is_found(layout):
    assert main_text(PAGES[layout]) == STORY


def test_pages_without_an_article():
    assert [main_text(page) for page in (None, "", " \n", f"<nav>{LONG}</nav>", "<p></p>", "<!-- x -->")] == [""] * 6
    assert main_text("no markup, a < b") == "no markup, a < b"


def test_equal_texts_and_very_long_pages():
    assert main_text("<div>same length 1</div><div></div><div>same length 2</div>") == "same length 1 same length 2"
    assert len(main_text("<div>" * 20_000 + "word <p>" * 200_000)) == 5 * 200_000 - 1


def test_surges_and_dives():
    assert surges([0, 0, 5, 0, 0, 7, 0, 0, 0, 2]) == [(2, 6), (9, 10)]
    assert surges([]) == surges([0, 0]) == []


def test_every_page_has_a_row(spark, tmp_path):
    rows = [(i, f"http://x/{i}", page) for i, page in enumerate([*PAGES.values(), None, ""])]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in queries.page_texts(spark, str(tmp_path)).collect()}
    assert found == {i: (STORY, len(STORY)) if page else ("", 0) for i, _, page in rows}
