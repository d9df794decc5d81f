"""The article of hand-made pages."""

import re

import pytest

from sylvan.llm.extract import extract_text, main_text

BODY = "The first paragraph of the story, with a comma and an end. It goes on for a while, as stories do."
MORE = "A second paragraph follows. It has sentences too, and they are long enough to be read."
MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News, sports and all</a></li></ul></nav>"

PAGES = {
    "tags of their own": f"<html><head><title>T</title><style>p{{}}</style><script>var x='</p>';</script></head><body>{MENU}"
    f"<article><h1>Head</h1><p>{BODY}</p><p>Short.</p><p>{MORE}</p></article><footer>&copy; site, all rights.</footer></body></html>",
    "named divisions": f"<body class='has-sidebar'><div id='menu'><a href='/'>Home</a> <a href='/x'>Other</a></div><div class='content'><h1>Head</h1>"
    f"<div class='ad'>Buy, buy. Buy now, really.</div><p>{BODY}</p><p>Short.</p><p>{MORE}</p></div><div class='sidebar'><p>Most read, today.</p></div>"
    f"<div id='comments'><p>I do not agree with this story, not at all. It is wrong.</p></div><div class='cookie-notice'>We use cookies.</div></body>",
    "no names at all": f"<div><div><a href='/'>Home</a></div><div><a href='/x'>Other things</a></div></div><div><h1>Head</h1><p>{BODY}</p><p>Short.</p><p>{MORE}</p></div>"
    "<div><div><a href='/y'>Imprint</a></div></div>",
    "broken markup": f"<body>{MENU}<article><h1>Head</h1><p><b>{BODY}<br><p>Short.</p></i><p>{MORE}<form><p>Your name, please.</p></form>",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_of_a_page(name):
    assert main_text(PAGES[name]) == f"Head {BODY} Short. {MORE}"


LINKED = "See <a href='/r'>the full report of the committee</a>"


@pytest.mark.parametrize("part", [
    f"<p>{LINKED}</p>", f"<section id='market-share'><p>{MORE}</p></section>", f"<div class='has-sidebar'><p>{MORE}</p></div>",
    f"<div class='related'><p>{MORE} {MORE} {MORE} {MORE} {MORE} {MORE} {MORE} {MORE}</p></div>",
])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_links_and_odd_names_stay_in_the_article(tag, part):
    text = " ".join(re.sub("<[^>]+>", "", part).split())
    assert main_text(f"<body>{MENU}<{tag}><h1>Head</h1><p>{BODY}</p>{part}<p>{MORE}</p></{tag}></body>") == f"Head {BODY} {text} {MORE}"


def test_scores_alone_find_the_article():
    """No telling tag or name: only the paths' text and punctuation set the article apart."""
    page = (f"<div><div>Log in</div><div>Today 12 degrees</div></div><div><p>{BODY}</p><p>Short.</p><p>{MORE}</p></div>"
            "<div><div>Imprint</div><div>All rights reserved</div></div>")
    assert main_text(page) == f"{BODY} Short. {MORE}"


def test_an_article_in_a_division_named_like_furniture():
    assert main_text(f"<div class='widget-content'><p>{BODY}</p><p>{MORE}</p></div><div>Imprint</div>") == f"{BODY} {MORE}"


@pytest.mark.parametrize("name", ["ad", "cookie-notice", "comments-list", "sidebar left", "siteFooter", "newsletter-box"])
def test_furniture_beside_a_short_article_goes(name):
    assert main_text(f"<body><div class='{name}'><p>{BODY} {MORE}</p></div><article><h1>Head</h1><p>Short.</p></article></body>") == "Head Short."


LONG = " ".join([BODY, MORE] * 8)


@pytest.mark.parametrize("page", [
    f"<body>{MENU}<article><h1>Head</h1><p><b>{LONG}<br></article></body>",
    f"<body>{MENU}<article><h1>Head</h1><p><b>{LONG}</b></p></article></body>",
    f"<body>{MENU}<div><h2>Head</h2><div><p>{LONG}</p></div></div></body>",
])
def test_one_long_paragraph_keeps_its_heading(page):
    assert main_text(page) == f"Head {LONG}"


@pytest.mark.parametrize("tag", ["article", "main", "section", "div"])
def test_a_division_of_the_article_keeps_what_surrounds_it(tag):
    page = f"<body>{MENU}<{tag}><h1>Head</h1><p>Lead.</p><div><p>{LONG}</p><p>{LONG}</p></div><p>Short.</p></{tag}></body>"
    assert main_text(page) == f"Head Lead. {LONG} {LONG} Short."


def test_text_is_decoded_and_spaced():
    assert main_text("<p>a &amp;lt; b<br>c\n\t d<b>e</b>f &#233;</p><!-- no --><p>5 < 6</p>") == "a &lt; b c def é 5 < 6"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("no markup,  only text") == "no markup, only text"
    assert main_text("<article>" + "<p>word.</p>" * 20_000) == " ".join(["word."] * 20_000)


def test_rows_are_kept(spark):
    pages = spark.createDataFrame([(1, None, 5), (1, "<p>One.</p>", 6), (None, "", 7)], "page_id long, html string, text long")
    got = extract_text(pages)
    assert got.columns == ["page_id", "text"]
    assert sorted(map(str, map(tuple, got.collect()))) == ["(1, '')", "(1, 'One.')", "(None, '')"]
