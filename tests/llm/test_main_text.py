"""Web pages here are made up for the tests."""

import itertools
import random

import pytest

from estatelens.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/a'b">Home</a></li><li><a href=/n>News today</a></li></ul></nav>
<!-- <p>hidden</p> --><div class="ad">Buy this now, it is a very good thing to have.</div>
<article><header><h1>A &amp; B</h1></header><p><b>First   line
goes on.<br><p>Short</p><p>Third with a <a href="x">link</a> in it &lt;p&gt;.</p>
<div class="cookie-notice"><p>We use cookies on this site to make it better for all of you.</p></div><p>Last one.</p></article>
<aside><p>Some other long story that is told beside the article, for many words.</p></aside>
<section id="comments"><p>I think that this is a good article, thanks for all the words in it.</p></section>
<form><p>Your name, please, and your address.</p></form><footer>&copy; us</footer>"""


def test_article_without_boilerplate(spark):
    want = "A & B\n\nFirst line goes on.\n\nShort\n\nThird with a link in it <p>.\n\nLast one."
    plain = "<div><p>" + "A page without telling tags still has sentences. " * 5 + "</div><div><a href=1>Home</a> <a href=2>Next</a></div>"
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "u", plain, "x"),
                                   (5, "u", "<p <b '>", "x"), (6, "u", "<script>never closed <p>x", "x")],
                                  "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_pages(pages).collect()}
    assert got == {1: want, 2: "", 3: "", None: ("A page without telling tags still has sentences. " * 5).strip(), 5: got[5], 6: ""}
    assert main_text.extract_pages(pages.limit(0)).count() == 0


STORY = " ".join(["The town has built a bridge over the river, and people walk on it every day."] * 25)
ASIDE = "<div class='sidebar'><p>Some other story that is told beside the article, for many words.</p></div>"
MENU = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>"


@pytest.mark.parametrize("page", [
    f"<body class='has-sidebar'>{MENU}<div class='post'><p>{STORY}</p></div>{ASIDE}</body>",
    f"<body><form id='form1'>{MENU}<main><article><p>{STORY}</p></article></main>{ASIDE}</form></body>",
    f"<body class='no-sidebar'><form id='form1'>{MENU}<div><p>{STORY}</p></div>{ASIDE}</form></body>",
    f"<body>{MENU}<div>The Town Paper</div><div class='with-sidebar'><div><p>{STORY}</p></div>{ASIDE}</div><footer>Us.</footer></body>",
    f"<body class='has-sidebar'><article><header class='title'><p>{STORY}</p></header></article>{ASIDE}</body>",
])
def test_wrappers_with_telling_names_keep_the_article(page):
    assert main_text.extract(page).removeprefix("The Town Paper\n\n") == STORY


@pytest.mark.parametrize("article", ["<article><p>{}</p></article>", "<div class='post'><p>{}</p></div>", "<div><p>{}</p></div>"])
def test_comments_longer_than_the_article_stay_out(article):
    comments = "<p>I think that this is a good article, thanks for all the words in it.</p>" * 60
    page = f"<body class='has-sidebar'>{MENU}{article.format(STORY)}<section id='comments'>{comments}</section></body>"
    assert main_text.extract(page) == STORY


@pytest.mark.parametrize("inner, kept", [
    ("<section id='search'><h2>Search</h2><p>How the index finds a page.</p></section>", "Search\n\nHow the index finds a page."),
    ("<h2 id='related-work'>Related work</h2><p data-id='share'>A share of it is new.</p>", "Related work\n\nA share of it is new."),
    ("<div id='comments'><h2>Comments</h2><p>I think that this is a good article.</p></div>", ""),
    ("<div id='search'><p>Type a word to find pages.</p></div>", ""),
    ("<div class='user-responses'><p>I think that this is a good article.</p><p>So do I.</p></div>", ""),
])
def test_names_inside_an_article(inner, kept):
    assert main_text.extract(f"<body>{MENU}<article><p>{STORY}</p>{inner}</article></body>") == f"{STORY}\n\n{kept}".strip()


def test_comments_and_sources_without_an_article_element():
    sources = "<ul><li><a href=/1>Town report</a></li><li><a href=/2>River survey</a></li></ul>"
    responses = "<div class='user-responses'><p>I think that this is a good article.</p></div>"
    page = f"<body>{MENU}<div><p>{STORY}</p>{sources}</div>{responses}<ul><li><a href=/>Home</a></li></ul></body>"
    assert main_text.extract(page) == f"{STORY}\n\nTown report\n\nRiver survey"


def test_a_very_long_page_is_read_whole():
    assert main_text.extract(f"<body>{MENU}<article>{f'<p>{STORY}</p>' * 2000}</article></body>") == "\n\n".join([STORY] * 2000)


def test_a_footer_longer_than_the_article_stays_out():
    assert main_text.extract(f"<body><article><h1>Bridge opened.</h1></article><footer><p>{STORY}</p></footer></body>") == "Bridge opened."


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(1, 8)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.4]

        def cost(labels):
            return (sum(abs(s) for s, x in zip(scores, labels) if (s > 0) != x)
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert abs(cost(main_text.min_cut(scores, edges)) - best) < 1e-6
