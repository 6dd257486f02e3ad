"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

import html
import re
from random import Random

import pytest

from flowwarden.llm import queries
from flowwarden.llm.extraction import extract_text, main_text
from flowwarden.sources.tables import create_literal_table
from tests.llm.support import generate_text
from tests.support import assert_same_rows, read_records, collect_rows

PARAGRAPHS = [generate_text(60, seed=1), "Short.", generate_text(45, seed=2)]
BODY = "<h1>Title</h1>" + "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))
    + "</ul>"
)
FILLER_ARTICLES = "".join(
    f"<article><p>{generate_text(90, seed)}</p></article>" for seed in range(10, 16)
)
REPLY = f"<div><a href=/me>Reader</a> <span>today</span><p>{generate_text(20, seed=4)}</p><a href=#>Reply</a></div>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><main><article>{BODY}</article></main><aside>{generate_text(99, 3)}</aside>",
    "unnamed": f"<div>{LINKS}</div><div><div>{BODY}</div><div>More {LINKS}</div></div><div>© <a href=/>Us</a></div>",
    "named": f'<div id="cookieNotice">{generate_text(80, 3)}</div><div>{BODY}<div class="ad-slot">Buy now</div></div>',
    "comments": f'<article>{BODY}<section class="comments">{FILLER_ARTICLES}</section></article>',
    "unnamed comments": f"<div><div>{BODY}</div><div><h3>6 Comments</h3>{FILLER_ARTICLES}</div></div>",
    "wrapped": f'<form><div class="sidebar-left"><div class="sidebar">{LINKS}</div><div>{BODY}</div></div></form>',
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a href=/>Home</a></table>",
    "links inside": f"<article>{BODY}{LINKS}<form>Subscribe <input></form><p hidden>Unseen</p></article>",
    "unnamed notice": f"<div>{LINKS}</div><div>{generate_text(25, 3)}</div><div>{BODY}</div><div>{REPLY * 4}</div>",
    "short article": f"<article>{BODY}</article><div>{FILLER_ARTICLES.replace('article>', 'div>')}</div>",
    "sections": f"<div><h1>Title</h1>{''.join(f'<section><p>{part}</p></section>' for part in PARAGRAPHS)}</div>",
    "among links": f"<div>{LINKS * 60}<div>{BODY}</div></div>",
    "bare": BODY,
    "deep": "<div>" * 20_000 + BODY,
    "torn": f"<nav>{LINKS}</nav><article>{BODY}<p><a hre",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><html><head><title>Tab</title><script>x = '<p>no</p>'</script><style>p {}</style></head>"
    assert main_text(f"{head}<body>{LAYOUTS[layout]}").split("\n") == [
        "Title",
        *PARAGRAPHS,
    ]


def test_keeps_all_text_dense_sections_of_split_article():
    first, second = (
        f"<div><p>{generate_text(70, seed)}</p><p>{generate_text(70, -seed)}</p></div>"
        for seed in (1, 2)
    )
    assert main_text(f"{first}<div>{LINKS}</div>{second}") == "\n".join(
        generate_text(70, seed) for seed in (1, -1, 2, -2)
    )


@pytest.mark.parametrize("outer", ["div", "main", "article"])
@pytest.mark.parametrize(
    "entry", ["<article>{}</article>", "<div><article>{}</article></div>"]
)
def test_extracts_full_story_spanning_multiple_article_elements(outer, entry):
    parts = [
        [generate_text(70, 10 * count + seed) for seed in range(count)]
        for count in (3, 7, 1)
    ]
    story = "".join(
        entry.format("".join(f"<p>{paragraph}</p>" for paragraph in part))
        for part in parts
    )
    page = f"<div>{LINKS}</div><{outer}>{story}</{outer}><div>{generate_text(200, seed=5)}</div>"
    assert main_text(page).split("\n") == [
        paragraph for part in parts for paragraph in part
    ]


def test_excludes_sibling_article_below_threshold():
    teaser = "<article><h2><a href=/next>Another story</a></h2><p>Read on</p></article>"
    assert main_text(f"<div><article>{BODY}</article>{teaser}</div>").split("\n") == [
        "Title",
        *PARAGRAPHS,
    ]


def test_decodes_entities_and_normalizes_text_blocks():
    page = (
        "<article><header><h1> A &amp;amp;\tB </h1></header><p>un<b>bro</b>ken <a href=x>link</a>&#x1F600;<!-- no -->\n"
        "&eacute;<br>next<p>&lt;p&gt;<ul><li>one<li>two</ul>loose<![if x]><table><tr><td>cell<td>cell</table></article>"
    )
    assert (
        main_text(page)
        == "A &amp; B\nunbroken link😀 é\nnext\n<p>\none\ntwo\nloose\ncell\ncell"
    )


def test_handles_fuzzed_markup_without_errors():
    fragments = "< > </ <!-- --> <![ <? & &# &#xD800; = ' \" / \0 é text <p> </p> <div> </div> <li> <td>".split()
    fragments += "<h1> <article> <script> </script> <nav> <main>".split()
    fragments += ["<a href=x>", "</a>", "Comments", " ", "9" * 5000]
    rng = Random(1)
    for _ in range(3000):
        text = main_text("".join(rng.choices(fragments, k=rng.randint(0, 40))))
        assert all(
            block and block == block.strip() for block in text.encode().splitlines()
        )


def test_returns_text_for_every_row(spark):
    pages = [
        (1, None, "x"),
        (1, "", "x"),
        (None, f"<nav>{LINKS}</nav>", None),
        (2, "<p>a</p>" * 30_000, "x"),
    ]
    pages = create_literal_table(spark, pages, "page_id long, html string, text string")
    assert collect_rows(extract_text(pages), "page_id", "text") == [
        (1, ""),
        (1, ""),
        (None, ""),
        (2, "\n".join("a" * 30_000)),
    ]
    assert collect_rows(extract_text(pages.limit(0))) == []


def test_job_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_records(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
