"""Tests for extracting the main text from HTML. All pages are synthetic."""

import html
import re

import pytest

from larder.llm.main_text import (
    TextRegion,
    extract_main_text,
    extract_page_text,
    find_text_regions,
)
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    generate_text,
    read_column,
    with_clashing_columns,
)

FIRST = generate_text(40, 1)
SECOND = generate_text(30, 2)
NOISE = generate_text(20, 3)
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"Title\n\n{FIRST}\n\n{SECOND}"
MENU_HTML = "<ul>" + "<li><a href='/x'>A menu entry</a>" * 6 + "</ul>"


def test_text_region_spans_from_density_rise_to_next_drop():
    lengths = [0, 0, 5, 90, 0, 0, 7, 0, 0, 0, 4]
    assert list(find_text_regions(lengths, window=3)) == [
        TextRegion(2, 7, 95),
        TextRegion(10, 11, 4),
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><article>{STORY}</article><footer>{NOISE}",
        f"<div id=cookieNotice>{NOISE}</div>{STORY}<div class='post-comments'><p>{NOISE * 9}</div>",
        f"<div class=a>{NOISE}</div><div class=b>{STORY}</div><div><p>{NOISE * 4}<p>{NOISE}</div>",
        f"<div>{MENU_HTML}</div><div>{NOISE}</div><div>{STORY}</div><div><h3>More</h3><p>{NOISE}</div>",
        f"<table><tr><td>{MENU_HTML}<td>{STORY}<tr><td>{NOISE}</table>",
        f"<div><h1>Title</h1></div><div><p>{FIRST}<p>{SECOND}</div><div>{NOISE}</div>",
        f"<div><h1>Title</h1><div>{FIRST}</div><div class=ad>{NOISE}</div><div>{SECOND}</div>",
        f"<div><h1>Title</h1><p>{FIRST}</p>{MENU_HTML}<p>{SECOND}</p></div><form><p>{NOISE}</form>",
        f"<body class=nav><div class=has-sidebar><main>{STORY}<aside>{NOISE}</aside></main>{NOISE}",
        f"<form><article>{STORY}<article>{NOISE}</article><p hidden>{NOISE}</article></form>",
        f"<article><header><h1>Title</h1>By me</header><p>{FIRST}<p>{SECOND}</article>",
        f"<title>{NOISE}</title><SCRIPT>a('</p><p>{NOISE}')</SCRIPT><!-- <p>{NOISE} -->{STORY}",
        f"<div>{NOISE}</div>{STORY}<div><p>{NOISE}</p></div>",
        f"<div class='page sidebar-left'><div>{STORY}</div><div>{MENU_HTML}<p>{NOISE}</div></div>",
    ],
    ids=range(14),
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == TEXT


@pytest.mark.parametrize(
    ("before", "opening"),
    [
        ("<h1>Title</h1>", ["Title"]),
        (f"<h1>Title</h1>{MENU_HTML}<main>", ["Title"]),
        (f"<div>{NOISE}</div><h1>Title</h1><p>Lead</p>", ["Title", "Lead"]),
        ("<h1>Title</h1><main><div><p>Lead<p>More</div>", ["Title", "Lead", "More"]),
        (f"<p>{NOISE}</p><main><p>Lead</p>", ["Lead"]),
        (f"<h1>Site</h1>{MENU_HTML}<div>{NOISE}</div>", []),
    ],
    ids=range(6),
)
def test_includes_headline_and_lead_directly_before_article(before, opening):
    page = f"{before}<article><p>{FIRST}<p>{SECOND}</article><div>{NOISE}</div>"
    assert extract_page_text(page) == "\n\n".join([*opening, FIRST, SECOND])


def test_single_line_main_element_excludes_surrounding_text():
    assert extract_page_text(f"{NOISE}<main><p>{FIRST}</p></main>{NOISE}") == FIRST


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp; &lt;p&gt; &amp;amp; &#233;&#x41; </p>",
            "a bc <p> &amp; éA",
        ),
        ("<p title='a > b'>one<br>two<br> <br>three", "one two\n\nthree"),
        ("1 < 2 and <b>never closed", "1 < 2 and never closed"),
        ("<p>kept</p><script>cut short", "kept"),
        ("<article><p><a href=x>Only a link</a></p></article>", "Only a link"),
        ("<div><p>first<p>equal</div><div><p>other<p>equal</div>", "first\n\nequal"),
        (
            "<p>one<div>two</div><p>three<table><td>a<td>b</table>",
            "one\n\ntwo\n\nthree\n\na\n\nb",
        ),
        (f"{MENU_HTML}<div class=ad>Buy this</div>", ""),
    ],
)
def test_blocks_are_decoded_and_joined(page, text):
    assert extract_page_text(page) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_page_text("<p>word" * 50_000) == "\n\n".join(["word"] * 50_000)
    assert extract_page_text("<div><b>" * 20_000 + "deep" + "</i>" * 20_000) == "deep"
    assert extract_page_text("text" + "<a " * 50_000) == "text"


def test_extracts_exact_article_blocks_from_generated_pages(folders):
    for page in read_column(folders["medium"], "pages", "html"):
        article = re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>?", " ", part) for part in re.split("</?(?:p|h1)>", article)
        )
        cleaned = (" ".join(html.unescape(block).split()) for block in blocks)
        assert extract_page_text(page) == "\n\n".join(filter(None, cleaned))


def test_handles_nulls_duplicate_rows_and_clashing_columns(table):
    pages = table(
        [(None, None), (1, ""), (2, STORY), (2, STORY)], "page_id bigint, html string"
    )
    extracted_df = extract_main_text(with_clashing_columns(pages, "TEXT"))
    assert sorted(row.text for row in extracted_df.collect()) == ["", "", TEXT, TEXT]
    assert_clashing_columns_survive(extracted_df)
