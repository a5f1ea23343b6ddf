"""The pages in this file are synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm.main_text import extract_content_blocks, extract_main_text
from lotledger.llm.queries import page_main_text
from tests.compare import assert_rows_equal
from tests.llm.corpus import read_input_rows, has_shuffle, with_conflicting_columns

FIRST = "The river rose overnight, and by morning the lower town stood in water. Nobody was hurt, the mayor said."
SECOND_PARAGRAPH = "Crews worked through the day, filling sandbags, moving cars and calling on those who live alone."
BODY_HTML = f"<p>{FIRST}</p><p>{SECOND_PARAGRAPH}</p><p>{FIRST}</p>"
COMMENT_TEXT = "I was there, and it was worse than this says; really, much worse. " * 9
LINKS_HTML = "".join(
    f'<li><a href="/{number}">Another story, number {number}.</a>'
    for number in range(30)
)
HTML_FRAGMENTS = [
    *"<>/\"'=& x.",
    "<p>",
    "</p>",
    "<li>",
    "<!--",
    "<script>",
    "<a href",
    "</div>",
    "&#",
]

PAGES = {
    "marked furniture": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS_HTML}</ul></nav><div class=cookie-notice>{COMMENT_TEXT}</div>"
        f"<main><article><h1>Flood</h1><p>{FIRST}<div class='ad slot'>Buy now, today!</div><p>{SECOND_PARAGRAPH}"
        f"<form>{COMMENT_TEXT}<input></form><p>{FIRST}</article><section id=comments><article><p>{COMMENT_TEXT}</article>"
        f"</section></main><aside>{COMMENT_TEXT}</aside><footer>{COMMENT_TEXT}</footer>"
    ),
    "no marks at all": (
        f"<div class=a1><ul>{LINKS_HTML}</ul></div><div class=b2>We use cookies.</div><div class=c3><h1>Flood</h1>"
        f"<div class=d4>{BODY_HTML}</div></div><div class=e5><div><p>Nice one!</p></div><div><p>Thanks.</p></div></div>"
    ),
    "table layout": f"<table><tr><td class=l><ul>{LINKS_HTML}</ul><td class=m><h1>Flood</h1>{BODY_HTML}<td class=r>Sun</table>",
    "wrapped in a form": f"<body class=nav-open><form><div class=sidebar-layout><h1>Flood</h1>{BODY_HTML}</div></form>",
    "qualified class": f"<h1>Flood</h1><div class='entry share-on'>{BODY_HTML}</div><div class=entry-share>{COMMENT_TEXT}</div>",
    "unseen text": (
        f"<head><title>Tab</title><style>p>b{{}}</style><body><article><h1>Flood</h1><!-- <p>{COMMENT_TEXT} -->{BODY_HTML}"
        f'<script>a="</p>{COMMENT_TEXT}"</script><p hidden>{COMMENT_TEXT}<p style="display: none">{COMMENT_TEXT}<ul>{LINKS_HTML}</ul>'
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_each_layout(name):
    assert extract_content_blocks(PAGES[name], 0.3) == [
        "Flood",
        FIRST,
        SECOND_PARAGRAPH,
        FIRST,
    ]


def test_smoothing_keeps_short_blocks_adjacent_to_paragraphs():
    short_blocks = "<h2>Help</h2><ul><li>Boots<li>Torch</ul><blockquote><p>Go.</blockquote><table><tr><td>3<td>m</table>"
    page = f"<div class=x>{BODY_HTML}{short_blocks}</div><div class=y><ul><li>Home</ul></div>"
    assert extract_content_blocks(page, 0.3)[3:] == [
        "Help",
        "Boots",
        "Torch",
        "Go.",
        "3",
        "m",
    ]


def test_strips_tags_decodes_entities_and_collapses_whitespace():
    page = '<P title="a>b">  Fish &amp; <B>ch</B>ips&#33;<br/>1 < 2\n\t&lt;p&gt; <a href=/x/>caf&eacute;</a>.<p>Cut <i'
    assert extract_content_blocks(page, 0.3) == ["Fish & chips! 1 < 2 <p> café.", "Cut"]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None, database=None, max_examples=500)
def test_handles_malformed_html(fragments):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_content_blocks("".join(fragments), 0.3)
    )


def test_extracts_articles_from_sample_pages(spark, given_dir):
    expected = []
    for page_id, url, page in read_input_rows(
        given_dir, "pages", "page_id", "url", "html"
    ):
        article = page[page.index("<article>") : page.index("</article>")]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_main_text(spark, given_dir), expected)


def test_handles_edge_case_pages(spark):
    expected_texts = {
        None: "",
        "": "",
        "<nav>Home</nav><article></article><div class=ad>Buy, buy.</div>": "",
        "plain 😀": "plain 😀",
        "<div class=a><p>Same.</div><div class=b><p>Also.</div>": "Same. Also.",
        "<div>" * 20_000 + "Deep.": "Deep.",
        "<b>" * 20_000 + "<li>x" * 20_000: " ".join("x" * 20_000),
        f"<p>&#{'9' * 5000};": "�",
        f"<article>{BODY_HTML * 10_000}": " ".join(
            [FIRST, SECOND_PARAGRAPH, FIRST] * 10_000
        ),
    }
    rows = [
        (page_id or None, None, page) for page_id, page in enumerate(expected_texts)
    ] + [(3, None, "plain 😀")]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    extracted_df = extract_main_text(pages_df)
    assert_rows_equal(
        extracted_df.drop("blocks"),
        [
            (page_id, url, expected_texts[page], len(expected_texts[page]))
            for page_id, url, page in rows
        ],
    )
    assert not has_shuffle(extracted_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []
