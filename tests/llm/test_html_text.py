import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from soundloom.llm.html_text import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from soundloom.llm.html_tree import ParsedPage
from tests.llm.corpora import documents, sort_rows, prose, collect_result_rows

# All pages are synthetic test data.
A, B, C = (prose(name, 40) for name in "abc")
LINKS = "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(8))
ARTICLE_HTML = f"<h1>Title</h1><p>{A}<p>Yes.<p>{B}</p>"
ARTICLE_TEXT = f"Title\n{A}\nYes.\n{B}"
COMMENT = f"<div><a>Reader</a><p>{C}</div>"
FRAGMENTS = "<p> </p> <a> </a> <li> <ul> <td> <tr> <article> </article> <h1> <nav> <svg> <br/> <div/>".split()
FRAGMENTS += ["<![x", "<!--", "<", "&#x110000;", "a"]

HTML_CASES = {
    "density alone": (
        f"<div><ul>{LINKS}</ul></div><div>Buy our things today</div><div>{ARTICLE_HTML}</div><div>(c) Us</div>",
        ARTICLE_TEXT,
    ),
    "table layout": (
        f"<table><tr><td><a>Home</a> | <a>News</a><td>{ARTICLE_HTML}<tr><td>(c) Us</table>",
        ARTICLE_TEXT,
    ),
    "marked furniture": (
        f"<head><title>T</title><style>p{{}}</style><script>a='</p>'</script></head><header><h1>Site</h1></header>"
        f"<nav>{LINKS}</nav><div id=cookieBar>{C}</div><article>{ARTICLE_HTML}<div class='ad wide'>{C}</div><!-- x -->"
        f"<form><p>Sign up<input></form><p hidden>{C}</p></article><aside><p>{C}<p>{C}<p>{C}</aside>"
        f"<section class=comments><article><p>{C}<p>{C}<p>{C}</article></section><footer>{C}</footer>",
        ARTICLE_TEXT,
    ),
    "wrapped in a form": (
        f"<form><div class='with-sidebar'><ul>{LINKS}</ul><div>{ARTICLE_HTML}</div></div></form>",
        ARTICLE_TEXT,
    ),
    "title above the text": (
        f"<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{A}<p>Yes.<p>{B}</div></div>",
        ARTICLE_TEXT,
    ),
    "header of the article": (
        f"<article><header><h1>Title</h1></header><div><p>{A}<p>Yes.<p>{B}</div></article>",
        ARTICLE_TEXT,
    ),
    "two parts": (
        f"<div><div><p>{A}<p>{B}<p>{A}</div><ul>{LINKS}</ul><div><p>{C}<p>{B}</div></div><div>(c) <a>Us</a></div>",
        "\n".join([A, B, A, C, B]),
    ),
    "a long and a short part": (
        f"<div><div>{f'<p>{A}<p>{B}' * 4}</div><ul>{LINKS}</ul><div><p>{C}</div></div><div>(c) <a>Us</a></div>",
        "\n".join([A, B] * 4 + [C]),
    ),
    "a titled and a short part": (
        f"<ul>{LINKS}</ul><div>{ARTICLE_HTML}<p>{A}</div><div><p>{C}</div>",
        f"{ARTICLE_TEXT}\n{A}\n{C}",
    ),
    "two parts and unmarked comments": (
        f"<ul>{LINKS}</ul><div>{ARTICLE_HTML}<p>{A}</div><div><p>{B}</div><div><h2>What readers say</h2>{COMMENT * 9}</div>",
        f"{ARTICLE_TEXT}\n{A}\n{B}",
    ),
    "a paragraph beside the story": (
        f"<ul>{LINKS}</ul><div>{ARTICLE_HTML}{f'<p>{A}' * 3}</div><p>{C}<div>(c) Us</div>",
        "\n".join([ARTICLE_TEXT, A, A, A, C]),
    ),
    "dense quotation": (
        f"<ul>{LINKS}</ul><div><p>So:<blockquote><p>{A}<p>{B}</blockquote><p>No.</div>",
        f"So:\n{A}\n{B}\nNo.",
    ),
    "short story beside a notice": (
        f"<div>{C}</div><article><h1>Hi</h1><p><b>Hi.<br></article>",
        "Hi\nHi.",
    ),
    "titled furniture": (
        f"<div class=with-sidebar><main>{ARTICLE_HTML}</main><div id=comments><h1>Replies</h1>{COMMENT * 9}</div></div>",
        ARTICLE_TEXT,
    ),
    "unmarked comments": (
        f"<ul>{LINKS}</ul><div>{ARTICLE_HTML}</div><div>{COMMENT * 9}</div>",
        ARTICLE_TEXT,
    ),
    "unmarked comments in main": (
        f"<main><article>{ARTICLE_HTML}</article><div>{COMMENT * 9}</div></main>",
        ARTICLE_TEXT,
    ),
    "inline markup": (
        "<article><p> a<b>b</b>\n <a href=x>c</a> &amp;&#x41;&eacute; &lt;p&gt;</i><p><b>bold<br><p>next</article>",
        "ab c &Aé <p>\nbold\nnext",
    ),
    "no markup": ("just  text", "just text"),
    "no content": (f"<nav>{LINKS}</nav><script>x</script>", ""),
    "deep nesting": ("<div>" * 20_000 + "deep", "deep"),
}


@pytest.mark.parametrize("name", HTML_CASES)
def test_extracts_main_content(name):
    html, expected = HTML_CASES[name]
    assert extract_page_text(html) == expected


def test_composite_density_matches_published_formula():
    element = ParsedPage(f"<div><p>{'x' * 90}<p><a>{'y' * 10}</a></div>").elements[1]
    base = math.log(100 / 90 * 10 + 0.2 * 100 + math.e)
    assert composite_density(element, 0.2) == pytest.approx(
        100 / 3 * math.log(100 / 10 * 3 / 1, base)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments))


def test_handles_edge_case_rows_and_empty_input(spark):
    paragraphs = [prose(i, 50) for i in range(5000)]
    rows = [
        (1, None),
        (2, ""),
        (None, ARTICLE_HTML),
        (None, ARTICLE_HTML),
        (3, "<p>" + "<p>".join(paragraphs)),
    ]
    result = extract_main_text(
        documents(spark, rows, "main"), html_col="text", out="main"
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, ARTICLE_TEXT),
        (None, ARTICLE_TEXT),
        (3, "\n".join(paragraphs)),
    ]
    assert collect_result_rows(result, "doc_id", "main") == sort_rows(expected)
    assert extract_main_text(documents(spark, []), html_col="text").collect() == []
