"""Test main text extraction on synthetic pages with a known article, with and without semantic markup."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm.main_text import extract_main_text, main_text
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

PARAGRAPHS = [
    " ".join(generate_text(seed, length).split())
    for seed, length in enumerate((70, 4, 90, 50))
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Read the story, number {n}.</a>' for n in range(40))
    + "</ul>"
)
HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> <h1> <a> </a> </html> <html> <nav> <main> < > <!-- x , &".split()
ARTICLE = "\n".join(["Title", *PARAGRAPHS])


def test_ratio_heuristics_find_article_without_semantic_markup():
    teasers = "".join(f"<p>{generate_text(seed, 6)}</p>" for seed in range(8))
    page = f"""<div class=x>{LINKS}</div><div class=y><h1>Title</h1><div>{BODY}</div></div>
        <div class=z><h3>More</h3>{teasers}</div><div>All rights reserved, of course.</div>"""
    assert main_text(page) == ARTICLE
    assert "All rights reserved" in main_text(page, threshold=0)


def test_ratio_heuristics_find_article_in_table_layout():
    page = f"<table><tr><td class=a>{LINKS}<td class=b><h1>Title</h1>{BODY}<tr><td class=c>Imprint</table>"
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><article>{}</article></aside>",
        "<footer>{}</footer>",
        "<form><input name=q>{}</form>",
        '<section id="readerComments"><article>{}</article></section>',
        "<div class='box cookie-notice'>{}</div>",
        "<DIV CLASS=ad>{}</DIV>",
        '<div role="complementary">{}</div>',
        '<div title="a > b" style="display: none">{}</div>',
        "<script>let end = '</article>'; {}</script>",
        "<style>{}</style>",
        "<!-- {} -->",
        LINKS,
    ],
)
def test_removes_boilerplate_regardless_of_length_or_position(furniture):
    boilerplate = furniture.format(f"<p>{generate_text(9, 900)}</p>")
    page = f"""<title>Tab</title><body class="has-sidebar"><header>Site</header>{boilerplate}
        <article><header><h1><a href=/>Title</a></h1></header>{boilerplate}{BODY}</article>{boilerplate}"""
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize(
    ("wrapper", "text"),
    [
        ("<form id=page>", ARTICLE),
        ("<div class=sticky-footer><div class=content-sidebar-wrap>", ARTICLE),
        ("<aside>", ""),
        ("<div class=sponsored>", ""),
        ("<div id=comments>", ""),
        ("<form hidden>", ""),
    ],
)
def test_extracts_article_from_layout_wrapper_but_not_from_boilerplate(wrapper, text):
    sidebar = f"<div class=sidebar><p>{generate_text(9, 900)}</div><form>Search</form>"
    assert (
        main_text(
            f"<a href=#top>Skip</a>{wrapper}{sidebar}<article><h1>Title</h1>{BODY}</article>"
        )
        == text
    )


def test_preserves_short_lists_tables_and_quotes_in_main_element():
    page = f"""<main><h1>Title</h1><div><div>{BODY}</div></div><ul><li>one<li>two</ul>
        <table><tr><td>1<td>2</table><blockquote>Said.</blockquote></main><div>{generate_text(5, 40)}</div>"""
    assert main_text(page) == ARTICLE + "\none\ntwo\n1\n2\nSaid."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; b &copy; &#233;&#xE9; &nosuch; AT&T",
            "a &lt; b © éé &nosuch; AT&T",
        ),
        (
            "<p> un<b>bro</b>ken <i>and</i> <a href=x>linked</a>\n\t&nbsp;words </p>",
            "unbroken and linked words",
        ),
        (
            "<p><b>never closed<br><p>next</i></div><p>1 < 2 > 0",
            "never closed\nnext\n1 < 2 > 0",
        ),
        ("<p>first line<br/>second line</p>", "first line\nsecond line"),
        ("<p>kept<span class=ad> buy</span> whole<svg/>.</p>", "kept whole."),
        ("<p>same</p><p>same</p>", "same\nsame"),
        ("<form><main><p>wrapped</main></form>", "wrapped"),
        ("<p>cut off<a href='", "cut off"),
        ("<p>text<script>never ends", "text"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("\ufeffno markup", "no markup"),
        ("<nav>menu</nav><article><h1></h1></article><footer>end</footer>", ""),
    ],
)
def test_decodes_entities_and_normalizes_whitespace_in_malformed_html(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<a x=", "</p>", "<", '<a x="', "<li><p>"]
)
def test_deep_nesting_and_unterminated_tags_parse_in_linear_time(unit):
    assert main_text("<p>Words, at least.</p>" + unit * 60_000).startswith(
        "Words, at least."
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_html_produces_trimmed_lines(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_pages_each_produce_one_row(spark):
    long_text = " ".join(generate_text(1, 250_000).split())
    pages = [None, "", f"<article>{long_text}</article>", BODY, BODY]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pa.table({"page_id": [None, 1, 2, 3, 3], "html": pages})),
        "text",
    )
    result_df = extract_main_text(pages_df)
    assert collect_tuples(result_df.select("text")) == [
        ("",),
        ("",),
        (long_text,),
        *[("\n".join(PARAGRAPHS),)] * 2,
    ]
    assert_columns_preserved(result_df.drop("text"))
    assert collect_tuples(extract_main_text(pages_df.limit(0))) == []
