"""Test HTML flattening and main text extraction on synthetic pages the decision tree was not trained on."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyfold.llm import jobs
from keyfold.llm.html_blocks import flatten
from keyfold.llm.html_extraction import (
    extract_main_text,
    load_labelled_pages,
    train_block_tree,
)
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_same_rows, get_physical_plan

BLOCKS = [
    "A headline",
    generate_text(1, 40),
    "Short.",
    generate_text(2, 25),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{number}'>Section {number}</a>" for number in range(5))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><p>{generate_text(seed, 45)}</p></div>" for seed in range(3, 7)
)
DIV_WRAPPED_BODY = "".join(f"<div><p>{block}</div>" for block in BLOCKS[1:])
HTML_FRAGMENTS = [
    *"< > </ <! <![ <? -- & &# ; ' = / a p h1 td li script <p> <a> </p> <nav> x".split(),
    " ",
]
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{TITLE}{BODY}</article></main><aside>{COMMENTS_HTML}",
    "classes": f"<div class='topNav'>{MENU_HTML}</div><div class='story'>{TITLE}{BODY}</div><div id='comments'>{COMMENTS_HTML}</div>",
    "unnamed": f"<div>{MENU_HTML}</div><div>{TITLE}{BODY}</div><div>{COMMENTS_HTML}</div><div>Small print</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{TITLE}{BODY}<tr><td>Small print</table>",
    "in a form": f"<form><nav>{MENU_HTML}</nav><div>{TITLE}{BODY}</div><footer>Small print</footer></form>",
    "advert inside": f"<article>{TITLE}<div class='ad-slot'>{generate_text(8, 30)}</div>{BODY}<form>Your name</form></article>",
    "own header": f"<article><header>{TITLE}</header>{BODY}<section class='replies'>{COMMENTS_HTML}</section></article>",
    "sections": f"<div>{MENU_HTML}</div><div>{TITLE}<section>{BODY.replace('Short.', 'Short.</section><section>')}</div>x",
    "line breaks": f"<table><tr><td>{MENU_HTML}<td>{TITLE}{'<br> <br>'.join(BLOCKS[1:])}<tr><td>Small print</table>",
    "bare": f"{MENU_HTML}{TITLE}{BODY}{MENU_HTML}",
    "notice in main": f"<main><div>{generate_text(9, 20)}</div><article>{TITLE}{BODY}</article><div>{COMMENTS_HTML}</div></main>",
    "boxed paragraphs": f"<div>{MENU_HTML}</div><div>{TITLE}{DIV_WRAPPED_BODY}</div>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(load_labelled_pages(spark))


def _create_pages_df(spark, html_pages):
    return create_documents_df(
        spark, enumerate(html_pages), clashing=True
    ).withColumnRenamed("text", "html")


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a\n\t b&nbsp;<b>c</b>d<br>e </p><p></p>f", ["a b cd e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#x1F600; &#233; &copy &bogus; 1 < 2",
            ["<p> &amp; 😀 é © &bogus; 1 < 2"],
        ),
        (
            "<title>t</title><script>x = '</p><p>'</script><style>p{}</style><!-- <p>c --><p title='>'>a",
            ["a"],
        ),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><button>d</button>",
            ["b"],
        ),
        ("</div></p>a<![if x]>b<![nonsense[c]]><div>d<a href='unfinished", ["ab", "d"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=[
        "white space",
        "references",
        "unseen",
        "hidden",
        "broken",
        "deep",
        "huge reference",
    ],
)
def test_flatten_returns_visible_text_blocks(page, texts):
    assert [text for text, _ in flatten(page)] == texts


def test_block_features_include_adjacent_blocks():
    _, (_, features), _ = flatten(
        "<p><a href='/'>one two</a><p>abcd <a href='/'>efghi</a><p>a b c"
    )
    assert features[:6] == (2, 0.5, 2, 1.0, 3, 0.0)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_flatten_handles_arbitrary_markup(fragments):
    assert all(text == text.strip() != "" for text, _ in flatten("".join(fragments)))


def test_decision_tree_fits_training_pages(spark, tree):
    assert all(
        row.text == row.main_text
        for row in extract_main_text(load_labelled_pages(spark), tree).collect()
    )


def test_extracts_main_text_from_unseen_layouts(spark, tree):
    rows = (
        extract_main_text(_create_pages_df(spark, LAYOUTS.values()), tree)
        .orderBy("doc_id")
        .collect()
    )
    assert {
        name: row.text.split("\n") for name, row in zip(LAYOUTS, rows)
    } == dict.fromkeys(LAYOUTS, BLOCKS)


@pytest.mark.parametrize("lengths", [(30,), (25, 2, 20), (90, 70)])
def test_extracts_full_article_split_across_containers(spark, tree, lengths):
    extra_blocks = [generate_text(20 + i, length) for i, length in enumerate(lengths)]
    extra_html = "".join(f"<p>{block}</p>" for block in extra_blocks)
    ad_html = f"<div class='ad'>{generate_text(8, 30)}</div>"
    expected_extra_first = [BLOCKS[0], *extra_blocks, *BLOCKS[1:]]
    expected_extra_last = [*BLOCKS, *extra_blocks]
    expected_by_page = {
        f"<main>{TITLE}<div class='post-intro'>{extra_html}</div><div class='post-body'>{BODY}</div></main>": expected_extra_first,
        f"{MENU_HTML}{TITLE}<div>{BODY}</div>{ad_html}<div>{extra_html}</div><div>Small print</div>": expected_extra_last,
        f"<div>{TITLE}{BODY}</div>{ad_html}<div>{extra_html}</div><div>{COMMENTS_HTML}</div><div>{MENU_HTML}</div>": expected_extra_last,
        f"<div><div>{TITLE}{BODY}</div>{MENU_HTML}</div><section><div>{extra_html}</div></section>": expected_extra_last,
        f"<div>{TITLE}{extra_html}<div class='text'>{BODY}</div></div>": expected_extra_first,
        f"{TITLE}<div>{extra_html}</div><article>{BODY}</article><div id='comments'>{COMMENTS_HTML}</div>": expected_extra_first,
    }
    rows = (
        extract_main_text(_create_pages_df(spark, expected_by_page), tree)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text.split("\n") for row in rows] == list(expected_by_page.values())


def test_handles_edge_case_pages_and_conflicting_columns_without_shuffle(spark, tree):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        f"<article>{BODY * 2000}": "\n".join(BLOCKS[1:] * 2000),
    }
    pages_df = _create_pages_df(spark, [*expected_by_page, *expected_by_page])
    extracted_df = extract_main_text(pages_df, tree)
    assert_same_rows(
        extracted_df.select("blocks", "text", "n_chars"),
        [("extra", text, len(text)) for text in expected_by_page.values()] * 2,
    )
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert extract_main_text(pages_df.limit(0), tree).collect() == []
    with pytest.raises(ValueError):
        train_block_tree(load_labelled_pages(spark).limit(0))


def test_job_extracts_exact_article_text(spark, data_dir, table):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in table("pages")
    ]
    assert_same_rows(jobs.page_texts(spark, data_dir), expected)
