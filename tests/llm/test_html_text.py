"""Test main-text extraction on pages held out from training. All pages are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from barlens.llm.html_examples import generate_example_pages
from barlens.llm.html_text import MainTextExtractor
from barlens.llm.kernels.html_blocks import (
    FEATURES,
    SplitNode,
    extract_main_text,
    extract_text_blocks,
)
from barlens.sources.workspace import create_small_df
from tests.llm.support import to_multiset, prose

FIRST = prose(1, 45)
SECOND = prose(2, 60)
ASIDE = prose(3, 40)
ARTICLE = f"<h1>A title</h1><p>{FIRST}</p><h2>Part two</h2><p>Short.</p><p>{SECOND}</p>"
MENU = "".join(f'<li><a href="/{n}">Item {n}</a></li>' for n in range(6))
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><main><article>{ARTICLE}
        <div class="share-bar">Share this</div></article><section id="comments"><article>
        <p>{prose(4, 400)}</p></article></section></main><aside><p>{ASIDE}</p></aside>
        <form><p>Sign up today</p><input></form><footer>{ASIDE}</footer>""",
    "class names": f"""<body class="has-sidebar"><div id="cookieNotice">{ASIDE}</div>
        <div class="top-menu">{MENU}</div><div class="content-sidebar-wrap">
        <div class="post tag-social">{ARTICLE}</div><div class="sidebar"><p>{ASIDE}</p></div></div>
        <div id="footer">Legal</div>""",
    "no hints": f"""<div class="x1"><ul>{MENU}</ul></div><div class="x2">{ARTICLE}</div>
        <div class="x3"><h3>More</h3><ul>{MENU}</ul></div>
        <div class="x4">All rights reserved</div>""",
    "tables in a form": f"""<form><table><tr><td>{MENU}<td>{ARTICLE}<tr><td>Copyright
        <a href="/">Site</a></table></form>""",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.fit(generate_example_pages(spark))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;\n\t b&#33; <b>bo</b>ld&nbsp;&lt;p&gt;", ["a & b! bold <p>"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->seen',
            ["seen"],
        ),
        (
            "<p><b>open<br><p>next<ul><li>1<li>2</ul></i>tail",
            ["open", "next", "1", "2", "tail"],
        ),
        ("one<br>line<br> <br/>two", ["one line", "two"]),
        (
            '<p hidden>no<p>yes<span style="display: none">no</span><select><option>no',
            ["yes"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<svg/>a&#" + "9" * 5000 + ";" + "<a " * 100_000, ["a\ufffd"]),
        ("<![bad[ x ]]><p>1 < 2<a href='", ["1 < 2"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_markup_is_flattened_into_blocks(html, blocks):
    assert [text for text, _ in extract_text_blocks(html)] == blocks


def test_block_features_include_adjacent_blocks():
    _, (_, features), _ = extract_text_blocks(
        '<p><a href="/">a b</a><p>c d e <a href="/">f</a><p>g'
    )
    assert features[:6] == (4, 0.25, 2, 1, 1, 0)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extractor, layout):
    expected = f"A title\n{FIRST}\nPart two\nShort.\n{SECOND}"
    assert extract_main_text(extractor.tree, LAYOUTS[layout]) == expected


def test_tree_generalises_to_held_out_pages_and_uses_count_features(spark, extractor):
    def get_split_features(node):
        if not isinstance(node, SplitNode):
            return set()
        return {
            FEATURES[node.feature],
            *get_split_features(node.at_most),
            *get_split_features(node.above),
        }

    pages = generate_example_pages(spark, seed=1).collect()
    texts = ((extract_main_text(extractor.tree, html), text) for html, text in pages)
    lines = [
        (set(actual.split("\n")), set(expected.split("\n")))
        for actual, expected in texts
    ]
    assert sum(len(a & b) for a, b in lines) > 0.95 * sum(len(a | b) for a, b in lines)
    assert len(get_split_features(extractor.tree) & set(FEATURES[:6])) >= 4


def test_handles_edge_case_pages_and_extra_columns(spark, extractor):
    paragraphs = [prose(n, 30) for n in range(3000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        ("<article><p>é😀", "é😀"),
    ]
    cases += [
        (FIRST, FIRST),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    rows = [(n or None, None, html, text) for n, (html, text) in enumerate(cases)] * 2
    pages = create_small_df(
        spark, rows, "page_id long, url string, html string, text string"
    )
    actual = extractor.extract(pages.withColumns({"text": lit(1), "n_chars": lit("x")}))
    assert to_multiset(actual) == to_multiset(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert extractor.extract(pages.limit(0)).isEmpty()


def test_fit_without_labelled_blocks_keeps_all_text(spark):
    null_pages = create_small_df(spark, [(None, None)], "html string, text string")
    assert MainTextExtractor.fit(null_pages).tree is True
