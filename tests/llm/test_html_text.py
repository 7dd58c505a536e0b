"""Tests that main text extraction recovers the exact article from synthetic HTML pages."""

from html import escape

import pytest

from feeledger.llm.html_text import extract_main_text, with_main_text
from tests.llm.samples import generate_text

MENU = "<ul>" + '<li><a href="/x">Section name</a>' * 9 + "</ul>"
TEASER = "Read our guide, now with more pictures."
COMMENT_TEXT = generate_text(9, 300)

LAYOUTS = {
    "marked up": f"""<!DOCTYPE html><head><title>Site</title><style>p{{{{margin:0}}}}</style>
        <script>var t="</p>";</script></head><body class="has-sidebar">
        <header><h1>Site</h1></header>
        <nav>{MENU}</nav><!-- <p>old</p> --><div>{TEASER}</div><main><article>
        <header><h1>{{title}}</h1><p>By someone</p></header>{{body}}
        <div class="ad-slot">{TEASER}</div>
        <form><label>Mail</label></form>
        <section id="comments"><article><p>{COMMENT_TEXT}</article></section>
        </article></main><aside><p>{COMMENT_TEXT}</p></aside><footer>&copy; Site</footer>""",
    "nameless boxes": f"""<div class="x1">{MENU}</div><div class="k">{TEASER}</div>
        <div class="m"><h1>{{title}}</h1><div class="b">{{body}}</div></div>
        <div class="z"><p>{TEASER}</p></div><div class="e">All rights reserved.</div>""",
    "table": f"""<table><tr><td class="l">{MENU}<p>{TEASER}<td class="c"><h2>{{title}}</h2>{{body}}
        <tr><td>All rights reserved.</table><div class="cookieNotice"><p>{COMMENT_TEXT}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    blocks = [
        generate_text(0, 90),
        "A heading",
        "one",
        "two",
        'a < b && "c"',
        generate_text(1, 60),
        "So.",
    ]
    body = "<p><b>{}<br><h2>{}</h2><ul><li>{}<li>{}</ul><pre>{}</pre><p>\n {} </p><p>{}</p>"
    page = LAYOUTS[layout].format(
        title="The title", body=body.format(*map(escape, blocks))
    )
    assert extract_main_text(page) == "\n".join(["The title", *blocks])


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<div>{TEASER}</div><article><p>Hi</p></article>", "Hi"),
        (
            "<p>un<em>broken</em> \t <a href=x>link</a>&nbsp;&#233;&amp;lt; &am",
            "unbroken link é&lt; &am",
        ),
        ("<div><h1>Site</h1></div><article><h1>Title</h1><p>Hi</article>", "Title\nHi"),
        ("<div class='sidebar-left'>Menu<main><p>Hi</main>More</div>", "Hi"),
        ("plain text", "plain text"),
        ("</div></p><![odd[ x ]]><p hidden>no</p><p>kept<p class='cut", "kept"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{MENU}</nav><script>never closed", ""),
    ],
    ids=[
        "tiny article",
        "inline",
        "site name",
        "wrapper",
        "no markup",
        "broken",
        "deep",
        "no article",
    ],
)
def test_handles_html_edge_cases(html, text):
    assert extract_main_text(html) == text


def test_preserves_all_rows(spark):
    long_text = generate_text(0, 300_000)
    rows = [
        (1, None, "old"),
        (1, None, "old"),
        (None, "", None),
        (2, f"<p>{long_text}", "old"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert [row.text for row in with_main_text(pages_df).collect()] == [
        "",
        "",
        "",
        long_text,
    ]
    assert with_main_text(pages_df.filter("false")).collect() == []
