"""Tests for main text extraction from HTML, using synthetic pages."""

import html
import re

import pytest

from blockreach.llm import queries
from blockreach.llm.html_extraction import extract_main_text, extract_page_text
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, read_rows

ARTICLE = [
    "A headline",
    generate_text(1, 70),
    "Short.",
    generate_text(2, 50),
    generate_text(3, 30),
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{block}</p>" for block in ARTICLE[1:])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a></li>' for n in range(30))
    + "</ul>"
)
NOTE = generate_text(7, 15)
RANT = generate_text(8, 400)

LAYOUTS = {
    "semantic": f"<header>{NOTE}</header><nav>{MENU}</nav><main><article>{BODY}<footer>{NOTE}</footer></article>"
    f"<section id=comments><article>{RANT}</article></section></main><aside>{RANT}</aside><form>{NOTE}</form>",
    "named": f'<div class="has-sidebar"><div id="cookieNotice">{RANT}</div><div class="col">{BODY}</div>'
    f'<div class="side_bar">{RANT}</div><ol class="comment-list"><li>{RANT}</ol></div><p style="display: none">{RANT}',
    "unnamed": f"<div>{MENU}</div><div>{NOTE}</div><div>{BODY}</div><div><p>{NOTE}<p>{NOTE}</div><div>{NOTE}</div>",
    "table": f"<table><tr><td>{MENU}</td><td>{BODY}</td><td>{NOTE}</td></tr></table><center>{NOTE}</center>",
    "inside a form": f"<form id=page><div>{MENU}</div><article>{BODY}</article><label>{NOTE}</label></form>",
    "paragraphs as divs": f"<div><div>{NOTE}</div></div><div>{BODY.replace('p>', 'div>')}</div><div>{MENU}</div>",
    "advert in between": f"<div>{BODY.replace('<p>Short', f'<div class=ad-slot><p>{NOTE}</p></div><p>Short')}</div>",
    "opaque names": f"<div class=a>{BODY}</div><div class=b><div><b>Name</b><p>{RANT}</div></div><div class=c>{RANT}",
    "teasers": f"<article>{BODY}<article>{RANT}</article></article><div><article>{RANT}</article></div>",
    "sections": f"<div>{BODY.replace('<p>', '<section><p>').replace('</p>', '</section>')}</div><div>{NOTE}</div>",
    "links in between": f"<div>{BODY.replace('<p>Short', f'<div><div>{MENU}</div></div><p>Short')}</div>",
    "misnamed wrapper": f"<div class=content-sidebar-wrap><div>{BODY}</div><div class=sidebar>{RANT}</div></div>{NOTE}",
    "tagged article": f'<article class="post tag-social">{BODY}<div id=comments>{RANT}</div></article><div>{NOTE}',
    "unmarked in a form": f"<form><div>{MENU}</div><div>{BODY}</div></form><form><p>{RANT}</form>",
    "headline in a banner": f"<div class=masthead><h1>Site</h1>{NOTE}</div><div>{BODY.replace('h1>', 'h2>')}</div>",
    "headline apart": f"<div>{NOTE}</div><div>{BODY.replace('</h1>', '</h1></div><div class=post-body>')}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><head><title>Title</title><script>x = '</p><p>code'</script><style>p {}</style></head>"
    assert extract_page_text(
        f"{head}<body class=nav-open><!-- <p>note -->{LAYOUTS[layout]}"
    ) == "\n".join(ARTICLE)


def test_keeps_unmarked_block_only_if_long_enough():
    render_page = "<div><p>{}<p>end</div><div>{}</div><div><p>{}<p>end</div>".format
    assert extract_page_text(render_page("a" * 400, MENU, "b" * 210)).split() == [
        "a" * 400,
        "end",
        "b" * 210,
        "end",
    ]
    assert extract_page_text(render_page("a" * 400, MENU, "b" * 190)).split() == [
        "a" * 400,
        "end",
    ]


@pytest.mark.parametrize(
    "attribute, heading", [("id", "h2"), ("class", "h2"), ("id", "p")]
)
def test_extracts_unmarked_article_across_sibling_containers(attribute, heading):
    sections = [
        (name, generate_text(n, 70), generate_text(n + 10, 50))
        for n, name in enumerate(["Usage", "Limits"], 20)
    ]
    render_section = f"<div {attribute}={{0}}><{heading}>{{0}}</{heading}><p>{{1}}</p><p>{{2}}</p></div>".format
    article_html = f"<div {attribute}=intro>{BODY}</div>" + "".join(
        render_section(*blocks) for blocks in sections
    )
    page = f"<div>{article_html}<div class=a><h2>More</h2>{NOTE}</div></div><div class=b><h2>Elsewhere</h2>{RANT}</div>"
    assert extract_page_text(page).split("\n") == [*ARTICLE, *sections[0], *sections[1]]


def test_extracts_lead_and_body_from_separate_containers():
    lead = generate_text(20, 60)
    body = [generate_text(21, 70), generate_text(22, 50)]
    page = f"<div class=top><h1>Title</h1><p>{lead}</div><div class=body><p>{'<p>'.join(body)}</div><div class=c>{RANT}"
    assert extract_page_text(page).split("\n") == ["Title", lead, *body]


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<p title="a > b">\n x &lt;b&gt;\t&amp;amp; <B>y</B><a href=/>z</a> &#233;&copy; 1 < 2 <br>next<p><i>open'
    assert extract_page_text(page) == "x <b> &amp; yz é© 1 < 2\nnext\nopen"


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<!--",
        "<div>",
        "</div>",
        "<script>",
        "<p a='",
        '<p a="b>',
        "<form><h1>",
    ],
)
def test_parses_malformed_markup_in_linear_time(piece):
    assert extract_page_text("<p>text</p>" + piece * 100_000).startswith("text")


def test_handles_edge_case_pages(spark):
    long_text = generate_text(9, 300_000)
    pages = [
        (1, None),
        (2, ""),
        (3, "<nav>menu</nav>"),
        (None, "plain"),
        (5, f"<p>{long_text}"),
        (6, "x"),
        (6, "x"),
    ]
    pages = spark.createDataFrame(pages, "page_id long, html string").selectExpr(
        "*", "0 AS text"
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, "plain"),
        (5, long_text),
        (6, "x"),
        (6, "x"),
    ]
    assert_same_rows(extract_main_text(pages).select("page_id", "text"), expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def parse_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, parse_article(page), len(parse_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
