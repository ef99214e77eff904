"""Tests for wrapper inference and article extraction. All pages built here are synthetic."""

import html
import random
import re
from functools import reduce

import pytest
from pyspark.sql import functions as F

from fleetwright.llm import queries
from fleetwright.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from fleetwright.llm.markup import parse_page
from fleetwright.llm.wrappers import from_json, generalise, to_json, build_page_wrapper
from tests.llm.support import collect_by_id, random_text, read_sample_table
from tests.support import make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def infer_wrapper_from_html(sources):
    return reduce(
        generalise, (build_page_wrapper(parse_page(source)) for source in sources)
    )


def unmarked_page(seed):
    """Generate a page with no semantic tags or class names and return its HTML and article text."""
    rng = random.Random(seed)

    def generate_text(count):
        return random_text(count, rng.random())

    title = generate_text(4)
    paragraphs = [generate_text(30) for _ in range(rng.randint(1, 6))]
    links = "".join(
        f"<li><a href='/'>{generate_text(1)}</a>" for _ in range(rng.randint(2, 6))
    )
    comments = [
        f"<div><div class=w>{generate_text(1)}</div><p>{generate_text(40)}</div>"
        for _ in range(seed % 5)
    ]
    ad_banner = f"<div class=k>{generate_text(12)}</div>" if seed % 3 else ""
    source = f"""<div class=m><ul>{links}</ul></div>{ad_banner}<div class=o>
        <div class="c post-{seed}"><h2>{title}</h2><p>{"<p>".join(paragraphs)}
            <div class=s>Please tell your friends about us.</div><ul>{links}</ul></div>
        <div class=r>{"".join(comments)}</div></div><div class=f>{random_text(400, "small print")}</div>"""
    return source, "\n".join([title, *paragraphs])


def test_query_extracts_articles_from_sample_pages(spark, data_dir):
    expected = []
    for url, source in collect_by_id(
        read_sample_table(data_dir, "pages"), "url", "html", key="page_id"
    ):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((url, text, len(text)))
    result_df = queries.html_extraction(spark, data_dir)
    assert collect_by_id(result_df, "url", "text", "n_chars", key="page_id") == expected


@pytest.mark.parametrize(
    "sources, expected",
    [
        (["<p>a<p>b", "<p>c<p>d"], "<p>#text</><p>#text</>"),
        (["<p>a<p>b", "<p>c<p>d<p>e"], "(<p>#text</>)+"),
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#text</>)?<p>#text</>"),
        (
            ["<h1>a</h1><p>b<p>c", "<h1>a</h1><p>d", "<h1>a</h1>"],
            "<h1>#literal</>(<p>#text</>)*",
        ),
        (["<h1>a</h1>"] * 9, "<h1>#text</>"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "((<dt>#text</>)?(<dd>#text</>)?)+"),
    ],
)
def test_mismatches_generalise_to_text_optional_and_repeated_nodes(sources, expected):
    assert (
        str(infer_wrapper_from_html(sources))
        == str(infer_wrapper_from_html(sources[::-1]))
        == f"<body>{expected}</>"
    )


def test_merged_wrapper_matches_all_source_pages():
    rng = random.Random(0)

    def generate_html(depth):
        tags = rng.choices(["div", "ul", "section", "table"], k=rng.randint(0, 3))
        return "".join(
            f"<{tag}>{generate_html(depth - 1) if depth else 'x'}</{tag}>"
            for tag in tags
        )

    for _ in range(150):
        sources = [generate_html(1) for _ in range(5)]
        merged = generalise(
            from_json(to_json(infer_wrapper_from_html(sources[:2]))),
            infer_wrapper_from_html(sources[2:]),
        )
        pattern = re.compile(str(merged).replace("#literal", "#text"))
        assert all(
            pattern.fullmatch(str(infer_wrapper_from_html([source])))
            for source in sources
        )


def test_wrapper_size_is_bounded_for_large_sites():
    sources = [
        f"<div class={random_text(1, i)}>{i}</div>" + "<p>a" * (i % 90)
        for i in range(1000)
    ]
    wrapper = infer_wrapper_from_html(sources)
    assert len(to_json(wrapper)) < 20_000
    assert extract_page_text(sources[0], wrapper) == "0"


def test_infers_wrapper_across_partitions_without_semantic_markup(spark, as_if_large):
    sources, articles = zip(*map(unmarked_page, range(60)))
    assert extract_page_text(sources[0]) != articles[0]
    rows = [
        (page_id, f"https://Site.example:{page_id}/", source)
        for page_id, source in enumerate(sources)
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, rows)
    wrappers_df = infer_wrappers(pages_df.filter("page_id < 40"))
    assert collect_sorted_rows(wrappers_df, "host") == [("site.example",)]
    assert collect_by_id(
        extract_main_text(pages_df, wrappers_df), "text", key="page_id"
    ) == list(articles)


@pytest.mark.parametrize(
    "source, expected",
    [
        ("no tags, 1 < 2 &amp;amp; &#233;&nbsp;\n x", "no tags, 1 < 2 &amp; é x"),
        (
            "<P title='a>b'>un<b>broken</B><br>line<p><i>open</p></div>",
            "unbroken\nline\nopen",
        ),
        ("<p>a<script>var t='</p>'</script><!-- <p>x -->b<style>p{}", "ab"),
        (
            "<p>a <span hidden>x</span><button>y</button> b<span class=ad>z<p>c",
            "a b\nc",
        ),
        (
            "<form><div class=has-sidebar><main><p>a</p><form>x</form></main></div></form>",
            "a",
        ),
        (
            "<header><h1>x</h1></header><article><header><h1>a</h1></header><p>b<aside>x</aside>"
            "<table><tr><td>c<td>d</table><div id=userComments><article>xxxxxxxx</article></div>",
            "a\nb\nc\nd",
        ),
        ("<div id=cookie-box><h1>x</h1></div><div class='post has-comments'><p>a", "a"),
        ("<div class=content-sidebar-wrap><h1>a</h1><p>b<div class=sidebar>x", "a\nb"),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        ("a<p " + "b='" * 50_000, "a"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_malformed_html(source, expected):
    assert extract_page_text(source) == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    lines = [str(i) for i in range(50_000)]
    rows = [
        (0, None, "<p>a"),
        (1, "no url", "<p>b"),
        (2, "http://a/", None),
        (3, "http://a/", ""),
    ]
    rows += [
        (4, "http://b/", "<p>" + "<p>".join(lines)),
        *[(5, "http://c/", "<p>same")] * 5,
    ]
    extra_columns = dict.fromkeys(
        ["text", "host", "wrapper", "_wrapper", "key"], F.lit("x")
    )
    pages_df = make_df(spark, PAGES_SCHEMA, rows).withColumns(extra_columns)
    actual = collect_by_id(
        extract_main_text(pages_df, keep=pages_df.columns), "text", key="page_id"
    )
    assert actual == ["a", "b", "", "", "\n".join(lines), *["same"] * 5]
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).count() == 0
