"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

Inference uses every page without grouping pages by host: each task aligns the pages it reads, and
only the resulting partial wrappers are shuffled and merged. Each page is then matched against its
host's wrapper. The article is the region whose slots hold most of the text that varies between
pages, excluding template literals and link lists. Semantic markup, such as ``article`` and ``nav``
tags or an ``ad`` class, takes precedence over this heuristic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.columns import (
    column,
    text_or_empty,
    unique_column_name,
    join_results,
)
from fleetwright.llm.markup import HEADINGS, TEXT, PageNode, parse_page
from fleetwright.llm.tasks import map_texts, ship_library, repartition_if_small
from fleetwright.llm.wrappers import (
    REPEAT,
    Term,
    from_json,
    generalise,
    to_json,
    build_page_wrapper,
)
from fleetwright.plans.scratch import materialize

_MAX_BUFFERED_HOSTS = 1000
_MERGE_GROUPS = 256
_WRAPPERS_SCHEMA = "host string, wrapper string"

_PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}
_MAX_LINK_DENSITY = 0.7
# Down-weight lists of multi-field records, which are more often comments or teasers than articles.
_RECORD_DISCOUNT = 0.25


def infer_wrappers(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return one row per ``host`` with its JSON ``wrapper``. Pages without a host are ignored."""
    ship_library(pages.sparkSession)
    sources = repartition_if_small(pages).select(
        extract_host(url_column), text_or_empty(html_column)
    )
    partials = (
        sources.toDF("host", "html").dropna().mapInArrow(_align_pages, _WRAPPERS_SCHEMA)
    )
    # A large host gets a partial wrapper from every task, so salt the key and merge in two stages.
    salt = F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_GROUPS))
    return _align_wrappers(_align_wrappers(partials, "host", salt), "host")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    url_column: str = "url",
    html_column: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each page's ``keep`` columns and article ``text``, with one block per line.

    ``wrappers`` may come from an earlier :func:`infer_wrappers` call; by default they are inferred
    from ``pages``. If a page's URL is null or has no host with a wrapper, a wrapper is built from
    that page alone. Null or empty HTML and pages without an article produce empty text. Pages are
    processed in full, in linear time. Ties between regions go to the first one. Duplicate rows are
    preserved, and duplicates of a page do not cause its text to be treated as template text.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages, url_column=url_column, html_column=html_column)
        wrappers = materialize(wrappers)
    wrapper_column = unique_column_name(pages, "wrapper")
    with_wrappers = join_results(
        pages,
        extract_host(url_column),
        wrappers.select(F.col("host").alias("key"), "wrapper"),
        lambda matched: {wrapper_column: matched.wrapper},
    )

    def extract_batch(
        sources: list[str], stored_wrappers: list[str | None]
    ) -> list[list[str]]:
        return [
            [
                extract_page_text(page, stored and _load_wrapper(stored))
                for page, stored in zip(sources, stored_wrappers)
            ]
        ]

    return map_texts(
        with_wrappers,
        extract_batch,
        "text string",
        html_column,
        keep,
        also=[wrapper_column],
    )


def extract_host(url_column: str) -> Column:
    """Return the lowercase ``host`` of a URL, or null if it has none."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
    host = F.lower(F.regexp_extract(F.make_valid_utf8(column(url_column)), pattern, 1))
    return F.nullif(host, F.lit("")).alias("host")


def extract_page_text(source: str, wrapper: Term | None = None) -> str:
    """Extract the article text from a single page."""
    page = parse_page(source)
    return "\n".join(_extract_article(page, wrapper or build_page_wrapper(page)))


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge_wrappers_by_host(
        (host, build_page_wrapper(parse_page(source)))
        for host, source in _iter_rows(batches)
    )


def _align_wrappers(wrappers: DataFrame, *partition_keys: Column | str) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_wrappers_by_host(
            (host, from_json(stored)) for host, stored in _iter_rows(batches)
        )

    sorted_wrappers = wrappers.repartition(*partition_keys).sortWithinPartitions(
        "host", "wrapper"
    )
    return sorted_wrappers.mapInArrow(merge_partition, _WRAPPERS_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    for batch in batches:
        for host, value in zip(*batch.columns):
            yield host.as_py(), value.as_py()


def _merge_wrappers_by_host(
    wrappers: Iterable[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    """Merge wrappers by host in bounded memory. Input sorted by host yields one row per host."""
    buffer: dict[str, Term] = {}

    def flush() -> pa.RecordBatch:
        batch = pa.record_batch(
            {"host": list(buffer), "wrapper": list(map(to_json, buffer.values()))}
        )
        buffer.clear()
        return batch

    for host, wrapper in wrappers:
        if host not in buffer and len(buffer) == _MAX_BUFFERED_HOSTS:
            yield flush()
        buffer[host] = generalise(buffer[host], wrapper) if host in buffer else wrapper
    if buffer:
        yield flush()


@lru_cache(maxsize=256)
def _load_wrapper(stored: str) -> Term:
    return from_json(stored)


@lru_cache(maxsize=2**14)
def _count_variable_chars(term: Term) -> float:
    """Return the term's weighted character count across all pages, excluding links and literals."""
    if term.label == TEXT:
        return 0 if term.is_literal else term.chars - term.link_chars
    is_record_list = term.label == REPEAT and all(
        len(member.body) > 1 for member in term.body
    )
    return sum(map(_count_variable_chars, term.body)) * (
        _RECORD_DISCOUNT if is_record_list else 1
    )


def _extract_article(element: PageNode, term: Term) -> Iterator[str]:
    """Recurse while a single wrapper term holds the main text, then yield that subtree's blocks."""
    children = [
        (node, subterm)
        for node, subterm in term.match(element.children)
        if not node.chrome
    ]
    with_text = [
        (node, subterm) for node, subterm in children if _count_variable_chars(subterm)
    ]
    with_article = [(node, subterm) for node, subterm in children if node.holds_article]
    expected_chars: Counter[Term] = Counter()
    for _, subterm in with_article or with_text:
        expected_chars[subterm] += _count_variable_chars(subterm) / subterm.count
    best_term = max(expected_chars, key=expected_chars.get, default=None)

    has_prose = any(
        node.tag in _PROSE_TAGS or node.label == TEXT for node, _ in with_text
    )
    is_dominant = (
        not has_prose and 2 * expected_chars[best_term] > expected_chars.total()
    )
    if element.tag == "article" or not (with_article or is_dominant):
        yield from _iter_text_blocks(element, term)
        return
    for node, subterm in children:
        if subterm is best_term:
            yield from _extract_article(node, subterm)


def _iter_text_blocks(element: PageNode, term: Term) -> Iterator[str]:
    for node, subterm in term.match(element.children):
        if node.label == TEXT:
            is_menu = (
                element.tag not in _PROSE_TAGS
                and subterm.link_chars > _MAX_LINK_DENSITY * subterm.chars
            )
            if not (subterm.is_literal or is_menu):
                yield node.text
        elif not node.chrome:
            yield from _iter_text_blocks(node, subterm)
