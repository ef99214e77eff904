"""Tests for boilerplate removal by distinct site count, which must be exact near the threshold."""

from pyspark.sql import functions as F

from fleetwright.llm import queries, queries_sql
from fleetwright.llm.line_dedup import (
    BoilerplateConfig,
    find_boilerplate_lines,
    remove_boilerplate,
)
from tests.llm.support import collect_by_id, make_documents_df, run_sql
from tests.support import assert_same_rows, collect_sorted_rows

THREE_SITES = BoilerplateConfig(min_sites=3)


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries_sql.LINE_DEDUP_SQL, data_dir)
    assert sum(expected["n_removed"].to_pylist()) > 100
    assert_same_rows(queries.line_dedup(spark, data_dir), expected)


def test_counts_distinct_sites_not_occurrences(spark, as_if_large):
    cases = [
        ("menu\nown\n\nown\nmenu", "a", "own\n\nown", 5, 2),
        ("own\n  menu\t\r\n", "b", "own\n", 3, 1),
        ("menu", "", "", 1, 1),
        ("own\n\nmenu", None, "own\n", 3, 1),
        ("own\nMenu", "a", "own\nMenu", 2, 0),
        (None, "c", None, 0, 0),
        ("", "d", "", 0, 0),
    ]
    docs_df = make_documents_df(
        spark, [row[0] for row in cases], source=[row[1] for row in cases]
    )
    cleaned_df = remove_boilerplate(docs_df, THREE_SITES)
    assert collect_by_id(cleaned_df, "text", "n_lines", "n_removed") == [
        row[2:] for row in cases
    ]


def test_handles_null_ids_duplicates_and_column_name_collisions(spark):
    extra_columns = dict.fromkeys(
        ["key", "_key", "line", "positions", "n_removed", "a.b"], list("wxyy")
    )
    texts = ["menu\none", "two\nmenu", "menu\nsix", "menu\nsix"]
    docs_df = make_documents_df(
        spark, texts, doc_id=[None, None, 7, 7], source=list("abcc"), **extra_columns
    )
    cleaned_df = remove_boilerplate(docs_df, THREE_SITES)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines"]
    assert collect_sorted_rows(cleaned_df, "text", "_key", "n_removed") == [
        ("one", "w", 1),
        ("six", "y", 1),
        ("six", "y", 1),
        ("two", "x", 1),
    ]


def test_spare_copies_preserves_content_of_duplicate_documents(spark):
    docs_df = make_documents_df(
        spark, ["story\nmenu"] * 3 + ["menu"], source=list("abcd")
    )
    cleaned_df = remove_boilerplate(
        docs_df, BoilerplateConfig(min_sites=3, spare_copies=True)
    )
    assert collect_by_id(cleaned_df, "text") == ["story"] * 3 + [""]


def test_handles_document_with_many_lines(spark):
    unique_lines = [str(i) for i in range(100_000)]
    docs_df = make_documents_df(
        spark, ["\nmenu\n".join(unique_lines), "menu", "menu"], source=list("abc")
    )
    assert collect_by_id(remove_boilerplate(docs_df, THREE_SITES), "text")[
        0
    ] == "\n".join(unique_lines)


def test_threshold_is_exact_with_low_precision_sketches(spark):
    lines_df = spark.range(1, 700).select(F.col("id").alias("line"))
    occurrences_df = lines_df.select(
        "line",
        F.explode(F.sequence(lines_df.line * 1000 + 1, lines_df.line * 1001)).alias(
            "site"
        ),
        F.struct(F.lit(0).alias("digest")).alias("key"),
    )
    actual = collect_sorted_rows(
        find_boilerplate_lines(
            occurrences_df.repartition(5), BoilerplateConfig(300, sketch_bits=7)
        )
    )
    assert [line for line, _, _ in actual] == list(range(300, 700))
    assert all(n_sites == line for line, n_sites, is_exact in actual if is_exact)
    assert actual[0][2] and not actual[-1][2]


def test_handles_empty_input(spark):
    assert remove_boilerplate(make_documents_df(spark, [], source=[])).count() == 0
