"""Tests that the prefiltered join finds the same matches as brute-force n-gram comparison."""

import random

import pytest
from pyspark.sql import functions as F

from fleetwright.llm import decontamination, queries, queries_sql
from fleetwright.llm.decontamination import ContaminationConfig, mark_contamination
from tests.llm.support import collect_by_id, make_documents_df, random_text, run_sql
from tests.support import assert_same_rows, make_df, collect_sorted_rows

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def items(spark, records):
    return make_df(spark, "item_id bigint, text string", records)


def reference_contamination(text, benchmark):
    doc_words = text.split()
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in enumerate(map(str.split, benchmark)):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                item_ids.add(str(item_id))
    return (
        len(doc_words),
        len(hit_positions),
        sorted(item_ids),
        0 < len(doc_words) <= 20 * len(hit_positions),
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries_sql.DECONTAMINATION_SQL, data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.decontamination(spark, data_dir), expected)


@pytest.mark.parametrize("shingle_words", [2, 5])
def test_matches_brute_force_on_small_vocabulary(spark, as_if_large, shingle_words):
    rng = random.Random(1)

    def generate_text(count):
        return " ".join(rng.choices("aaaaabbc", k=count))

    benchmark = [
        "c c",
        "b c b c",
        *(generate_text(rng.randint(5, 30)) for _ in range(30)),
    ]
    excerpts = [rng.choice(benchmark)[2 * rng.randint(0, 2) :] for _ in range(100)]
    texts = [
        f"{generate_text(i % 7)} {excerpt} {generate_text(i % 5 * 20)}"
        for i, excerpt in enumerate(excerpts)
    ]
    result_df = mark_contamination(
        make_documents_df(spark, texts),
        items(spark, enumerate(benchmark)),
        ContaminationConfig(13, 20, shingle_words),
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == [
        reference_contamination(text, benchmark) for text in texts
    ]


def test_tokenization_thresholds_and_edge_case_items(spark):
    passage = random_text(13, 0)
    benchmark = [
        (10, passage),
        (9, passage),
        (9, passage),
        (1, None),
        (2, "?!"),
        (None, "Été 42"),
    ]
    cases = [
        (None, (0, 0, [], False)),
        ("", (0, 0, [], False)),
        (passage.upper().replace(" ", "_,\n"), (13, 13, ["10", "9"], True)),
        (passage[8:], (12, 0, [], False)),
        (f"{random_text(247, 1)} {passage}", (260, 13, ["10", "9"], True)),
        (f"{random_text(248, 1)} {passage}", (261, 13, ["10", "9"], False)),
        ("ÉTé-42", (2, 2, [], True)),
        ("été 42", (2, 0, [], False)),
        (f"{random_text(200_000, 2)} {passage}", (200_013, 13, ["10", "9"], False)),
    ]
    docs_df = make_documents_df(spark, [text for text, _ in cases])
    result_df = mark_contamination(docs_df, items(spark, benchmark))
    assert collect_by_id(result_df, *RESULT_COLUMNS) == [
        expected for _, expected in cases
    ]


def test_ngram_shared_by_many_items_is_verified_once(spark, as_if_large, monkeypatch):
    original_occurrences = decontamination._occurrences
    occurrence_counts = []

    def occurrences_spy(postings, prefix):
        occurrence_counts.append(original_occurrences(postings, prefix).count())
        return original_occurrences(postings, prefix)

    monkeypatch.setattr(decontamination, "_occurrences", occurrences_spy)
    instruction = random_text(15, "instruction")
    benchmark = [f"{instruction} {random_text(10, -i)}" for i in range(1, 300)]
    texts = [
        f"{random_text(5, i)} {instruction} {random_text(5, i)}"
        for i in range(1000, 1020)
    ]
    result_df = mark_contamination(
        make_documents_df(spark, texts), items(spark, enumerate(benchmark))
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == [
        reference_contamination(text, benchmark) for text in texts
    ]
    assert occurrence_counts == [3 * len(texts)]


def test_saturated_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SLOT_BITS", 10)
    shingles_df = spark.range(200_000).withColumn("shingle", F.xxhash64("id"))
    candidates_df = decontamination.prefilter_by_shingles(
        shingles_df, shingles_df.filter("id < 5000")
    )
    assert candidates_df.filter("id < 5000").count() == 5000
    assert candidates_df.filter("id >= 5000").count() < 0.02 * 195_000


def test_handles_null_ids_duplicates_and_column_name_collisions(spark):
    extra_columns = dict.fromkeys(
        ["key", "words", "n_hit", "item_id", "_found"], list("wxyy")
    )
    docs_df = make_documents_df(
        spark,
        ["a b", "c", "a b c", "a b c"],
        doc_id=[None, None, 1, 1],
        **extra_columns,
    )
    result_df = mark_contamination(docs_df, items(spark, [(5, "a b")]))
    assert collect_sorted_rows(result_df, "_found", "n_hit") == [
        ("w", 2),
        ("x", 0),
        ("y", 2),
        ("y", 2),
    ]


def test_handles_empty_inputs(spark):
    assert (
        mark_contamination(
            make_documents_df(spark, []), items(spark, [(1, "a")])
        ).count()
        == 0
    )
    result_df = mark_contamination(make_documents_df(spark, ["a b"]), items(spark, []))
    assert collect_by_id(result_df, *RESULT_COLUMNS) == [(2, 0, [], False)]
