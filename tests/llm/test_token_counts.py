"""Test that chunked tokenization produces the same tokens as encoding the full text."""

import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from fleetwright.llm import queries
from fleetwright.llm.memo import WordCache
from fleetwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from fleetwright.llm.token_counts import ChunkingConfig, ChunkedTokenizer, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    read_sample_table,
)

# Chosen so chunk boundaries split special tokens, combining sequences, contractions and long runs.
TEXT_FRAGMENTS = [
    *(
        "the",
        "Word",
        " ",
        " ",
        "  ",
        "\n",
        "'s",
        "'",
        "ll",
        "12",
        ".",
        "!!!",
        "İ",
        "é",
        "e",
        "😀",
    ),
    *(
        "\u0301",
        "\u0323" * 20,
        "\u1112",
        "\u1161",
        "<|endoftext|>",
        "<|",
        "日本",
        "a" * 90,
        " " * 70,
    ),
]


def reference_byte_and_token_counts(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    texts = [text or "" for text in texts]
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [
        (len(text.encode()), len(encoding)) for text, encoding in zip(texts, encodings)
    ]


def test_token_counts_query_matches_reference_tokenizer(spark, data_dir):
    expected = reference_byte_and_token_counts(
        collect_by_id(read_sample_table(data_dir, "documents"), "text")
    )
    counts = queries.token_counts(spark, data_dir).toArrow()
    assert collect_by_id(counts, "n_bytes", "n_tokens") == expected
    assert collect_by_id(counts, "over_limit") == [
        n_tokens > 2048 for _, n_tokens in expected
    ]
    assert max(collect_by_id(counts, "n_chunks")) > 1


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@pytest.mark.parametrize("chunking", [ChunkingConfig(16, 1), ChunkingConfig(90, 45)])
def test_small_chunks_match_full_text_token_ids(name, chunking):
    chunked_tokenizer = ChunkedTokenizer(
        Path(tokenizer_path(name)).read_text(encoding="utf-8"), chunking
    )
    rng, boundary_count = random.Random(0), 0
    for _ in range(200):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 150)))
        chunks = [ids for ids, _ in chunked_tokenizer.splice(text)]
        assert (
            sum(chunks, [])
            == chunked_tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        )
        boundary_count += len(chunks) - 1
    assert boundary_count > 300


@pytest.mark.parametrize("drops_spaces", [False, True])
def test_handles_edge_case_texts_duplicates_and_column_name_collision(
    spark, drops_spaces
):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        random_text(60_000, 0),
        f"a {'ab' * 40_000} {random_text(9000, 1)}",
    ]
    docs_df = make_documents_df(spark, texts, n_tokens=["x"] * len(texts))
    chunking = ChunkingConfig(drops_spaces=drops_spaces)
    counts = count_tokens(
        docs_df, tokenizer_path(WORD_TOKENIZER), chunking, keep=docs_df.columns
    )
    counts = counts.toArrow()
    assert collect_by_id(
        counts, "n_bytes", "n_tokens"
    ) == reference_byte_and_token_counts(texts)
    normal_text_widenings, long_word_widenings = collect_by_id(counts, "n_widenings")[
        -2:
    ]
    assert normal_text_widenings == 0 < long_word_widenings


def test_word_cache_is_bounded_and_retains_earliest_entries():
    cache = WordCache(len, capacity=10, longest=3)
    words = [str(number) for number in range(2000)]
    assert [cache[word] for word in words] == list(map(len, words))
    assert len(cache) <= 10 and "0" in cache and "1999" not in cache


def test_handles_empty_input(spark):
    uri = f"file://{tokenizer_path(WORD_TOKENIZER)}"
    assert count_tokens(make_documents_df(spark, []), uri).count() == 0
