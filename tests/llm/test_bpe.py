"""Tests that BPE encoding and decoding match the ``tokenizers`` library."""

import hashlib
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from fleetwright.llm import bpe, queries
from fleetwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    read_sample_table,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def encode_with_library(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_query_matches_reference_tokenizer(spark, data_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, False)),
        )
        for ids in encode_with_library(
            library, collect_by_id(read_sample_table(data_dir, "documents"), "text")
        )
    ]
    encoded_df = queries.bpe_round_trip(spark, data_dir)
    assert (
        collect_by_id(encoded_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_codec_round_trips_across_unicode_ranges(path, library):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x34000, 5),
    ]
    texts = [f"a{char}'s {char}{char}1  {char}" for char in map(chr, code_points)]
    codec = bpe.Codec(Path(path).read_text(encoding="utf-8"))
    ids = codec.encode(texts)
    assert ids.to_pylist() == encode_with_library(library, texts)
    assert codec.decode(ids) == texts


def test_handles_edge_case_rows_and_column_name_collision(spark, path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "aaaaaaa",
        "aaaaaaa",
        random_text(40_000, 0).replace(" ", ""),
        "=" * 100_001,
    ]
    docs_df = make_documents_df(spark, texts, ids=["x"] * len(texts))
    decoded = bpe.decode(
        bpe.encode(docs_df, path, keep=docs_df.columns), path
    ).toArrow()
    assert collect_by_id(decoded, "ids") == encode_with_library(library, texts)
    assert collect_by_id(decoded, "decoded") == [text or "" for text in texts]


def test_decode_handles_invalid_utf8_and_unknown_ids(spark, path, library):
    rng = random.Random(0)
    id_sequences = [rng.choices(range(90, 260), k=12) for _ in range(300)]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    rows = enumerate([*id_sequences, None, [], [64, None, -1, 99_999, 50_256]])
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), path
    )
    assert collect_by_id(decoded_df, "decoded") == [*expected, "", "", "a<|endoftext|>"]


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark, path):
    assert (
        bpe.decode(bpe.encode(make_documents_df(spark, []), path), path)
        .toArrow()
        .num_rows
        == 0
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents_df(spark, []), tokenizer_path(WORD_TOKENIZER))
