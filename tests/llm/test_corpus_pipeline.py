"""Tests that each pipeline stage removes exactly the bad data injected for it."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetwright.llm.queries import BYTE_TOKENIZER, read_table, tokenizer_path
from fleetwright.plans.scratch import materialize
from fleetwright.sources import landed
from tests.llm.support import collect_by_id, random_text

CLEAN_DOCUMENTS = {
    i: random_text(100 + i, i) + (f"\n{random_text(9, -i)}" if i % 2 else "")
    for i in range(200)
}
BENCHMARK_QUESTION = random_text(30, "question")

# Synthetic bad data: low-quality text, boilerplate footers, duplicates and benchmark contamination.
INJECTED_DOCUMENTS = {
    **{i: "BUY!! " * i for i in range(200, 240)},
    240: None,
    241: "",
    **{i: f"{random_text(150, i)}\nall rights reserved" for i in range(250, 256)},
    **dict.fromkeys(range(260, 270), CLEAN_DOCUMENTS[10]),
    270: f"{CLEAN_DOCUMENTS[20]} extra",
    280: f"{random_text(150, 280)} {BENCHMARK_QUESTION}",
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en" if doc_id % 7 else None,
            "source": f"site{doc_id % 10}" if doc_id else None,
            "n_chars": None if text is None else len(text),
            **dict.fromkeys(
                ["score", "n_removed", "contaminated", "ids", "keep"], "mine"
            ),
        }
        for doc_id, text in [
            *CLEAN_DOCUMENTS.items(),
            *INJECTED_DOCUMENTS.items(),
            (30, CLEAN_DOCUMENTS[30]),
        ]
    ]
    tables = {
        "documents": pa.Table.from_pylist(records),
        "labels": pa.table({"doc_id": range(0, 200, 3), "quality": [1] * 66 + [None]}),
        "benchmark": pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
    }
    for name, table in tables.items():
        pq.write_table(table, landed.table_path(folder, name))
    return folder


def test_each_stage_removes_only_injected_data(spark, corpus_dir):
    docs_df = input_df = read_table(spark, corpus_dir, "documents")
    removed_ids_by_stage = [set(range(200, 242)), set(), set(range(260, 271)), {280}]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert (
            set(collect_by_id(previous_df, "doc_id"))
            - set(collect_by_id(docs_df, "doc_id"))
            == expected
        )
    expected_texts = [
        *CLEAN_DOCUMENTS.values(),
        *(random_text(150, i) for i in range(250, 256)),
    ]
    assert collect_by_id(
        docs_df, "text", "n_chars", "score", "n_removed", "contaminated"
    ) == [(text, len(text), "mine", "mine", "mine") for text in expected_texts]


def test_full_pipeline_encodes_remaining_documents(spark, corpus_dir):
    encoded = corpus_pipeline.run(spark, corpus_dir).toArrow()
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    assert collect_by_id(encoded, "doc_id") == [*CLEAN_DOCUMENTS, *range(250, 256)]
    assert collect_by_id(encoded, "ids")[:200] == [
        tokenizer.encode(text).ids for text in CLEAN_DOCUMENTS.values()
    ]
    assert all(collect_by_id(encoded, "round_trips"))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    empty_df = read_table(spark, corpus_dir, "documents").filter("doc_id < 0")
    assert stage(spark, empty_df, corpus_dir).toArrow().num_rows == 0
