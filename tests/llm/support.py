"""Helpers for building and querying small test corpora. All texts are synthetic."""

import random
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fleetwright.sources import landed

CORPUS_TABLES = ("documents", "benchmark", "embeddings")

# Synthetic edge cases for tokenizers and byte offset handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\r\n\t  \n",
    "a",
    "it's  they'RE   we'll 've ''s 1234567 3.14\xa0x\u2028y\x1cz\x85w\x00v",
    "İstanbul ΟΔΟΣ Straße e\u0301\u0323 \u1112\u1161\u11ab ﬁ 𝔘 \ufffd",
    "日本語のテキスト、空白なし。" * 40,
    "👩\u200d👩\u200d👧 🇩🇪" * 30,
    "<|endoftext|><|startoftext|> <|endoftext| <|ENDOFTEXT|>a<|endoftext|>",
    "x\u0558y \u088fz \U00011de0 \u1c89a \U0010ffff",
]


def words(count, seed):
    """Generate a list of random words, nearly all distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def random_text(count, seed):
    """Generate a string of ``count`` space-separated random words."""
    return " ".join(words(count, seed))


def make_documents_df(spark, texts, **columns):
    """Build a DataFrame of ``doc_id`` (0-based by default), ``text`` and extra columns from lists."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table)


def collect_by_id(data, *columns, key="doc_id"):
    """Collect one column as values, or several columns as tuples, sorted by ``key``."""
    table = (data if isinstance(data, pa.Table) else data.toArrow()).sort_by(key)
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


def read_sample_table(data_dir, name):
    """Read a sample table with PyArrow, bypassing Spark."""
    return pq.read_table(landed.table_path(data_dir, name))


def run_sql(sql, data_dir):
    """Run a DuckDB query on the corpus tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(landed.table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql).arrow())
