"""Tests for dataset storage and keyed tables."""

import itertools
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.sources import landed
from fleetwright.sources.datasets import (
    CsvExport,
    JsonExport,
    MissingOutputError,
    MonthlyPartitionedTable,
    ParquetTable,
)
from fleetwright.sources.keyed_table import KeyedTable
from tests.support import make_df, collect_rows, collect_sorted_rows

ID_TEXT_SCHEMA = {"id": "bigint", "text": "string"}


def inject_write_failure(df):
    """Return a copy of the DataFrame that raises an error when evaluated during a write."""
    return df.repartition(2).withColumn(
        "text", F.raise_error("made-up failure").cast("string")
    )


@pytest.mark.parametrize("kind", [CsvExport, JsonExport, ParquetTable])
def test_strings_and_doubles_round_trip(spark, folder, kind):
    fragments = ["", '"', ",", "\\", "\n", "\r", " ", "\t", "#", "é🚗", "null"]
    texts = [
        None,
        "x" * 50_000,
        *sorted({"".join(p) for p in itertools.product(fragments, repeat=3)}),
    ]
    schema = {"text": "string", "id": "bigint", "amount": "double", "again": "string"}
    records = [
        (text, n, n / 7 * 10 ** (n % 40 - 20) if n else None, text)
        for n, text in enumerate(texts)
    ]
    dataset = kind("texts", schema)
    dataset.write(make_df(spark, schema, records[:5]), folder)
    stored_df = dataset.publish(make_df(spark, schema, records).repartition(3), folder)
    assert collect_rows(stored_df.orderBy("id")) == records


def test_reading_missing_or_partially_written_dataset_raises(spark, folder):
    dataset = CsvExport("pairs", ID_TEXT_SCHEMA)
    df = make_df(spark, ID_TEXT_SCHEMA, [(1, "a")])
    with pytest.raises(MissingOutputError):
        dataset.read(spark, folder)
    dataset.write(df, folder)
    with pytest.raises(Exception, match="made-up failure"):
        dataset.write(inject_write_failure(df), folder)
    with pytest.raises(MissingOutputError):
        dataset.read(spark, folder)


def test_schema_mismatch_or_missing_table_raises(spark, folder):
    make_df(spark, "rental_id string", [("1",)]).write.parquet(
        landed.table_path(folder, landed.RENTALS)
    )
    with pytest.raises(
        ValueError, match="rental_id should be bigint but is string.*car_id.*missing"
    ):
        landed.rentals(spark, folder)
    with pytest.raises(FileNotFoundError):
        landed.read_checked(spark, f"{folder}/gone", schemas.RENTALS)


def test_narrower_stored_types_are_widened(spark, folder):
    spark.sql("SELECT 7 AS carid, DATE '2021-03-04' AS invoice_date").write.parquet(
        folder
    )
    df = landed.read_checked(
        spark, folder, {"carid": "bigint", "invoice_date": "timestamp_ntz"}
    )
    assert collect_rows(df) == [(7, datetime(2021, 3, 4))]


def test_replace_months_overwrites_only_given_partitions(spark, folder):
    schema = {"month": "string", "id": "bigint"}
    table = MonthlyPartitionedTable("archive", schema, ("month",))
    months = ["2022-01", "2022-02", "2022-03"]
    table.replace_months(make_df(spark, schema, zip(months, [1, 2, 3])), folder, months)
    replaced_df = table.replace_months(
        make_df(spark, schema, [("2022-02", 20)]), folder, months[1:]
    )
    assert collect_rows(replaced_df) == [("2022-02", 20)]
    assert collect_sorted_rows(table.read(spark, folder)) == [
        ("2022-01", 1),
        ("2022-02", 20),
    ]


def test_keyed_table_matches_dict_semantics_across_compactions(spark, folder):
    table = KeyedTable(spark, folder, ("id",), ID_TEXT_SCHEMA, compact_every=3)
    rng, expected, snapshots = random.Random(6), {}, []
    assert table.latest_version() == -1 and table.read().isEmpty()
    for version in range(8):
        changes = {
            key: rng.choice([f"v{version}", None, "drop"])
            for key in rng.sample(range(12), 6)
        }
        table.upsert(
            version,
            make_df(spark, ID_TEXT_SCHEMA, changes.items()),
            delete=F.col("text") == "drop",
        )
        expected = {
            key: text for key, text in {**expected, **changes}.items() if text != "drop"
        }
        snapshots.append(sorted(expected.items()))
        assert (
            dict(collect_rows(table.written_in(version))).keys()
            == changes.keys() & expected.keys()
        )
    assert [
        collect_sorted_rows(table.read(version)) for version in range(8)
    ] == snapshots

    superseded = table.superseded_paths(oldest_needed=7)
    assert len(superseded) == 8
    assert not any(
        path in file for path in superseded for file in table.read().inputFiles()
    )
    assert all(Path(path).exists() for path in superseded)


def test_failed_upsert_is_not_visible_and_can_be_retried(spark, folder):
    table = KeyedTable(spark, folder, ("id",), ID_TEXT_SCHEMA)
    table.upsert(0, make_df(spark, ID_TEXT_SCHEMA, [(1, "old")]))
    updates_df = make_df(spark, ID_TEXT_SCHEMA, [(1, "new"), (2, "new")])
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(1, inject_write_failure(updates_df))
    assert (table.latest_version(), collect_rows(table.read())) == (0, [(1, "old")])
    table.upsert(1, updates_df)
    table.upsert(1, updates_df)
    assert collect_sorted_rows(table.read()) == [(1, "new"), (2, "new")]
    with pytest.raises(ValueError, match="moved past"):
        table.upsert(0, updates_df)
