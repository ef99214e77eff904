"""Tests that streaming queries handle late data and give exactly-once results across restarts."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetwright import schemas
from fleetwright.models.encoding import Encoder
from fleetwright.models.linear import LinearModel
from fleetwright.queries import fleet_sql, loading, streams
from fleetwright.sources import landed
from fleetwright.sources.deliveries import stream_files
from fleetwright.sources.keyed_table import KeyedTable
from fleetwright.sources.workbooks import INVOICE_HEADERS
from fleetwright.streaming import invoices, listings, workbooks
from fleetwright.streaming.arrivals import read_parquet_stream, replay_as_stream
from fleetwright.streaming.sinks import STATE_STORE_PROVIDER_KEY, Sink
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_invoice,
    make_listing,
    run_sql,
    collect_sorted_rows,
)
from tests.xlsx import write_files, make_workbook


class StreamInputFolder:
    """Input directory for a Parquet file stream."""

    def __init__(self, spark, folder, schema=schemas.INVOICES):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def receive(self, records):
        """Write one file and return a stream over the directory, with one file per micro-batch."""
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.schema, records),
            self.folder / f"{file_index}.parquet",
        )
        return read_parquet_stream(
            self.spark, str(self.folder), self.schema, batch_bytes=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "inbox")


@pytest.mark.parametrize(
    "job, sql",
    [
        (invoices.monthly_maintenance, fleet_sql.MONTHLY_MAINTENANCE),
        (invoices.vehicle_master, fleet_sql.VEHICLE_MASTER),
        (invoices.city_activity, fleet_sql.CITY_ACTIVITY),
    ],
    ids=["months", "vehicles", "cities"],
)
def test_written_but_uncommitted_batch_is_counted_once(
    awkward_dir, inbox, folder, monkeypatch, job, sql
):
    records = pq.read_table(landed.table_path(awkward_dir, landed.INVOICES)).to_pylist()
    inbox.receive(records[0::3])
    original_upsert = KeyedTable.upsert

    def fail_after_second_batch(table, version, df):
        original_upsert(table, version, df)
        if version == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_after_second_batch)
        job(inbox.receive(records[1::3]), Sink(folder)).drained()
    result = job(inbox.receive(records[2::3]), Sink(folder)).drained()
    assert_same_rows(result, run_sql(sql, awkward_dir))


def test_cost_alerts_open_update_close_and_reopen(inbox, folder):
    def process_batch(amount):
        stream_df = inbox.receive(
            [make_invoice(1, "2021-01-05", amount), make_invoice(2, "2021-01-05", 25.0)]
        )
        alerts_df = invoices.start_cost_alerts(
            stream_df, Sink(folder), cap=100.0
        ).drained()
        return collect_sorted_rows(alerts_df, "vehicle_id", "excess")

    assert process_batch(100.01) == [("1", 0.01)]
    assert process_batch(50.0) == [("1", 50.01)]
    assert process_batch(-50.01) == []
    assert process_batch(0.3) == [("1", 0.3)]


def test_dormant_periods_update_with_current_month_and_late_invoices(inbox, folder):
    def process_batch(*activity):
        stream_df = inbox.receive(
            [make_invoice(carid, f"{month}-15") for carid, month in activity]
        )
        return collect_sorted_rows(
            invoices.dormant_vehicles(stream_df, Sink(folder)).drained()
        )

    assert process_batch((1, "2020-01"), (2, "2020-08"), (None, "2023-01")) == []
    assert process_batch((2, "2020-09")) == [("1", "2020-01", None, 8)]
    vehicle_2_period = ("2", "2020-09", None, 10)
    assert process_batch((1, "2021-07")) == [
        ("1", "2020-01", "2021-07", 17),
        vehicle_2_period,
    ]
    split_periods = [("1", "2020-01", "2020-10", 8), ("1", "2020-10", "2021-07", 8)]
    assert process_batch((1, "2020-10")) == [*split_periods, vehicle_2_period]
    assert process_batch((1, "2020-02"), (2, "2021-01")) == split_periods[1:]


def test_price_scoring_deduplicates_updates_across_restarts(spark, tmp_path, folder):
    model_path = str(tmp_path / "model.json")
    fuels = ["diesel", *[f"blend {i}" for i in range(99)]]
    encoder = Encoder(
        9, {"engine_power": 100.0}, {"engine_power": 10.0}, {"fuel": fuels}
    )
    LinearModel(encoder, [5.0, 2.0, *[1.0] * 99], 80.0).save(spark, model_path)
    inbox = StreamInputFolder(spark, tmp_path / "inbox", schemas.LISTING_UPDATES)
    first = make_listing(7, None, update_id=1, withdrawn=False, engine_power=120.0)
    second = make_listing(7, 90.0, update_id=2, withdrawn=False, fuel="hydrogen")
    for batch in ([first, first], [first, second]):
        live_table = listings.start_price_scoring(
            inbox.receive(batch), Sink(folder), model_path
        )
        scores_df = live_table.drained()
    assert [
        state.numRowsTotal for state in live_table.query.lastProgress.stateOperators
    ] == [2]
    assert collect_sorted_rows(scores_df) == [(1, 7, None, 92.0), (2, 7, 90.0, 80.0)]


def test_workbooks_of_any_age_are_ingested_once_and_unreadable_files_quarantined(
    spark, tmp_path, folder
):
    workbook = make_workbook([list(INVOICE_HEADERS.values()), [1], [1]])
    # The truncated workbook is synthetic test data.
    for files in (
        {"a.xlsx": workbook, "cut.xlsx": workbook[:99]},
        {"empty.xlsx": b""},
        {"b.xlsx": workbook},
    ):
        stream_df = stream_files(
            spark, write_files(tmp_path / "inbox", files), files_per_batch=1
        )
        if "b.xlsx" in files:
            old_mtime = time.time() - 1e8
            os.utime(tmp_path / "inbox" / "b.xlsx", (old_mtime, old_mtime))
        ingested_df = workbooks.start_invoice_ingest(stream_df, Sink(folder)).drained()
    expected = [(name, row) for name in ("a.xlsx", "b.xlsx") for row in (2, 3)]
    assert collect_sorted_rows(ingested_df, "file_name", "sheet_row") == expected
    quarantined_df = workbooks.get_quarantined_files(
        spark, str(tmp_path / "inbox"), Sink(folder)
    )
    outcomes = collect_sorted_rows(quarantined_df, "file_name", "outcome")
    assert outcomes == [("cut.xlsx", "unreadable"), ("empty.xlsx", "unreadable")]


def test_streaming_workbook_ingest_matches_batch_ingest(spark, data_dir):
    expected = loading.ingest_invoice_workbooks(spark, data_dir)
    assert_same_rows(streams.stream_workbook_ingest(spark, data_dir), expected)


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_multiple_batches(
    spark, tiny_data_dir, tmp_path, files
):
    path = str(tmp_path / "table")
    df = landed.invoices(spark, tiny_data_dir)
    df.repartition(files).write.parquet(path)
    live_table = Sink(str(tmp_path / "output")).append(
        replay_as_stream(spark, path, schemas.INVOICES, "received_at")
    )
    assert live_table.drained().exceptAll(df).isEmpty()
    batch_sizes = [
        progress.numInputRows for progress in live_table.query.recentProgress
    ]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == df.count()


def test_larger_table_is_replayed_in_more_batches(spark, tiny_data_dir, folder):
    path = landed.table_path(tiny_data_dir, landed.INVOICES)
    batch_bytes = os.path.getsize(path) // 8
    live_table = Sink(folder).append(
        replay_as_stream(spark, path, schemas.INVOICES, "received_at", 3, batch_bytes)
    )
    assert live_table.drained().count() == landed.invoices(spark, tiny_data_dir).count()
    assert len(live_table.query.recentProgress) >= 8


def test_state_store_defaults_to_rocksdb_unless_configured(spark, tmp_path):
    def get_state_metric_names(session, name):
        stream_df = StreamInputFolder(session, tmp_path / name).receive(
            [make_invoice(1, "2021-01-05")]
        )
        live_table = invoices.monthly_maintenance(
            stream_df, Sink(str(tmp_path / f"{name}_output"))
        )
        live_table.drained()
        return " ".join(live_table.query.lastProgress.stateOperators[0].customMetrics)

    assert "rocksdb" in get_state_metric_names(spark, "default")
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    on_heap_session = spark.newSession()
    on_heap_session.conf.set(
        STATE_STORE_PROVIDER_KEY, spark.conf.get(STATE_STORE_PROVIDER_KEY)
    )
    assert "rocksdb" not in get_state_metric_names(on_heap_session, "chosen")
