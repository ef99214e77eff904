"""Tests for full loads and incremental merges of the curated tables."""

import math
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.jobs import curated, ingest
from fleetwright.jobs.cost_merge import CostTables
from fleetwright.jobs.listing_merge import CurrentListings
from fleetwright.queries import fleet_sql, loading, loading_sql
from fleetwright.sources import landed
from fleetwright.sources.keyed_table import KeyedTable
from tests.support import (
    assert_same_rows,
    make_df,
    make_invoice,
    write_landed_tables,
    collect_rows,
    run_sql,
    collect_sorted_rows,
)


def test_refresh_overwrites_tags_and_registers_tables(
    spark, tiny_data_dir, awkward_dir, folder
):
    curated.refresh_curated_tables(spark, awkward_dir, folder)
    report = curated.refresh_curated_tables(spark, tiny_data_dir, folder)
    assert_same_rows(report, run_sql(loading_sql.LOAD_REPORT, tiny_data_dir))
    assert_same_rows(
        spark.sql("SELECT * FROM vehicle_monthly_tco"),
        run_sql(fleet_sql.VEHICLE_MONTHLY_TCO, tiny_data_dir),
    )
    assert collect_rows(spark.sql("SELECT DISTINCT data_source FROM city_factor")) == [
        ("invoices + listings",)
    ]

    lineage = curated.LINEAGE.read(spark, folder)
    assert collect_sorted_rows(lineage, "table_name") == collect_sorted_rows(
        report, "table_name"
    )
    assert lineage.select("loaded_at").dropna().distinct().count() == 1
    assert all(
        tiny_data_dir in location
        for (location,) in collect_rows(lineage, "source_location")
    )


def test_provenance_log_records_row_count_for_every_table(spark, tiny_data_dir):
    expected = run_sql(loading_sql.LOAD_REPORT, tiny_data_dir).select(
        ["table_name", "row_count"]
    )
    log_df = loading.provenance_log(spark, tiny_data_dir).dropna()
    assert_same_rows(log_df.select("table_name", "row_count"), expected)


def test_empty_inputs_produce_seven_empty_tables(spark, tmp_path, folder):
    report = curated.refresh_curated_tables(
        spark, write_landed_tables(tmp_path / "empty"), folder
    )
    assert collect_rows(report, "row_count", "control_total") == [(0, 0.0)] * 7
    assert (
        collect_rows(curated.audit_constraints(spark, folder), "violations")
        == [(0,)] * 43
    )


def test_file_load_matches_landed_table_load(spark, tiny_data_dir, tmp_path):
    ingested_dfs = {
        landed.INVOICES: loading.ingest_invoice_workbooks(spark, tiny_data_dir),
        landed.LISTINGS: loading.ingest_listing_csv(spark, tiny_data_dir),
        landed.RENTALS: loading.ingest_rental_workbooks(spark, tiny_data_dir),
    }
    landed_dir = write_landed_tables(tmp_path / "landed")
    for name, df in ingested_dfs.items():
        pq.write_table(
            df.withColumn("invoice_id", F.lit(0)).toArrow(),
            landed.table_path(landed_dir, name),
        )
    expected = run_sql(loading_sql.LOAD_REPORT, landed_dir)
    assert_same_rows(loading.load_fleet_files(spark, tiny_data_dir), expected)

    audit_df = loading.source_file_audit(spark, tiny_data_dir).filter(
        "rows_accepted > 0"
    )
    counts_by_file = [
        row
        for df in ingested_dfs.values()
        for row in collect_rows(df.groupBy("file_name").count())
    ]
    assert collect_sorted_rows(audit_df, "file_name", "rows_accepted") == sorted(
        counts_by_file
    )


def test_load_writes_nothing_when_an_input_is_missing(spark, tiny_data_dir, tmp_path):
    input_paths = ingest.Deliveries(
        landed.table_path(tiny_data_dir, landed.INVOICE_WORKBOOKS),
        landed.table_path(tiny_data_dir, landed.LISTING_FILES),
        str(tmp_path / "gone"),
    )
    with pytest.raises(FileNotFoundError):
        ingest.load_fleet_files(spark, input_paths, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, folder, monkeypatch
):
    invoices = landed.invoices(spark, awkward_dir)
    newer_df = invoices.filter("invoice_id > 20")
    older_df = invoices.filter("invoice_id <= 20")
    assert CostTables(spark, folder).merge("newer", newer_df)
    snapshot = CostTables(spark, folder).cost_monthly().toArrow()
    original_upsert = KeyedTable.upsert

    def fail_on_ledger_upsert(table, *args):
        if table.key == ("delivery",):
            raise InterruptedError
        original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_ledger_upsert)
        CostTables(spark, folder).merge("older", older_df)
    tables = CostTables(spark, folder)
    assert_same_rows(tables.cost_monthly(), snapshot)

    assert tables.merge("older", older_df)
    assert not tables.merge("older", older_df) and not tables.merge("newer", newer_df)
    assert_same_rows(
        tables.cost_monthly(), run_sql(fleet_sql.COST_MONTHLY, awkward_dir)
    )
    assert_same_rows(
        tables.vehicle_asset(), run_sql(fleet_sql.VEHICLE_ASSET, awkward_dir)
    )


def test_merge_rewrites_only_changed_vehicle_months(spark, folder):
    tables = CostTables(spark, folder)
    first_batch = [
        make_invoice(1, "2021-01-05", city_id=1),
        make_invoice(2, "2021-02-05", segment="B", model_year=2018),
        make_invoice(3, "2021-02-05"),
        make_invoice(3, "2021-03-05", 0.004),
    ]
    tables.merge("first", make_df(spark, schemas.INVOICES, first_batch))
    tables.merge("nothing", make_df(spark, schemas.INVOICES, []))
    # City 2 becomes larger than city 1, vehicle 2 changes segment, and one monthly total increases.
    late_batch = [
        make_invoice(8, None, city_id=2),
        make_invoice(9, None, city_id=2),
        make_invoice(2, "2020-06-01", segment="F"),
        make_invoice(3, "2021-03-09", 0.004),
    ]
    tables.merge("late", make_df(spark, schemas.INVOICES, late_batch))
    changes_df = spark.read.parquet(f"{folder}/merged_costs/changes/*")
    assert collect_sorted_rows(changes_df, *schemas.COST_MONTHLY) == [
        ("1", "2021-01", None, 150.0, 100.0, 80.0),
        ("2", "2020-06", 650.0, 280.0, 100.0, 120.0),
        ("2", "2021-02", 650.0, 280.0, 100.0, 120.0),
        ("3", "2021-03", None, 150.0, 0.01, 120.0),
    ]
    assert tables.cost_monthly().count() == 5


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"], ids=["small", "large"])
def test_merge_handles_nulls_and_duplicates_with_and_without_broadcast(
    spark, folder, tmp_path, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    # Synthetic data: cities 7-9 have only null vehicle IDs, and city 2 becomes larger than city 1.
    duplicate = make_invoice(2, "2021-02-05", 0.004, segment="B", model_year=2018)
    first_batch = [
        make_invoice(1, "2021-01-05", city_id=1),
        *[duplicate] * 2,
        make_invoice(2, "2021-03-05", None),
        make_invoice(3, "2021-02-05", 1e15, city_id=2),
        make_invoice(4, "2021-02-05", segment="A"),
        make_invoice(5, "2021-02-05"),
        make_invoice(None, "2021-02-05", city_id=7),
    ]
    late_batch = [
        *[duplicate] * 2,
        make_invoice(3, "2021-02-06", 1e15, city_id=2),
        make_invoice(4, "2020-06-01", math.nan, segment="F"),
        make_invoice(6, None, city_id=2),
        *[make_invoice(None, None, city_id=city) for city in (None, 1, 7, 8, 9, 9)],
    ]
    tables = CostTables(spark, folder)
    for name, records in {
        "first": first_batch,
        "nothing": [],
        "late": late_batch,
    }.items():
        tables.merge(name, make_df(spark, schemas.INVOICES, records))

    full_load_dir = write_landed_tables(
        tmp_path / "whole", maintenance_invoices=first_batch + late_batch
    )
    assert_same_rows(
        tables.cost_monthly(), run_sql(fleet_sql.COST_MONTHLY, full_load_dir)
    )
    assert_same_rows(
        tables.vehicle_asset(), run_sql(fleet_sql.VEHICLE_ASSET, full_load_dir)
    )

    def read_changes(table, *columns):
        return collect_sorted_rows(
            spark.read.parquet(f"{folder}/{table}/changes/*2"), *columns
        )

    vehicle_counts = read_changes("city_tiers", "city_id", "vehicle_cnt")
    assert vehicle_counts == [(1, 1), (2, 2), (7, 0), (8, 0), (9, 0)]
    assert read_changes("city_visits", "city_id", "carid") == [(2, 6)]
    assert read_changes("merged_vehicles", "vehicle_id") == [
        (vehicle,) for vehicle in "12346"
    ]
    assert read_changes("merged_costs", "vehicle_id", "month", "maintenance") == [
        ("1", "2021-01", 100.0),
        ("2", "2021-02", 0.02),
        ("3", "2021-02", 2e15),
        ("4", "2020-06", 0.0),
        ("4", "2021-02", 100.0),
    ]


def test_listing_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, folder
):
    updates = landed.listing_updates(spark, awkward_dir)
    current_listings = CurrentListings(spark, folder)
    batches = [
        updates.filter(F.col("update_id") % 3 == bucket) for bucket in (0, 1, 2, 1)
    ]
    random.Random(10).shuffle(batches)
    current_listings.merge(batches[0])
    current_listings.load(landed.listings(spark, awkward_dir))
    for batch in batches[1:]:
        current_listings.merge(batch)
    assert_same_rows(
        current_listings.read(), run_sql(loading_sql.MERGED_LISTINGS, awkward_dir)
    )


def test_only_newer_update_restores_withdrawn_listing(spark, folder):
    current_listings = CurrentListings(spark, folder)

    def merge_and_read(update_id, day, withdrawn):
        update = (
            update_id,
            1,
            datetime(2022, 8, day),
            withdrawn,
            f"version {update_id}",
        )
        current_listings.merge(make_df(spark, schemas.LISTING_UPDATES, [update]))
        return collect_rows(current_listings.read(), "model_key")

    assert merge_and_read(5, day=10, withdrawn=True) == []
    assert merge_and_read(9, day=9, withdrawn=False) == []
    assert merge_and_read(6, day=10, withdrawn=False) == [("version 6",)]
