"""Tests for the command-line interface."""

import json
import shutil
from pathlib import Path

import pytest

from fleetwright.cli import QUERIES, main
from fleetwright.sources import landed

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def printed_by(capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        header, *rows = (
            [cell.strip() for cell in line.split("|")[1:-1]] for line in lines
        )
        return [dict(zip(header, row)) for row in rows]

    return run_cli


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


def test_runs_query_by_name(printed_by, tiny_data_dir):
    rows = printed_by("query", "segment_rent_benchmark", "--tables", tiny_data_dir)
    assert sorted(row["segment"] for row in rows) == ["B", "C", "D", "E"]


def test_run_sql_audit_and_refresh_commands_share_output_folder(
    printed_by, tiny_data_dir, folder
):
    run_args = ["run", "--tables", tiny_data_dir, "--output", folder, "--job"]
    with pytest.raises(SystemExit) as exc_info:
        printed_by(*run_args, "asset_features")
    assert exc_info.value.code == 1

    assert printed_by(*run_args, "refresh_curated_tables")[0]["row_count"] == "7"
    (features_summary,) = printed_by(
        *run_args, "asset_features", "--observe", "2022-06", "2022-06"
    )
    statement = (
        "SELECT count(*) AS row_count FROM vehicle_monthly_tco WHERE month = '2022-06'"
    )
    assert (
        printed_by("sql", "--output", folder, statement)[0]["row_count"]
        == features_summary["row_count"]
    )
    assert len(printed_by("audit-tables", "--output", folder)) == 43
    assert printed_by("refresh", "2023-01", "--output", folder)[0]["risk_decile"] == "1"


def test_merge_and_stream_commands(printed_by, tiny_data_dir, tmp_path, folder):
    invoices_path, listings_path, updates_path = (
        landed.table_path(tiny_data_dir, name)
        for name in (landed.INVOICES, landed.LISTINGS, landed.LISTING_UPDATES)
    )
    assert (
        "parking"
        in printed_by("merge-invoices", "all", invoices_path, "--output", folder)[0]
    )
    merged = printed_by(
        "merge-listings", updates_path, "--base", listings_path, "--output", folder
    )
    assert "updated_at" in merged[0]

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(invoices_path, input_dir)
    alert_args = ["stream", "cost-alerts", input_dir, "--output", folder]
    with pytest.raises(SystemExit):
        printed_by(*alert_args)
    assert float(printed_by(*alert_args, "--cap", 3000)[0]["maintenance"]) > 3000


def test_audit_files_lists_only_files_with_errors(printed_by, data_dir):
    names = (landed.INVOICE_WORKBOOKS, landed.LISTING_FILES, landed.RENTAL_WORKBOOKS)
    rows = printed_by(
        "audit-files", "--files", *[landed.table_path(data_dir, name) for name in names]
    )
    assert rows and all(
        row["status"] != "ok" or row["rows_rejected"] != "0" for row in rows
    )


def test_cost_assumptions_propagate_to_restatement_and_downstream_jobs(
    printed_by, tiny_data_dir, folder
):
    path_args = ["--tables", tiny_data_dir, "--output", folder]
    assumption_args = [
        "--life-months",
        10,
        "--residual-rate",
        0,
        "--insurance",
        "b=7",
        "--show",
        500,
    ]
    restated = printed_by("restate", *path_args, *assumption_args)
    priced = [row for row in restated if row["purchase_price"] != "NULL"]
    assert all(
        float(row["depreciation"]) == float(row["purchase_price"]) / 10
        for row in priced
    )
    assert {("B", "7.0"), ("D", "180.0")} <= {
        (row["segment"], row["insurance"]) for row in priced
    }
    assert (
        json.loads(Path(folder, "assumptions.json").read_text())["costs"]["life_months"]
        == 10
    )

    lifetimes = printed_by("lifetime", "2020-03", "--output", folder)
    assert {row["held_months"] for row in lifetimes} <= {"1", "2", "3", "4"}
    assert printed_by("reconcile", *path_args)[0]["month"] == "2020-01"
