"""Tests for ingesting workbook directories. The corrupt files are synthetic test data."""

import random
import re
from datetime import datetime, timedelta

import pytest

from fleetwright.jobs import ingest
from fleetwright.sources.workbooks import (
    INVOICE_HEADERS,
    RENTAL_HEADERS,
    parse_invoice_workbooks,
)
from tests.support import make_df, collect_rows, collect_sorted_rows
from tests.xlsx import RawCell, write_files, sheet_xml, make_workbook

HEADERS = list(INVOICE_HEADERS.values())
VALID_ROW = [7, "Brand", "Model", "C", 2019, "Diesel", 3, "2021-05-06", 89.9]
ERROR = RawCell('t="e"><v>#N/A</v>')


def parse_accepted_rows(spark, content, *columns):
    files_df = make_df(
        spark, "file_name string, content binary", [("book.xlsx", content)]
    )
    return collect_rows(
        parse_invoice_workbooks(files_df).accepted().orderBy("sheet_row"), *columns
    )


def parse_column_values(spark, column, cells, **workbook_kwargs):
    col_idx = list(INVOICE_HEADERS).index(column)
    rows = [HEADERS] + [
        [*VALID_ROW[:col_idx], cell, *VALID_ROW[col_idx + 1 :]] for cell in cells
    ]
    return [
        value
        for (value,) in parse_accepted_rows(
            spark, make_workbook(rows, **workbook_kwargs), column
        )
    ]


def test_records_round_trip_with_shuffled_columns(spark, tmp_path, folder):
    rng, files, expected = random.Random(4), {}, []
    for file_idx in range(12):
        column_order = rng.sample(range(10), 10)
        rows = [[[*HEADERS, "WorkNote"][i] for i in column_order]]
        for sheet_row in range(2, rng.randint(2, 40)):
            timestamp = datetime(2021, 1, 1) + timedelta(
                seconds=rng.randint(0, 6 * 10**7)
            )
            record = [
                rng.getrandbits(62),
                "A & <B>",
                ' "x"\n星 ',
                "c",
                2020,
                None,
                4,
                timestamp,
                -12.35,
            ]
            serial_date = (timestamp - datetime(1899, 12, 30)) / timedelta(days=1)
            cells = [
                *record[:7],
                rng.choice([serial_date, str(timestamp)]),
                record[8],
                "ignored",
            ]
            rows.append([cells[i] for i in column_order])
            expected.append(
                (f"a+b %20{file_idx}.xlsx", sheet_row, *record, f"{timestamp:%Y-%m}")
            )
        files[f"a+b %20{file_idx}.xlsx"] = make_workbook(
            rows, draft=[HEADERS, VALID_ROW]
        )
    invoices_df = ingest.INVOICE_WORKBOOKS.ingest(
        spark, write_files(tmp_path / "in", files), folder
    )
    assert collect_sorted_rows(invoices_df) == sorted(expected)


def test_parses_integer_cells(spark):
    cells = [12.0, "12", "-3.00", RawCell("><v>1.2E1</v>"), 2**63 - 1]
    assert parse_column_values(spark, "carid", cells) == [12, 12, -3, 12, 2**63 - 1]
    invalid_cells = [
        12.5,
        "1e3",
        "12d",
        "1,200",
        "?",
        2**63,
        RawCell("><v>1E999</v>"),
        RawCell('t="b"><v>1</v>'),
        ERROR,
    ]
    assert parse_column_values(spark, "carid", invalid_cells) == [None] * len(
        invalid_cells
    )


def test_parses_amount_cells(spark):
    assert parse_column_values(spark, "grand_total", [-0.5, "89.90", ".5", 1e-7]) == [
        -0.5,
        89.9,
        0.5,
        1e-7,
    ]
    invalid_cells = [
        "nan",
        "Infinity",
        "n/a",
        "0x1p3",
        "",
        RawCell("><v>1E999</v>"),
        ERROR,
        None,
    ]
    assert parse_column_values(spark, "grand_total", invalid_cells) == [None] * len(
        invalid_cells
    )


def test_parses_date_cells(spark):
    cells = [
        44197,
        44197.5,
        44227.999999,
        "2021-09-26 02:30:00",
        RawCell('t="d"><v>2021-03-04T05:06:07</v>'),
    ]
    assert list(map(str, parse_column_values(spark, "invoice_date", cells))) == [
        "2021-01-01 00:00:00",
        "2021-01-01 12:00:00",
        "2021-02-01 00:00:00",
        "2021-09-26 02:30:00",
        "2021-03-04 05:06:07",
    ]
    invalid_cells = [
        "2021",
        "44197",
        "2021-02-30",
        "2021-1-1",
        "2021-01-01 24:00:00",
        "0000-01-01",
        1e30,
        ERROR,
    ]
    invalid_cells.append(RawCell('t="d"><v>soon</v>'))
    assert parse_column_values(spark, "invoice_date", invalid_cells) == [None] * len(
        invalid_cells
    )


def test_parses_text_cells(spark):
    shared_strings = [
        "<t>plain</t>",
        "<r><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh>",
        "<t/>",
    ]
    cells = [RawCell(f't="s"><v>{i}</v>') for i in range(3)]
    cells += [RawCell('t="str"><f>A1</f><v>computed</v>'), 208, " ", ERROR]
    expected = ["plain", "two runs", None, "computed", "208", " ", None]
    assert parse_column_values(spark, "model", cells, shared=shared_strings) == expected


def test_skips_rows_with_all_known_columns_empty(spark):
    rows = [
        [*HEADERS, "WorkNote"],
        [],
        None,
        [None] * 9 + ["note"],
        [ERROR],
        ["junk"],
        VALID_ROW,
    ]
    assert parse_accepted_rows(spark, make_workbook(rows), "sheet_row", "carid") == [
        (5, None),
        (6, None),
        (7, 7),
    ]


def test_row_and_cell_references_are_optional(spark):
    xml = re.sub(r' r="\w+"', "", sheet_xml([HEADERS, VALID_ROW]))
    assert parse_accepted_rows(
        spark, make_workbook(xml), "sheet_row", "carid", "grand_total"
    ) == [(2, 7, 89.9)]


def test_invalid_files_are_quarantined_and_load_no_rows(spark, tmp_path, folder):
    valid_workbook = make_workbook([HEADERS, VALID_ROW])
    files = {
        "cut.xlsx": valid_workbook[:-40],
        "dangling.xlsx": make_workbook(
            [HEADERS, VALID_ROW, [RawCell('t="s"><v>9</v>')]]
        ),
        "empty.xlsx": b"",
        "good.xlsx": valid_workbook,
        "half.xlsx": make_workbook(sheet_xml([HEADERS] + [VALID_ROW] * 900)[:-60]),
        "headers.xlsx": make_workbook([HEADERS]),
        "narrow.xlsx": make_workbook([HEADERS[:-1], VALID_ROW]),
    }
    input_dir = write_files(tmp_path / "in", files)
    source = ingest.INVOICE_WORKBOOKS
    assert collect_rows(source.ingest(spark, input_dir, folder), "file_name") == [
        ("good.xlsx",)
    ]
    assert collect_sorted_rows(
        source.audit(spark, input_dir), "file_name", "status", "rows_accepted"
    ) == [
        ("cut.xlsx", "unreadable", 0),
        ("dangling.xlsx", "unreadable", 0),
        ("empty.xlsx", "unreadable", 0),
        ("good.xlsx", "ok", 1),
        ("half.xlsx", "unreadable", 0),
        ("headers.xlsx", "ok", 0),
        ("narrow.xlsx", "missing_columns", 0),
    ]
    reasons = dict(
        collect_rows(source.set_aside.read(spark, folder), "file_name", "reason")
    )
    assert set(reasons) == set(files) - {"good.xlsx", "headers.xlsx"}
    assert reasons["narrow.xlsx"] == "no column GrandTotal"
    assert all(reasons.values())


def test_oversized_workbook_is_quarantined_and_others_load(
    spark, tmp_path, folder, configure
):
    small_workbook = make_workbook([HEADERS, VALID_ROW])
    files = {
        "2021/small.xlsx": small_workbook,
        "large.xlsx": make_workbook([HEADERS] + [VALID_ROW] * 900),
    }
    configure({"spark.sql.sources.binaryFile.maxLength": str(len(small_workbook))})
    source = ingest.INVOICE_WORKBOOKS
    invoices_df = source.ingest(spark, write_files(tmp_path / "in", files), folder)
    assert collect_rows(invoices_df, "file_name") == [("2021/small.xlsx",)]
    ((file_name, reason),) = collect_rows(
        source.set_aside.read(spark, folder), "file_name", "reason"
    )
    assert file_name == "large.xlsx" and "larger than" in reason


def test_rentals_with_invalid_ids_are_rejected(spark, tmp_path, folder):
    valid_rental = [3_000_000_001, "5", "mobile", "ended", "-12.5", 2.5, 30]
    rows = [
        list(RENTAL_HEADERS.values()),
        valid_rental,
        valid_rental,
        ["void", 5],
        [9, ERROR],
    ]
    source = ingest.RENTAL_WORKBOOKS
    rentals_df = source.ingest(
        spark, write_files(tmp_path / "in", {"r.xlsx": make_workbook(rows)}), folder
    )
    assert collect_sorted_rows(rentals_df) == [
        ("r.xlsx", sheet_row, 3_000_000_001, 5, "mobile", "ended", -12.5, None, 30.0)
        for sheet_row in (2, 3)
    ]
    assert collect_sorted_rows(
        source.set_aside.read(spark, folder), "record_number", "reason"
    ) == [
        (4, "rental_id is not a whole number"),
        (5, "car_id is not a whole number"),
    ]


def test_missing_directory_raises_and_empty_directory_loads_no_rows(
    spark, tmp_path, folder
):
    with pytest.raises(FileNotFoundError):
        ingest.INVOICE_WORKBOOKS.ingest(spark, str(tmp_path / "gone"), folder)
    assert ingest.INVOICE_WORKBOOKS.ingest(
        spark, write_files(tmp_path / "in", {}), folder
    ).isEmpty()
