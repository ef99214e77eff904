"""Tests for reading directories of listing CSV files. The malformed records are synthetic."""

import csv
import io
import math
import random

import pyarrow.parquet as pq
import pytest

from fleetwright import schemas
from fleetwright.jobs import curated, ingest
from fleetwright.operators.listings import clean_listings, plausible_listings
from fleetwright.operators.market import listing_table
from fleetwright.operators.price_factors import config_lift
from fleetwright.queries import loading
from fleetwright.schemas import FLAGS, PRICE
from fleetwright.sources import landed
from fleetwright.sources.deliveries import PACKED_FILES_SCHEMA
from fleetwright.sources.listing_csv import CSV_LISTINGS_SCHEMA
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    make_listing,
    collect_rows,
    collect_sorted_rows,
)
from tests.xlsx import write_files

BYTE_ORDER_MARK = chr(0xFEFF)
NAMES = list(schemas.LISTINGS)[1:]
FULL_HEADER = ",".join(["", *NAMES])
SHORT_HEADER = ",".join(["", *[name for name in NAMES if name not in FLAGS]])


def convert(text, data_type):
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    if data_type == "string":
        return text or None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def read_with_python_csv(files):
    """Parse file contents with Python's csv module and return the accepted records."""
    records = []
    for file_name, text in files.items():
        header, *rows = csv.reader(
            io.StringIO(text.removeprefix(BYTE_ORDER_MARK), newline="")
        )
        if set(NAMES) - set(FLAGS) - set(header):
            continue
        for fields in rows:
            if len(fields) == len(header) and fields[0].isdigit():
                raw_values = dict(zip(header, fields))
                values = {
                    n: convert(raw_values.get(n, ""), schemas.LISTINGS[n])
                    for n in NAMES
                }
                records.append(
                    {"file_name": file_name, "listing_id": int(fields[0]), **values}
                )
    return records


def read_sample_files(data_dir):
    return dict(
        collect_rows(pq.read_table(landed.table_path(data_dir, landed.LISTING_FILES)))
    )


def test_sample_files_match_python_csv_reader(spark, data_dir):
    expected = make_arrow_table(
        CSV_LISTINGS_SCHEMA, read_with_python_csv(read_sample_files(data_dir))
    )
    assert_same_rows(loading.ingest_listing_csv(spark, data_dir), expected)


def test_random_content_and_column_order_match_python_csv_reader(
    spark, tmp_path, folder
):
    rng, files = random.Random(5), {}
    tokens = ['"', '""', ",", "\n", "\r\n", " ", "\\", "é星", "x", "$1"]
    literals = [
        "12",
        "-0.5",
        "1e3",
        " 7 ",
        "",
        "nan",
        "inf",
        "12d",
        "True",
        "FALSE",
        "yes",
        "1",
    ]
    for file_index in range(20):
        columns = rng.sample(NAMES, len(NAMES))
        columns = [name for name in columns if file_index % 4 or name not in FLAGS]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(["", *columns])
        for listing_id in range(30):
            fields = [
                (
                    "".join(rng.choices(tokens, k=rng.randint(0, 4)))
                    if schemas.LISTINGS[name] == "string"
                    else rng.choice(literals)
                )
                for name in columns
            ]
            row = [listing_id, *fields]
            writer.writerow(
                rng.choice([row] * 8 + [row[:-1], [*row, ""], ["", *columns], []])
            )
        content = rng.choice(["", BYTE_ORDER_MARK]) + buffer.getvalue()
        files[f"{file_index}.csv"] = (
            content.rstrip("\r\n") if file_index % 3 else content
        )
    df = ingest.LISTING_FILES.ingest(spark, write_files(tmp_path / "in", files), folder)
    assert_same_rows(
        df, make_arrow_table(CSV_LISTINGS_SCHEMA, read_with_python_csv(files))
    )


def test_long_quoted_field_is_not_truncated(spark, tmp_path, folder):
    colour = 'a"b,\n' * 200_000
    escaped = colour.replace('"', '""')
    files = {"long.csv": f'{SHORT_HEADER}\n1,m,1,1,f,"{escaped}",suv,50\n'}
    df = ingest.LISTING_FILES.ingest(spark, write_files(tmp_path / "in", files), folder)
    assert collect_rows(df, "paint_color", PRICE) == [(colour, 50.0)]


def test_invalid_files_and_records_are_quarantined_with_reason(spark, tmp_path, folder):
    files = {
        "blank.csv": "\n\n",
        "empty.csv": "",
        "header_only.csv": SHORT_HEADER,
        "latin1.csv": f"{SHORT_HEADER}\n1,é,1,1,f,red,suv,50".encode("latin-1"),
        "mixed.csv": f"{SHORT_HEADER}\n1.0,m,1,1,f,red,suv,50\n\n2,m\n2.5,m,1,1,f,red,suv,50\n",
        "named.csv": f"id{SHORT_HEADER}\n1,m,1,1,f,red,suv,50",
        "priceless.csv": SHORT_HEADER.removesuffix(f",{PRICE}") + "\n1,m,1,1,f,red,suv",
    }
    input_path = write_files(tmp_path / "in", files)
    source = ingest.LISTING_FILES
    assert collect_sorted_rows(source.audit(spark, input_path).drop("source")) == [
        ("blank.csv", "missing_columns", 0, 0),
        ("empty.csv", "unreadable", 0, 0),
        ("header_only.csv", "ok", 0, 0),
        ("latin1.csv", "ok", 1, 0),
        ("mixed.csv", "ok", 1, 2),
        ("named.csv", "missing_columns", 0, 0),
        ("priceless.csv", "missing_columns", 0, 0),
    ]
    source.ingest(spark, input_path, folder)
    rejected = source.set_aside.read(spark, folder).filter("file_name = 'mixed.csv'")
    assert collect_sorted_rows(rejected, "record", "reason") == [
        ("2,m", "field count differs from the header"),
        ("2.5,m,1,1,f,red,suv,50", "listing_id is not a whole number"),
    ]


def test_raw_files_of_any_size_match_packed_files(spark, data_dir, tmp_path, configure):
    valid_row = "1,m,1,1,f,red,suv,50"
    edge_cases = [
        '""',
        '"a"',
        "#1",
        " ",
        '2,5" rim,1,1,f,"a"b,suv,50',
        '3,"\r\n\r",1,1,f,,v,"5"',
    ]
    files = {
        **read_sample_files(data_dir),
        "odd +%20.csv": "\r\n".join(
            ["", SHORT_HEADER, *edge_cases, "", valid_row, '4,"never closed']
        ),
        "marked.csv": f"{BYTE_ORDER_MARK}\n\n{SHORT_HEADER}\n\n\n{valid_row}\n",
    }
    packed_path = str(tmp_path / "packed.parquet")
    pq.write_table(make_arrow_table(PACKED_FILES_SCHEMA, files.items()), packed_path)
    configure({"spark.sql.sources.binaryFile.maxLength": "100"})
    expected, actual = (
        ingest.LISTING_FILES.read(spark, input_path).materialized()
        for input_path in (packed_path, write_files(tmp_path / "in", files))
    )
    assert_same_rows(actual.audit(), expected.audit())
    assert_same_rows(actual.accepted(), expected.accepted())
    assert_same_rows(
        actual.set_aside().drop("record"), expected.set_aside().drop("record")
    )


def test_audit_reports_hidden_and_nested_files(spark, tmp_path):
    content = f"{SHORT_HEADER}\n1,m,1,1,f,red,suv,50"
    paths = ["x.csv", "march/x.csv", "march/.y.csv", "_late.csv", "_held/week=1/z.csv"]
    input_path = write_files(
        tmp_path / "in", {**dict.fromkeys(paths, content), "_SUCCESS": ""}
    )
    assert collect_sorted_rows(
        ingest.LISTING_FILES.audit(spark, input_path), "file_name", "status"
    ) == [
        ("_held/week=1/z.csv", "unreadable"),
        ("_late.csv", "unreadable"),
        ("march/.y.csv", "unreadable"),
        ("march/x.csv", "ok"),
        ("x.csv", "ok"),
    ]
    single_file_audit = ingest.LISTING_FILES.audit(spark, f"{input_path}/x.csv")
    assert collect_rows(single_file_audit, "file_name", "rows_accepted") == [
        ("x.csv", 1)
    ]


def test_lift_is_computed_only_for_flags_in_input(spark, tmp_path, folder):
    def get_lift_features(files):
        listings = ingest.read_listings(
            spark, write_files(tmp_path / "in", files), folder
        )
        return collect_sorted_rows(
            config_lift(clean_listings(listings)), "feature", "value"
        )

    assert (
        get_lift_features({"plain.csv": f"{SHORT_HEADER}\n1,m,1,1,f,red,suv,50"}) == []
    )
    gps_files = {"gps.csv": f"{SHORT_HEADER},has_gps\n2,m,1,1,f,red,suv,60,True"}
    assert get_lift_features(gps_files) == [("has_gps", "no"), ("has_gps", "yes")]


def test_falls_back_to_stored_table_only_when_input_path_is_missing(
    spark, tmp_path, folder
):
    def read_config_scores(input_path):
        cleaned = plausible_listings(ingest.read_listings(spark, input_path, folder))
        return collect_sorted_rows(cleaned, "source", "listing_id", "config_score")

    with pytest.raises(FileNotFoundError):
        read_config_scores(str(tmp_path / "gone"))
    fallback_df = listing_table(
        make_df(spark, schemas.LISTINGS, [make_listing(9, 80.0)])
    )
    curated.LISTING_TABLE.write(fallback_df, folder)
    files = {
        "flags.csv": f"{FULL_HEADER}\n1,m,1,1,f,red,suv,True,TRUE,False,,junk,false,true,50",
        "plain.csv": f"{SHORT_HEADER}\n2,m,1,1,f,red,suv,50\n3,m,1,1,f,red,suv,500",
    }
    assert read_config_scores(write_files(tmp_path / "in", files)) == [
        ("csv", 1, 3),
        ("csv", 2, None),
    ]
    assert read_config_scores(write_files(tmp_path / "empty", {})) == []
    assert read_config_scores(str(tmp_path / "gone")) == [("table", 9, None)]


def test_csv_and_table_sources_return_same_sample_listings(spark, data_dir):
    schema = {
        name: schemas.LISTINGS[name]
        for name in ("listing_id", "mileage", "fuel", PRICE)
    }
    expected = [
        record
        for record in read_with_python_csv(read_sample_files(data_dir))
        if 0 < (record[PRICE] or 0) < 500
        and (record["engine_power"] or 0) > 0
        and record["mileage"] is not None
        and record["mileage"] >= 0
    ]
    combined_df = loading.listings_fallback_read(spark, data_dir)
    for source in ("csv", "table"):
        source_df = combined_df.filter(combined_df.source == source).select(*schema)
        assert_same_rows(source_df, make_arrow_table(schema, expected))
