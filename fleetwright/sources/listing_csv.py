"""Parse folders of listing CSV files into one typed table.

Spark's CSV reader applies the first file's column layout to all files. These files each have their
own header, with or without the flags, and must be validated separately. The reader is therefore
only used to stream raw records from unpacked files of any size. Column expressions split packed
files into records and records into fields, and each file's header gives its column positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright import schemas
from fleetwright.functions import conversion
from fleetwright.plans.lookup import join_lookup
from fleetwright.plans.parallel import ensure_parallelism
from fleetwright.plans.scratch import materialize
from fleetwright.schemas import FLAGS, FLAGS_DELIVERED
from fleetwright.sources import filesystem, inventory
from fleetwright.sources.deliveries import (
    MISSING_COLUMNS,
    OK,
    UNREADABLE,
    ParsedFiles,
    is_packed,
    read_files,
    record_outcome,
)

CSV_LISTINGS_SCHEMA = {"file_name": "string", **schemas.LISTINGS}

# The listing ID comes first, under an empty header; all other columns are resolved by name.
_NAMED_COLUMNS = [name for name in schemas.LISTINGS if name != "listing_id"]
_REQUIRED_COLUMNS = [name for name in _NAMED_COLUMNS if name not in FLAGS]

# A field is an optional quoted part followed by anything up to a comma or line end. The possessive
# quantifiers ensure linear matching time and constant stack depth.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_QUOTE_PATTERN = r'\A"|"("?)'
_BYTE_ORDER_MARK = "\ufeff"

# With one data column declared, every multi-field record is malformed, so its raw text ends up in
# the corrupt record column.
_RAW_RECORDS_SCHEMA = "only_field string, text string"
_READER_OPTIONS = {
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": '""',
    "maxColumns": str(2**20),
    "columnNameOfCorruptRecord": "text",
    **inventory.RECURSIVE_LOOKUP_OPTIONS,
}

_CONVERTERS = {"double": conversion.to_number, "boolean": conversion.to_flag}


def read_listing_files(spark: SparkSession, delivery: str) -> ParsedFiles:
    """Read uncleaned listings, with each file's ``flags_delivered`` as an extra column.

    A record is rejected if its field count differs from the header's or its listing ID is not an
    integer, as in a repeated header. Flags missing from a file are null.
    """
    read_records = _read_packed_records if is_packed(delivery) else _read_folder_records
    # File sizes are heavily skewed, so rebalance by record before the more expensive field parsing.
    rebalanced = read_records(spark, delivery).hint(
        "rebalance", "file_name", "record_number"
    )
    records = _split_fields(rebalanced)
    reason = F.when(~F.col("fits_header"), "field count differs from the header").when(
        F.isnull("listing_id"), "listing_id is not a whole number"
    )
    is_data_record = F.col("record_number") > 0
    parsed = records.select(
        "file_name",
        "listing_id",
        *[
            _convert_field(F.col("texts")[index], name)
            for index, name in enumerate(_NAMED_COLUMNS)
        ],
        FLAGS_DELIVERED,
        F.when(is_data_record, record_outcome(reason))
        .otherwise(F.col("status"))
        .alias("outcome"),
        F.when(is_data_record, reason).otherwise(F.col("problem")).alias("reason"),
        F.when(is_data_record, F.col("record_number")).alias("record_number"),
        F.when(is_data_record & reason.isNotNull(), F.col("record")).alias("record"),
    )
    return ParsedFiles(parsed, CSV_LISTINGS_SCHEMA)


def _read_packed_records(spark: SparkSession, delivery: str) -> DataFrame:
    """Return one row per non-blank record of a valid file, and one row per invalid file.

    The header is record 0.
    """
    text = _strip_bom(F.col("content").cast("string"))
    records_by_file = ensure_parallelism(
        read_files(spark, delivery), "file_name"
    ).select(
        "file_name",
        F.length("content").alias("length"),
        F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)), "").alias(
            "records"
        ),
    )
    files = _validate_headers(records_by_file.withColumn("header", F.get("records", 0)))
    records = F.posexplode_outer(F.when(F.col("status") == OK, F.col("records")))
    return files.select("*", records.alias("record_number", "record")).drop("records")


def _read_folder_records(spark: SparkSession, delivery: str) -> DataFrame:
    """Read records like :func:`_read_packed_records`, holding only one per file in memory."""
    filesystem.require_exists(spark, delivery)
    raw = spark.read.options(**_READER_OPTIONS).csv(str(delivery), _RAW_RECORDS_SCHEMA)
    text = F.regexp_replace(F.coalesce("text", "only_field"), r"\A\n+|\r?\n?\z", "")
    # A single task reads each file from start to end, so its records get consecutive IDs.
    records = materialize(
        raw.select(
            inventory.uri_to_path("_metadata.file_path").alias("path"),
            text.alias("record"),
        )
        .filter(_strip_bom(F.col("record")) != "")
        .select(inventory.relative_file_name(spark, delivery, F.col("path")), "record")
        .withColumn("place", F.monotonically_increasing_id())
    )
    headers = records.groupBy("file_name").agg(
        F.min("place").alias("header_place"),
        F.min_by("record", "place").alias("header"),
    )
    file_sizes = inventory.scan_files(spark, delivery).select("file_name", "length")
    files = file_sizes.join(headers, "file_name", "left")
    files = materialize(
        _validate_headers(files.withColumn("header", _strip_bom(F.col("header"))))
    )

    valid_file_records = join_lookup(
        records, files.filter(F.col("status") == OK), ["file_name"], "inner"
    )
    record_number = (F.col("place") - F.col("header_place")).cast("int")
    skipped_files = inventory.find_skipped_files(spark, delivery).toDF(
        "file_name", "problem"
    )
    return (
        valid_file_records.withColumn("record_number", record_number)
        .unionByName(files.filter(F.col("status") != OK), allowMissingColumns=True)
        .unionByName(
            skipped_files.withColumn("status", F.lit(UNREADABLE)),
            allowMissingColumns=True,
        )
    )


def _strip_bom(text: Column) -> Column:
    return F.ltrim(text, F.lit(_BYTE_ORDER_MARK))


def _validate_headers(files: DataFrame) -> DataFrame:
    """Derive each file's status and column positions from its ``length`` and raw ``header``."""
    header = F.col("header")
    column_names = F.transform(_extract_fields(F.coalesce(header, F.lit(""))), _unquote)
    missing_id = F.when(header[0] != "", "listing_id")
    missing_columns = F.concat_ws(
        ", ", missing_id, F.array_except(F.lit(_REQUIRED_COLUMNS), header)
    )
    is_empty = F.col("length") == 0
    has_missing_columns = missing_columns != ""
    error_message = F.concat(F.lit("no column "), missing_columns)
    positions = F.transform(
        F.lit(_NAMED_COLUMNS), lambda name: F.array_position(header, name).cast("int")
    )
    validation_columns = {
        "status": F.when(is_empty, UNREADABLE)
        .when(has_missing_columns, MISSING_COLUMNS)
        .otherwise(OK),
        "problem": F.when(is_empty, inventory.EMPTY_FILE_REASON).when(
            has_missing_columns, error_message
        ),
        "width": F.size(header),
        "places": positions,
        FLAGS_DELIVERED: F.array_intersect(F.lit(list(FLAGS)), header),
    }
    return (
        files.withColumn("header", column_names)
        .withColumns(validation_columns)
        .drop("header", "length")
    )


def _split_fields(records: DataFrame) -> DataFrame:
    """Add ``listing_id``, the raw ``texts`` of the named columns, and a field count check."""
    fields = F.col("fields")

    def get_field_text(position: Column) -> Column:
        text = _unquote(F.try_element_at(fields, F.when(position > 0, position)))
        return F.when(text != "", text)

    return records.withColumn("fields", _extract_fields(F.col("record"))).withColumns(
        {
            "listing_id": conversion.to_long(_unquote(fields[0])),
            "texts": F.transform("places", get_field_text),
            "fits_header": F.size(fields) == F.col("width"),
        }
    )


def _extract_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )


def _unquote(field: Column) -> Column:
    return F.when(
        field.startswith('"'), F.regexp_replace(field, _QUOTE_PATTERN, "$1")
    ).otherwise(field)


def _convert_field(text: Column, name: str) -> Column:
    convert = _CONVERTERS.get(schemas.LISTINGS[name])
    return (convert(text) if convert else text).alias(name)
