"""CSV I/O for the 19-column prepared extract, read by name as typed columns or by position as strings."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload import schemas
from caseload.frames import join_lookup
from caseload.functions.csv_text import is_well_formed
from caseload.functions.labels import replace_missing
from caseload.functions.parsing import parse_date, parse_integer
from caseload.scratch import checkpoint
from caseload.sources import csv_files
from caseload.sources.csv_files import IS_DATA, IS_HEADER, CsvRead
from caseload.sources.exports import read_csv_text, write_csv

_FIELD_COUNT = len(schemas.EXTRACT_HEADERS)


def write_prepared_csv(prepared_df: DataFrame, path: str) -> None:
    """Write the extract with its published column names and ISO dates. Each task writes one file with a header."""
    write_csv(
        prepared_df.select(*schemas.EXTRACT_HEADERS).toDF(
            *schemas.EXTRACT_HEADERS.values()
        ),
        path,
    )


def read_trusted_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the 19 string columns of ``write_prepared_csv`` output, which needs no per-file validation."""
    return read_csv_text(spark, path, schemas.EXTRACT_HEADERS.values()).toDF(
        *schemas.EXTRACT_HEADERS
    )


def cast_extract(raw_df: DataFrame) -> DataFrame:
    """Cast the extract's date and integer columns from strings. Unparsable values become null."""
    parsers = {"date": parse_date, "int": parse_integer}
    return raw_df.withColumns(
        {
            name: parsers[dtype](name)
            for name, dtype in schemas.PREPARED.items()
            if dtype in parsers
        }
    )


def to_landing_rows(raw_df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Map the 19 string columns to the landing schema, dropping private fields and adding the UTC load timestamp."""
    timestamp = loaded_at or datetime.now(timezone.utc)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    public_fields = [
        name for name in schemas.PREPARED if name not in schemas.PRIVATE_FIELDS
    ]
    columns = {
        f"{name}_raw": replace_missing(name, ("NULL",)) for name in public_fields
    }
    columns["loaded_at"] = F.expr(f"TIMESTAMP_NTZ '{timestamp}'")
    return raw_df.withColumns(columns).selectExpr(*schemas.LANDING)


def _malformed_record_no() -> Column:
    return F.when(
        F.expr(IS_DATA) & ~is_well_formed("record_text", _FIELD_COUNT),
        F.col("record_no"),
    )


def validate_extract_files(records: DataFrame) -> DataFrame:
    """Classify each file as ``LOADABLE``, ``MALFORMED`` or ``EMPTY`` before loading.

    The load maps columns by position and ignores the header, so a loadable file for which ``header_matches``
    is false may load values into the wrong columns.
    """
    expected_header = csv_files.text_array(*schemas.EXTRACT_HEADERS.values())
    status = F.expr(
        "CASE WHEN record_count = 0 THEN 'EMPTY' WHEN malformed_count > 0 THEN 'MALFORMED' ELSE 'LOADABLE' END"
    )
    return (
        csv_files.aggregate_with_headers(
            records.withColumn("malformed_no", _malformed_record_no()),
            F.count_if(F.expr(IS_DATA)).alias("record_count"),
            F.count("malformed_no").alias("malformed_count"),
            F.min("malformed_no").alias("first_malformed_record"),
        )
        .withColumns(
            {
                "header_matches": F.equal_null("header", expected_header),
                "status": status,
            }
        )
        .drop("header")
    )


def read_landing_csv(records: DataFrame, loaded_at: datetime | None = None) -> CsvRead:
    """Read extract files by column position into landing rows, ignoring their headers.

    A file is rejected unless every data record is well-formed and has exactly 19 fields. The result's ``files``
    DataFrame also includes ``record_count``.
    """
    reason = F.concat(
        F.lit("record "),
        F.min(_malformed_record_no()).cast("string"),
        F.lit(" is malformed"),
    )
    record_count = F.count_if(F.expr(IS_DATA)).alias("record_count")
    validation_df = checkpoint(
        records.groupBy("file_id").agg(reason.alias("reason"), record_count)
    )
    result = csv_files.filter_accepted_files(
        records, validation_df.drop("record_count")
    )
    raw_df = csv_files.split_fields(result.rows, _FIELD_COUNT).selectExpr(
        [
            f"get(fields, {index}) AS `{name}`"
            for index, name in enumerate(schemas.PREPARED)
        ]
    )
    return replace(result, rows=to_landing_rows(raw_df, loaded_at), files=validation_df)


def read_prepared_csv(records: DataFrame) -> CsvRead:
    """Read extract files by header name into typed columns.

    A file is rejected if any of the 19 columns is missing, if any record is malformed or does not have exactly 19
    fields, or if any of the 17 required values is empty or unparsable in any row.
    """
    positions = csv_files.find_header_positions(schemas.EXTRACT_HEADERS.values()).alias(
        "positions"
    )
    positions_df = checkpoint(
        csv_files.aggregate_with_headers(records.filter(IS_HEADER)).select(
            "file_id", positions
        )
    )
    null_checks = F.array(
        *(
            F.isnull(name)
            for name in schemas.PREPARED
            if name not in schemas.PREPARED_OPTIONAL
        )
    )
    reason = (
        F.when(F.isnull("positions"), "header is absent or lacks a needed column")
        .when(~F.col("is_sound"), "a record is malformed")
        .when(F.col("lacks_value"), "a required value is missing")
        .alias("reason")
    )
    records_with_positions = join_lookup(records, positions_df, "file_id", "left")
    validation_df = checkpoint(
        _parse_by_name(records_with_positions, "file_id", "record_no", "record_text")
        .groupBy("file_id")
        .agg(
            F.bool_and(is_well_formed("record_text", _FIELD_COUNT)).alias("is_sound"),
            F.bool_or(F.expr(IS_DATA) & F.array_max(null_checks)).alias("lacks_value"),
        )
        .join(positions_df, "file_id", "left")
        .select("file_id", "positions", reason)
    )
    result = csv_files.filter_accepted_files(records, validation_df)
    return replace(result, rows=_parse_by_name(result.rows))


def _parse_by_name(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    field_exprs = csv_files.fields_by_position(schemas.PREPARED)
    return cast_extract(
        csv_files.split_fields(records, _FIELD_COUNT).selectExpr(
            *passthrough_cols, *field_exprs
        )
    )
