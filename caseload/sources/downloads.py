"""Read the published download: CSV files with headers, whose columns vary between files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload import schemas
from caseload.functions.csv_text import is_well_formed
from caseload.operators.preparation import select_allowed_columns, null_missing_markers
from caseload.scratch import checkpoint, temporary_spills
from caseload.sources import csv_files
from caseload.sources.csv_files import CsvRead
from caseload.sources.csv_records import CsvInput, open_input


def validate_download_files(
    records: DataFrame, headers: Mapping[str, str] = schemas.SOURCE_HEADERS
) -> DataFrame:
    """Return each file's count of non-empty data records and any validation errors.

    ``first_broken_record`` is the first record with invalid quoting, and ``missing_headers`` lists the required
    columns missing from the header. Both are null for a valid file.
    """
    missing = F.array_except(
        csv_files.text_array(*headers.values()), F.coalesce("header", F.array())
    )
    missing_headers = F.nullif(F.array_join(missing, ", "), F.lit(""))
    return (
        _summarize_files(records)
        .withColumn("missing_headers", missing_headers)
        .drop("header")
    )


def _summarize_files(records: DataFrame) -> DataFrame:
    malformed_record_no = F.when(~is_well_formed("record_text"), F.col("record_no"))
    return csv_files.aggregate_with_headers(
        records,
        F.expr(f"count_if({csv_files.IS_DATA} AND record_text <> '') AS record_count"),
        F.min(malformed_record_no).alias("first_broken_record"),
    )


def read_source_csv(
    records: DataFrame, headers: Mapping[str, str] = schemas.SOURCE_HEADERS
) -> CsvRead:
    """Read the columns in ``headers`` by name as strings, dropping all others, including the narrative.

    A file is rejected if a required column is missing or its quoting is invalid. Otherwise the reader is
    permissive: empty records are skipped, short ones are padded with nulls and extra fields are ignored. Values
    are not trimmed, and missing-value markers become null. The last column is ``file_id``.
    """
    reason = (
        F.when(F.isnotnull("first_broken_record"), "broken quoting")
        .when(F.isnull("positions"), "header is absent or lacks a needed column")
        .alias("reason")
    )
    summary_df = _summarize_files(records).withColumn(
        "positions", csv_files.find_header_positions(headers.values())
    )
    validation_df = checkpoint(summary_df.select("file_id", "positions", reason))
    field_count = validation_df.selectExpr(
        "coalesce(max(array_max(positions)), 0) + 1"
    ).first()[0]
    result = csv_files.filter_accepted_files(
        records.filter("record_text <> ''"), validation_df
    )
    raw_df = csv_files.split_fields(result.rows, field_count).selectExpr(
        *csv_files.fields_by_position(headers), "file_id"
    )
    return replace(result, rows=null_missing_markers(raw_df, headers))


@contextmanager
def open_download(
    spark: SparkSession, download: CsvInput, *, reread: bool = False
) -> Iterator[CsvRead]:
    """Yield the 15 retained columns of a download supplied as CSV files, unparsed records or parsed fields.

    Set ``reread`` if the rows will be read several times. CSV is then parsed once and materialized as Parquet. That
    copy contains ZIP codes and tags, and is deleted on exit.
    """
    with open_input(spark, download) as df, temporary_spills(spark) as store:
        if "record_text" not in df.columns:
            yield CsvRead(select_allowed_columns(df, schemas.SOURCE))
            return
        result = read_source_csv(df)
        yield replace(result, rows=store(result.rows, "download")) if reread else result
