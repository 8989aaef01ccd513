"""Ingestion queries that read downloads and extracts and load the landing table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from caseload.errors import NoRowsLoadedError
from caseload.operators import profiling
from caseload.plans import extract, landing
from caseload.queries import inputs
from caseload.scratch import make_scratch_path
from caseload.sources import downloads, extracts
from caseload.sources.csv_files import CsvRead
from caseload.sources.exports import REJECTED_FILES, report_refusals

log = logging.getLogger(__name__)


def _report_rejected_files(read_result: CsvRead) -> DataFrame:
    """Write a report of any rejected files and return the accepted rows."""
    if read_result.refused_count:
        report_dir = make_scratch_path(read_result.rows.sparkSession, "read")
        report_refusals(read_result, report_dir)
        log.warning(
            "%d refused files are listed in %s/%s",
            read_result.refused_count,
            report_dir,
            REJECTED_FILES,
        )
    return read_result.rows


def validate_download_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each downloaded file for malformed quoting and missing headers, which would cause rejection."""
    return downloads.validate_download_files(
        inputs.table(spark, data_dir, "download_records")
    )


def read_source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 15 retained string columns from the downloaded CSV files, excluding the narrative."""
    return _report_rejected_files(
        downloads.read_source_csv(inputs.table(spark, data_dir, "download_records"))
    ).drop("file_id")


def prepare_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the source complaints, write them as a CSV extract, and return the written rows."""
    source_df = inputs.table(spark, data_dir, "source_complaints")
    return extract.prepare_extract(
        spark, source_df, make_scratch_path(spark, "prepare")
    )


def read_prepared_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed rows from the extract files, rejecting any file with an invalid record."""
    return _report_rejected_files(
        extracts.read_prepared_csv(inputs.table(spark, data_dir, "extract_records"))
    )


def validate_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each extract file is loadable and whether it has the expected header."""
    return extracts.validate_extract_files(
        inputs.table(spark, data_dir, "extract_records")
    )


def load_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract files into a new landing table, and return the table."""
    records_df = inputs.table(spark, data_dir, "extract_records")
    landing_path = make_scratch_path(spark, "landing")
    try:
        landing.load_extract(
            spark, records_df, landing_path, loaded_at=inputs.LOAD_TIME
        )
    except NoRowsLoadedError as error:
        log.error("%s", error)
    return landing.read_landing(spark, landing_path)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct raw complaint IDs in the landing table."""
    return profiling.load_audit(inputs.landing(spark, data_dir))
