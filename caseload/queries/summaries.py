"""Summaries of the prepared extract."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from caseload.errors import InputRejectedError
from caseload.frames import create_literal_df
from caseload.operators import reconciliation, summaries
from caseload.plans import extract
from caseload.queries import inputs
from caseload.scratch import make_scratch_path

log = logging.getLogger(__name__)

_SUMMARY_LINES_SCHEMA = {
    "summary_name": "string",
    "group_1": "string",
    "group_2": "string",
    "complaint_count": "bigint",
}


def build_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract files with strict validation, export the six summaries, and return the exported rows."""
    records_df = inputs.table(spark, data_dir, "extract_records")
    try:
        return extract.build_summaries(
            spark, records_df, make_scratch_path(spark, "summaries")
        )
    except InputRejectedError as error:
        log.error("%s", error)
        return create_literal_df(spark, _SUMMARY_LINES_SCHEMA)


def summary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct complaints per month."""
    return summaries.summary_monthly(inputs.prepared(spark, data_dir))


def summary_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's distinct complaint count and percentage of the total."""
    return summaries.summary_product(inputs.prepared(spark, data_dir))


def summary_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct complaints per product and issue."""
    return summaries.summary_issue(inputs.prepared(spark, data_dir))


def summary_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response coverage and timely response percentages per year."""
    return summaries.summary_response(inputs.prepared(spark, data_dir))


def summary_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct complaints per year and channel."""
    return summaries.summary_channel(inputs.prepared(spark, data_dir))


def summary_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per state."""
    return summaries.summary_state(inputs.prepared(spark, data_dir))


def reconcile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight reconciliation checks on the prepared extract and its summaries."""
    # Use the Parquet files' schema: an explicit schema would hide a narrative column from the privacy check.
    stored_df = spark.read.parquet(inputs.path(data_dir, "prepared_complaints"))
    prepared_df = stored_df.withColumnRenamed("received_year", "year")
    return reconciliation.reconcile_summaries(
        prepared_df,
        summaries.summary_monthly(prepared_df),
        summaries.summary_state(prepared_df),
    )
