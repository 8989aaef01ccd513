"""Batch and streaming queries over the update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload import schemas
from caseload.operators import marts, sketches
from caseload.plans import merge
from caseload.queries import inputs
from caseload.scratch import make_scratch_path
from caseload.sources.tables import publish_table
from caseload.streaming import intake, monthly, status, update_log

_UPDATES_TABLE = "complaint_updates"


def merge_complaint_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, merge the update feed into it, and return the merged table."""
    target_path = make_scratch_path(spark, "merge")
    merge.publish_fact(inputs.fact(spark, data_dir), target_path)
    return merge.merge_updates(
        inputs.table(spark, data_dir, _UPDATES_TABLE), target_path
    )


def restate_monthly_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly mart, restate it from the update feed, and flag the months that changed."""
    fact_df = inputs.fact(spark, data_dir)
    target_path = make_scratch_path(spark, "restatement")
    monthly_df = publish_table(marts.monthly_operations(fact_df), target_path)
    return merge.restate_monthly(
        monthly_df, fact_df, inputs.table(spark, data_dir, _UPDATES_TABLE), target_path
    )


def approx_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the days from receipt to publication, by product."""
    return sketches.approx_publication_lag(
        inputs.table(spark, data_dir, _UPDATES_TABLE)
    )


def stream_update_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the update feed into a deduplicated log and return the log's typed columns."""
    target_path = make_scratch_path(spark, "update-log")
    update_log.start_update_log(
        spark, inputs.path(data_dir, _UPDATES_TABLE), target_path
    ).awaitTermination()
    return update_log.read_update_log(spark, target_path).drop(*schemas.RAW_FIELDS)


def stream_monthly_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volumes and response rates by streaming the landing table."""
    target_path = make_scratch_path(spark, "live-monthly")
    monthly.start_monthly_operations(
        spark, inputs.path(data_dir, "landed_complaints"), target_path
    ).awaitTermination()
    return monthly.read_monthly_operations(spark, target_path)


def stream_complaint_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the update feed into a table of each complaint's latest status."""
    target_path = make_scratch_path(spark, "status")
    status.start_complaint_status(
        spark, inputs.path(data_dir, _UPDATES_TABLE), target_path
    ).awaitTermination()
    return status.read_complaint_status(spark, target_path)


def stream_channel_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the update feed and count new complaints per channel over seven-day sliding windows."""
    target_path = make_scratch_path(spark, "intake")
    intake.start_channel_intake(
        spark, inputs.path(data_dir, _UPDATES_TABLE), target_path
    ).awaitTermination()
    return intake.read_channel_intake(spark, target_path)
