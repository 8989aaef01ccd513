"""Streaming aggregation of monthly volume and response rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseload import schemas
from caseload.functions.measures import COVERAGE_COLUMNS, TIMELY_COLUMNS, VOLUME
from caseload.layouts import MARTS
from caseload.names import MONTHLY_MART
from caseload.operators.marts import count_responses
from caseload.operators.staging import build_fact_from_landing
from caseload.session import clone_session
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow
from caseload.sources import files, versions
from caseload.sources.tables import publish_table, read_parquet, read_table
from caseload.streaming.runner import Pace, read_stream, start

MONTHLY_SCHEMA = {
    name: MARTS[MONTHLY_MART].schema[name]
    for name in ("month_start", VOLUME, *TIMELY_COLUMNS, *COVERAGE_COLUMNS)
}


def start_monthly_operations(
    spark: SparkSession,
    landing: str,
    target: str,
    pace: Pace = Pace(),
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> StreamingQuery:
    """Start a query that aggregates ``landing`` with the same logic as the batch mart and publishes all months.

    For an unversioned directory, each new file adds rows. The state is one row per month of the analysis window,
    so late data is always counted. For a table published by the load job, the query streams its journal instead:
    only published loads are counted, and each one replaces the previous counts.
    """

    def aggregate_by_month(landing_df: DataFrame) -> DataFrame:
        return count_responses(
            build_fact_from_landing(landing_df, window), "month_start"
        ).selectExpr(*MONTHLY_SCHEMA)

    def run_full_refresh(_journal_df: DataFrame, path: str) -> None:
        publish_table(
            aggregate_by_month(read_table(spark, landing, schemas.LANDING)), path
        )

    if versions.find_current(spark, landing) != landing and versions.is_versioned(
        spark, landing
    ):
        files.make_folder(spark, versions.journal_path(landing))
        journal_df = read_stream(
            spark, versions.journal_path(landing), {"value": "string"}, pace, "text"
        )
        return start(
            journal_df, target, run_full_refresh, pace, progress="_progress_by_load"
        )
    # Use a single shuffle partition, since each one has a state store to commit on every micro-batch.
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "1"})
    monthly_df = aggregate_by_month(
        read_stream(session, landing, schemas.LANDING, pace)
    )
    return start(monthly_df, target, publish_table, pace, mode="complete")


def read_monthly_operations(spark: SparkSession, target: str) -> DataFrame:
    """Read the monthly aggregates as of the latest micro-batch."""
    return read_parquet(
        spark, MONTHLY_SCHEMA, *versions.list_live_versions(spark, target)
    )
