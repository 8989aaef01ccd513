"""A typed, append-only log of the update feed, deduplicated to one row per ``update_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseload import schemas
from caseload.operators.updates import parse_updates
from caseload.sources import versions
from caseload.sources.tables import read_parquet, write_parquet
from caseload.streaming.runner import Pace, read_stream, start
from caseload.streaming.seen_ids import deduplicate_updates, write_index_run

LOG_SCHEMA = schemas.UPDATES | {
    "complaint_id": "bigint",
    "date_received": "date",
    "is_valid_update": "boolean",
}


def start_update_log(
    spark: SparkSession, feed: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that appends updates from ``feed`` to the log at ``target``. Invalid ones are kept and flagged."""
    return start(
        read_stream(spark, feed, schemas.UPDATES, pace), target, append_updates, pace
    )


def append_updates(batch: DataFrame, target: str) -> None:
    """Append the updates in ``batch`` that are not already in the log."""
    spark = batch.sparkSession
    previous_versions = versions.list_live_versions(spark, target)
    with versions.new_version(spark, target, incremental=True) as version_dir:
        write_index_run(
            write_parquet(
                parse_updates(deduplicate_updates(batch, previous_versions)),
                version_dir,
            ),
            previous_versions,
            version_dir,
        )


def read_update_log(spark: SparkSession, target: str) -> DataFrame:
    """Read the update log, including both raw and parsed columns."""
    return read_parquet(spark, LOG_SCHEMA, *versions.list_live_versions(spark, target))
