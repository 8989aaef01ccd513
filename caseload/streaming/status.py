"""The latest published outcome and timely status of every complaint in the update feed.

The table is merge-on-read. An upsert writes only the complaints in its batch, so its cost is independent of
table size. Reads merge the batches, and periodic compaction writes the merged result as a new full version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseload import schemas
from caseload.functions.labels import standardize_label, yes_no_unknown
from caseload.functions.parsing import is_id, parse_id
from caseload.operators.updates import IS_WITHDRAWAL
from caseload.sources import versions
from caseload.sources.tables import read_parquet
from caseload.streaming.runner import Pace, read_stream, start

STATUS_SCHEMA = {
    "complaint_id": "bigint",
    "first_published_at": "timestamp_ntz",
    "last_published_at": "timestamp_ntz",
    "last_update_id": "bigint",
    "is_withdrawn": "boolean",
    "company_response_to_consumer": "string",
    "timely_response": "string",
}
BATCHES_PER_COMPACTION = 16


def start_complaint_status(
    spark: SparkSession, feed: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that upserts updates from ``feed`` into the status table at ``target``."""
    return start(
        read_stream(spark, feed, schemas.UPDATES, pace), target, upsert_status, pace
    )


def upsert_status(
    batch: DataFrame, target: str, compact_after: int = BATCHES_PER_COMPACTION
) -> None:
    """Upsert a batch of updates. An older update never overwrites a newer one or restores a withdrawn complaint."""
    spark = batch.sparkSession
    status_df = _updates_to_statuses(batch)
    live_versions = versions.list_live_versions(spark, target)
    should_compact = len(live_versions) >= compact_after
    if should_compact:
        status_df = status_df.unionByName(
            read_parquet(spark, STATUS_SCHEMA, *live_versions)
        )
    with versions.new_version(
        spark, target, incremental=not should_compact
    ) as version_dir:
        _aggregate_statuses(status_df).write.parquet(version_dir)


def read_complaint_status(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest status of each complaint. Outcome and timely status are null for withdrawn complaints."""
    live_versions = versions.list_live_versions(spark, target)
    status_df = read_parquet(spark, STATUS_SCHEMA, *live_versions)
    return _aggregate_statuses(status_df) if len(live_versions) > 1 else status_df


def _updates_to_statuses(updates_df: DataFrame) -> DataFrame:
    is_withdrawn = F.expr(IS_WITHDRAWAL)
    return (
        updates_df.filter(is_id("complaint_id_raw"))
        .select(
            parse_id("complaint_id_raw"),
            "published_at",
            "published_at",
            "update_id",
            is_withdrawn,
            F.when(
                ~is_withdrawn, standardize_label("company_response_to_consumer_raw")
            ),
            F.when(~is_withdrawn, yes_no_unknown("timely_response_raw")),
        )
        .toDF(*STATUS_SCHEMA)
    )


def _aggregate_statuses(status_df: DataFrame) -> DataFrame:
    """Aggregate to one status per complaint. Only min and max are used, so row order and duplicates have no effect."""
    key_col, first_published_col, *latest_cols = STATUS_SCHEMA
    return (
        status_df.groupBy(key_col)
        .agg(
            F.min(first_published_col).alias(first_published_col),
            F.max(F.struct(latest_cols)).alias("latest"),
        )
        .select(key_col, first_published_col, "latest.*")
    )
