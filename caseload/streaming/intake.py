"""Counts of newly published complaints by channel, over seven-day sliding windows that start each midnight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseload import schemas
from caseload.functions.labels import standardize_label
from caseload.functions.measures import share_within, total
from caseload.operators.updates import IS_PUBLICATION
from caseload.sources import versions
from caseload.sources.tables import read_parquet, write_parquet
from caseload.streaming.runner import Pace, read_stream, start
from caseload.streaming.seen_ids import deduplicate_updates, write_index_run

INTAKE_SCHEMA = {
    "window_start": "date",
    "submitted_via": "string",
    "published_count": "bigint",
    "channel_share": "double",
}
WINDOW_DAYS = 7
_COUNTED, _WINDOWS = "counted", "windows"


def start_channel_intake(
    spark: SparkSession, feed: str, target: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that updates the window counts at ``target`` as publications arrive at ``feed``."""
    publications_df = (
        read_stream(spark, feed, schemas.UPDATES, pace)
        .filter(IS_PUBLICATION)
        .select(
            "update_id",
            F.col("published_at").cast("date").alias("day"),
            standardize_label("submitted_via_raw").alias("submitted_via"),
        )
    )
    return start(publications_df, target, add_publications, pace)


def add_publications(batch: DataFrame, target: str) -> None:
    """Add a micro-batch to the window counts, publishing the counts and the counted IDs atomically."""
    spark = batch.sparkSession
    previous_versions = versions.list_live_versions(spark, target)
    existing_counts_df = read_channel_intake(spark, target).drop("channel_share")
    with versions.new_version(spark, target, incremental=True) as version_dir:
        new_updates_df = write_parquet(
            deduplicate_updates(batch, previous_versions), f"{version_dir}/{_COUNTED}"
        )
        write_index_run(new_updates_df, previous_versions, version_dir)
        # Pre-aggregate by day so that daily counts, not individual updates, are exploded into seven windows.
        new_counts_df = (
            new_updates_df.groupBy("day", "submitted_via")
            .count()
            .selectExpr(
                f"explode(sequence(date_sub(day, {WINDOW_DAYS - 1}), day)) AS window_start",
                "submitted_via",
                "count AS published_count",
            )
        )
        windows_df = (
            existing_counts_df.unionByName(new_counts_df)
            .groupBy("window_start", "submitted_via")
            .agg(total("published_count"))
        )
        share = share_within("window_start", of="published_count")
        windows_df.withColumn("channel_share", share).write.parquet(
            f"{version_dir}/{_WINDOWS}"
        )


def read_channel_intake(spark: SparkSession, target: str) -> DataFrame:
    """Read the publication count per window and channel, with each channel's share of the window total."""
    latest_versions = versions.list_live_versions(spark, target)[-1:]
    return read_parquet(
        spark, INTAKE_SCHEMA, *(f"{version}/{_WINDOWS}" for version in latest_versions)
    )
