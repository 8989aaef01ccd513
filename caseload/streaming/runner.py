"""Helpers for reading a directory of Parquet files as a stream and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseload.schemas import Schema, to_ddl
from caseload.sources import files


@dataclass(frozen=True)
class Pace:
    """Trigger settings: run a micro-batch every ``interval`` (e.g. "5 minutes"), or use ``availableNow`` if unset."""

    interval: str | None = None
    max_files_per_batch: int = 1000


def read_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    trigger_config: Pace,
    file_format: str = "parquet",
) -> DataFrame:
    """Return a streaming DataFrame over existing and newly arriving files at ``path``."""
    # By default, Spark ignores files with a timestamp more than a week older than the newest file it has seen.
    options = {
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": trigger_config.max_files_per_batch,
    }
    reader = spark.readStream.schema(to_ddl(schema)).options(**options)
    # The file source needs a directory or a glob. Empty braces make the path a glob, which can match a single file.
    return reader.load(files.require_path(spark, path).rstrip("/") + "{}", file_format)


def start(
    stream_df: DataFrame,
    target: str,
    write_batch: Callable[[DataFrame, str], object],
    trigger_config: Pace,
    mode: str = "append",
    progress: str = "_progress",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and ``target``. Restarts resume from a checkpoint under ``target``."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{target}/{progress}")
        .foreachBatch(lambda batch_df, _batch_id: write_batch(batch_df, target))
        .trigger(**trigger)
        .start()
    )
