"""Read, write and publish Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseload.frames import create_literal_df
from caseload.schemas import Schema, to_ddl
from caseload.sources import versions


def read_parquet(spark: SparkSession, schema: Schema, *paths: str) -> DataFrame:
    """Read Parquet with an explicit schema to skip the inference job. Return an empty DataFrame if given no paths."""
    return (
        spark.read.schema(to_ddl(schema)).parquet(*paths)
        if paths
        else create_literal_df(spark, schema)
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a path that must not already exist and read them back, preserving column order."""
    rows.write.parquet(path, partitionBy=list(partition_by))
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(rows.columns) if partition_by else written_df


def publish_table(
    rows: DataFrame, target: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``rows`` as the table at ``target``, replacing any previous version, and read them back."""
    with versions.new_version(rows.sparkSession, target) as folder:
        return write_parquet(rows, folder, partition_by)


def read_table(
    spark: SparkSession, target: str, schema: Schema | None = None
) -> DataFrame:
    """Read the latest version published at ``target``, or the unversioned Parquet data at that path."""
    folder = versions.require_current(spark, target)
    return read_parquet(spark, schema, folder) if schema else spark.read.parquet(folder)
