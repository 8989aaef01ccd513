"""Storage for the fact table, partitioned by month, and the analysis window it was built for.

Each merge writes an increment containing the changed partitions. Its manifest maps every month to its current version.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseload import schemas
from caseload.frames import union_all
from caseload.names import FACT
from caseload.settings import AnalysisWindow
from caseload.sources import files, versions
from caseload.sources.tables import read_parquet, write_parquet

_PARTITION_COLUMNS = ("received_year", "month_start")
_WINDOW, _MANIFEST = "window.json", "months.json"


def write_fact(fact_df: DataFrame, folder: str, window: AnalysisWindow) -> DataFrame:
    """Write all fact rows for a window to a full version's folder and read them back."""
    files.write_evidence(
        fact_df.sparkSession,
        {"start": window.start, "end_exclusive": window.end},
        f"{folder}/{_WINDOW}",
    )
    return write_parquet(fact_df, f"{folder}/{FACT}", _PARTITION_COLUMNS)


def overwrite_month_partitions(
    df: DataFrame, months: Iterable[date], target: str, folder: str
) -> None:
    """Write ``df`` to an increment's folder, superseding the partitions of ``target`` for the given months."""
    spark = df.sparkSession
    replaced = {
        "/".join(
            f"{name}={value}"
            for name, value in zip(_PARTITION_COLUMNS, (day.year, day))
        )
        for day in months
    }
    unchanged = {
        month: version
        for month, version in _resolve_partition_versions(spark, target).items()
        if month not in replaced
    }
    df.write.parquet(f"{folder}/{FACT}", partitionBy=list(_PARTITION_COLUMNS))
    files.write_text(
        spark,
        f"{folder}/{_MANIFEST}",
        json.dumps(unchanged | _map_partitions_to_version(spark, folder), indent=2),
    )


def read_stored_window(spark: SparkSession, target: str) -> AnalysisWindow:
    """Read the analysis window that the fact table at ``target`` was built for."""
    metadata = files.read_json(
        spark, f"{versions.require_live_versions(spark, target)[0]}/{_WINDOW}"
    )
    return AnalysisWindow(
        date.fromisoformat(metadata["start"]),
        date.fromisoformat(metadata["end_exclusive"]),
    )


def list_fact_partitions(spark: SparkSession, target: str) -> list[str]:
    """Return the path of each month partition, with all merges applied."""
    return [
        f"{target}/{version}/{FACT}/{month}"
        for month, version in sorted(_resolve_partition_versions(spark, target).items())
    ]


def read_fact(spark: SparkSession, target: str) -> DataFrame:
    """Read the fact table with all merges applied."""
    partitions_by_base_path: dict[str, list[str]] = {}
    for folder in list_fact_partitions(spark, target):
        partitions_by_base_path.setdefault(
            folder.rsplit("/", len(_PARTITION_COLUMNS))[0], []
        ).append(folder)
    version_dfs = [
        spark.read.schema(schemas.to_ddl(schemas.FACT))
        .option("basePath", base_path)
        .parquet(*folders)
        for base_path, folders in partitions_by_base_path.items()
    ]
    return union_all(version_dfs or [read_parquet(spark, schemas.FACT)]).selectExpr(
        *schemas.FACT
    )


def read_base_fact(spark: SparkSession, target: str) -> DataFrame:
    """Read the fact table's base version, without merges. The dimensions and marts reflect this version."""
    base_version = versions.require_live_versions(spark, target)[0]
    return read_parquet(spark, schemas.FACT, f"{base_version}/{FACT}").selectExpr(
        *schemas.FACT
    )


def _resolve_partition_versions(spark: SparkSession, target: str) -> dict[str, str]:
    """Map each month partition to the name of the version that contains it."""
    base_version, *merges = versions.require_live_versions(spark, target)
    return (
        files.read_json(spark, f"{merges[-1]}/{_MANIFEST}")
        if merges
        else _map_partitions_to_version(spark, base_version)
    )


def _map_partitions_to_version(spark: SparkSession, folder: str) -> dict[str, str]:
    years = [
        name for name in files.list_names(spark, f"{folder}/{FACT}") if "=" in name
    ]
    months = (
        f"{year}/{month}"
        for year in years
        for month in files.list_names(spark, f"{folder}/{FACT}/{year}")
    )
    return dict.fromkeys(months, folder.rpartition("/")[2])
