"""Remediation after a data quality gate failure: quarantine rejected rows and deduplicate complaints."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from caseload.operators.duplicates import (
    CONTESTED,
    DROPPED,
    KEPT,
    flag_duplicate_candidates,
    resolve_duplicates,
)
from caseload.operators.staging import get_rejected_rows
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow
from caseload.sources import versions
from caseload.sources.tables import publish_table, write_parquet


class DeduplicationResult(NamedTuple):
    kept: DataFrame
    dropped: DataFrame


def quarantine_rejected_rows(
    landing: DataFrame, target: str, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Publish landing rows excluded from the fact table, with rejection reasons, and return the published table."""
    return publish_table(get_rejected_rows(landing, window), target)


def deduplicate_fact(fact: DataFrame, target: str) -> DeduplicationResult:
    """Publish the fact table partitioned by ``disposition`` and return the kept and dropped rows.

    A third partition, ``CONTESTED``, retains all original rows with duplicate IDs for investigation.
    """

    def filter_by_disposition(df: DataFrame, disposition: str) -> DataFrame:
        return df.filter(f"disposition = '{disposition}'").drop("disposition")

    spark = fact.sparkSession
    with versions.new_version(spark, target) as version_dir:
        flagged_df = write_parquet(
            flag_duplicate_candidates(fact), version_dir, ["disposition"]
        )
        resolve_duplicates(filter_by_disposition(flagged_df, CONTESTED)).write.parquet(
            version_dir, mode="append", partitionBy="disposition"
        )
    published_df = spark.read.schema(flagged_df.schema).parquet(version_dir)
    return DeduplicationResult(
        filter_by_disposition(published_df, KEPT),
        filter_by_disposition(published_df, DROPPED),
    )
