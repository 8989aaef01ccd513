"""Data profiling queries for the source download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import profiling, sketches
from caseload.operators.preparation import prepare_complaints
from caseload.plans.profile import profile_download
from caseload.queries import inputs
from caseload.scratch import make_scratch_path


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "source_complaints")


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile report for auditing and return its ten summary checks."""
    return profile_download(
        spark, _source(spark, data_dir), make_scratch_path(spark, "profile")
    )


def profile_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source row count and date range, used to choose an analysis window of complete years."""
    return profiling.profile_extent(_source(spark, data_dir))


def profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and duplicate complaint IDs in the prepared extract."""
    return profiling.profile_keys(prepare_complaints(_source(spark, data_dir)))


def profile_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year in the prepared extract."""
    return profiling.profile_years(prepare_complaints(_source(spark, data_dir)))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per retained column across the full download."""
    return profiling.profile_missing(_source(spark, data_dir))


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each categorical column in the prepared extract."""
    return profiling.profile_cardinality(
        profiling.count_values(_source(spark, data_dir))
    )


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent values of each categorical column in the prepared extract."""
    return profiling.profile_top_values(
        profiling.count_values(_source(spark, data_dir))
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-missing and approximate distinct counts per retained column of the raw download."""
    return sketches.approx_distinct_profile(_source(spark, data_dir))
