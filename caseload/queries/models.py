"""Queries for the warehouse's row-level models, dimensions and full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import dimensions, staging
from caseload.plans import merge, models
from caseload.queries import inputs
from caseload.scratch import make_scratch_path


def stage_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and standardize the landing rows in the reporting window, flagging invalid complaint IDs."""
    return staging.stage(inputs.landing(spark, data_dir))


def enrich_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar attributes and response flags to valid staged rows, keeping the source values for auditing."""
    return staging.enrich(stage_complaints(spark, data_dir))


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complaint fact table, and return it."""
    return merge.publish_fact(
        inputs.fact(spark, data_dir), make_scratch_path(spark, "fact")
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct complaint received dates with their calendar attributes."""
    return dimensions.dim_date(inputs.fact(spark, data_dir))


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct company names in the fact table."""
    return dimensions.dim_company(inputs.fact(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product and sub-product pairs in the fact table."""
    return dimensions.dim_product(inputs.fact(spark, data_dir))


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct state codes in the fact table."""
    return dimensions.dim_state(inputs.fact(spark, data_dir))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 15 models from the landing table and return their row and column counts."""
    model_dfs = models.build_models(
        inputs.landing(spark, data_dir), make_scratch_path(spark, "models")
    )
    return models.describe_models(model_dfs)
