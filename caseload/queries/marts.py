"""Queries that build each of the eight marts directly from the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import marts
from caseload.operators.reconciliation import reconcile_source
from caseload.operators.staging import build_fact_from_landing
from caseload.queries import inputs


def mart_monthly_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume, timely rate, response coverage, month-over-month change and rolling average."""
    return marts.monthly_operations(inputs.fact(spark, data_dir))


def mart_product_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's yearly volume, share, rank and timely rate."""
    return marts.product_workload(inputs.fact(spark, data_dir))


def mart_issue_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issue's volume, share and rank within its product and year."""
    return marts.issue_workload(inputs.fact(spark, data_dir))


def mart_response_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, timeliness and coverage by year, product and response outcome."""
    return marts.response_performance(inputs.fact(spark, data_dir))


def mart_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission channel's yearly volume, share and rank."""
    return marts.channel_mix(inputs.fact(spark, data_dir))


def mart_state_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's yearly volume, share, rank and timely rate."""
    return marts.state_workload(inputs.fact(spark, data_dir))


def mart_company_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly workload, volume band and timely rate by company and product."""
    return marts.company_concentration(inputs.fact(spark, data_dir))


def mart_data_quality_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four checks that reconcile the fact table against the landing table."""
    landing_df = inputs.landing(spark, data_dir)
    return reconcile_source(landing_df, build_fact_from_landing(landing_df))
