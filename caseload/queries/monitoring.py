"""Queries for recurring workload and data quality monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import monitoring
from caseload.queries import inputs


def unknown_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of complaints with an unknown value in each categorical column."""
    return monitoring.unknown_label_coverage(inputs.fact(spark, data_dir))


def product_capacity_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly volume, share, change and rolling average."""
    return monitoring.product_capacity_review(inputs.fact(spark, data_dir))


def monthly_issue_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in each issue's rank within its product."""
    return monitoring.monthly_issue_ranks(inputs.fact(spark, data_dir))


def issue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the product and issue pairs that account for 80% of each year's complaints."""
    return monitoring.issue_pareto(inputs.fact(spark, data_dir))


def web_intake_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily web submissions and flag days below half of the recent baseline."""
    return monitoring.web_intake_health(inputs.fact(spark, data_dir))


def company_timeliness_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each high-volume company's late responses with the number expected from its product mix."""
    return monitoring.company_timeliness_review(inputs.fact(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of 20 complaints per year, product and issue."""
    return monitoring.review_sample(inputs.fact(spark, data_dir))


def approx_heavy_company_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company and issue pairs with at least 0.2% of all complaints. Despite the name, volumes are exact."""
    heavy_hitters_df = monitoring.heavy_company_issues(inputs.fact(spark, data_dir))
    return heavy_hitters_df.withColumnRenamed("complaint_volume", "approx_volume")
