"""Standard analytical queries on the complaint fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import analysis
from caseload.queries import inputs


def yearly_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fact row count with the distinct complaint ID count for each year."""
    return analysis.yearly_grain_audit(inputs.fact(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly complaint volume with month-over-month change and growth rate."""
    return analysis.month_over_month(inputs.fact(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly complaint volume with year-over-year growth rate."""
    return analysis.year_over_year(inputs.fact(spark, data_dir))


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their share of each year's complaints."""
    return analysis.product_ranking(inputs.fact(spark, data_dir))


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by their share of each year's complaints."""
    return analysis.state_ranking(inputs.fact(spark, data_dir))


def company_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint share, timely response rate and rank for companies with at least 100 complaints in a year."""
    return analysis.company_ranking(inputs.fact(spark, data_dir))


def issue_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank issues within each product and year, and label them as high, moderate or low volume."""
    return analysis.issue_bands(inputs.fact(spark, data_dir))


def yearly_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timely response rate and known-response coverage per year, with their denominators."""
    return analysis.yearly_response_rates(inputs.fact(spark, data_dir))


def outcome_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed-with-explanation share of known outcomes: overall, by year and by product."""
    return analysis.explained_share_by_segment(inputs.fact(spark, data_dir))


def issue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly volume at each level from product to sub-issue, with each node's share of its parent."""
    return analysis.issue_drilldown(inputs.fact(spark, data_dir))
