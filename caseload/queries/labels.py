"""Queries that resolve renamed products and company name spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import crosswalk, name_variants
from caseload.queries import inputs


def crosswalk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product label pairs with their issue overlap and the gap in days between their date ranges."""
    return crosswalk.find_crosswalk_candidates(inputs.fact(spark, data_dir))


def bridged_product_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly workload, merging renamed products using the approved crosswalk mappings."""
    crosswalk_df = inputs.table(spark, data_dir, "product_crosswalk")
    return crosswalk.bridged_product_workload(
        inputs.fact(spark, data_dir), crosswalk_df
    )


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company names with their spelling variants and compute each group's workload."""
    return name_variants.company_name_variants(inputs.fact(spark, data_dir))
