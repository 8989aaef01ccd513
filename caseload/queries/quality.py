"""Data quality checks and remediation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.frames import union_all
from caseload.functions.parsing import parse_id
from caseload.names import (
    FACT,
    LANDING,
    MONTHLY_MART,
    PRODUCT_MART,
    QUALITY_MART,
    RESPONSE_MART,
    STAGED,
)
from caseload.operators import checks, staging
from caseload.operators.dimensions import DIMENSIONS
from caseload.operators.updates import build_fact_from_updates
from caseload.plans import gate, repair
from caseload.plans.models import build_models_with_id_stats
from caseload.plans.outputs import OutputPaths
from caseload.queries import inputs
from caseload.scratch import make_scratch_path
from caseload.settings import DEFAULT_WINDOW

# Status values written by the preparation step. Staging would silently replace any other value with a default.
_LANDED_STATUS_VALUES = {
    "timely_response_raw": ("Yes", "No", "Unknown"),
    "timely_response_flag_raw": ("Yes", "No", "Unknown"),
    "has_company_response_raw": ("0", "1"),
}


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the required models and evaluate the 31 data quality rules against them."""
    output_paths = OutputPaths(make_scratch_path(spark, "checks"))
    model_names = (*DIMENSIONS, MONTHLY_MART, QUALITY_MART)
    models, id_stats = build_models_with_id_stats(
        inputs.landing(spark, data_dir), output_paths.models, only=model_names
    )
    return gate.check_models(models, output_paths.rule_results, id_stats).table


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and four marts, reconcile them with the landing table, and write the audit report."""
    output_paths = OutputPaths(make_scratch_path(spark, "reconciliation"))
    mart_names = (MONTHLY_MART, PRODUCT_MART, RESPONSE_MART, QUALITY_MART)
    models, id_stats = build_models_with_id_stats(
        inputs.landing(spark, data_dir), output_paths.models, only=mart_names
    )
    return gate.reconcile_models(models, output_paths.reconciliation, id_stats).table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing rows with a null ID or date, and rows in the analysis window whose ID cannot be parsed."""
    landing_df = inputs.landing(spark, data_dir)
    staged_df = landing_df.filter(staging.received_in(DEFAULT_WINDOW)).withColumn(
        "complaint_id", parse_id("complaint_id_raw")
    )
    rules = (
        (LANDING, landing_df, "complaint_id_raw"),
        (LANDING, landing_df, "date_received_raw"),
        (STAGED, staged_df, "complaint_id"),
    )
    output_columns = (
        "complaint_id_raw",
        "date_received_raw",
        "company_raw",
        "product_raw",
        "loaded_at",
    )
    return union_all(
        checks.check_not_null(df, column).selectExpr(
            f"'{table_name}.{column}' AS target", *output_columns
        )
        for table_name, df, column in rules
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate complaint IDs, as raw strings in the landing table and as integers in the fact table."""
    landing_df = inputs.landing(spark, data_dir)
    rules = (
        (LANDING, landing_df, "complaint_id_raw"),
        (FACT, staging.build_fact_from_landing(landing_df), "complaint_id"),
    )
    return union_all(
        checks.check_unique(df, key).selectExpr(
            f"'{table_name}.{key}' AS target",
            f"string({key}) AS key_value",
            "row_count",
        )
        for table_name, df, key in rules
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid status values in the landing table with their row counts."""
    landing_df = inputs.landing(spark, data_dir)
    return union_all(
        checks.check_accepted_values(landing_df, column, accepted_values).selectExpr(
            f"'{column}' AS column_name", f"{column} AS found_value", "row_count"
        )
        for column, accepted_values in _LANDED_STATUS_VALUES.items()
    )


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date, company and state keys in the update feed that are missing from the current dimensions."""
    incoming_df = build_fact_from_updates(
        inputs.table(spark, data_dir, "complaint_updates")
    )
    return checks.find_missing_dimension_keys(incoming_df, inputs.fact(spark, data_dir))


def check_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose audit year or month does not match the received date."""
    return checks.check_calendar_fields(staging.stage(inputs.landing(spark, data_dir)))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landing rows excluded from the fact table to a quarantine table, with their rejection reasons."""
    return repair.quarantine_rejected_rows(
        inputs.landing(spark, data_dir), make_scratch_path(spark, "quarantine")
    )


def deduplicate_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated fact table and return the latest row and version count for each complaint ID."""
    deduplicated_df, _duplicates_df = repair.deduplicate_fact(
        inputs.fact(spark, data_dir), make_scratch_path(spark, "deduplicated")
    )
    return deduplicated_df.selectExpr(
        "complaint_id",
        "loaded_at",
        "version_count",
        "date_received",
        "product",
        "company_name",
        "company_response_to_consumer",
    )
