"""Train and save the late-response risk model, and load it to score new complaints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caseload.operators.late_risk import (
    COMPANY_FACTORS_SCHEMA,
    CONTEXT_FACTORS_SCHEMA,
    RiskModel,
    fit_late_risk,
    score_late_risk,
)
from caseload.session import run_concurrently
from caseload.sources import versions
from caseload.sources.tables import publish_table, read_parquet, write_parquet


def train_risk_model(history: DataFrame, target: str) -> RiskModel:
    """Fit the model on historical fact rows, publish it at ``target`` and return the saved model."""
    spark = history.sparkSession
    with versions.new_version(spark, target) as version_dir:
        tables = fit_late_risk(history)._asdict()
        write_tasks = {
            name: partial(write_parquet, df, f"{version_dir}/{name}")
            for name, df in tables.items()
        }
        return RiskModel(**run_concurrently(spark, write_tasks))


def load_risk_model(spark: SparkSession, target: str) -> RiskModel:
    """Load the latest model published at ``target``."""
    version_dir = versions.require_current(spark, target)
    return RiskModel(
        companies=read_parquet(
            spark, COMPANY_FACTORS_SCHEMA, f"{version_dir}/companies"
        ),
        context=read_parquet(spark, CONTEXT_FACTORS_SCHEMA, f"{version_dir}/context"),
    )


def score_complaints(fact: DataFrame, model_path: str, target: str) -> DataFrame:
    """Score each complaint's late-response risk with the saved model, then publish and return the scores table."""
    scored_df = score_late_risk(fact, load_risk_model(fact.sparkSession, model_path))
    return publish_table(
        scored_df.select("complaint_id", "company_name", "product", "late_probability"),
        target,
    )
