"""Forecasting, risk scoring and segmentation queries. These fit models, so tests evaluate them on holdout data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseload.operators import forecast, segments
from caseload.operators.late_risk import score_late_risk
from caseload.operators.staging import build_fact_from_landing
from caseload.plans.risk import train_risk_model
from caseload.queries import inputs
from caseload.scratch import make_scratch_path
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow

_LAST_YEAR = DEFAULT_WINDOW.years[-1]


def forecast_product_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of volume per product, holding out the analysis window's last quarter for evaluation."""
    return forecast.forecast_product_volume(
        inputs.fact(spark, data_dir), origin=date(_LAST_YEAR, 10, 1)
    )


def late_response_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the final year's complaints for late-response risk with a saved model trained on the prior years."""
    landing_df = inputs.landing(spark, data_dir)
    split_date = date(_LAST_YEAR, 1, 1)
    train_df = build_fact_from_landing(
        landing_df, AnalysisWindow(DEFAULT_WINDOW.start, split_date)
    )
    model = train_risk_model(train_df, make_scratch_path(spark, "risk-model"))
    return score_late_risk(
        build_fact_from_landing(
            landing_df, AnalysisWindow(split_date, DEFAULT_WINDOW.end)
        ),
        model,
    ).selectExpr(
        "complaint_id",
        "company_name",
        "product",
        "if(has_timely_response_status = 1, 1 - is_timely_response, NULL) AS is_late",
        "late_probability",
    )


def company_workload_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-volume companies into six segments by product mix."""
    return segments.company_workload_segments(inputs.fact(spark, data_dir))
