"""Estimate the probability of a late response from the features known when a complaint is received.

The model is multiplicative: a complaint's risk is the overall late rate times the factors for its company,
product, issue, state and channel. Each factor is the ratio of observed to expected late responses, shrunk
towards 1 for small samples. Fitting takes a single pass over the complaints, the model size scales with the
number of companies, and each score can be explained directly from its factors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.frames import join_lookup, create_literal_df
from caseload.scratch import checkpoint

CONTEXT_FEATURES = ("product", "issue", "state_code", "submitted_via")
COMPANY_FACTORS_SCHEMA = {"company_name": "string", "factor": "double"}
CONTEXT_FACTORS_SCHEMA = {"feature": "string", "value": "string", "factor": "double"}
_BASE_RATE = "base_rate"

# Smoothing priors: the number of expected late responses at which the observed ratio gets 50% weight.
_COMPANY_PRIOR = 2.0
_CONTEXT_PRIOR = 50.0


class RiskModel(NamedTuple):
    """Fitted factors per company and per context feature value. ``context`` also stores the base rate."""

    companies: DataFrame
    context: DataFrame


def _smoothed_factor(prior: float) -> Column:
    # Round for reproducibility: the last digits of a floating-point sum depend on task order.
    return F.expr(
        f"round((sum(late) + {prior}D) / (sum(expected) + {prior}D), 6) AS factor"
    )


def fit_late_risk(fact: DataFrame) -> RiskModel:
    """Fit the risk factors on complaints with a known timely response status.

    Company factors are fitted first and context factors explain the residual, so a product's factor is not
    confounded by the companies that offer it.
    """
    counts = checkpoint(
        fact.filter("has_timely_response_status = 1")
        .groupBy("company_name", *CONTEXT_FEATURES)
        .agg(F.expr("count(*) AS known"), F.expr("sum(1 - is_timely_response) AS late"))
    )
    base_rate = counts.selectExpr("try_divide(sum(late), sum(known))").first()[0] or 0.0
    counts = counts.withColumn("expected", F.col("known") * base_rate)
    company_factors = checkpoint(
        counts.groupBy("company_name").agg(_smoothed_factor(_COMPANY_PRIOR))
    )
    context_factors = (
        join_lookup(counts, company_factors, "company_name")
        .withColumn("expected", F.expr("expected * factor"))
        .unpivot(["late", "expected"], list(CONTEXT_FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(_smoothed_factor(_CONTEXT_PRIOR))
    )
    base_rate_df = create_literal_df(
        fact.sparkSession, CONTEXT_FACTORS_SCHEMA, [(_BASE_RATE, None, base_rate)]
    )
    return RiskModel(company_factors, context_factors.unionByName(base_rate_df))


def score_late_risk(fact: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``late_probability`` to fact rows. Unseen companies and feature values default to a factor of 1."""
    base_rate = model.context.filter(f"feature = '{_BASE_RATE}'").first()["factor"]
    factors = {"company_name": model.companies} | {
        name: model.context.filter(f"feature = '{name}'").drop("feature")
        for name in CONTEXT_FEATURES
    }
    scored = fact
    for name, factor_df in factors.items():
        scored = join_lookup(
            scored, factor_df.toDF(name, f"{name}_factor"), name, "left"
        )
    multiplier_expr = " * ".join(f"coalesce({name}_factor, 1)" for name in factors)
    return scored.selectExpr(
        *fact.columns, f"least({base_rate}D * {multiplier_expr}, 1) AS late_probability"
    )
