"""Measures shared by all marts: counts, rates, shares, ranks and trends.

Rates are always ratios of sums and are null, never zero, when the denominator is zero or null. Window measures
process each partition in a single task, so use them on data already aggregated by period or category.
Use ``operators.ranking`` for groups that grow with data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from caseload.functions.reuse import built_once

VOLUME = "complaint_volume"
TIMELY_COLUMNS = (
    "timely_response_count",
    "timely_response_denominator",
    "timely_response_rate",
)
COVERAGE_COLUMNS = ("company_response_count", "company_response_coverage_rate")
COUNT_COLUMNS = (
    VOLUME,
    "timely_response_count",
    "timely_response_denominator",
    "company_response_count",
)


@built_once
def fact_counts() -> tuple[Column, ...]:
    """Return aggregate expressions that compute the four additive ``COUNT_COLUMNS`` from fact rows."""
    return (
        F.count("*").alias(VOLUME),
        F.sum("is_timely_response").alias("timely_response_count"),
        F.sum("has_timely_response_status").alias("timely_response_denominator"),
        F.sum("has_company_response").alias("company_response_count"),
    )


@built_once
def total(column: str, name: str | None = None) -> Column:
    """Sum a measure, treating nulls as 0. The result is aliased to ``name``, or ``column`` by default."""
    return F.coalesce(F.sum(column), F.lit(0)).alias(name or column)


@built_once
def response_rates() -> dict[str, Column]:
    """Return the timely response rate, Yes / (Yes + No), and the share of complaints with a known outcome."""
    return {
        "timely_response_rate": F.try_divide(
            "timely_response_count", "timely_response_denominator"
        ),
        "company_response_coverage_rate": F.try_divide(
            "company_response_count", VOLUME
        ),
    }


@built_once
def share_within(*partition: str, of: str = VOLUME) -> Column:
    """Return each row's share of its partition total."""
    return F.try_divide(of, F.sum(of).over(Window.partitionBy(*partition)))


@built_once
def rank_within(*partition: str) -> Column:
    """Return the dense rank by descending volume within each partition."""
    return F.dense_rank().over(Window.partitionBy(*partition).orderBy(F.desc(VOLUME)))


@built_once
def prior_volume(period: str, *partition: str) -> Column:
    """Return the previous row's volume. Missing periods are skipped, not counted as zero."""
    return F.lag(VOLUME).over(Window.partitionBy(*partition).orderBy(period))


def volume_growth_rate(prior: Column) -> Column:
    """Return the change in volume as a fraction of ``prior``."""
    return F.try_divide(F.col(VOLUME) - prior, prior)


@built_once
def monthly_trend(*partition: str, periods: int = 3) -> dict[str, Column]:
    """Return prior volume, month-over-month change and growth, and a rolling average over ``periods`` rows."""
    prior = prior_volume("month_start", *partition)
    rolling_window = (
        Window.partitionBy(*partition)
        .orderBy("month_start")
        .rowsBetween(1 - periods, 0)
    )
    return {
        "prior_month_complaint_volume": prior,
        "month_over_month_volume_change": F.col(VOLUME) - prior,
        "month_over_month_volume_growth_rate": volume_growth_rate(prior),
        f"rolling_{periods}_month_avg_complaint_volume": F.avg(VOLUME).over(
            rolling_window
        ),
    }


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return 100 * numerator / denominator, rounded half up to two decimal places.

    Rounding uses integer arithmetic because a tie such as 1.005 has no exact floating-point representation.
    """
    return F.expr(
        f"((20000L * `{numerator}` + `{denominator}`) DIV nullif(2L * `{denominator}`, 0)) / 100D"
    )
