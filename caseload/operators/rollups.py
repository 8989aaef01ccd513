"""Roll up marts to coarser grains for the dashboard. Null measures are treated as 0."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.dates import month_label
from caseload.functions.labels import standardize_state, strip
from caseload.functions.measures import (
    COUNT_COLUMNS,
    TIMELY_COLUMNS,
    VOLUME,
    response_rates,
    share_within,
    total,
)

_GROWTH = "month_over_month_volume_growth_rate"


def rollup_monthly(monthly: DataFrame) -> DataFrame:
    """Convert the monthly mart to the monthly summary schema."""
    return monthly.withColumn("month_start", month_label("month_start")).selectExpr(
        "month_start",
        "coalesce(received_year, 0) AS year",
        f"coalesce({VOLUME}, 0) AS complaint_count",
    )


def rollup_product(products: DataFrame) -> DataFrame:
    """Aggregate the product mart across years. Unlike in the summary, ``share_pct`` is a fraction from 0 to 1."""
    totals = products.groupBy("product").agg(total(VOLUME, "complaint_count"))
    return totals.withColumn("share_pct", share_within(of="complaint_count"))


def add_state_names(table: DataFrame, column: str, state_names: DataFrame) -> DataFrame:
    """Add the ``state`` name for the trimmed, upper-cased code, falling back to the code and then ``Unknown``."""
    state_lookup = state_names.selectExpr("state_code AS state", "state_name")
    return (
        table.withColumn("state", strip(column))
        .withColumn("state", standardize_state("state"))
        .join(state_lookup, "state", "left")
        .withColumn("state", F.coalesce("state_name", "state"))
        .drop("state_name")
    )


def rollup_state(states: DataFrame, state_names: DataFrame) -> DataFrame:
    """Aggregate the state mart across years by state name. Codes that map to the same name are combined."""
    return (
        add_state_names(states, "state_code", state_names)
        .groupBy("state")
        .agg(total(VOLUME, "complaint_count"))
    )


def rollup_response(responses: DataFrame) -> DataFrame:
    """Aggregate the response mart by year and compute unrounded percentages from the totals."""
    return (
        responses.groupBy(F.expr("coalesce(received_year, 0) AS year"))
        .agg(*map(total, COUNT_COLUMNS))
        .withColumns(response_rates())
        .selectExpr(
            "year",
            f"{VOLUME} AS complaint_count",
            "company_response_count AS known_public_response_count",
            "100 * company_response_coverage_rate AS response_coverage_pct",
            "timely_response_count AS timely_yes_count",
            "timely_response_denominator AS timely_known_count",
            "100 * timely_response_rate AS timely_response_rate_pct",
        )
    )


def build_adapters(
    marts: Mapping[str, DataFrame], state_names: DataFrame
) -> dict[str, DataFrame]:
    """Build the four rollups that substitute for summaries, keyed by summary name."""
    return {
        "monthly_volume": rollup_monthly(marts["mart_monthly_operations"]),
        "product_summary": rollup_product(marts["mart_product_workload"]),
        "state_summary": rollup_state(marts["mart_state_workload"], state_names),
        "response_performance": rollup_response(marts["mart_response_performance"]),
    }


def kpi_totals(mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total complaints, timely rate and response coverage from the monthly or response mart."""
    return (
        mart.groupBy(*by)
        .agg(*map(total, COUNT_COLUMNS))
        .withColumns(response_rates())
        .selectExpr(
            *by,
            f"{VOLUME} AS total_complaints",
            *TIMELY_COLUMNS,
            "company_response_count",
            "company_response_coverage_rate AS known_response_coverage_rate",
        )
    )


def kpi_band(monthly: DataFrame) -> DataFrame:
    """Compute KPIs overall, per year and per month. Monthly rows keep the mart's growth rate unchanged."""
    periods_expr = f"""stack(3,
        'all', 'all', NULL,
        'year', string(received_year), NULL,
        'month', left(string(month_start), 7), {_GROWTH}
    ) AS (grain, period, growth)"""
    totals = kpi_totals(
        monthly.selectExpr(periods_expr, *COUNT_COLUMNS), ["grain", "period", "growth"]
    )
    return totals.selectExpr("* EXCEPT (growth)", f"growth AS {_GROWTH}")
