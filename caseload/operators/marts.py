"""Build the seven workload marts. Each aggregates the fact table before applying window functions.

Partial aggregation handles data skew: even a product with half of all complaints is reduced to one row
per task before the shuffle. Shares and rates are unrounded fractions from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.measures import (
    COUNT_COLUMNS,
    COVERAGE_COLUMNS,
    TIMELY_COLUMNS,
    VOLUME,
    fact_counts,
    monthly_trend,
    rank_within,
    response_rates,
    share_within,
)
from caseload.layouts import MARTS
from caseload.operators.ranking import add_share_and_rank
from caseload.scratch import checkpoint
from caseload.settings import COMPANY_MIN_VOLUME

YEAR = "received_year"
YEAR_SHARE = "complaint_share_of_year"


def aggregate_counts(fact: DataFrame, *grain: str) -> DataFrame:
    """Compute the four additive counts at the given grain. Input already in that form is returned unchanged."""
    return (
        fact
        if fact.columns == [*grain, *COUNT_COLUMNS]
        else fact.groupBy(*grain).agg(*fact_counts())
    )


def count_volume(fact: DataFrame, *grain: str) -> DataFrame:
    """Count fact rows at the given grain."""
    return aggregate_counts(fact, *grain).selectExpr(*grain, VOLUME)


def count_responses(fact: DataFrame, *grain: str) -> DataFrame:
    """Compute volume, timely counts, known outcome counts and both response rates at the given grain."""
    return aggregate_counts(fact, *grain).withColumns(response_rates())


def build_monthly_from_counts(counts: DataFrame, periods: int = 3) -> DataFrame:
    """Build the monthly mart from additive counts per ``month_start``."""
    trend = monthly_trend(periods=periods)
    return counts.withColumns(
        {YEAR: F.year("month_start"), **response_rates(), **trend}
    ).selectExpr(
        "month_start", YEAR, VOLUME, *TIMELY_COLUMNS, *COVERAGE_COLUMNS, *trend
    )


def monthly_operations(fact: DataFrame, periods: int = 3) -> DataFrame:
    """Compute monthly volume, response rates, month-over-month change and rolling mean.

    Trends only cover months with complaints: empty months are skipped, not treated as zero.
    """
    return build_monthly_from_counts(aggregate_counts(fact, "month_start"), periods)


def _yearly_workload(fact: DataFrame, dimension: str, rank_col: str) -> DataFrame:
    return (
        count_responses(fact, YEAR, dimension)
        .withColumns({YEAR_SHARE: share_within(YEAR), rank_col: rank_within(YEAR)})
        .selectExpr(YEAR, dimension, VOLUME, YEAR_SHARE, rank_col, *TIMELY_COLUMNS)
    )


def product_workload(fact: DataFrame) -> DataFrame:
    """Compute each product's volume, share, rank and timely rate per year."""
    return _yearly_workload(fact, "product", "product_volume_rank_in_year")


def state_workload(fact: DataFrame) -> DataFrame:
    """Compute each state's volume, share, rank and timely rate per year, using raw counts (not per capita)."""
    return _yearly_workload(fact, "state_code", "state_volume_rank_in_year")


def channel_mix(fact: DataFrame) -> DataFrame:
    """Compute each submission channel's volume, share and rank per year."""
    return _yearly_workload(fact, "submitted_via", "channel_volume_rank_in_year").drop(
        *TIMELY_COLUMNS
    )


def issue_workload(fact: DataFrame) -> DataFrame:
    """Compute each issue's volume, share and rank within its product and year."""
    return count_volume(fact, YEAR, "product", "issue").withColumns(
        {
            "issue_share_within_product": share_within(YEAR, "product"),
            "issue_volume_rank_within_product": rank_within(YEAR, "product"),
        }
    )


def response_performance(fact: DataFrame) -> DataFrame:
    """Compute volume and response rates by year, product and outcome. Coverage is 0 or 1 at this grain."""
    return count_responses(fact, YEAR, "product", "company_response_to_consumer")


def company_concentration(
    fact: DataFrame, threshold: int = COMPANY_MIN_VOLUME
) -> DataFrame:
    """Compute yearly volume, share, rank, volume band and timely rate per company and product.

    Ranks apply to company-product pairs, not whole companies. Pairs below ``threshold`` are labelled, not dropped.
    """
    rank_col = "company_volume_rank_in_year"
    band = F.when(F.col(VOLUME) >= threshold, f"{threshold}+ complaints").otherwise(
        f"Below {threshold} complaints"
    )
    return (
        count_responses(fact, YEAR, "company_name", "product")
        .drop(*COVERAGE_COLUMNS)
        .transform(add_share_and_rank, [YEAR], YEAR_SHARE, rank_col)
        .withColumn("volume_threshold_band", band)
        .selectExpr(
            YEAR,
            "company_name",
            "product",
            VOLUME,
            YEAR_SHARE,
            rank_col,
            "volume_threshold_band",
            *TIMELY_COLUMNS,
        )
    )


WORKLOAD_MARTS = {
    "mart_monthly_operations": monthly_operations,
    "mart_product_workload": product_workload,
    "mart_issue_workload": issue_workload,
    "mart_response_performance": response_performance,
    "mart_channel_mix": channel_mix,
    "mart_state_workload": state_workload,
    "mart_company_concentration": company_concentration,
}


def build_workload_marts(
    fact: DataFrame, names: Iterable[str] = WORKLOAD_MARTS
) -> dict[str, DataFrame]:
    """Build the named marts in a single scan of the fact table, using grouping sets for multiple grains."""
    grains = {name: MARTS[name].key for name in names}
    if len(grains) < 2:
        return {name: WORKLOAD_MARTS[name](fact) for name in grains}
    columns = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )
    counts = checkpoint(
        fact.groupingSets([list(grain) for grain in grains.values()], *columns).agg(
            *fact_counts(), F.grouping_id().alias("grain_id")
        )
    )

    def get_counts_for_grain(grain: tuple[str, ...]) -> DataFrame:
        grain_id = sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grain
        )
        return counts.filter(f"grain_id = {grain_id}").selectExpr(
            *grain, *COUNT_COLUMNS
        )

    return {
        name: WORKLOAD_MARTS[name](get_counts_for_grain(grain))
        for name, grain in grains.items()
    }
