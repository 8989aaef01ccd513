"""Standard analyses of the fact table: growth, rankings, response rates and drill-downs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.measures import (
    COVERAGE_COLUMNS,
    TIMELY_COLUMNS,
    VOLUME,
    volume_growth_rate,
    prior_volume,
    share_within,
    total,
)
from caseload.operators import marts
from caseload.operators.marts import YEAR, YEAR_SHARE, count_responses, count_volume
from caseload.operators.ranking import add_share_and_rank
from caseload.settings import (
    COMPANY_MIN_VOLUME,
    HIGH_ISSUE_VOLUME,
    MODERATE_ISSUE_VOLUME,
)

CLOSED_WITH_EXPLANATION = "Closed with explanation"
ISSUE_HIERARCHY = ("product", "sub_product", "issue", "sub_issue")


def yearly_grain_audit(fact: DataFrame) -> DataFrame:
    """Compare row counts with distinct id counts per year. A valid fact table has no duplicate ids."""
    return (
        fact.groupBy(YEAR)
        .agg(
            F.count("*").alias(VOLUME),
            F.count_distinct("complaint_id").alias("distinct_complaint_ids"),
        )
        .selectExpr(
            "*", f"{VOLUME} - distinct_complaint_ids AS duplicate_complaint_id_rows"
        )
    )


def month_over_month(fact: DataFrame) -> DataFrame:
    """Return monthly volume, with its change and growth rate relative to the previous month with complaints."""
    return marts.monthly_operations(fact).select(
        "month_start",
        VOLUME,
        "month_over_month_volume_change",
        "month_over_month_volume_growth_rate",
    )


def year_over_year(fact: DataFrame) -> DataFrame:
    """Return yearly volume, with its growth rate relative to the previous year with complaints."""
    prior = prior_volume(YEAR)
    return count_volume(fact, YEAR).withColumns(
        {
            "prior_year_complaint_volume": prior,
            "year_over_year_volume_growth_rate": volume_growth_rate(prior),
        }
    )


def product_ranking(fact: DataFrame) -> DataFrame:
    """Rank products by their share of each year's complaints."""
    return marts.product_workload(fact).drop(*TIMELY_COLUMNS)


def state_ranking(fact: DataFrame) -> DataFrame:
    """Rank states by their share of each year's complaints."""
    return marts.state_workload(fact).drop(*TIMELY_COLUMNS)


def channel_ranking(fact: DataFrame) -> DataFrame:
    """Return the channel mix sorted by year, then by descending volume."""
    return marts.channel_mix(fact).orderBy(
        YEAR, "channel_volume_rank_in_year", "submitted_via"
    )


def reconciliation_status(quality_mart: DataFrame) -> DataFrame:
    """Return the quality mart sorted by check name."""
    return quality_mart.orderBy("check_name")


def issue_bands(
    fact: DataFrame,
    high_threshold: int = HIGH_ISSUE_VOLUME,
    moderate_threshold: int = MODERATE_ISSUE_VOLUME,
) -> DataFrame:
    """Rank issues within each product and year, and assign volume bands. Both thresholds are inclusive."""
    volume = F.col(VOLUME)
    band = (
        F.when(volume >= high_threshold, "High-volume issue")
        .when(volume >= moderate_threshold, "Moderate-volume issue")
        .otherwise("Low-volume issue")
    )
    return marts.issue_workload(fact).select(
        YEAR,
        "product",
        "issue",
        volume,
        band.alias("volume_band"),
        "issue_volume_rank_within_product",
    )


def yearly_response_rates(fact: DataFrame) -> DataFrame:
    """Return the yearly timely response rate and known-response coverage, with their numerators and denominators."""
    return count_responses(fact, YEAR).selectExpr(
        YEAR,
        VOLUME,
        *TIMELY_COLUMNS,
        *(f"{name} AS known_{name}" for name in COVERAGE_COLUMNS),
    )


def company_ranking(fact: DataFrame, min_volume: int = COMPANY_MIN_VOLUME) -> DataFrame:
    """Return share, timely response rate and rank for companies with at least ``min_volume`` complaints in a year.

    Shares are computed after filtering, so they cover only the listed companies and sum to 1 for each year.
    """
    rank_column = "company_volume_rank_in_year"
    return (
        count_responses(fact, YEAR, "company_name")
        .drop(*COVERAGE_COLUMNS)
        .filter(F.col(VOLUME) >= min_volume)
        .transform(add_share_and_rank, [YEAR], YEAR_SHARE, rank_column)
        .selectExpr(
            YEAR,
            "company_name",
            VOLUME,
            YEAR_SHARE,
            "timely_response_rate",
            rank_column,
        )
    )


def outcome_share(
    fact: DataFrame, outcome: str = CLOSED_WITH_EXPLANATION, by: Sequence[str] = ()
) -> DataFrame:
    """Compute an outcome's share of complaints with a known outcome. This measures outcome mix, not quality."""
    return (
        fact.groupBy(*by)
        .agg(
            total("has_company_response", "known_outcome_count"),
            F.count_if(F.col("company_response_to_consumer") == outcome).alias(
                "outcome_count"
            ),
        )
        .withColumn(
            "outcome_share", F.try_divide("outcome_count", "known_outcome_count")
        )
    )


def explained_share_by_segment(fact: DataFrame) -> DataFrame:
    """Compute the closed-with-explanation share overall, by year and by product in one scan of the fact table."""
    segments_expr = f"stack(3, 'all', 'all', 'year', string({YEAR}), 'product', product) AS (grain, segment)"
    count_column = "closed_with_explanation_count"
    return (
        outcome_share(fact, CLOSED_WITH_EXPLANATION, [YEAR, "product"])
        .selectExpr(segments_expr, "known_outcome_count", "outcome_count")
        .groupBy("grain", "segment")
        .agg(total("known_outcome_count"), total("outcome_count", count_column))
        .withColumn(
            "closed_with_explanation_share",
            F.try_divide(count_column, "known_outcome_count"),
        )
    )


def issue_drilldown(
    fact: DataFrame, levels: Sequence[str] = ISSUE_HIERARCHY
) -> DataFrame:
    """Roll up yearly volume to every node of a label hierarchy, with each node's share of its parent.

    Levels below a node's ``depth`` are empty strings. Only the leaf counts are aggregated from the fact table.
    """

    def build_path_exprs(depth: str, prefix: str = "") -> list[str]:
        return [
            f"if({depth} > {index}, `{name}`, '') AS `{prefix}{name}`"
            for index, name in enumerate(levels)
        ]

    parent_columns = [f"parent_{name}" for name in levels]
    return (
        count_volume(fact, YEAR, *levels)
        .selectExpr("*", f"explode(sequence(1, {len(levels)})) AS depth")
        .selectExpr(YEAR, *build_path_exprs("depth"), "depth", VOLUME)
        .groupBy(YEAR, *levels, "depth")
        .agg(total(VOLUME))
        .selectExpr("*", *build_path_exprs("depth - 1", "parent_"))
        .withColumn("share_of_parent", share_within(YEAR, "depth", *parent_columns))
        .drop(*parent_columns)
    )
