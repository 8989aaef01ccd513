"""Recurring operational reports on capacity, issue trends, intake outages and late responses."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.labels import UNKNOWN
from caseload.functions.measures import (
    VOLUME,
    monthly_trend,
    rank_within,
    share_within,
    total,
)
from caseload.operators.marts import YEAR, count_responses, count_volume
from caseload.scratch import checkpoint
from caseload.settings import COMPANY_MIN_VOLUME, DEFAULT_WINDOW, AnalysisWindow

# Source fields that can be unknown, mapped to their fact table columns.
_LABEL_FIELDS = {
    "product": "product",
    "sub_product": "sub_product",
    "issue": "issue",
    "sub_issue": "sub_issue",
    "company_public_response": "company_public_response",
    "company": "company_name",
    "state": "state_code",
    "submitted_via": "submitted_via",
    "company_response_to_consumer": "company_response_to_consumer",
    "timely_response": "timely_response",
}


def unknown_label_coverage(fact: DataFrame) -> DataFrame:
    """Compute the monthly share of complaints with an unknown value in each field."""
    is_unknown = {
        field: f"{column} = '{UNKNOWN}'" for field, column in _LABEL_FIELDS.items()
    }
    is_unknown["state"] = f"state_code IN ('{UNKNOWN}', '{UNKNOWN.upper()}')"
    counts = (
        F.expr(f"count_if({condition}) AS {field}")
        for field, condition in is_unknown.items()
    )
    return (
        fact.groupBy("month_start")
        .agg(F.count("*").alias(VOLUME), *counts)
        .unpivot(["month_start", VOLUME], None, "field_name", "unknown_count")
        .selectExpr(
            "month_start",
            "field_name",
            VOLUME,
            "unknown_count",
            f"unknown_count / {VOLUME} AS unknown_share",
        )
    )


def product_capacity_review(fact: DataFrame) -> DataFrame:
    """Compute each product's monthly volume, share, month-over-month change and three-month rolling mean."""
    return (
        count_volume(fact, "product", "month_start")
        .withColumns(
            {"share_of_month": share_within("month_start"), **monthly_trend("product")}
        )
        .drop("prior_month_complaint_volume")
    )


def monthly_issue_ranks(fact: DataFrame) -> DataFrame:
    """Rank issues within each product and month, and compute the positions gained since the previous month.

    The prior rank is null if the issue had no complaints in the previous calendar month.
    """
    issue_window = Window.partitionBy("product", "issue").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(issue_window) == F.add_months(
        "month_start", -1
    )
    return (
        count_volume(fact, "month_start", "product", "issue")
        .withColumn("issue_rank", rank_within("month_start", "product"))
        .withColumn(
            "prior_month_rank",
            F.when(is_consecutive_month, F.lag("issue_rank").over(issue_window)),
        )
        .selectExpr("*", "prior_month_rank - issue_rank AS rank_change")
    )


def issue_pareto(fact: DataFrame, target_share: Fraction = Fraction(4, 5)) -> DataFrame:
    """Flag the top product-issue pairs that together account for ``target_share`` of each year's volume.

    Tied pairs get the same flag. The target is a ``Fraction`` so the cutoff uses exact integer arithmetic.
    """
    by_year = Window.partitionBy(YEAR)
    running_total = F.sum(VOLUME).over(by_year.orderBy(F.desc(VOLUME)))
    tied_volume = F.sum(VOLUME).over(
        by_year.orderBy(F.desc(VOLUME)).rangeBetween(
            Window.currentRow, Window.currentRow
        )
    )
    year_volume = F.sum(VOLUME).over(by_year)
    within_cutoff = (
        running_total - tied_volume
    ) * target_share.denominator < year_volume * target_share.numerator
    return count_volume(fact, YEAR, "product", "issue").withColumns(
        {
            "cumulative_share": running_total / year_volume,
            "drives_workload": within_cutoff,
        }
    )


def heavy_company_issues(
    fact: DataFrame, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return company-issue pairs with at least ``min_share`` of all complaints, along with the overall total.

    The total reuses the shuffled pair counts, so the fact table is scanned only once.
    """
    pairs = count_volume(fact, "company_name", "issue")
    return pairs.withColumn(
        "total_volume", pairs.select(F.sum(VOLUME)).scalar()
    ).filter(
        f"{VOLUME} * {min_share.denominator} >= total_volume * {min_share.numerator}"
    )


def web_intake_health(
    fact: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
    min_baseline: int = 10,
    alert_ratio: float = 0.5,
) -> DataFrame:
    """Return one row per day in the window, flagged if web volume is below ``alert_ratio`` times the baseline.

    The baseline is the median for the same weekday over the previous four weeks, so it is robust to weekends
    and to an earlier outage. Days with no complaints are included because they are the most severe outages.
    """
    date_spine = fact.sparkSession.range(window.day_count, numPartitions=1).selectExpr(
        f"date_add(DATE '{window.start}', int(id)) AS date_day",
        f"0 AS {VOLUME}",
        "0 AS web_volume",
    )
    complaints = fact.selectExpr(
        "date_received AS date_day",
        f"1 AS {VOLUME}",
        "int(submitted_via = 'Web') AS web_volume",
    )
    baseline_window = (
        Window.partitionBy(F.weekday("date_day"))
        .orderBy("date_day")
        .rowsBetween(-4, -1)
    )
    prior_volumes = F.sort_array(F.collect_list("web_volume").over(baseline_window))
    baseline = F.col("baseline_web_volume")
    is_alert = (baseline >= min_baseline) & (
        F.col("web_volume") < baseline * alert_ratio
    )
    return (
        complaints.unionByName(date_spine)
        .groupBy("date_day")
        .agg(total(VOLUME), total("web_volume"))
        .withColumns(
            {"web_share": F.try_divide("web_volume", VOLUME), "earlier": prior_volumes}
        )
        .selectExpr(
            "*",
            "if(size(earlier) = 4, (get(earlier, 1) + get(earlier, 2)) / 2, NULL) AS baseline_web_volume",
        )
        .withColumn("is_alert", F.coalesce(is_alert, F.lit(False)))
        .drop("earlier")
    )


def company_timeliness_review(
    fact: DataFrame, min_volume: int = COMPANY_MIN_VOLUME
) -> DataFrame:
    """Compare each company's yearly late response count with the count expected from its product mix.

    Only companies with at least ``min_volume`` complaints in the year are included. A ``late_ratio`` above 1
    means the company is late more often than the overall rate for the same products.
    """
    counts = checkpoint(
        count_responses(fact, YEAR, "company_name", "product").selectExpr(
            YEAR,
            "company_name",
            "product",
            VOLUME,
            "timely_response_denominator AS known_count",
            "timely_response_denominator - timely_response_count AS late_count",
        )
    )
    rates = counts.groupBy(YEAR, "product").agg(
        F.expr("try_divide(sum(late_count), sum(known_count)) AS late_rate")
    )
    return (
        counts.join(rates, [YEAR, "product"])
        .selectExpr("*", "known_count * late_rate AS expected_late_count")
        .groupBy(YEAR, "company_name")
        .agg(*map(total, (VOLUME, "known_count", "late_count", "expected_late_count")))
        .filter(F.col(VOLUME) >= min_volume)
        .withColumn("late_ratio", F.try_divide("late_count", "expected_late_count"))
    )


def review_sample(fact: DataFrame, size: int = 20, seed: str = "review:") -> DataFrame:
    """Return a stratified sample of up to ``size`` complaints per year, product and issue for manual review.

    Sampling is reproducible: it selects the IDs with the smallest SHA-256 hash of ``seed`` and ID. Each task
    keeps only its top ``size`` candidates per stratum, so a skewed stratum is never shuffled in full to one task.
    """
    stratum_cols = [YEAR, "product", "issue"]
    population = fact.select(*stratum_cols, "complaint_id").distinct()
    stratum_sizes = population.groupBy(stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    sample_hash = F.sha2(
        F.concat(F.lit(seed), F.col("complaint_id").cast("string")), 256
    )
    return (
        population.withColumn(
            "draw_no",
            F.row_number().over(Window.partitionBy(stratum_cols).orderBy(sample_hash)),
        )
        .filter(F.col("draw_no") <= size)
        .join(stratum_sizes, stratum_cols)
        .selectExpr(*stratum_cols, "draw_no", "complaint_id", "stratum_size")
    )
