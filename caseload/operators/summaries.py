"""Six summaries computed directly from the prepared extract, for use without a warehouse.

``complaint_count`` counts distinct id strings, except in the state summary, where it counts rows.
Percentages use a 0-100 scale and are rounded to two decimals. Distinct counts shuffle on both the group key
and the id, so a skewed group is spread across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.frames import fits_broadcast
from caseload.functions.measures import rounded_percent, total
from caseload.operators.duplicates import find_duplicate_ids


def flag_duplicates(prepared: DataFrame) -> DataFrame:
    """Add ``is_repeated``: true for rows with a duplicate id, null otherwise.

    Summaries can then use a plain count for unique ids and shuffle only the duplicates, so the full set of ids is
    shuffled once rather than once per summary. Returns the input unchanged if there are too many duplicate ids
    to broadcast.
    """
    duplicate_ids = find_duplicate_ids(prepared)
    if not fits_broadcast(duplicate_ids):
        return prepared
    return prepared.join(F.broadcast(duplicate_ids), "complaint_id", "left")


def _complaint_count(prepared: DataFrame) -> Column:
    if "is_repeated" in prepared.columns:
        unique_id = "if(is_repeated, NULL, complaint_id)"
        duplicate_id = "if(is_repeated, complaint_id, NULL)"
        return F.expr(
            f"count({unique_id}) + count(DISTINCT {duplicate_id}) AS complaint_count"
        )
    return F.expr("count(DISTINCT complaint_id) AS complaint_count")


def summary_monthly(prepared: DataFrame) -> DataFrame:
    """Count complaints per month."""
    return prepared.groupBy("month_start", "year").agg(_complaint_count(prepared))


def summary_product(prepared: DataFrame) -> DataFrame:
    """Count complaints per product, with their percentage of the total. An id under two products counts in both."""
    counts = prepared.rollup("product").agg(
        _complaint_count(prepared), F.grouping("product").alias("is_total")
    )
    return (
        counts.withColumn(
            "all_complaints", F.max("complaint_count").over(Window.partitionBy())
        )
        .filter("is_total = 0")
        .select(
            "product",
            "complaint_count",
            rounded_percent("complaint_count", "all_complaints").alias("share_pct"),
        )
    )


def summary_issue(prepared: DataFrame) -> DataFrame:
    """Count complaints per product and issue."""
    return prepared.groupBy("product", "issue").agg(_complaint_count(prepared))


def summary_response(prepared: DataFrame) -> DataFrame:
    """Compute response coverage and the timely response percentage per year.

    Despite its name, ``known_public_response_count`` counts known responses to the consumer. It counts rows
    while its denominator counts distinct ids, so duplicate ids can push coverage above 100%.
    """
    counts = prepared.groupBy("year").agg(
        _complaint_count(prepared),
        total("has_company_response", "known_public_response_count"),
        F.expr("count_if(timely_response_flag = 'Yes') AS timely_yes_count"),
        F.expr("count_if(timely_response_flag IN ('Yes', 'No')) AS timely_known_count"),
    )
    return counts.select(
        "year",
        "complaint_count",
        "known_public_response_count",
        rounded_percent("known_public_response_count", "complaint_count").alias(
            "response_coverage_pct"
        ),
        "timely_yes_count",
        "timely_known_count",
        rounded_percent("timely_yes_count", "timely_known_count").alias(
            "timely_response_rate_pct"
        ),
    )


def summary_channel(prepared: DataFrame) -> DataFrame:
    """Count complaints per year and submission channel."""
    return prepared.groupBy("year", "submitted_via").agg(_complaint_count(prepared))


def summary_state(prepared: DataFrame) -> DataFrame:
    """Count rows per state, without standardizing the extract's state values."""
    return prepared.groupBy("state").agg(F.count("*").alias("complaint_count"))


def summarize(prepared: DataFrame) -> dict[str, DataFrame]:
    """Build all six summaries, keyed by output file name."""
    flagged = flag_duplicates(prepared)
    return {
        "monthly_volume": summary_monthly(flagged),
        "product_summary": summary_product(flagged),
        "issue_summary": summary_issue(flagged),
        "response_performance": summary_response(flagged),
        "channel_mix": summary_channel(flagged),
        "state_summary": summary_state(prepared),
    }
