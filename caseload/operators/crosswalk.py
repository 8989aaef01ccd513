"""Detect likely product renames and apply approved mappings. The marts themselves never merge labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.labels import UNKNOWN
from caseload.functions.measures import VOLUME, share_within, total
from caseload.operators.graphs import find_terminal_nodes
from caseload.operators.marts import YEAR, YEAR_SHARE, count_volume
from caseload.scratch import checkpoint


def find_crosswalk_candidates(fact: DataFrame) -> DataFrame:
    """Score pairs of earlier and later product labels that share issues as rename candidates.

    ``issue_overlap`` is 1 for identical issue distributions, and ``handover_days`` is near 0 if the later label
    starts when the earlier one ends. Complaints are aggregated to one row per product and issue before the self-join.
    """
    product_window = Window.partitionBy("product")
    issue_shares = (
        fact.filter(F.col("product") != UNKNOWN)
        .groupBy("product", "issue")
        .agg(
            F.count("*").alias(VOLUME),
            F.min("date_received").alias("first"),
            F.max("date_received").alias("last"),
        )
        .select(
            "product",
            "issue",
            share_within("product").alias("share"),
            F.min("first").over(product_window).alias("first_day"),
            F.max("last").over(product_window).alias("last_day"),
        )
    )
    issue_shares = checkpoint(issue_shares)
    earlier = issue_shares.toDF(
        "earlier_product", "issue", "earlier_share", "earlier_first", "earlier_last"
    )
    later = issue_shares.toDF(
        "later_product", "issue", "later_share", "later_first", "later_last"
    )
    return (
        earlier.join(later, "issue")
        .filter("later_first > earlier_first")
        .groupBy("earlier_product", "later_product")
        .agg(
            F.sum(F.least("earlier_share", "later_share")).alias("issue_overlap"),
            F.max(F.datediff("later_first", "earlier_last")).alias("handover_days"),
        )
    )


def get_approved_successors(crosswalk: DataFrame) -> DataFrame:
    """Return each product's approved successor with the latest effective date, breaking ties by name."""
    rank_window = Window.partitionBy("product").orderBy(
        F.desc_nulls_last("effective_date"), "successor_product"
    )
    return (
        crosswalk.filter("review_status = 'approved' AND product <> successor_product")
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .select("product", "successor_product")
    )


def bridged_product_workload(fact: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compute yearly volume and share after mapping each product label to its final successor.

    Labels whose successor chain contains a cycle are left unmapped, so yearly totals are preserved.
    """
    mapping = find_terminal_nodes(
        get_approved_successors(crosswalk).toDF("node", "target")
    ).toDF("product", "successor")
    return (
        count_volume(fact, YEAR, "product")
        .join(mapping, "product", "left")
        .groupBy(YEAR, F.coalesce("successor", "product").alias("bridged_product"))
        .agg(total(VOLUME), F.count("*").alias("label_count"))
        .withColumn(YEAR_SHARE, share_within(YEAR))
    )
