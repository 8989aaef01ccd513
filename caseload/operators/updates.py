"""Apply the publisher's change feed (late publications, revisions and withdrawals) to the models.

Only the latest update for each complaint is applied, ordered by publication time and then update id. Results
are therefore unaffected by out-of-order or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload import schemas
from caseload.frames import join_lookup, union_all
from caseload.functions.measures import COUNT_COLUMNS, VOLUME, fact_counts, total
from caseload.functions.parsing import is_id, parse_date, parse_id
from caseload.operators.marts import build_monthly_from_counts
from caseload.operators.staging import build_fact_from_landing
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow

IS_WITHDRAWAL = "change_type = 'withdraw'"
IS_PUBLICATION = "change_type = 'publish'"

# The update schema plus the parsed complaint id.
CHANGES_SCHEMA = {"complaint_id": "bigint"} | schemas.UPDATES

# The update columns needed to maintain the monthly mart.
MONTHLY_FIELDS = (
    "update_id",
    "published_at",
    "change_type",
    "complaint_id_raw",
    "date_received_raw",
    "timely_response_raw",
    "company_response_to_consumer_raw",
)


def parse_updates(updates: DataFrame) -> DataFrame:
    """Parse the id and received date, and flag updates that have the fields required by their change type."""
    parsed = {
        "complaint_id": parse_id("complaint_id_raw"),
        "date_received": parse_date("date_received_raw"),
    }
    return updates.withColumns(parsed).selectExpr(
        "*",
        f"complaint_id IS NOT NULL AND ({IS_WITHDRAWAL} OR date_received IS NOT NULL) AS is_valid_update",
    )


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a missing or invalid complaint id."""
    return updates.filter(~is_id("complaint_id_raw"))


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest update for each ``complaint_id``, using partial aggregation before the shuffle."""
    latest = F.expr(
        f"max_by(struct({', '.join(updates.columns)}), struct(published_at, update_id)) AS latest"
    )
    return (
        updates.filter(is_id("complaint_id_raw"))
        .groupBy(parse_id("complaint_id_raw").alias("complaint_id"))
        .agg(latest)
        .select("complaint_id", "latest.*")
    )


def filter_newer_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the changes that are newer than every change already applied to the same complaint."""
    applied_versions = applied.selectExpr(
        "complaint_id AS done_id", "struct(published_at, update_id) AS done_at"
    )
    is_stale = F.expr(
        "complaint_id = done_id AND struct(published_at, update_id) <= done_at"
    )
    return changes.join(applied_versions, is_stale, "left_anti")


def build_fact_from_updates(
    updates: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build fact rows by staging non-withdrawal updates like landing rows, with ``published_at`` as ``loaded_at``."""
    missing_columns = [
        name
        for name in schemas.RAW_FIELDS | schemas.RAW_AUDIT_FIELDS
        if name not in updates.columns
    ]
    landing = updates.filter(f"NOT {IS_WITHDRAWAL}").selectExpr(
        "*",
        *(f"string(NULL) AS {name}" for name in missing_columns),
        "published_at AS loaded_at",
    )
    return build_fact_from_landing(landing, window)


def get_replaced_rows(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the fact rows whose ``complaint_id`` appears in the stored ``changes``."""
    return join_lookup(
        fact, changes.select("complaint_id"), "complaint_id", "left_semi"
    )


def get_unchanged_rows(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the fact rows whose ``complaint_id`` does not appear in ``changes``."""
    return join_lookup(
        fact, changes.select("complaint_id"), "complaint_id", "left_anti"
    )


def update_monthly(
    monthly: DataFrame,
    fact: DataFrame,
    changes: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Incrementally update the monthly mart of ``fact``: subtract the replaced rows and add the new ones."""

    def compute_deltas(df: DataFrame, sign: str) -> DataFrame:
        by_month = df.groupBy("month_start").agg(*fact_counts())
        return by_month.selectExpr(
            "month_start", *(f"{sign}{name} AS {name}" for name in COUNT_COLUMNS)
        )

    replaced = get_replaced_rows(fact, changes)
    added = build_fact_from_updates(changes, window)
    signed_counts = [
        monthly.selectExpr("month_start", *COUNT_COLUMNS),
        compute_deltas(replaced, "-"),
        compute_deltas(added, "+"),
    ]
    net_counts = (
        union_all(signed_counts).groupBy("month_start").agg(*map(total, COUNT_COLUMNS))
    )
    return build_monthly_from_counts(net_counts.filter(f"{VOLUME} > 0"))


def compare_monthly(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the monthly mart. A month is restated if any of its counts changed."""
    counts_changed = " OR ".join(
        f"coalesce(old.{name}, 0) <> coalesce(new.{name}, 0)" for name in COUNT_COLUMNS
    )
    return (
        before.alias("old")
        .join(after.alias("new"), "month_start", "full")
        .selectExpr(
            "month_start",
            f"coalesce(old.{VOLUME}, 0) AS volume_before",
            f"coalesce(new.{VOLUME}, 0) AS volume_after",
            f"coalesce(new.{VOLUME}, 0) - coalesce(old.{VOLUME}, 0) AS volume_change",
            "old.timely_response_rate AS timely_rate_before",
            "new.timely_response_rate AS timely_rate_after",
            "new.month_over_month_volume_growth_rate AS growth_rate_after",
            "new.rolling_3_month_avg_complaint_volume AS rolling_avg_after",
            f"{counts_changed} AS is_restated",
        )
    )
