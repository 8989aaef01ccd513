"""Incremental updates to the fact table and monthly mart from the update feed, between full rebuilds.

Each merge creates an incremental version of the fact table containing the rewritten month partitions and the
applied updates. Unaffected partitions are left in place.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.frames import join_lookup
from caseload.layouts import MARTS
from caseload.names import MONTHLY_MART
from caseload.operators import updates as feed
from caseload.scratch import spill, temporary_spills
from caseload.session import run_concurrently
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow
from caseload.sources import versions
from caseload.sources.fact_table import (
    read_fact,
    overwrite_month_partitions,
    read_stored_window,
    write_fact,
)
from caseload.sources.tables import publish_table, read_parquet, write_parquet

APPLIED_UPDATES = "applied_updates"
REJECTED_UPDATES = "rejected_updates"


def publish_fact(
    fact: DataFrame, target: str, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Publish the fact table for ``window`` at ``target``, replacing any previous version and its merges."""
    with versions.new_version(fact.sparkSession, target) as version_dir:
        return write_fact(fact, version_dir, window)


def merge_updates(updates: DataFrame, target: str) -> DataFrame:
    """Apply upserts and deletes to the fact table at ``target`` and return the merged table.

    An update replaces all rows for its complaint unless a newer one has already been applied. Merges are therefore
    idempotent, and the feed can be applied in full or in batches, in any order. Updates without a valid ID are
    quarantined. The merge always uses the analysis window stored with the fact table.
    """
    spark = updates.sparkSession
    fact = read_fact(spark, target)
    applied_paths = [
        f"{version}/{APPLIED_UPDATES}"
        for version in versions.require_live_versions(spark, target)[1:]
    ]
    changes = feed.get_latest_changes(updates)
    with temporary_spills(spark) as temp_spill, versions.new_version(
        spark, target, incremental=True
    ) as version_dir:
        if applied_paths:
            # Semi-join first so that only the applied updates for these complaints are shuffled.
            changes, applied = temp_spill(changes, "changes"), read_parquet(
                spark, feed.CHANGES_SCHEMA, *applied_paths
            )
            applied = join_lookup(
                applied, changes.select("complaint_id"), "complaint_id", "left_semi"
            )
            changes = feed.filter_newer_changes(changes, applied)
        update_logs = {
            APPLIED_UPDATES: changes,
            REJECTED_UPDATES: feed.get_invalid_updates(updates),
        }
        write_tasks = {
            name: partial(write_parquet, df, f"{version_dir}/{name}")
            for name, df in update_logs.items()
        }
        changes = run_concurrently(spark, write_tasks)[APPLIED_UPDATES]
        upserts_df = feed.build_fact_from_updates(
            changes, read_stored_window(spark, target)
        )
        affected_df = feed.get_replaced_rows(fact, changes).unionByName(upserts_df)
        months = [
            month for (month,) in affected_df.select("month_start").distinct().collect()
        ]
        unchanged_df = feed.get_unchanged_rows(
            fact.filter(F.col("month_start").isin(months)), changes
        )
        overwrite_month_partitions(
            unchanged_df.unionByName(upserts_df), months, target, version_dir
        )
    return read_fact(spark, target)


def restate_monthly(
    monthly: DataFrame,
    fact: DataFrame,
    updates: DataFrame,
    target: str,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Publish the monthly mart with the updates applied and return a comparison with the previous version.

    ``monthly`` is the mart derived from ``fact`` in the last full build, and ``updates`` is the entire feed since
    then. Changes are always applied to that baseline, never to a restatement, so reruns cannot double-count them.
    """
    spark = fact.sparkSession
    published_dir = versions.find_current(spark, target)
    previous_df = (
        read_parquet(spark, MARTS[MONTHLY_MART].schema, published_dir)
        if published_dir
        else monthly
    )
    changes = spill(
        feed.get_latest_changes(updates.selectExpr(*feed.MONTHLY_FIELDS)), "changes"
    )
    return feed.compare_monthly(
        previous_df,
        publish_table(feed.update_monthly(monthly, fact, changes, window), target),
    )
