"""Deduplication of redelivered updates against an index of seen IDs. Cost scales with batch size, not history.

Each batch writes one sorted run of IDs. Runs are merged like carries in a binary counter: the run for batch 12
covers batches 9-12, and the run for batch 8 covers 1-8. After ``n`` batches, at most log2(n) + 1 runs are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.sources.tables import read_parquet

_INDEX_RUN_PATH = "_index/ids"
_IDS_SCHEMA = {"update_id": "bigint"}


def list_index_runs(batch_dirs: Sequence[str], after: int = 0) -> list[str]:
    """Return the paths of the index runs that cover ``batch_dirs``, skipping the first ``after`` batches."""
    run_paths, batch_number = [], len(batch_dirs)
    while batch_number > after:
        run_paths.append(f"{batch_dirs[batch_number - 1]}/{_INDEX_RUN_PATH}")
        batch_number &= batch_number - 1
    return run_paths


def deduplicate_updates(
    batch_df: DataFrame, previous_versions: Sequence[str]
) -> DataFrame:
    """Deduplicate the batch and drop updates whose ``update_id`` is already indexed in ``previous_versions``."""
    # Redeliveries are exact duplicates, and whole-row deduplication can use a hash aggregate without a sort.
    distinct_df = batch_df.distinct()
    if not previous_versions:
        return distinct_df
    seen_ids_df = read_parquet(
        batch_df.sparkSession, _IDS_SCHEMA, *list_index_runs(previous_versions)
    )
    return distinct_df.join(
        seen_ids_df.filter(_build_id_range_filter(batch_df)), "update_id", "left_anti"
    )


def write_index_run(
    new_updates_df: DataFrame, previous_versions: Sequence[str], version_dir: str
) -> None:
    """Write the next batch's sorted index run: the IDs in ``new_updates_df`` plus any earlier runs due to be merged."""
    runs_to_merge = list_index_runs(
        previous_versions, after=(len(previous_versions) + 1) & len(previous_versions)
    )
    ids_df = new_updates_df.select(*_IDS_SCHEMA).union(
        read_parquet(new_updates_df.sparkSession, _IDS_SCHEMA, *runs_to_merge)
    )
    ids_df.orderBy("update_id").write.parquet(f"{version_dir}/{_INDEX_RUN_PATH}")


def _build_id_range_filter(batch_df: DataFrame) -> str:
    """Build a range filter covering the batch's IDs, so Parquet predicate pushdown skips most of a sorted run.

    IDs increase over time, so they are bucketed by the log of their distance from the maximum ID. This gives at
    most 65 ranges, and an old redelivered update gets its own narrow range.
    """
    ids_df = batch_df.select(*_IDS_SCHEMA).dropna()
    max_id = ids_df.agg(F.max("update_id")).first()[0] or 0
    bucket = F.floor(F.log2(float(max_id) - F.col("update_id") + 1))
    ranges = (
        ids_df.groupBy(bucket).agg(F.min("update_id"), F.max("update_id")).collect()
    )
    return (
        " OR ".join(f"update_id BETWEEN {low}L AND {high}L" for _, low, high in ranges)
        or "false"
    )
