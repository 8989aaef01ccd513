"""Shares and ranks for high-cardinality groupings that do not fit in one task, such as companies per year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.measures import VOLUME, rank_within
from caseload.scratch import checkpoint


def add_share_and_rank(
    groups: DataFrame, within: Sequence[str], share: str, rank: str
) -> DataFrame:
    """Add each group's volume share and dense rank by volume, partitioned by the non-null ``within`` columns.

    Both depend only on a group's volume, so the window runs over the distinct volumes and the result is
    joined back. N complaints yield fewer than sqrt(2 N) distinct volumes regardless of the number of groups,
    so the result is small enough for adaptive query execution to broadcast.
    """
    groups = checkpoint(groups)
    partition_total = F.sum("level_volume").over(Window.partitionBy(*within))
    volume_lookup = (
        groups.groupBy(*within, VOLUME)
        .agg(F.sum(VOLUME).alias("level_volume"))
        .withColumns(
            {share: F.try_divide(VOLUME, partition_total), rank: rank_within(*within)}
        )
    )
    return groups.join(volume_lookup.drop("level_volume"), [*within, VOLUME])
