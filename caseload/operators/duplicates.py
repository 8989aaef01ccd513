"""Two-step deduplication for a fact table that failed its uniqueness check.

Duplicate ids are found from the id column alone, so most rows never need to be grouped. The remaining rows
are aggregated rather than collected, so there is no limit on the number of rows per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.frames import join_lookup
from caseload.functions.measures import total
from caseload.operators.checks import check_unique
from caseload.scratch import checkpoint

KEPT = "kept"
CONTESTED = "contested"
DROPPED = "dropped"


def find_duplicate_ids(complaints: DataFrame) -> DataFrame:
    """Return each duplicated ``complaint_id`` with an ``is_repeated`` flag for marking matches in a join."""
    return checkpoint(
        check_unique(complaints, "complaint_id").selectExpr(
            "complaint_id", "true AS is_repeated"
        )
    )


def flag_duplicate_candidates(fact: DataFrame) -> DataFrame:
    """Add a ``disposition`` column: ``CONTESTED`` if the row's id is duplicated, otherwise ``KEPT``."""
    flagged = join_lookup(fact, find_duplicate_ids(fact), "complaint_id", "left")
    disposition_expr = f"if(is_repeated, '{CONTESTED}', '{KEPT}') AS disposition"
    return flagged.selectExpr(*fact.columns, "1L AS version_count", disposition_expr)


def resolve_duplicates(candidates: DataFrame) -> DataFrame:
    """Mark the most recently loaded row per id as kept and the rest as dropped.

    Ties are broken on the remaining columns, so the result is deterministic. For a kept row, ``version_count`` is
    the number of input rows with that id. For a dropped row, it is the number of identical copies dropped.
    """
    columns = candidates.drop("version_count").columns
    order_columns = [
        "loaded_at",
        *(name for name in columns if name not in ("complaint_id", "loaded_at")),
    ]
    latest = checkpoint(
        candidates.groupBy("complaint_id")
        .agg(F.max(F.struct(order_columns)).alias("latest"), total("version_count"))
        .select("complaint_id", "latest.*", "version_count")
    )
    dropped = (
        candidates.unionByName(latest.withColumn("version_count", F.lit(-1)))
        .groupBy(columns)
        .agg(total("version_count"))
        .filter("version_count > 0")
    )
    return dropped.withColumn("disposition", F.lit(DROPPED)).unionByName(
        latest.withColumn("disposition", F.lit(KEPT))
    )
