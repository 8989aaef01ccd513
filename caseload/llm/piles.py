"""Handle skew from exact duplicate rows, which hash partitioning on their content cannot distribute.

Duplicates are collapsed to a count before the shuffle and expanded afterwards, with an index on each copy. Unlike a
random salt, these indices are deterministic across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_copies(
    counts_df: DataFrame, key: str, chunk_size: Column, num_partitions: int
) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index.

    Rows are expanded in chunks of ``chunk_size`` copies, spread over ``num_partitions`` by ``key`` and chunk start.
    """
    first_copy = F.col("first_copy")
    last_copy = F.col("copies") - 1
    chunks_df = counts_df.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(0), last_copy, chunk_size))
    )
    copy_index = F.explode(
        F.sequence(first_copy, F.least(first_copy + chunk_size - 1, last_copy))
    )
    return (
        chunks_df.repartition(num_partitions, key, first_copy)
        .withColumn("copy", copy_index)
        .drop("first_copy")
    )
