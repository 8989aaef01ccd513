"""DataFrame helpers for literal rows, unions, combining aggregates, and joining lookups of unknown size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.schemas import Schema, to_ddl
from caseload.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20
HOT_KEY_ROWS = 2_000_000
_BYTES_PER_VALUE = 16


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence[Any]] = ()
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow so that no Python workers are needed."""
    rows = list(rows)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # Union as a balanced tree so Spark does not reanalyze the first inputs for every additional one.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def cross_join_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row. Column names must be unique across the inputs."""
    union_df = union_all(aggregate_dfs)
    return union_df.selectExpr(
        [f"max(`{name}`) AS `{name}`" for name in union_df.columns]
    )


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Scan a stored or checkpointed lookup and return whether it fits within ``MAX_BROADCAST_BYTES``."""
    size_exprs = [f"{_BYTES_PER_VALUE * len(lookup_df.columns)}L"]
    for name, dtype in lookup_df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0)")
    size_bytes = lookup_df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return size_bytes <= MAX_BROADCAST_BYTES


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a materialized lookup with one row per join key.

    The lookup is broadcast if its measured size is small enough; AQE would only detect this after shuffling
    ``rows``. Otherwise a sort-merge join is used, with each hot key salted in proportion to its row count.
    ``how`` must be inner or one of the left join types.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)

    # N rows have fewer than N / HOT_KEY_ROWS hot keys, so the hot keys can always be broadcast.
    counts_df = rows.groupBy(key).count().filter(f"count > {HOT_KEY_ROWS}")
    hot_keys_df = F.broadcast(
        checkpoint(
            counts_df.selectExpr(
                f"`{key}`", f"int(ceil(count / {HOT_KEY_ROWS})) AS salts"
            )
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys_df, key, "left")
            .withColumn("salt", F.expr(salt_expr))
            .drop("salts")
        )

    # Salting by input partition ID distributes even identical rows and is stable across task retries.
    salted_df = add_salt(rows, "spark_partition_id() % nvl(salts, 1)")
    replicated_lookup_df = add_salt(
        lookup_df, "explode(sequence(0, nvl(salts, 1) - 1))"
    )
    # Force a sort-merge join: the planner could underestimate the lookup's size and still broadcast it.
    return salted_df.join(replicated_lookup_df.hint("merge"), [key, "salt"], how).drop(
        "salt"
    )
