"""Approximate statistics with known error bounds, for exploring data that is too large to profile exactly.

Data quality checks never use these estimates: uniqueness and reconciliation are always exact.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload import schemas
from caseload.frames import create_literal_df, union_all
from caseload.functions.labels import standardize_label
from caseload.functions.measures import total
from caseload.functions.parsing import parse_date
from caseload.operators.updates import IS_PUBLICATION

# Merge sketches in two stages so that no single task receives one from every input partition.
_MERGE_GROUP = "spark_partition_id() % 256 AS merge_group"


def approx_distinct_profile(
    source: DataFrame, columns: Iterable[str] = schemas.SOURCE, precision_bits: int = 15
) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each raw column.

    Builds one HyperLogLog sketch per column in a single scan, without shuffling raw values. The standard error
    is about 1 / sqrt(2 ** ``precision_bits``), which is 0.6% by default.
    """
    columns = list(columns)
    # Hash the values first because the sketch ignores empty strings.
    hashes = [
        f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`)) AS `{name}`"
        for name in columns
    ]
    sketches = [
        F.expr(
            f"struct(count(`{name}`) AS filled, hll_sketch_agg(`{name}`, {precision_bits:d}) AS sketch) AS `{name}`"
        )
        for name in columns
    ]
    partial_sketches = (
        source.selectExpr(_MERGE_GROUP, *hashes)
        .groupBy("merge_group")
        .agg(*sketches)
        .unpivot(["merge_group"], None, "column_name", "part")
    )
    all_columns = create_literal_df(
        source.sparkSession, {"column_name": "string"}, zip(columns)
    )
    return (
        union_all([partial_sketches, all_columns])
        .groupBy("column_name")
        .agg(
            total("part.filled", "filled_count"),
            F.hll_sketch_estimate(F.hll_union_agg("part.sketch")).alias(
                "approx_distinct_count"
            ),
        )
    )


def approx_publication_lag(updates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum days from receipt to publication, by product.

    Indicates how incomplete recent months still are. The relative rank error is at most 1 / ``accuracy``.
    """
    lag = F.datediff(
        F.col("published_at").cast("date"), parse_date("date_received_raw")
    )
    return (
        updates.filter(IS_PUBLICATION)
        .select(
            "update_id",
            standardize_label("product_raw").alias("product"),
            lag.alias("lag"),
        )
        .filter("lag IS NOT NULL")
        .distinct()
        .groupBy("product")
        .agg(
            F.count("*").alias("published_count"),
            F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("percentiles"),
            F.max("lag").alias("max_lag_days"),
        )
        .selectExpr(
            "product",
            "published_count",
            *(
                f"percentiles[{index}] AS p{percentile}_lag_days"
                for index, percentile in enumerate((50, 90, 99))
            ),
            "max_lag_days",
        )
    )
