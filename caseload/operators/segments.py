"""Cluster companies by product mix so that each can be compared with its peers.

Runs k-means on each company's product shares. Company data stays distributed; only the centroids, a few
numbers per segment and product, are collected to the driver after each iteration.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.labels import UNKNOWN
from caseload.functions.measures import VOLUME, total
from caseload.operators.marts import count_volume
from caseload.scratch import checkpoint
from caseload.settings import COMPANY_MIN_VOLUME

# Sparse vector of shares by product; products with no complaints are omitted.
ProductMix = dict[str, float]

# Convergence threshold on centroid movement. Once it is met, no other centroid is closer to a company
# than its assigned one by more than twice this value.
_TOLERANCE = 4e-4


def compute_product_mixes(
    fact: DataFrame, min_volume: int = COMPANY_MIN_VOLUME
) -> DataFrame:
    """Return the volume and product ``mix`` of each known company with at least ``min_volume`` complaints."""
    volume_by_product = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("product", VOLUME)))
    )
    return (
        count_volume(
            fact.filter(F.col("company_name") != UNKNOWN), "company_name", "product"
        )
        .groupBy("company_name")
        .agg(total(VOLUME), volume_by_product.alias("mix"))
        .filter(F.col(VOLUME) >= min_volume)
        .withColumn(
            "mix",
            F.expr(f"transform_values(mix, (product, volume) -> volume / {VOLUME})"),
        )
    )


def company_workload_segments(
    fact: DataFrame, k: int = 6, min_volume: int = COMPANY_MIN_VOLUME
) -> DataFrame:
    """Cluster companies that meet ``min_volume`` into ``k`` segments, capped at the number of distinct mixes.

    Segments are numbered from 1, ordered by their first company name. ``centre_distance`` is the Euclidean
    distance to the unweighted mean of the segment's mixes.
    """
    companies = checkpoint(compute_product_mixes(fact, min_volume))
    centroids = _init_centroids(companies, [], k)
    if not centroids:
        return companies.selectExpr(
            "company_name", VOLUME, "0 AS segment", "0D AS centre_distance"
        )
    while True:
        assignments = _with_distances(companies, centroids).selectExpr(
            "company_name",
            VOLUME,
            "mix",
            "int(array_position(distances, array_min(distances))) - 1 AS cluster",
        )
        means, first_companies = _describe_clusters(assignments)
        if (
            len(means) == len(centroids)
            and max(map(_distance, means, centroids)) <= _TOLERANCE
        ):
            break
        centroids = _init_centroids(companies, means, len(centroids))

    segment_ids = F.lit(
        [sorted(first_companies).index(name) + 1 for name in first_companies]
    )
    return _with_distances(assignments, means).select(
        "company_name",
        VOLUME,
        F.get(segment_ids, "cluster").alias("segment"),
        F.get("distances", "cluster").alias("centre_distance"),
    )


def _distance(left: ProductMix, right: ProductMix) -> float:
    return math.hypot(
        *(left.get(product, 0) - right.get(product, 0) for product in left | right)
    )


def _with_distances(companies: DataFrame, centroids: list[ProductMix]) -> DataFrame:
    """Add the Euclidean ``distances`` from each company's mix to the centroids."""
    squared_diffs = "map_values(map_zip_with(mix, centre, (product, a, b) -> pow(nvl(a, 0) - nvl(b, 0), 2)))"
    distances = f"transform(centres, centre -> sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square)))"
    return companies.withColumn("centres", _centroids_literal(centroids)).withColumn(
        "distances", F.expr(distances)
    )


def _centroids_literal(centroids: list[ProductMix]) -> Column:
    return F.from_json(F.lit(json.dumps(centroids)), "array<map<string, double>>")


def _init_centroids(
    companies: DataFrame, centroids: list[ProductMix], k: int
) -> list[ProductMix]:
    """Extend ``centroids`` to at most ``k`` using k-means++, starting from the largest company's mix if empty.

    Each new centroid is a mix sampled with probability proportional to its squared distance from the nearest
    existing centroid. Sampling uses exponential variates derived from a hash of the company name, so it is
    deterministic.
    """
    centroids = centroids or [
        row["mix"] for row in companies.orderBy(F.desc(VOLUME), "company_name").take(1)
    ]
    while 0 < len(centroids) < k:
        exp_variate = f"-ln((pmod(xxhash64(company_name, {len(centroids)}), 1000000000) + 0.5D) / 1e9)"
        candidate = (
            _with_distances(companies, centroids)
            .selectExpr(
                "company_name",
                "mix",
                f"pow(array_min(distances), 2) / {exp_variate} AS odds",
            )
            .orderBy(F.desc("odds"), "company_name")
            .first()
        )
        if candidate["odds"] == 0:
            break
        centroids = [*centroids, candidate["mix"]]
    return centroids


def _describe_clusters(assignments: DataFrame) -> tuple[list[ProductMix], list[str]]:
    """Return the mean mix and the first company name of each non-empty cluster, in cluster order."""
    rows = (
        assignments.selectExpr(
            "cluster", "company_name", "posexplode(mix) AS (place, product, share)"
        )
        .groupBy("cluster", "product")
        .agg(
            F.expr("sum(share) AS shares"),
            F.expr("count_if(place = 0) AS size"),
            F.expr("min(company_name) AS name"),
        )
        .collect()
    )
    means, first_companies = [], []
    for cluster in sorted({row["cluster"] for row in rows}):
        cluster_rows = [row for row in rows if row["cluster"] == cluster]
        size = sum(row["size"] for row in cluster_rows)
        means.append({row["product"]: row["shares"] / size for row in cluster_rows})
        first_companies.append(min(row["name"] for row in cluster_rows))
    return means, first_companies
