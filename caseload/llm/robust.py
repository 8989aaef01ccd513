"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's points whose covariance has the
smallest determinant. It is computed with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): fit,
select the nearest points, refit. Sorting a group's points would move them all to one task, so each step instead
aggregates their moments into narrow distance bins and selects the nearest subset from those bins.

Every covariance matrix is regularised with a diagonal term, as in Boudt et al. (2020). Without it, a feature that
is constant for most points would make the determinant zero and the distance of all other points infinite.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations_with_replacement
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.frames import join_lookup
from caseload.llm import arrays
from caseload.scratch import spill

MAX_STEPS = 30
# The fit has converged when no log determinant decreases by more than this.
_TOLERANCE = 0.02
_RINGS_PER_DOUBLING = 16
_REWEIGHTED_SHARE = 0.975
_ESTIMATES_TYPE = (
    "array<struct<center: array<double>, whitener: array<double>, log_det: double>>"
)


def fit_mcd(
    points: DataFrame, min_stddevs: Mapping[str, float], support_fraction: float = 0.75
) -> DataFrame:
    """Return one materialized row per integer ``group`` with its robust ``center``, ``whitener`` and ``log_det``.

    ``min_stddevs`` maps each feature column to its minimum standard deviation. Features must not contain nulls.
    ``points`` is scanned once per step, so it should be materialized. C-steps start from both the median and the
    mean, and the estimate with the smaller determinant is selected. Final reweighting steps refit on its inliers.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("The support must be at least a half and less than all")
    feature_cols = list(min_stddevs)
    cutoff = chi_square_quantile(_REWEIGHTED_SHARE, len(feature_cols))

    def get_support_weights(bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        preceding_counts = np.cumsum(counts) - counts
        return np.clip(
            (np.ceil(support_fraction * counts.sum()) - preceding_counts) / counts, 0, 1
        )

    def get_inlier_weights(bins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return bins == bins[0]

    models = spill(_initialize_estimates(points, min_stddevs), "estimates")
    distance_bin = F.floor(
        _RINGS_PER_DOUBLING * F.log2(squared_mahalanobis_distance(feature_cols) + 1e-3)
    )
    for _ in range(MAX_STEPS):
        models = _update_estimates(
            points,
            models,
            min_stddevs,
            distance_bin,
            get_support_weights,
            support_fraction,
        )
        if models.filter(F.col("gain") > _TOLERANCE).isEmpty():
            break
    models = models.withColumn("estimates", F.slice("estimates", 1, 1))
    is_outlier = (squared_mahalanobis_distance(feature_cols) > cutoff).cast("long")
    # Outliers inflate the raw covariance, so the first reweighting keeps too many points. A second pass corrects this.
    for _ in range(2):
        models = _update_estimates(
            points,
            models,
            min_stddevs,
            is_outlier,
            get_inlier_weights,
            _REWEIGHTED_SHARE,
        )
    return models.select("group", F.inline("estimates"))


def squared_mahalanobis_distance(columns: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance of ``columns``, using each row's ``center`` and ``whitener``."""
    components = (
        " + ".join(
            f"whitener[{axis * len(columns) + i}] * (`{columns[i]}` - center[{i}])"
            for i in range(axis + 1)
        )
        for axis in range(len(columns))
    )
    return F.expr(" + ".join(f"pow({component}, 2)" for component in components))


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_x = x / 2
    return sum(
        exp((dof / 2 + n) * log(half_x) - half_x - lgamma(dof / 2 + n + 1))
        for n in range(int(x) + 60)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile by bisection on the CDF."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _initialize_estimates(
    points: DataFrame, min_stddevs: Mapping[str, float]
) -> DataFrame:
    def build_sql(center_sql: str, variance_sql: str) -> str:
        scales = {
            name: f"1 / sqrt({variance_sql.format(name)} + {stddev**2}D)"
            for name, stddev in min_stddevs.items()
        }
        whitener = ", ".join(
            scales[row] if row == column else "0D"
            for row in min_stddevs
            for column in min_stddevs
        )
        centers = ", ".join(center_sql.format(name) for name in min_stddevs)
        return f"named_struct('center', array({centers}), 'whitener', array({whitener}), 'log_det', double('inf'))"

    # Round to limit the number of distinct values the exact median has to count.
    estimate_exprs = build_sql("median(rint(100 * `{}`)) / 100", "0"), build_sql(
        "avg(`{}`)", "var_pop(`{}`)"
    )
    return points.groupBy("group").agg(
        F.expr(f"array({', '.join(estimate_exprs)})").alias("estimates")
    )


def _update_estimates(
    points: DataFrame,
    models: DataFrame,
    min_stddevs: Mapping[str, float],
    distance_bin: Column,
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    fraction: float,
) -> DataFrame:
    """Refit on the bins ``weight_fn`` selects (about ``fraction`` of the points), ordering estimates by ``log_det``."""
    feature_cols = list(min_stddevs)
    n_features = len(min_stddevs)
    ridge = np.diag(np.square(list(min_stddevs.values())))
    # Truncating a normal distribution to its central fraction shrinks its covariance by this factor.
    consistency_factor = fraction / chi_square_cdf(
        chi_square_quantile(fraction, n_features), n_features + 2
    )

    def fit_group(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("ring")
        start_ids, bin_ids, prev_log_dets = (
            bins[name].to_numpy() for name in ("start", "ring", "log_det")
        )
        moments = np.stack(bins["moments"].to_numpy())
        fits, gain = [], 0.0
        for mask in (start_ids == start_id for start_id in np.unique(start_ids)):
            totals = weight_fn(bin_ids[mask], moments[mask, 0]) @ moments[mask]
            center = totals[1 : n_features + 1] / totals[0]
            products = np.zeros((n_features, n_features))
            products[np.triu_indices(n_features)] = totals[n_features + 1 :] / totals[0]
            covariance = products + np.triu(products, 1).T - np.outer(center, center)
            cholesky_factor = np.linalg.cholesky(
                consistency_factor * covariance + ridge
            )
            log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
            fits.append((center, np.linalg.inv(cholesky_factor).ravel(), log_det))
            gain = max(gain, prev_log_dets[mask][0] - log_det)
        centers, whiteners, log_dets = zip(*sorted(fits, key=lambda fit: fit[-1]))
        estimates = arrays.to_lists(
            np.array([0, len(fits)]),
            center=centers,
            whitener=whiteners,
            log_det=log_dets,
        )
        return pa.table(
            {"group": bins["group"][:1], "estimates": estimates, "gain": [gain]}
        )

    terms = ["1D", *(f"`{name}`" for name in feature_cols)]
    terms += [
        f"`{first}` * `{second}`"
        for first, second in combinations_with_replacement(feature_cols, 2)
    ]
    bins_df = (
        join_lookup(points, models.select("group", "estimates"), "group")
        .select(
            "group", *feature_cols, F.posexplode("estimates").alias("start", "estimate")
        )
        .select("group", *feature_cols, "start", "estimate.*")
        .groupBy("group", "start", "log_det", distance_bin.alias("ring"))
        .agg(
            F.expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias(
                "moments"
            )
        )
    )
    fits_df = bins_df.groupBy("group").applyInArrow(
        fit_group, f"group long, estimates {_ESTIMATES_TYPE}, gain double"
    )
    return spill(fits_df, "estimates")
