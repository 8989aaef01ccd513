"""Tests that compare approximations with exact results and evaluate fitted models on holdout data."""

import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caseload import schemas
from caseload.operators import sketches
from caseload.operators.forecast import forecast_product_volume
from caseload.operators.late_risk import score_late_risk
from caseload.operators.segments import company_workload_segments
from caseload.plans.risk import load_risk_model, train_risk_model
from caseload.queries import inputs, monitoring, predictions, profiles, updates
from caseload.queries.inputs_sql import as_date, as_label
from tests.support import make_fact_df, collect_rows, run_sql, collect_values

ORIGIN = date(2025, 10, 1)


def to_pandas(df, *columns):
    return pd.DataFrame(collect_rows(df, *columns), columns=columns or df.columns)


def test_distinct_estimates_are_within_five_percent(spark, any_tables):
    actual = {
        name: counts
        for name, *counts in profiles.approx_distinct_profile(
            spark, any_tables
        ).collect()
    }
    assert set(actual) == set(schemas.SOURCE)
    for name, (non_null_count, estimate) in actual.items():
        _, [exact] = run_sql(
            f"SELECT count({name}), count(DISTINCT {name}) FROM source_complaints",
            any_tables,
        )
        assert non_null_count == exact[0] and abs(estimate - exact[1]) <= max(
            2, 0.05 * exact[1]
        )


def test_distinct_estimates_for_high_cardinality_blank_and_null_columns(spark):
    df = spark.range(300_000, numPartitions=20).selectExpr(
        "string(id) AS many", "'' AS blank", "string(NULL) AS no"
    )
    actual = collect_rows(sketches.approx_distinct_profile(df, df.columns))
    assert actual == [
        ("blank", 300_000, 1),
        ("many", 300_000, pytest.approx(300_000, rel=0.02)),
        ("no", 0, 0),
    ]


def test_heavy_hitters_match_pairs_meeting_share_threshold(spark, any_tables):
    volumes = Counter(
        collect_rows(inputs.fact(spark, any_tables), "company_name", "issue")
    )
    total = volumes.total()
    expected = sorted(
        (*pair, volume, total)
        for pair, volume in volumes.items()
        if 500 * volume >= total
    )
    assert (
        collect_rows(monitoring.approx_heavy_company_issues(spark, any_tables))
        == expected
    )


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, any_tables):
    publications_sql = f"""SELECT DISTINCT update_id, {as_label("product_raw")} AS product,
        published_at::DATE - {as_date("date_received_raw")} AS lag
        FROM complaint_updates WHERE change_type = 'publish' AND lag IS NOT NULL"""
    _, exact = run_sql(
        f"SELECT product, list(lag ORDER BY lag) FROM ({publications_sql}) GROUP BY product",
        any_tables,
    )
    actual = collect_rows(updates.approx_publication_lag(spark, any_tables))
    for (product, lags), (name, count, *percentiles, max_lag) in zip(
        exact, actual, strict=True
    ):
        assert (name, count, max_lag) == (product, len(lags), lags[-1])
        for q, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert (
                value
                in lags[
                    max(math.floor((q - 0.005) * count) - 1, 0) : math.ceil(
                        (q + 0.005) * count
                    )
                ]
            )


def test_forecast_outperforms_yearly_mean_on_holdout_quarter(spark, sample_dir):
    holdout_pdf = to_pandas(
        predictions.forecast_product_volume(spark, sample_dir)
    ).dropna()
    errors = (
        holdout_pdf[["forecast_volume", "baseline_volume"]]
        .sub(holdout_pdf.actual_volume, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_volume <= 0.8 * errors.baseline_volume


@pytest.mark.parametrize(
    "volume",
    [
        "array(200, 460, 900)[int(id / 12)]",
        "array(200, 460, 900)[int(id / 12)] * array(1, 1, 1.3, 0.7)[int(id % 12 / 3)]",
        "10 * pow(1.25, id)",
        "if(id < 29, 0, if(id = 29, 3, 100 * id))",
    ],
    ids=["yearly steps", "steps and a season", "fast growth", "partial first month"],
)
def test_forecast_outperforms_yearly_mean_across_growth_patterns(spark, volume):
    fact_df = spark.range(36).selectExpr(
        "'Loan' AS product",
        "add_months(DATE '2023-01-01', id) AS month_start",
        f"explode(array_repeat(0, int({volume})))",
        *(
            f"1 AS {flag}"
            for flag in (
                "is_timely_response",
                "has_timely_response_status",
                "has_company_response",
            )
        ),
    )
    holdout_pdf = to_pandas(forecast_product_volume(fact_df, ORIGIN)).dropna()
    errors = (
        holdout_pdf[["forecast_volume", "baseline_volume"]]
        .sub(holdout_pdf.actual_volume, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_volume <= 0.2 * errors.baseline_volume


def test_forecast_covers_six_months_per_product_with_history(spark, any_tables):
    volumes = Counter(
        collect_rows(inputs.fact(spark, any_tables), "product", "month_start")
    )
    baseline_months = pd.date_range("2024-10-01", periods=12, freq="MS").date
    forecast_months = pd.date_range(ORIGIN, periods=6, freq="MS").date
    expected = [
        (
            product,
            month,
            volumes[product, month] if month.year == 2025 else None,
            sum(volumes[product, baseline_month] for baseline_month in baseline_months)
            / 12,
        )
        for product in sorted({product for product, month in volumes if month < ORIGIN})
        for month in forecast_months
    ]
    actual = collect_rows(predictions.forecast_product_volume(spark, any_tables))
    assert [row[:4] for row in actual] == expected
    assert all(0 <= row[4] < math.inf for row in actual)


def test_forecast_does_not_leak_future_data(spark, sample_dir):
    fact_df = inputs.fact(spark, sample_dir)
    with_future, without_future = (
        collect_rows(
            forecast_product_volume(history_df, ORIGIN),
            "product",
            "month_start",
            "forecast_volume",
        )
        for history_df in (fact_df, fact_df.where(F.col("date_received") < ORIGIN))
    )
    assert with_future == without_future


def roc_auc(is_late, scores):
    n_late = is_late.sum()
    return (scores.rank()[is_late == 1].sum() - n_late * (n_late + 1) / 2) / (
        n_late * (len(is_late) - n_late)
    )


def test_risk_model_holdout_auc_is_at_least_company_history_baseline(spark, sample_dir):
    train_df = inputs.fact(spark, sample_dir).where(
        "received_year < 2025 AND timely_response <> 'Unknown'"
    )
    history = to_pandas(
        train_df.selectExpr("company_name", "1 - is_timely_response AS late")
    )
    scored_pdf = to_pandas(predictions.late_response_risk(spark, sample_dir)).dropna()
    baseline = scored_pdf.company_name.map(
        history.groupby("company_name").late.mean()
    ).fillna(history.late.mean())
    assert roc_auc(scored_pdf.is_late, scored_pdf.late_probability) >= max(
        0.6, roc_auc(scored_pdf.is_late, baseline)
    )


def test_every_holdout_complaint_has_valid_probability(spark, any_tables):
    scored_pdf = to_pandas(predictions.late_response_risk(spark, any_tables))
    holdout_df = inputs.fact(spark, any_tables).where("received_year = 2025")
    assert list(scored_pdf.complaint_id) == collect_values(holdout_df, "complaint_id")
    assert scored_pdf.late_probability.between(0, 1).all()


def test_saved_model_scores_unseen_companies_without_label_leakage(spark, out):
    train_rows = [{"company": "Slow", "timely_response": "No"}] * 20 + [
        {"company": "Quick"}
    ] * 80
    train_risk_model(make_fact_df(spark, *train_rows, {"timely_response": "?"}), out)
    companies = ("Slow", "Quick", "New")
    test_rows = [
        {"company": name, "timely_response": label}
        for name in companies
        for label in ("Yes", "No")
    ]
    scored_df = score_late_risk(
        make_fact_df(spark, *test_rows), load_risk_model(spark, out)
    )
    (_, p_new), (_, p_quick), (_, p_slow) = sorted(
        set(collect_rows(scored_df, "company_name", "late_probability"))
    )
    assert p_quick < p_new < p_slow and p_new == pytest.approx(0.2, rel=0.5)


def assert_stable_segments(fact_df, segments_df, k=6, min_volume=100):
    complaints = to_pandas(
        fact_df.where("company_name <> 'Unknown'"), "company_name", "product"
    )
    volumes = pd.crosstab(complaints.company_name, complaints["product"])
    volumes = volumes[volumes.sum(axis=1) >= min_volume]
    actual = to_pandas(segments_df).set_index("company_name")
    assert actual.complaint_volume.to_dict() == volumes.sum(axis=1).to_dict()
    if volumes.empty:
        return
    product_shares = volumes.div(volumes.sum(axis=1), axis=0).loc[actual.index]
    assert list(actual.segment.unique()) == list(
        range(1, min(k, len(product_shares.drop_duplicates())) + 1)
    )
    centroids = product_shares.groupby(actual.segment).mean()
    distances = np.linalg.norm(
        product_shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(actual)), actual.segment - 1]
    assert np.allclose(assigned_distances, actual.centre_distance, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()


def test_companies_are_assigned_to_nearest_centroid(spark, any_tables):
    assert_stable_segments(
        inputs.fact(spark, any_tables),
        predictions.company_workload_segments(spark, any_tables),
    )


@pytest.mark.parametrize("products", ["a", "ab", "abcde"])
def test_segment_count_does_not_exceed_distinct_product_mixes(spark, products):
    rng = random.Random(4)
    complaints = [
        {"company": f"Firm {n}", "product": rng.choice(products)}
        for n in range(80)
        for _ in products
    ]
    fact_df = make_fact_df(spark, *complaints)
    assert_stable_segments(
        fact_df, company_workload_segments(fact_df, min_volume=1), min_volume=1
    )
