"""Tests for marts, analyses, summaries and rollups, using inputs small enough to verify by hand."""

from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caseload import frames
from caseload.frames import create_literal_df
from caseload.functions.measures import (
    VOLUME,
    volume_growth_rate,
    prior_volume,
    rounded_percent,
)
from caseload.layouts import MARTS, SUMMARIES
from caseload.operators import (
    analysis,
    marts,
    monitoring,
    rollups,
    selections,
    summaries,
)
from caseload.operators.preparation import prepare_complaints
from caseload.settings import AnalysisWindow
from caseload.sources.states import us_state_names
from tests.support import make_fact_df, collect_rows, make_source_df, collect_values


def make_unfiltered_selection(spark):
    return create_literal_df(
        spark, selections.SELECTIONS_SCHEMA, [(1, None, None, None, None)]
    )


def test_trend_skips_empty_months(spark):
    volumes = {"2024-01-05": 10, "2024-02-05": 20, "2024-04-05": 60}
    fact_df = make_fact_df(
        spark, *({"date_received": day} for day in Counter(volumes).elements())
    )
    assert [row[-4:] for row in collect_rows(marts.monthly_operations(fact_df))] == [
        (None, None, None, 10.0),
        (10, 10, 1.0, 15.0),
        (20, 40, 2.0, 30.0),
    ]
    assert collect_values(
        marts.monthly_operations(fact_df, periods=2),
        "rolling_2_month_avg_complaint_volume",
    ) == [10, 15, 40]


def test_unknown_timely_status_is_excluded_from_denominator(spark):
    responses = [("Loan", "Yes"), ("Loan", "No"), ("Loan", "?"), ("Card", "?")]
    mart_df = marts.product_workload(
        make_fact_df(
            spark, *({"product": p, "timely_response": t} for p, t in responses)
        )
    )
    assert collect_rows(
        mart_df, "product", "timely_response_denominator", "timely_response_rate"
    ) == [
        ("Card", 0, None),
        ("Loan", 2, 0.5),
    ]


def test_volume_rankings_use_dense_rank(spark):
    fact_df = make_fact_df(
        spark, *({"company": name, "product": name} for name in "aaaaabbbbbccc")
    )
    assert collect_values(
        marts.product_workload(fact_df), "product_volume_rank_in_year"
    ) == [1, 1, 2]
    assert collect_values(
        marts.company_concentration(fact_df), "company_volume_rank_in_year"
    ) == [1, 1, 2]


def test_company_share_metrics_use_different_denominators(spark):
    volumes = Counter(
        {("A", "Loan"): 60, ("A", "Card"): 60, ("B", "Loan"): 100, ("C", "Loan"): 99}
    )
    fact_df = make_fact_df(
        spark,
        *(
            {"company": company, "product": product}
            for company, product in volumes.elements()
        ),
    )
    mart_df = marts.company_concentration(fact_df)

    assert collect_rows(
        mart_df, "company_name", "complaint_share_of_year", "volume_threshold_band"
    ) == [
        *[("A", 60 / 319, "Below 100 complaints")] * 2,
        ("B", 100 / 319, "100+ complaints"),
        ("C", 99 / 319, "Below 100 complaints"),
    ]
    ranking_df = analysis.company_ranking(fact_df)
    assert collect_rows(ranking_df, "company_name", "complaint_share_of_year") == [
        ("A", 120 / 220),
        ("B", 100 / 220),
    ]
    selected_df = selections.selected_company_share(
        mart_df, make_unfiltered_selection(spark)
    )
    assert collect_rows(selected_df, "company_name", "company_share") == [("B", 1.0)]


def test_issue_band_bounds_are_inclusive(spark):
    volumes = Counter(a=999, b=1_000, c=9_999, d=10_000)
    bands_df = analysis.issue_bands(
        make_fact_df(
            spark, *({"issue": issue} for issue in volumes.elements())
        ).repartition(2)
    )
    assert [
        band.partition("-")[0]
        for _, band in collect_rows(bands_df, "issue", "volume_band")
    ] == [*("Low", "Moderate", "Moderate", "High")]


def test_percentages_round_half_up_exactly(spark):
    cases = {
        (7_578_201, 9_363_711): 80.93,
        (1_185_951, 1_185_973): 100.0,
        (201, 20_000): 1.01,
        (1, 0): None,
    }
    pairs_df = create_literal_df(spark, {"part": "bigint", "whole": "bigint"}, cases)
    assert {
        (p, w): pct
        for p, w, pct in pairs_df.select(
            "*", rounded_percent("part", "whole")
        ).collect()
    } == cases


def test_growth_rate_handles_large_volumes(spark):
    yearly_df = create_literal_df(
        spark,
        {"year": "int", VOLUME: "bigint"},
        enumerate((1_185_973, 2_734_308, 5_443_430)),
    )
    growth_rows = collect_rows(
        yearly_df.select("year", volume_growth_rate(prior_volume("year")))
    )
    assert [rate and round(rate, 4) for _, rate in growth_rows] == [
        None,
        1.3055,
        0.9908,
    ]


def test_share_is_percentage_in_summary_and_fraction_in_rollup(spark):
    rows = [
        {"product": product, "complaint_id": str(i)} for i, product in enumerate("abbb")
    ]
    assert collect_values(
        summaries.summary_product(prepare_complaints(make_source_df(spark, *rows))),
        "share_pct",
    ) == [25.0, 75.0]
    assert collect_values(
        rollups.rollup_product(marts.product_workload(make_fact_df(spark, *rows))),
        "share_pct",
    ) == [0.25, 0.75]


@pytest.mark.parametrize("broadcast_limit", [-1, frames.MAX_BROADCAST_BYTES])
def test_summaries_count_distinct_ids_but_state_summary_counts_rows(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_limit)
    tables = summaries.summarize(prepare_complaints(make_source_df(spark, {}, {})))
    assert {name: table.dtypes for name, table in tables.items()} == {
        name: list(layout.schema.items()) for name, layout in SUMMARIES.items()
    }
    counts = {
        name: collect_values(table, "complaint_count") for name, table in tables.items()
    }
    assert counts == dict.fromkeys(SUMMARIES, [1]) | {"state_summary": [2]}
    assert collect_values(tables["response_performance"], "response_coverage_pct") == [
        200.0
    ]


def test_state_name_lookup_falls_back_to_code_or_unknown(spark):
    codes_df = create_literal_df(
        spark, {"code": "string"}, zip(["tx\t", "AE", " ", None])
    )
    states_df = rollups.add_state_names(codes_df, "code", us_state_names(spark))
    assert collect_values(states_df, "state") == ["AE", "Texas", "Unknown", "Unknown"]


def test_kpis_are_ratios_of_sums_and_not_means_of_rates(spark):
    fact_df = make_fact_df(
        spark, {"date_received": "2024-01-01", "timely_response": "No"}, {}, {}, {}
    )
    assert collect_rows(rollups.kpi_totals(marts.monthly_operations(fact_df))) == [
        (4, 3, 4, 0.75, 4, 1.0)
    ]


def test_outcome_share_excludes_unknown_outcomes(spark):
    outcomes = ("Closed with explanation", "Refund", "Refund", "Refund", None)
    fact_df = make_fact_df(
        spark, *({"company_response_to_consumer": outcome} for outcome in outcomes)
    )
    assert collect_rows(analysis.outcome_share(fact_df)) == [(4, 1, 0.25)]
    assert collect_rows(analysis.outcome_share(fact_df, "Refund", by=["product"])) == [
        ("Loan", 4, 3, 0.75)
    ]


def test_channel_ranking_is_sorted_by_volume_then_name(spark):
    fact_df = make_fact_df(
        spark,
        *({"submitted_via": channel} for channel in ("Post", "Web", "Web", "Fax")),
    )
    assert [
        row["submitted_via"] for row in analysis.channel_ranking(fact_df).collect()
    ] == ["Web", "Fax", "Post"]


def test_filters_apply_only_to_relevant_marts_without_recomputing_metrics(spark):
    fact_df = make_fact_df(
        spark,
        {"date_received": "2024-12-01"},
        *({"date_received": "2025-01-01", "state": s} for s in "AB"),
    )
    sliced_marts = selections.slice_marts(
        marts.build_workload_marts(fact_df),
        years=[2025],
        states=["A"],
        channels=["Fax"],
    )
    assert collect_values(
        sliced_marts["mart_monthly_operations"], "month_over_month_volume_growth_rate"
    ) == [1.0]
    assert collect_rows(
        sliced_marts["mart_state_workload"], "state_code", "complaint_share_of_year"
    ) == [("A", 0.5)]
    assert collect_values(sliced_marts["mart_product_workload"], VOLUME) == [2]
    assert sliced_marts["mart_channel_mix"].isEmpty()


def test_pareto_cutoff_is_exact_and_includes_ties(spark):
    def get_top_issues(issues):
        pareto_df = monitoring.issue_pareto(
            make_fact_df(spark, *({"issue": issue} for issue in issues))
        )
        return collect_values(pareto_df.filter("drives_workload"), "issue")

    assert get_top_issues("aaaaaaaabc") == ["a"]
    assert get_top_issues("aaaaaaabcd") == ["a", "b", "c", "d"]


def test_day_without_web_complaints_triggers_alert(spark):
    window = AnalysisWindow(date(2024, 1, 1), date(2024, 2, 20))
    outage_date = date(2024, 2, 6)
    days = [window.start + timedelta(offset) for offset in range(window.day_count)]
    fact_df = make_fact_df(
        spark, *({"date_received": str(day)} for day in days * 10 if day != outage_date)
    )
    assert collect_values(
        monitoring.web_intake_health(fact_df, window).filter("is_alert"), "date_day"
    ) == [outage_date]


complaints = st.fixed_dictionaries(
    {
        "date_received": st.dates(date(2023, 1, 1), date(2025, 12, 31)).map(str),
        "timely_response": st.sampled_from(["Yes", "no", None]),
        **dict.fromkeys(
            ["product", "issue", "company", "state", "submitted_via"],
            st.sampled_from([None, *"abc"]),
        ),
    }
)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(complaints, min_size=20, max_size=60), st.integers(1, 5))
def test_marts_reconcile_regardless_of_build_method_and_partitioning(
    spark, rows, num_partitions
):
    fact_df = make_fact_df(spark, *rows)
    for name, mart_df in marts.build_workload_marts(
        fact_df.repartition(num_partitions)
    ).items():
        assert mart_df.dtypes == list(MARTS[name].schema.items())
        mart_rows = collect_rows(mart_df)
        assert mart_rows == collect_rows(marts.WORKLOAD_MARTS[name](fact_df))
        assert sum(row[mart_df.columns.index(VOLUME)] for row in mart_rows) == len(rows)
