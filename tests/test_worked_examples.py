"""Test reviews and drill-downs on small complaint datasets against hand-calculated results."""

from datetime import date
from hashlib import sha256

import pytest

from caseload import schemas
from caseload.frames import create_literal_df
from caseload.operators import analysis, crosswalk, marts, monitoring, selections
from caseload.sources.downloads import validate_download_files
from caseload.streaming import intake
from tests.support import (
    csv_lines,
    make_fact_df,
    records,
    collect_rows,
    source_row,
    update_row,
    write_parquet_file,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
APRIL = date(2024, 4, 1)


@pytest.fixture(scope="module")
def complaints(spark):
    """Return a fact DataFrame with eight loan and two card complaints across January, February and April."""
    counts = [
        (JANUARY, "Loan", "Fees", 2),
        (JANUARY, "Loan", "Fraud", 1),
        (FEBRUARY, "Loan", "Fees", 1),
        (FEBRUARY, "Loan", "Fraud", 3),
        (FEBRUARY, "Card", "Fees", 1),
        (APRIL, "Loan", "Fraud", 1),
        (APRIL, "Card", "Unknown", 1),
    ]
    rows = [
        {"date_received": str(day), "product": product, "issue": issue}
        for day, product, issue, count in counts
        for _ in range(count)
    ]
    return make_fact_df(spark, *rows)


@pytest.fixture(scope="module")
def saved_filters(spark):
    rows = [
        (1, [], None, [], []),
        (2, [2024], ["Card", "Card"], [], []),
        (3, [2023], [], [], []),
    ]
    return create_literal_df(spark, selections.SELECTIONS_SCHEMA, rows)


def test_issue_drilldown_computes_subtotals_and_shares(complaints):
    assert collect_rows(
        analysis.issue_drilldown(complaints, ["product", "issue"]).drop("received_year")
    ) == [
        ("Card", "", 1, 2, 0.2),
        ("Card", "Fees", 2, 1, 0.5),
        ("Card", "Unknown", 2, 1, 0.5),
        ("Loan", "", 1, 8, 0.8),
        ("Loan", "Fees", 2, 3, 0.375),
        ("Loan", "Fraud", 2, 5, 0.625),
    ]


def test_prior_issue_rank_is_null_after_missing_month(complaints):
    assert collect_rows(
        monitoring.monthly_issue_ranks(complaints)
        .filter("product = 'Loan'")
        .drop("product")
    ) == [
        (JANUARY, "Fees", 2, 1, None, None),
        (JANUARY, "Fraud", 1, 2, None, None),
        (FEBRUARY, "Fees", 1, 2, 1, -1),
        (FEBRUARY, "Fraud", 3, 1, 2, 1),
        (APRIL, "Fraud", 1, 1, None, None),
    ]


def test_capacity_review_skips_missing_month(complaints):
    review_df = (
        monitoring.product_capacity_review(complaints)
        .filter("product = 'Loan'")
        .drop("product")
    )
    assert [row[1:] for row in collect_rows(review_df)] == [
        (3, 1, None, None, 3),
        (4, 0.8, 1, pytest.approx(1 / 3), 3.5),
        (1, 0.5, -3, -0.75, pytest.approx(8 / 3)),
    ]


def test_company_timeliness_is_benchmarked_against_overall_product_rates(spark):
    responses = [
        ("Acme", "Loan", "No"),
        ("Acme", "Loan", "Yes"),
        ("Acme", "Card", "Yes"),
        ("Acme", "Card", "?"),
    ]
    responses += [
        ("Bolt", "Loan", "Yes"),
        ("Bolt", "Loan", "Yes"),
        ("Bolt", "Card", "No"),
    ]
    responses += [("Acme", "Lease", "No")]
    fact_df = make_fact_df(
        spark,
        *(
            dict(zip(("company", "product", "timely_response"), row))
            for row in responses
        ),
    )
    # Late response rates across all companies are 25% for loans, 50% for cards and 100% for leases.
    expected_late = 2 / 4 + 1 / 2 + 1
    assert collect_rows(
        monitoring.company_timeliness_review(fact_df, min_volume=4)
    ) == [(2024, "Acme", 5, 4, 2, expected_late, 1)]


def test_unknown_label_coverage(spark):
    fact_df = make_fact_df(
        spark,
        {"state": "unknown", "issue": "unknown"},
        {"state": " ", "timely_response": "?"},
        {},
        {},
    )
    coverage_df = monitoring.unknown_label_coverage(fact_df).drop("month_start")
    assert coverage_df.count() == 10
    assert collect_rows(coverage_df.filter("unknown_count > 0")) == [
        ("state", 4, 2, 0.5),
        ("timely_response", 4, 1, 0.25),
    ]


def test_find_crosswalk_candidates(complaints):
    # Fees make up 3/8 of loan and 1/2 of card complaints; the first card complaint is 60 days before the last loan one.
    assert collect_rows(crosswalk.find_crosswalk_candidates(complaints)) == [
        ("Loan", "Card", 0.375, -60)
    ]


def test_review_sample_selects_distinct_ids_with_lowest_hashes(spark):
    fact_df = make_fact_df(
        spark,
        *({"complaint_id": raw_id} for raw_id in ["01", "1.0", "2", "3", "4", "5"]),
    )
    first_id, second_id, *_ = sorted(
        range(1, 6),
        key=lambda complaint_id: sha256(f"review:{complaint_id}".encode()).hexdigest(),
    )
    sampled_rows = collect_rows(
        monitoring.review_sample(fact_df, size=2),
        "draw_no",
        "complaint_id",
        "stratum_size",
    )
    assert sampled_rows == [(1, first_id, 5), (2, second_id, 5)]


def test_top_issues_keep_ties(complaints, saved_filters):
    top_issues_df = selections.top_issues(
        marts.issue_workload(complaints), saved_filters, k=1
    )
    card_issues = [("Card", "Fees"), ("Card", "Unknown")]
    expected = [(1, *issue) for issue in (*card_issues, ("Loan", "Fraud"))] + [
        (2, *issue) for issue in card_issues
    ]
    assert collect_rows(top_issues_df, "selection_id", "product", "issue") == expected


def test_product_share_denominator_includes_only_selected_products(
    complaints, saved_filters
):
    shares_df = selections.selected_product_share(
        marts.product_workload(complaints), saved_filters
    )
    expected = [(1, "Card", 0.2), (1, "Loan", 0.8), (2, "Card", 1)]
    assert (
        collect_rows(shares_df, "selection_id", "product", "product_share") == expected
    )


def test_publish_event_counts_once_in_each_of_seven_sliding_windows(
    spark, tmp_path, out
):
    web_event = update_row(1, 8, "publish")
    phone_event = update_row(2, 14, "publish", submitted_via=" Phone ")
    for batch_id, batch in enumerate(
        ([web_event, web_event, update_row(3, 8, "revise")], [phone_event, web_event])
    ):
        write_parquet_file(
            tmp_path / "feed" / f"{batch_id}.parquet", schemas.UPDATES, batch
        )
        intake.start_channel_intake(spark, f"{tmp_path}/feed", out).awaitTermination()
    expected = [(day, "Web", 1, 1) for day in range(2, 8)] + [
        (8, "Phone", 1, 0.5),
        (8, "Web", 1, 0.5),
    ]
    expected += [(day, "Phone", 1, 1) for day in range(9, 15)]
    assert [
        (start.day, *rest)
        for start, *rest in collect_rows(intake.read_channel_intake(spark, out))
    ] == expected


def test_download_validation_reports_malformed_records_and_missing_headers(spark):
    # The malformed records are synthetic.
    header, record = csv_lines(schemas.SOURCE_HEADERS, [source_row()])
    records_df = records(
        spark,
        [header, record, ""],
        [header, record, 'a"b', '"c'],
        [header.replace("Tags", "Labels")],
    )
    assert collect_rows(validate_download_files(records_df)) == [
        (0, 1, None, None),
        (1, 3, 2, None),
        (2, 0, None, "Tags"),
    ]
