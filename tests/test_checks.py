"""Tests that each data quality check passes on valid models and fails on the defect it targets."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from caseload.names import (
    FACT,
    LANDING,
    MONTHLY_MART,
    PRODUCT_MART,
    QUALITY_MART,
    STAGED,
)
from caseload.operators import (
    analysis,
    checks,
    reconciliation,
    rollups,
    staging,
    summaries,
)
from caseload.operators.census import compute_id_stats
from caseload.operators.preparation import prepare_complaints
from caseload.operators.rules import WAREHOUSE_RULES, run_checks
from caseload.plans.models import build_models
from caseload.settings import AnalysisWindow
from caseload.sources.states import us_state_names
from tests.support import (
    make_fact_df,
    landing,
    collect_rows,
    make_source_df,
    stages_run,
    collect_values,
)


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    landing_df = landing(
        spark, {}, {}, {"date_received": "2025-01-01", "company": "Bolt", "state": "NY"}
    )
    return build_models(landing_df, str(tmp_path_factory.mktemp("models")))


def collect_failed_checks(results_df, *columns):
    return collect_rows(results_df.filter("status <> 'PASS'"), *columns)


def test_valid_models_pass_all_checks(spark, models):
    assert collect_values(run_checks(models), "status") == ["PASS"] * 31
    assert (
        collect_values(analysis.reconciliation_status(models[QUALITY_MART]), "status")
        == ["PASS"] * 4
    )
    assert (
        collect_rows(
            reconciliation.reconcile_layers(models), "status", "overall_status"
        )
        == [("PASS", "PASS")] * 6
    )


def test_every_rule_fails_on_corrupt_data(models):
    def add_duplicates_and_nulls(df):
        null_row_df = df.limit(1).select(
            [F.lit(None).cast(dtype).alias(name) for name, dtype in df.dtypes]
        )
        return df.union(df).union(null_row_df)

    invalid_models = models | {
        STAGED: models[STAGED].withColumns(
            {"timely_response": F.lit("Maybe"), "source_year": F.lit(1999)}
        ),
        QUALITY_MART: models[QUALITY_MART].withColumn("status", F.lit("?")),
        "dim_date": models["dim_date"].filter("received_year = 2025"),
        "dim_company": models["dim_company"].filter("company_name = 'Bolt'"),
        "dim_state": models["dim_state"].filter("state_code = 'NY'"),
    }
    results = run_checks(
        {name: add_duplicates_and_nulls(df) for name, df in invalid_models.items()}
    )
    counts = {
        (target, rule): count
        for target, rule, count in collect_failed_checks(
            results, "target", "rule", "failure_count"
        )
    }

    assert set(counts) == {(rule.target, rule.name) for rule in WAREHOUSE_RULES}
    assert counts["fct_complaints.company_name", "relationship"] == 4
    assert counts["fct_complaints.complaint_id", "unique"] == 3
    assert counts["stg_complaints.timely_response", "accepted_values"] == 1


def test_id_stats_distinguish_raw_and_parsed_ids(spark):
    raw_ids = [
        "7",
        "7",
        "7.0",
        "07",
        "07",
        "0",
        "8.0",
        "8.0",
        "junk",
        "junk",
        "9",
        None,
        None,
    ]
    outside_window = {"complaint_id": "9", "date_received": "2020-01-01"}
    landing_df = landing(
        spark, *({"complaint_id": raw_id} for raw_id in raw_ids), outside_window
    )
    assert compute_id_stats(landing_df) == (14, 7, 5, 4, 2)
    assert compute_id_stats(landing(spark)) == (0, 0, 0, 0, 0)


def test_row_level_rules_share_one_table_scan(spark, models):
    rules = [
        rule
        for rule in WAREHOUSE_RULES
        if rule.table == FACT and rule.name == "not_null"
    ]
    with stages_run(spark) as stages:
        run_checks(models, rules)
    assert len(rules) == 4 and sum(stage.inputRecords() for stage in stages) == 3


def test_unique_check_supports_composite_keys_and_ignores_nulls(spark):
    landing_df = landing(
        spark, {}, {}, {"issue": "Other"}, {"issue": None}, {"issue": None}
    )
    assert collect_rows(
        checks.check_unique(landing_df, "product_raw", "issue_raw")
    ) == [("Loan", "Fees", 2)]


def test_calendar_check_flags_mismatches_and_ignores_nulls(spark):
    landing_df = landing(
        spark,
        {"year": "2023"},
        {"month_start": "2024-04"},
        {"year": None, "month_start": "?"},
        {},
    )
    assert collect_values(
        checks.check_calendar_fields(staging.stage(landing_df)), "complaint_id"
    ) == [1, 2]


def test_empty_mart_fails_reconciliation_despite_null_total(models):
    empty_mart_df = models[MONTHLY_MART].filter("false")
    assert collect_rows(checks.check_mart_total(models[FACT], empty_mart_df)) == [
        (3, 0)
    ]
    result = reconciliation.reconcile_layers(models | {MONTHLY_MART: empty_mart_df})
    assert collect_failed_checks(result, "check_name", "difference") == [
        ("monthly_mart_to_fact_count", -3)
    ]
    assert set(collect_values(result, "overall_status")) == {"FAIL"}


def test_duplicate_ids_are_detected_by_parsed_value_not_raw_text(spark, out):
    built_models = build_models(
        landing(spark, {"complaint_id": "7"}, {"complaint_id": "7.0"}), out
    )
    assert collect_failed_checks(built_models[QUALITY_MART], "check_name") == [
        ("Raw distinct Complaint ID count equals fact row count",)
    ]
    assert collect_failed_checks(
        reconciliation.reconcile_layers(built_models), "expected_value", "actual_value"
    ) == [(3, 4)]


def test_quality_mart_detects_nulls_in_externally_built_fact(models):
    null_columns = {
        "complaint_id": F.lit(None).cast("bigint"),
        "date_received": F.lit(None).cast("date"),
    }
    result = reconciliation.reconcile_source(
        models[LANDING], models[FACT].withColumns(null_columns)
    )
    assert collect_failed_checks(result, "check_name", "difference_value") == [
        ("Invalid Date received values in fact", 3),
        ("Missing Complaint IDs in fact", 3),
    ]


def test_rollup_reconciliation_fails_when_either_side_is_missing_a_year(spark, models):
    invalid_models = models | {
        MONTHLY_MART: models[MONTHLY_MART].replace(2025, 2023, "received_year"),
        PRODUCT_MART: models[PRODUCT_MART].filter("received_year = 2024"),
    }
    result = reconciliation.reconcile_rollups(
        models[FACT], rollups.build_adapters(invalid_models, us_state_names(spark))
    )
    assert collect_failed_checks(result, "check_name", "scope", "difference_value") == [
        ("monthly_total", "2023", 1),
        ("monthly_total", "2025", -1),
        ("product_total", "all", -1),
    ]


def test_summary_checks_detect_duplicates_out_of_range_dates_and_narrative_column(
    spark,
):
    def get_failures(prepared_df):
        monthly_df = summaries.summary_monthly(prepared_df)
        state_df = summaries.summary_state(prepared_df)
        march = AnalysisWindow(date(2024, 3, 1), date(2024, 4, 1))
        return collect_failed_checks(
            reconciliation.reconcile_summaries(
                prepared_df, monthly_df, state_df, march
            ),
            "check_name",
        )

    assert get_failures(prepare_complaints(make_source_df(spark, {}))) == []
    invalid_df = prepare_complaints(
        make_source_df(spark, {}, {}, {"date_received": "2024-04-01"})
    ).withColumn("Narrative", F.lit(""))
    assert [name for (name,) in get_failures(invalid_df)] == [
        "Analysis date range",
        "Consumer narrative in processed extract",
        "Duplicate Complaint IDs",
        "Monthly periods",
        "Monthly-summary total",
        "Unique Complaint IDs",
    ]


def test_foreign_key_does_not_match_same_value_in_another_dimension(spark):
    incoming_df = make_fact_df(spark, {"company": "TX"}, {"company": "TX"})
    assert collect_rows(
        checks.find_missing_dimension_keys(incoming_df, make_fact_df(spark, {}))
    ) == [("dim_company", "TX", 2)]
