"""Compare each exact-result query with its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from caseload.queries import (
    analysis,
    analysis_sql,
    dashboard,
    dashboard_sql,
    ingest,
    ingest_sql,
    inputs_sql,
    labels,
    labels_sql,
    marts,
    marts_sql,
    models,
    models_sql,
    monitoring,
    monitoring_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    summaries,
    summaries_sql,
    updates,
    updates_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_matches_sql, physical_plan

STATEMENTS = {
    ingest.validate_download_files: ingest_sql.DOWNLOAD_FILE_FAULTS,
    ingest.read_source_csv: ingest_sql.SOURCE_CSV_ROWS,
    ingest.prepare_extract: inputs_sql.PREPARED_EXTRACT,
    ingest.read_prepared_csv: ingest_sql.PREPARED_CSV_ROWS,
    ingest.validate_extract_files: ingest_sql.EXTRACT_FILE_STATUS,
    ingest.load_landing: ingest_sql.LANDED_EXTRACT,
    ingest.load_audit: ingest_sql.LOAD_AUDIT,
    profiles.profile_report: profiles_sql.PROFILE_HEADLINES,
    profiles.profile_extent: profiles_sql.SOURCE_EXTENT,
    profiles.profile_keys: profiles_sql.KEY_COUNTS,
    profiles.profile_years: profiles_sql.ROWS_PER_YEAR,
    profiles.profile_missing: profiles_sql.MISSING_COUNTS,
    profiles.profile_cardinality: profiles_sql.CATEGORY_CARDINALITIES,
    profiles.profile_top_values: profiles_sql.TOP_CATEGORY_VALUES,
    summaries.build_summaries: summaries_sql.SUMMARY_LINES,
    summaries.summary_monthly: summaries_sql.MONTHLY_SUMMARY,
    summaries.summary_product: summaries_sql.PRODUCT_SUMMARY,
    summaries.summary_issue: summaries_sql.ISSUE_SUMMARY,
    summaries.summary_response: summaries_sql.RESPONSE_SUMMARY,
    summaries.summary_channel: summaries_sql.CHANNEL_SUMMARY,
    summaries.summary_state: summaries_sql.STATE_SUMMARY,
    summaries.reconcile_summaries: summaries_sql.SUMMARY_RECONCILIATION,
    models.stage_complaints: models_sql.STAGED_ROWS,
    models.enrich_complaints: models_sql.ENRICHED_ROWS,
    models.build_fact: inputs_sql.FACT_ROWS,
    models.dim_date: models_sql.DATE_DIMENSION,
    models.dim_company: models_sql.COMPANY_DIMENSION,
    models.dim_product: models_sql.PRODUCT_DIMENSION,
    models.dim_state: models_sql.STATE_DIMENSION,
    models.build_models: models_sql.MODEL_SIZES,
    marts.mart_monthly_operations: marts_sql.MONTHLY_OPERATIONS,
    marts.mart_product_workload: marts_sql.PRODUCT_WORKLOAD,
    marts.mart_issue_workload: marts_sql.ISSUE_WORKLOAD,
    marts.mart_response_performance: marts_sql.RESPONSE_PERFORMANCE,
    marts.mart_channel_mix: marts_sql.CHANNEL_MIX,
    marts.mart_state_workload: marts_sql.STATE_WORKLOAD,
    marts.mart_company_concentration: marts_sql.COMPANY_CONCENTRATION,
    marts.mart_data_quality_reconciliation: marts_sql.QUALITY_RECONCILIATION,
    analysis.yearly_grain_audit: analysis_sql.YEARLY_GRAIN_AUDIT,
    analysis.month_over_month: analysis_sql.MONTH_OVER_MONTH,
    analysis.year_over_year: analysis_sql.YEAR_OVER_YEAR,
    analysis.product_ranking: analysis_sql.PRODUCT_RANKING,
    analysis.state_ranking: analysis_sql.STATE_RANKING,
    analysis.company_ranking: analysis_sql.COMPANY_RANKING,
    analysis.issue_bands: analysis_sql.ISSUE_BANDS,
    analysis.yearly_response_rates: analysis_sql.YEARLY_RESPONSE_RATES,
    analysis.outcome_share: analysis_sql.EXPLAINED_SHARE,
    analysis.issue_drilldown: analysis_sql.ISSUE_DRILLDOWN,
    quality.run_checks: quality_sql.RULE_RESULTS,
    quality.reconcile_layers: quality_sql.LAYER_RECONCILIATION,
    quality.check_not_null: quality_sql.NULL_VIOLATIONS,
    quality.check_unique: quality_sql.REPEATED_IDS,
    quality.check_accepted_values: quality_sql.UNACCEPTED_VALUES,
    quality.check_relationship: quality_sql.MISSING_DIMENSION_KEYS,
    quality.check_calendar_fields: quality_sql.CALENDAR_MISMATCHES,
    quality.quarantine_rejected_rows: quality_sql.REJECTED_ROWS,
    quality.deduplicate_fact: quality_sql.LATEST_FACT_ROWS,
    warehouse.export_marts: warehouse_sql.EXPORT_LINES,
    warehouse.warehouse_refresh: warehouse_sql.REFRESH_STEPS,
    warehouse.warehouse_resume: warehouse_sql.RESUME_STEPS,
    dashboard.rollup_monthly: dashboard_sql.MONTHLY_ROLLUP,
    dashboard.rollup_product: dashboard_sql.PRODUCT_ROLLUP,
    dashboard.rollup_state: dashboard_sql.STATE_ROLLUP,
    dashboard.rollup_response: dashboard_sql.RESPONSE_ROLLUP,
    dashboard.kpi_totals: dashboard_sql.KPI_TOTALS,
    dashboard.product_response_kpis: dashboard_sql.PRODUCT_RESPONSE_KPIS,
    dashboard.selected_product_share: dashboard_sql.SELECTED_PRODUCT_SHARE,
    dashboard.selected_company_share: dashboard_sql.SELECTED_COMPANY_SHARE,
    dashboard.top_issues: dashboard_sql.TOP_ISSUES,
    dashboard.slice_marts: dashboard_sql.MART_SLICES,
    dashboard.reconcile_rollups: dashboard_sql.ROLLUP_RECONCILIATION,
    dashboard.build_dashboard_extract: dashboard_sql.DASHBOARD_SHEETS,
    dashboard.download_to_dashboard: dashboard_sql.DOWNLOAD_MONTHS,
    dashboard.compare_dashboard_sources: dashboard_sql.SOURCE_DIFFERENCES,
    monitoring.unknown_label_coverage: monitoring_sql.UNKNOWN_LABEL_COVERAGE,
    monitoring.product_capacity_review: monitoring_sql.PRODUCT_CAPACITY_REVIEW,
    monitoring.monthly_issue_ranks: monitoring_sql.MONTHLY_ISSUE_RANKS,
    monitoring.issue_pareto: monitoring_sql.ISSUE_PARETO,
    monitoring.web_intake_health: monitoring_sql.WEB_INTAKE_HEALTH,
    monitoring.company_timeliness_review: monitoring_sql.COMPANY_TIMELINESS_REVIEW,
    monitoring.review_sample: monitoring_sql.REVIEW_SAMPLE,
    labels.crosswalk_candidates: labels_sql.CROSSWALK_CANDIDATES,
    labels.bridged_product_workload: labels_sql.BRIDGED_PRODUCT_WORKLOAD,
    updates.merge_complaint_updates: updates_sql.MERGED_FACT,
    updates.restate_monthly_operations: updates_sql.MONTHLY_RESTATEMENT,
    updates.stream_update_ingest: updates_sql.UPDATE_LOG,
    updates.stream_monthly_operations: updates_sql.LIVE_MONTHLY_OPERATIONS,
    updates.stream_complaint_status: updates_sql.COMPLAINT_STATUS,
    updates.stream_channel_intake: updates_sql.CHANNEL_INTAKE,
}


def compare(spark, query, data_dir):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, STATEMENTS[query], data_dir)
    return physical_plan(result_df)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected test cases concurrently, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare,
            spark,
            case["query"],
            request.getfixturevalue(f"{case['tables']}_dir"),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_sql_without_cross_joins_or_python_udfs(
    comparisons, tables, query
):
    plan = comparisons[query, tables].result()
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
    )
