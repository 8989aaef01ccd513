"""Dashboard queries: rollups, KPIs, filters and the pipelines that build its data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.frames import create_literal_df
from caseload.functions.measures import COUNT_COLUMNS
from caseload.layouts import MARTS
from caseload.names import MONTHLY_MART, PRODUCT_MART, RESPONSE_MART
from caseload.operators import marts, reconciliation, rollups, selections
from caseload.plans import dashboard, extract, gate, models, refresh
from caseload.plans.outputs import OutputPaths
from caseload.plans.verdicts import evaluate_checks
from caseload.queries import ingest, inputs
from caseload.scratch import make_scratch_path
from caseload.session import run_concurrently


def _selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "dashboard_selections")


def _state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "state_names")


def rollup_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the monthly mart to the monthly summary schema."""
    return rollups.rollup_monthly(
        marts.monthly_operations(inputs.fact(spark, data_dir))
    )


def rollup_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the product mart across years and compute each product's share of the total."""
    return rollups.rollup_product(marts.product_workload(inputs.fact(spark, data_dir)))


def rollup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the state mart across years, mapping state codes to names."""
    return rollups.rollup_state(
        marts.state_workload(inputs.fact(spark, data_dir)),
        _state_names(spark, data_dir),
    )


def rollup_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the response mart by year and compute percentages from the summed counts."""
    return rollups.rollup_response(
        marts.response_performance(inputs.fact(spark, data_dir))
    )


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total complaints, timely rate and response coverage overall, by year and by month."""
    return rollups.kpi_band(marts.monthly_operations(inputs.fact(spark, data_dir)))


def product_response_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response view's timely rate and coverage by year and product, across all outcomes."""
    response_df = marts.response_performance(inputs.fact(spark, data_dir))
    return rollups.kpi_totals(response_df, by=["received_year", "product"])


def selected_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved filter, compute each selected product's share of the filtered yearly total."""
    product_df = marts.product_workload(inputs.fact(spark, data_dir))
    return selections.selected_product_share(product_df, _selections(spark, data_dir))


def selected_company_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved filter, compute the share and timely rate of companies in the high-volume band."""
    company_df = marts.count_responses(
        inputs.fact(spark, data_dir), "received_year", "company_name", "product"
    )
    return selections.selected_company_share(company_df, _selections(spark, data_dir))


def top_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved filter, return the issues ranked in the top five per selected product and year."""
    return selections.top_issues(
        marts.issue_workload(inputs.fact(spark, data_dir)), _selections(spark, data_dir)
    )


def slice_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each saved filter to the seven workload marts and union the results."""
    return selections.union_mart_slices(
        marts.build_workload_marts(inputs.fact(spark, data_dir)),
        _selections(spark, data_dir),
    )


def reconcile_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rollup totals and timely counts against the fact table, overall and by year."""
    fact_df = inputs.fact(spark, data_dir)
    mart_dfs = marts.build_workload_marts(
        fact_df, (MONTHLY_MART, PRODUCT_MART, RESPONSE_MART)
    )
    rollup_dfs = {
        "monthly_volume": rollups.rollup_monthly(mart_dfs[MONTHLY_MART]),
        "product_summary": rollups.rollup_product(mart_dfs[PRODUCT_MART]),
        "response_performance": rollups.rollup_response(mart_dfs[RESPONSE_MART]),
    }
    return evaluate_checks(
        reconciliation.reconcile_rollups(fact_df, rollup_dfs), "Dashboard totals"
    ).table


def build_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts, build the dashboard extract from the files, and summarize its twelve tables."""
    output_paths = OutputPaths(make_scratch_path(spark, "dashboard"))
    gate.export_marts(
        models.build_marts_from_landing(inputs.landing(spark, data_dir)),
        output_paths.exports,
    )
    return dashboard.build_dashboard_extract(
        spark,
        output_paths.exports,
        output_paths.summaries,
        output_paths.dashboard,
        _state_names(spark, data_dir),
    )


def download_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw downloads and return monthly counts with their publication status."""
    result = refresh.run_dashboard_pipeline(
        spark,
        inputs.table(spark, data_dir, "download_records"),
        make_scratch_path(spark, "end-to-end"),
        state_names=_state_names(spark, data_dir),
        loaded_at=inputs.LOAD_TIME,
    )
    monthly_df = (
        result.models[MONTHLY_MART]
        if result.models
        else create_literal_df(spark, MARTS[MONTHLY_MART].schema)
    )
    return monthly_df.selectExpr(
        "month_start",
        *COUNT_COLUMNS,
        "month_over_month_volume_growth_rate",
        f"{result.published} AS published",
    )


def compare_dashboard_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build summaries and marts from the same extract files and compare their dashboard counts."""
    output_paths = OutputPaths(make_scratch_path(spark, "comparison"))
    export_jobs = {
        "summaries": lambda: extract.export_summaries(
            ingest.read_prepared_csv(spark, data_dir), output_paths.summaries
        ),
        "marts": lambda: gate.export_marts(
            models.build_marts_from_landing(ingest.load_landing(spark, data_dir)),
            output_paths.exports,
        ),
    }
    run_concurrently(spark, export_jobs)
    state_names_df = _state_names(spark, data_dir)
    return dashboard.compare_dashboard_sources(
        spark, output_paths.summaries, output_paths.exports, state_names_df
    ).table
