"""Warehouse refresh and mart export jobs."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseload.errors import InputRejectedError
from caseload.frames import create_literal_df
from caseload.layouts import MARTS
from caseload.names import MONTHLY_MART
from caseload.plans import gate, models
from caseload.plans.extract import prepare_extract
from caseload.plans.landing import read_landing
from caseload.plans.outputs import OutputPaths
from caseload.plans.refresh import Refresh, refresh_warehouse
from caseload.queries import inputs
from caseload.scratch import make_scratch_path
from caseload.settings import AnalysisWindow
from caseload.sources import versions
from caseload.sources.exports import list_export_lines, read_export

_RUNS = {
    "run_no": "int",
    **dict.fromkeys(
        ("landed_rows", "fact_rows", "rules_passed", "checks_passed"), "bigint"
    ),
    "exported": "boolean",
    "first_month": "date",
    "last_month": "date",
    "exported_volume": "bigint",
}


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight marts as sorted CSV files, bypassing the quality gate, and list the exported rows."""
    export_dir = gate.export_marts(
        models.build_marts_from_landing(inputs.landing(spark, data_dir)),
        make_scratch_path(spark, "exports"),
    )
    return list_export_lines(spark, export_dir, MARTS).toDF(
        "mart_name", "line_no", "row_key", "complaint_volume"
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, model, test, reconcile and export steps on the extract files and return each step's result."""
    records_df = inputs.table(spark, data_dir, "extract_records")
    return refresh_warehouse(
        spark,
        records_df,
        make_scratch_path(spark, "refresh"),
        loaded_at=inputs.LOAD_TIME,
    ).report(spark)


def warehouse_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the refresh from the existing landing table and return each step's result."""
    landing_path = inputs.path(data_dir, "landed_complaints")
    output_dir = make_scratch_path(spark, "resume")
    return refresh_warehouse(
        spark, None, output_dir, skip_load=True, landing_table=landing_path
    ).report(spark)


def run_window_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the analysis window from 2023-2024 to 2024-2025 in three runs and return a summary of each.

    The first run loads the old window. The second only changes the window, so reconciliation blocks its export
    because the landing table still contains 2023. The third prepares and reloads the download for the new window.
    """
    output_dir = make_scratch_path(spark, "roll")
    download_df = inputs.table(spark, data_dir, "download_records")
    output_paths = OutputPaths(output_dir)
    old_window, new_window = (
        AnalysisWindow(date(year, 1, 1), date(year + 2, 1, 1)) for year in (2023, 2024)
    )

    def summarize_run(
        result: Refresh | None = None, existing_row_count: int = 0
    ) -> tuple:
        counts_by_step = (
            {step.name: step.item_count for step in result.steps} if result else {}
        )
        export_dir = versions.find_current(spark, output_paths.exports)
        export_stats = (None, None, None)
        if export_dir:
            agg_exprs = (
                "min(month_start)",
                "max(month_start)",
                "nvl(sum(complaint_volume), 0)",
            )
            export_stats = (
                read_export(spark, export_dir, MONTHLY_MART)
                .selectExpr(*agg_exprs)
                .first()
            )
        item_counts = map(counts_by_step.get, ("model", "test", "reconcile"))
        return (
            counts_by_step.get("load", existing_row_count),
            *item_counts,
            "export" in counts_by_step,
            *export_stats,
        )

    def run_full_refresh(window: AnalysisWindow) -> tuple:
        with suppress(InputRejectedError):
            prepare_extract(spark, download_df, output_dir, window)
            return summarize_run(
                refresh_warehouse(
                    spark,
                    output_paths.extract,
                    output_dir,
                    window=window,
                    loaded_at=inputs.LOAD_TIME,
                )
            )
        return summarize_run()

    def resume_refresh(window: AnalysisWindow) -> tuple:
        landing_count = read_landing(spark, output_paths.landing).count()
        return summarize_run(
            (
                refresh_warehouse(
                    spark, None, output_dir, skip_load=True, window=window
                )
                if landing_count
                else None
            ),
            landing_count,
        )

    return create_literal_df(
        spark,
        _RUNS,
        [
            (1, *run_full_refresh(old_window)),
            (2, *resume_refresh(new_window)),
            (3, *run_full_refresh(new_window)),
        ],
    )
