"""Scheduled jobs: refresh the warehouse from an extract, or run the end-to-end pipeline from a download."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseload import schemas
from caseload.errors import ChecksFailedError, InputRejectedError
from caseload.frames import create_literal_df
from caseload.names import FACT, FAIL, PASS, SKIPPED
from caseload.plans.dashboard import build_dashboard_extract
from caseload.plans.extract import publish_extract
from caseload.plans.gate import Models, StepResult, validate_and_publish
from caseload.plans.landing import LoadAudit, load_extract, load_landing
from caseload.plans.models import build_models_with_id_stats
from caseload.plans.outputs import OutputPaths
from caseload.plans.profile import profile_report
from caseload.session import run_concurrently
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow
from caseload.sources.csv_records import CsvInput
from caseload.sources.downloads import open_download
from caseload.sources.extracts import to_landing_rows, read_trusted_extract
from caseload.sources.tables import read_table

log = logging.getLogger(__name__)

STEPS = ("load", "model", "test", "reconcile", "export")
_REPORT_SCHEMA = {
    "step_no": "int",
    "step": "string",
    "status": "string",
    "item_count": "bigint",
}


@dataclass(frozen=True)
class Refresh:
    """Result of a refresh: the executed ``steps``, the ``models`` if built, and the number of rejected files."""

    steps: list[StepResult]
    models: Models = field(default_factory=dict)
    refused_files: int = 0

    @property
    def published(self) -> bool:
        return self.steps[-1].name == "export"

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row for each of the five steps, marking those that did not run as ``SKIPPED``."""
        executed_steps = {step.name: step for step in self.steps}
        rows = [
            (step_no, *executed_steps.get(name, StepResult(name, SKIPPED)))
            for step_no, name in enumerate(STEPS, 1)
        ]
        return create_literal_df(spark, _REPORT_SCHEMA, rows)

    def raise_on_failure(self) -> None:
        if not self.published:
            raise ChecksFailedError(
                f"The refresh failed at its {self.steps[-1].name} step; nothing was exported"
            )


def refresh_warehouse(
    spark: SparkSession,
    extract: CsvInput | None,
    output_dir: str,
    *,
    skip_load: bool = False,
    strict: bool = False,
    landing_table: str | None = None,
    window: AnalysisWindow = DEFAULT_WINDOW,
    loaded_at: datetime | None = None,
) -> Refresh:
    """Load the extract, rebuild the models, test and reconcile them, and export the marts if all checks pass.

    With ``skip_load``, the refresh starts from the existing landing table, e.g. to resume an interrupted run.
    That table is under ``output_dir`` unless ``landing_table`` overrides its path. Bad data does not
    raise: the result identifies the failed step, and previous exports are left unchanged. With ``strict``,
    any rejected file fails the load.
    """
    target = landing_table or OutputPaths(output_dir).landing
    if skip_load:
        return _build_and_publish_models(spark, None, target, output_dir, window)
    if extract is None:
        raise ValueError("Give an extract to load, or set skip_load")
    try:
        audit = load_extract(
            spark,
            extract,
            target,
            replace=True,
            strict=strict,
            loaded_at=loaded_at,
            window=window,
        )
    except InputRejectedError as error:
        return _failed_load(error)
    return _build_and_publish_models(spark, audit, target, output_dir, window)


def run_dashboard_pipeline(
    spark: SparkSession,
    download: CsvInput,
    output_dir: str,
    *,
    state_names: DataFrame | None = None,
    window: AnalysisWindow = DEFAULT_WINDOW,
    loaded_at: datetime | None = None,
) -> Refresh:
    """Prepare and profile a download, refresh the warehouse, and build the dashboard extract on success.

    The narrative is dropped on the first read; ZIP code and tags are not propagated beyond the prepared extract.
    """
    outputs = OutputPaths(output_dir)

    def refresh_from_extract(extract: str) -> Refresh:
        landing = to_landing_rows(read_trusted_extract(spark, extract), loaded_at)
        try:
            audit = load_landing(landing, outputs.landing, replace=True, window=window)
        except InputRejectedError as error:
            return _failed_load(error)
        return _build_and_publish_models(
            spark, audit, outputs.landing, output_dir, window
        )

    with open_download(spark, download, reread=True) as source:
        try:
            extract = publish_extract(source, outputs.extract, window)
        except InputRejectedError as error:
            return _failed_load(error)
        tasks = {
            "refresh": lambda: refresh_from_extract(extract),
            "profile": lambda: profile_report(
                source, outputs.profile, window, extract=extract
            ),
        }
        result = replace(
            run_concurrently(spark, tasks)["refresh"],
            refused_files=source.refused_count,
        )
    if result.published:
        build_dashboard_extract(
            spark,
            outputs.exports,
            outputs.summaries,
            outputs.dashboard,
            state_names,
            result.models[FACT],
        )
    return result


def _failed_load(error: InputRejectedError) -> Refresh:
    log.warning("%s", error)
    return Refresh([StepResult("load", FAIL, 0)], refused_files=error.refused_files)


def _build_and_publish_models(
    spark: SparkSession,
    audit: LoadAudit | None,
    landing_table: str,
    output_dir: str,
    window: AnalysisWindow,
) -> Refresh:
    """Build and validate the models, and export the marts if all checks pass.

    A refresh shuffles all IDs twice: once for the landing table's ID statistics and once to validate the fact table.
    """
    landing = read_table(spark, landing_table, schemas.LANDING)
    models, id_stats = build_models_with_id_stats(
        landing,
        OutputPaths(output_dir).models,
        window,
        known=audit.ids if audit else None,
    )
    steps = [StepResult("load", PASS, audit.total_rows)] if audit else []
    steps += [
        StepResult("model", PASS, models[FACT].count()),
        *validate_and_publish(models, output_dir, id_stats),
    ]
    return Refresh(steps, models, audit.refused_files if audit else 0)
