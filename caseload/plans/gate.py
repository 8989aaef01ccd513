"""Data quality gate: marts are exported only if the data quality rules and reconciliation checks pass."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from caseload.frames import union_all
from caseload.layouts import MARTS
from caseload.names import FACT, FAIL, PASS
from caseload.operators.census import IdStats
from caseload.operators.reconciliation import reconcile_layers
from caseload.operators.rules import run_checks
from caseload.plans.outputs import OutputPaths
from caseload.plans.verdicts import Verdict, evaluate_checks
from caseload.session import run_concurrently
from caseload.sources import versions
from caseload.sources.exports import export_tables
from caseload.sources.files import write_evidence

Models = Mapping[str, DataFrame]


class StepResult(NamedTuple):
    """Status of a job step, with the number of rows processed or checks passed."""

    name: str
    status: str
    item_count: int | None = None


def check_models(
    models: Models,
    target: str,
    id_stats: IdStats | None = None,
    generated_at: datetime | None = None,
) -> Verdict:
    """Run all data quality rules and publish the results as ``rules.json``, even if they fail."""
    result = evaluate_checks(run_checks(models, ids=id_stats), "Data rules")
    _publish_check_results(
        result,
        target,
        "rules.json",
        [row.asDict() for row in result.rows],
        generated_at,
    )
    return result


def reconcile_models(
    models: Models,
    target: str,
    id_stats: IdStats | None = None,
    generated_at: datetime | None = None,
) -> Verdict:
    """Reconcile the layers, and publish the results as ``reconciliation.json`` whether they pass or not."""
    return _publish_reconciliation(
        _run_reconciliation(models, id_stats), target, generated_at
    )


def _run_reconciliation(models: Models, id_stats: IdStats | None) -> Verdict:
    return evaluate_checks(reconcile_layers(models, id_stats), "Reconciliation")


def _publish_reconciliation(
    result: Verdict, target: str, generated_at: datetime | None = None
) -> Verdict:
    fields = ("expected_value", "actual_value", "difference", "status")
    checks = {
        row["check_name"]: {field: row[field] for field in fields}
        for row in result.rows
    }
    _publish_check_results(result, target, "reconciliation.json", checks, generated_at)
    return result


def _publish_check_results(
    result: Verdict,
    target: str,
    file_name: str,
    checks: list | dict,
    generated_at: datetime | None,
) -> None:
    spark = result.table.sparkSession
    with versions.new_version(spark, target) as version_dir:
        write_evidence(
            spark,
            {"status": result.status, "checks": checks},
            f"{version_dir}/{file_name}",
            generated_at,
        )


def export_marts(models: Models, target: str) -> str:
    """Export only the eight marts as sorted CSV files and return their directory."""
    marts = {name: models[name] for name in MARTS}
    spark = next(iter(marts.values())).sparkSession
    with versions.new_version(spark, target) as version_dir:
        export_tables(spark, marts, version_dir)
    return version_dir


def validate_and_publish(
    models: Models, output_dir: str, id_stats: IdStats | None = None
) -> list[StepResult]:
    """Test, reconcile and export, stopping at the first failure. Return the results of the steps that ran.

    Reconciliation runs concurrently with the rules, but its result is used and published only if the rules pass.
    """
    outputs = OutputPaths(output_dir)
    validation_tasks = {
        "test": lambda: check_models(models, outputs.rule_results, id_stats),
        "reconcile": lambda: _run_reconciliation(models, id_stats),
    }
    rules_result, reconciliation_result = run_concurrently(
        models[FACT].sparkSession, validation_tasks
    ).values()
    steps = [StepResult("test", rules_result.status, rules_result.passed_count)]
    if rules_result.status == FAIL:
        return steps
    _publish_reconciliation(reconciliation_result, outputs.reconciliation)
    steps.append(
        StepResult(
            "reconcile",
            reconciliation_result.status,
            reconciliation_result.passed_count,
        )
    )
    if reconciliation_result.status == FAIL:
        return steps
    export_marts(models, outputs.exports)
    return [
        *steps,
        StepResult(
            "export", PASS, union_all(models[name].select() for name in MARTS).count()
        ),
    ]
