"""Build and publish the dashboard extract, which contains aggregate tables only and no row-level data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from caseload.errors import ChecksFailedError
from caseload.frames import union_all
from caseload.layouts import LAYOUTS, MARTS, SUMMARIES
from caseload.names import QUALITY_MART
from caseload.operators.reconciliation import (
    COMPARED_SOURCES,
    compare_sources,
    reconcile_rollups,
)
from caseload.operators.rollups import build_adapters
from caseload.plans.verdicts import Verdict, evaluate_checks
from caseload.sources import files, versions
from caseload.sources.exports import export_tables, has_export, read_export
from caseload.sources.states import us_state_names

FROM_MARTS, FROM_SUMMARIES = "marts", "summaries"


class Publication(NamedTuple):
    """Results of the two dashboard extract checks, and the output folder (``None`` if either check failed)."""

    quality: Verdict
    totals: Verdict
    folder: str | None

    def raise_on_failure(self) -> None:
        if self.folder is None:
            failed = sorted(
                {
                    str(row["check_name"])
                    for row in (*self.quality.failures, *self.totals.failures)
                }
            )
            raise ChecksFailedError(
                f"The dashboard extract was not published; these checks failed: {', '.join(failed)}"
            )


def read_extracts(
    spark: SparkSession, export_dir: str, summary_dir: str
) -> tuple[str, dict[str, DataFrame]]:
    """Return the data mode and typed tables: the marts if all eight were exported, otherwise the summaries."""
    export_folder = versions.find_current(spark, export_dir)
    if export_folder and all(has_export(spark, export_folder, name) for name in MARTS):
        return FROM_MARTS, _read_tables(spark, export_dir, MARTS)
    return FROM_SUMMARIES, _read_tables(spark, summary_dir, SUMMARIES)


def build_dashboard_extract(
    spark: SparkSession,
    export_dir: str,
    summary_dir: str,
    target: str,
    state_names: DataFrame | None = None,
    fact: DataFrame | None = None,
) -> DataFrame:
    """Publish the extract with its data mode as metadata, and return a description of the written tables.

    In marts mode, four adapter tables with the summary schemas are included so that one dashboard works in both
    modes. Nothing is published if a table's columns differ from its layout (``ColumnMismatchError``), or if
    ``fact`` is given and the marts fail the checks of ``publish_dashboard`` (``ChecksFailedError``).
    """
    mode, tables = read_extracts(spark, export_dir, summary_dir)
    if mode == FROM_MARTS:
        tables |= build_adapters(tables, _resolve_state_names(spark, state_names))
    if mode == FROM_SUMMARIES or fact is None:
        return _describe_tables(
            spark, _publish(spark, mode, tables, target), mode, tables
        )
    publication = _publish_if_valid(tables, fact, target)
    publication.raise_on_failure()
    return _describe_tables(spark, publication.folder, mode, tables)


def publish_dashboard(
    export_dir: str, fact: DataFrame, target: str, state_names: DataFrame | None = None
) -> Publication:
    """Publish the extract only if the quality sheet is all PASS and the totals reconcile with the fact table.

    Both checks read the exported files. A failed check does not raise, and leaves the previous extract unchanged.
    """
    marts = _read_tables(fact.sparkSession, export_dir, MARTS)
    return _publish_if_valid(
        marts
        | build_adapters(marts, _resolve_state_names(fact.sparkSession, state_names)),
        fact,
        target,
    )


def compare_dashboard_sources(
    spark: SparkSession,
    summary_dir: str,
    export_dir: str,
    state_names: DataFrame | None = None,
) -> Verdict:
    """Report which dashboard counts would change when switching from the exported summaries to the marts.

    The two pipelines handle malformed files, duplicate ids and letter case differently. Differences are only
    reported, never corrected.
    """
    state_lookup = _resolve_state_names(spark, state_names)
    adapters = build_adapters(_read_tables(spark, export_dir, MARTS), state_lookup)
    return evaluate_checks(
        compare_sources(
            _read_tables(spark, summary_dir, COMPARED_SOURCES), adapters, state_lookup
        ),
        "Sources",
    )


def _read_tables(
    spark: SparkSession, root: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    folder = versions.require_current(spark, root)
    return {name: read_export(spark, folder, name) for name in names}


def _resolve_state_names(
    spark: SparkSession, state_names: DataFrame | None
) -> DataFrame:
    return us_state_names(spark) if state_names is None else state_names


def _publish_if_valid(
    tables: Mapping[str, DataFrame], fact: DataFrame, target: str
) -> Publication:
    quality = evaluate_checks(tables[QUALITY_MART], "Quality sheet")
    totals = evaluate_checks(reconcile_rollups(fact, tables), "Dashboard totals")
    is_valid = not (quality.failures or totals.failures)
    return Publication(
        quality,
        totals,
        _publish(fact.sparkSession, FROM_MARTS, tables, target) if is_valid else None,
    )


def _publish(
    spark: SparkSession, mode: str, tables: Mapping[str, DataFrame], target: str
) -> str:
    with versions.new_version(spark, target) as folder:
        export_tables(spark, tables, folder)
        metadata = {
            "data_mode": mode,
            "sheets": {LAYOUTS[name].sheet: name for name in tables},
        }
        files.write_evidence(spark, metadata, f"{folder}/about.json")
    return folder


def _describe_tables(
    spark: SparkSession, folder: str, mode: str, names: Iterable[str]
) -> DataFrame:
    return union_all(
        read_export(spark, folder, name).selectExpr(
            f"'{LAYOUTS[name].sheet}' AS sheet_name",
            f"'{mode}' AS data_mode",
            f"'{','.join(LAYOUTS[name].schema)}' AS header",
            "count(*) AS row_count",
            f"{_sum_expr(LAYOUTS[name].volume_column)} AS complaint_total",
        )
        for name in names
    )


def _sum_expr(column: str | None) -> str:
    return f"coalesce(sum({column}), 0)" if column else "bigint(NULL)"
