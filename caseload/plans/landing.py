"""Full load of the raw string landing table, with overwrite protection and a load audit."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from caseload import schemas
from caseload.errors import InputRejectedError, NoRowsLoadedError, TargetNotEmptyError
from caseload.operators.census import IdStats, compute_id_stats
from caseload.operators.preparation import select_allowed_columns
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow
from caseload.sources import versions
from caseload.sources.csv_files import CsvRead
from caseload.sources.csv_records import CsvInput, open_input
from caseload.sources.exports import REJECTED_FILES, report_refusals
from caseload.sources.extracts import read_landing_csv
from caseload.sources.tables import read_parquet, write_parquet

log = logging.getLogger(__name__)


class LoadAudit(NamedTuple):
    """Audit metrics for a load. ``total_rows`` equals ``distinct_ids`` if every complaint appears exactly once.

    ``files`` holds the file_id, file_status and rows_loaded of each input file. ``ids`` holds the full statistics
    for the loaded IDs, which later refresh steps reuse to avoid recomputing them.
    """

    total_rows: int
    distinct_ids: int
    refused_files: int
    files: DataFrame | None
    ids: IdStats


def read_landing(spark: SparkSession, target: str) -> DataFrame:
    """Read the landing table at ``target``, or return an empty DataFrame if nothing has been loaded yet."""
    version_dir = versions.find_current(spark, target)
    return read_parquet(spark, schemas.LANDING, *([version_dir] if version_dir else []))


def load_extract(
    spark: SparkSession,
    extract: CsvInput,
    target: str,
    *,
    replace: bool = False,
    strict: bool = False,
    loaded_at: datetime | None = None,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> LoadAudit:
    """Load plain or gzip extract files through ``load_landing``, mapping columns by position."""
    if not replace:
        _require_empty_target(spark, target)
    with open_input(spark, extract, one_line_header=True) as records:
        return load_landing(
            read_landing_csv(records, loaded_at),
            target,
            replace=True,
            strict=strict,
            window=window,
        )


def load_landing(
    source: DataFrame | CsvRead,
    target: str,
    *,
    replace: bool = False,
    strict: bool = False,
    window: AnalysisWindow = DEFAULT_WINDOW,
    approve: Callable[[LoadAudit], None] | None = None,
) -> LoadAudit:
    """Write, audit and publish the landing table. Readers see the previous version until the audit completes.

    Rejected files are skipped, or abort the load with ``InputRejectedError`` if ``strict`` is set. The list of
    rejected files is written even if nothing loads. Raises ``TargetNotEmptyError`` if the target has rows and
    ``replace`` is not set, and ``NoRowsLoadedError`` if there are no rows to load. ``window`` is used only for the
    ID statistics and does not filter rows. ``approve`` receives the audit and can abort publication by raising.
    """
    csv_read = source if isinstance(source, CsvRead) else CsvRead(source)
    spark = csv_read.rows.sparkSession
    if not replace:
        _require_empty_target(spark, target)

    def report_and_build_error(
        error_cls: type[InputRejectedError], cause: str, version_dir: str
    ) -> InputRejectedError:
        report_refusals(csv_read, version_dir)
        rejection_note = f"; {csv_read.refused_count} refused files are listed in {version_dir}/{REJECTED_FILES}"
        message = f"{cause}, so {target} is unchanged{rejection_note if csv_read.refused_count else ''}"
        return error_cls(
            message, csv_read.refused_count, _get_file_statuses(csv_read, "ABORTED")
        )

    with versions.new_version(spark, target) as version_dir:
        if strict and csv_read.refused_count:
            raise report_and_build_error(
                InputRejectedError, "The load is strict", version_dir
            )
        id_stats = compute_id_stats(
            write_parquet(
                select_allowed_columns(csv_read.rows, schemas.LANDING), version_dir
            ),
            window,
        )
        if not id_stats.rows:
            raise report_and_build_error(
                NoRowsLoadedError, "No rows arrived", version_dir
            )
        report_refusals(csv_read, version_dir)
        audit = LoadAudit(
            id_stats.rows,
            id_stats.distinct_texts,
            csv_read.refused_count,
            _get_file_statuses(csv_read, "LOADED"),
            id_stats,
        )
        if approve:
            approve(audit)
    log.info(
        "Loaded %d rows with %d distinct ids, without %d refused files, into %s",
        *audit[:3],
        target,
    )
    return audit


def _get_file_statuses(csv_read: CsvRead, valid_file_status: str) -> DataFrame | None:
    if csv_read.files is None:
        return None
    return csv_read.files.selectExpr(
        "file_id",
        f"if(reason IS NULL, '{valid_file_status}', 'REFUSED') AS file_status",
        "if(file_status = 'LOADED', record_count, 0) AS rows_loaded",
    )


def _require_empty_target(spark: SparkSession, target: str) -> None:
    if (
        versions.find_current(spark, target)
        and not read_landing(spark, target).isEmpty()
    ):
        raise TargetNotEmptyError(
            f"{target} already has rows; load with replace to supersede them"
        )
