"""Data profiling of a download and its extract, saved as an audit record for the data quality review."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from caseload import schemas
from caseload.frames import create_literal_df
from caseload.operators import profiling
from caseload.operators.preparation import prepare_complaints
from caseload.plans.extract import publish_extract
from caseload.plans.outputs import OutputPaths
from caseload.scratch import checkpoint
from caseload.session import run_concurrently
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow
from caseload.sources import versions
from caseload.sources.csv_files import CsvRead
from caseload.sources.csv_records import CsvInput
from caseload.sources.downloads import open_download
from caseload.sources.exports import export_csv, report_refusals, raise_if_all_rejected
from caseload.sources.files import read_json, write_evidence

PROVENANCE = {
    "source_file": "string",
    "status": "string",
    "raw_row_count": "bigint",
    "processed_row_count": "bigint",
    "raw_date_min": "date",
    "raw_date_max": "date",
}


def profile_download(
    spark: SparkSession,
    download: CsvInput,
    output_dir: str,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Read a download and publish its ``profile_report``."""
    with open_download(spark, download, reread=True) as source:
        return profile_report(source, OutputPaths(output_dir).profile, window)


def prepare_and_profile(
    spark: SparkSession,
    download: CsvInput,
    output_dir: str,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Publish a download's extract and a profile that references it, and return the per-file statistics.

    If every file is rejected, raises ``InputRejectedError`` and leaves the previous extract and profile unchanged.
    """
    outputs = OutputPaths(output_dir)
    with open_download(spark, download, reread=True) as source:
        profile_report(
            source,
            outputs.profile,
            window,
            extract=publish_extract(source, outputs.extract, window),
        )
    return read_provenance(spark, outputs.profile)


def read_provenance(spark: SparkSession, target: str) -> DataFrame:
    """Return the statistics for each source CSV file listed in the profile at ``target``."""
    source_files = read_json(
        spark, f"{versions.require_current(spark, target)}/profile.json"
    )["source_files"]
    return create_literal_df(
        spark,
        PROVENANCE,
        [[file.get(name) for name in PROVENANCE] for file in source_files],
    )


def profile_report(
    download: DataFrame | CsvRead,
    target: str,
    window: AnalysisWindow = DEFAULT_WINDOW,
    generated_at: datetime | None = None,
    extract: str | None = None,
) -> DataFrame:
    """Publish ``profile.json`` and three review tables, and return the first of these: ten headline checks.

    The download is scanned three times. The document names its files and any ``extract`` that was made from them.
    """
    csv_read = download if isinstance(download, CsvRead) else CsvRead(download)
    source = csv_read.rows
    spark = csv_read.rows.sparkSession
    group_cols = [] if csv_read.files is None else ["file_id"]
    with versions.new_version(spark, target) as version_dir:
        raise_if_all_rejected(csv_read, version_dir)
        stats = run_concurrently(
            spark,
            {
                "overview": profiling.profile_overview(
                    source, window, group_cols
                ).collect,
                "keys": lambda: profiling.profile_keys(
                    prepare_complaints(source, window)
                )
                .first()
                .asDict(),
                "category_cardinality": partial(
                    _profile_categories, source, window, f"{version_dir}/top_values"
                ),
            },
        )
        overview = stats.pop("overview")
        stats |= {
            "extent": _merge_extents(overview),
            "rows_per_year": _rows_per_year(overview),
            "missing_counts": {
                name: sum(row[name] for row in overview) for name in schemas.SOURCE
            },
            "source_files": _source_files(csv_read, overview),
            "extract": extract,
        }
        checks_df = create_literal_df(
            spark,
            {"check_name": "string", "check_value": "string"},
            _build_headline_metrics(stats, window),
        )
        missing_counts_df = create_literal_df(
            spark,
            {"column_name": "string", "missing_count": "bigint"},
            stats["missing_counts"].items(),
        )
        period = {
            "start": window.start,
            "end_exclusive": window.end,
            "years": window.years,
        }
        document = {"analysis_window": period, **stats, "narrative_included": False}
        write_tasks = {
            "checks": partial(
                export_csv, checks_df, f"{version_dir}/checks", ["check_name"]
            ),
            "missing": partial(
                export_csv,
                missing_counts_df,
                f"{version_dir}/missing_counts",
                ["-missing_count", "column_name"],
            ),
            "document": partial(
                write_evidence,
                spark,
                document,
                f"{version_dir}/profile.json",
                generated_at,
            ),
            "refusals": partial(report_refusals, csv_read, version_dir),
        }
        run_concurrently(spark, write_tasks)
    return checks_df


def _merge_extents(overview: Sequence[Row]) -> dict:
    rows_with_dates = [row for row in overview if row.first_day]
    return {
        "row_count": sum(row.row_count for row in overview),
        "first_day": min((row.first_day for row in rows_with_dates), default=None),
        "last_day": max((row.last_day for row in rows_with_dates), default=None),
    }


def _rows_per_year(overview: Sequence[Row]) -> dict[int, int]:
    counts_by_year = Counter()
    for row in overview:
        counts_by_year[row.year] += row.row_count
    return {
        year: counts_by_year[year] for year in sorted(counts_by_year.keys() - {None})
    }


def _source_files(csv_read: CsvRead, overview: Sequence[Row]) -> list[dict]:
    """Return statistics for each CSV file, or only the file paths if the input was already parsed into columns."""
    if csv_read.files is None:
        return [{"source_file": path} for path in sorted(csv_read.rows.inputFiles())]
    overview_by_file: dict[object, list[Row]] = {}
    for row in overview:
        overview_by_file.setdefault(row.file_id, []).append(row)
    file_stats = []
    for file_id, reason in sorted(csv_read.files.collect()):
        file_overview = overview_by_file.get(file_id, [])
        raw_count, first_day, last_day = _merge_extents(file_overview).values()
        processed_count = sum(_rows_per_year(file_overview).values())
        values = (
            str(file_id),
            "REFUSED" if reason else "READ",
            raw_count,
            processed_count,
            first_day,
            last_day,
        )
        file_stats.append({**dict(zip(PROVENANCE, values)), "reason": reason})
    return file_stats


def _profile_categories(
    source: DataFrame, window: AnalysisWindow, top_values_path: str
) -> dict[str, int]:
    """Count categorical values once, export the most frequent, and return each column's cardinality."""
    counts = checkpoint(profiling.count_values(source, window))
    export_csv(
        profiling.profile_top_values(counts),
        top_values_path,
        ["column_name", "value_rank"],
    )
    return dict(sorted(profiling.profile_cardinality(counts).collect()))


def _build_headline_metrics(
    stats: dict, window: AnalysisWindow
) -> list[tuple[str, str | None]]:
    extent, key_stats = stats["extent"], stats["keys"]
    metrics = {
        "Raw row count": extent["row_count"],
        "Raw date minimum": extent["first_day"],
        "Raw date maximum": extent["last_day"],
        "Processed row count": key_stats["row_count"],
        "Processed unique Complaint IDs": key_stats["distinct_keys"],
        "Duplicate rows in processed window": key_stats["surplus_rows"],
        "Duplicate Complaint IDs in processed window": key_stats["repeated_keys"],
        "Analysis start": window.start,
        "Analysis end": window.last_day,
        "Narrative included": "No",
    }
    return [
        (name, None if value is None else str(value)) for name, value in metrics.items()
    ]
