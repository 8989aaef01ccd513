"""Jobs that prepare and summarize the extract without a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseload.frames import union_all
from caseload.layouts import SUMMARIES
from caseload.operators.preparation import prepare_complaints
from caseload.operators.reconciliation import reconcile_summaries
from caseload.operators.summaries import summarize
from caseload.plans.outputs import OutputPaths
from caseload.plans.verdicts import Verdict, evaluate_checks
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow
from caseload.sources import versions
from caseload.sources.csv_files import CsvRead
from caseload.sources.csv_records import CsvInput, open_input
from caseload.sources.downloads import open_download
from caseload.sources.exports import (
    export_tables,
    read_export,
    report_refusals,
    raise_if_all_rejected,
)
from caseload.sources.extracts import (
    read_trusted_extract,
    read_prepared_csv,
    cast_extract,
    write_prepared_csv,
)
from caseload.sources.tables import read_table, write_parquet


def prepare_extract(
    spark: SparkSession,
    download: CsvInput,
    output_dir: str,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Clean a download, publish it as a CSV extract, and return the rows read back from the written files."""
    with open_download(spark, download) as source:
        folder = publish_extract(source, OutputPaths(output_dir).extract, window)
    return cast_extract(read_trusted_extract(spark, folder))


def publish_extract(
    source: CsvRead, target: str, window: AnalysisWindow = DEFAULT_WINDOW
) -> str:
    """Publish the prepared rows of ``source`` as a new extract version at ``target``, and return its folder.

    Raises ``InputRejectedError`` if every file was rejected, leaving the previous extract unchanged.
    """
    with versions.new_version(source.rows.sparkSession, target) as folder:
        raise_if_all_rejected(source, folder)
        write_prepared_csv(prepare_complaints(source.rows, window), folder)
        report_refusals(source, folder)
    return folder


def export_summaries(prepared: DataFrame, target: str) -> str:
    """Atomically publish the six summaries as sorted CSV files, and return their folder."""
    with versions.new_version(prepared.sparkSession, target) as folder:
        export_tables(prepared.sparkSession, summarize(prepared), folder)
    return folder


def build_summaries(
    spark: SparkSession, extract: CsvInput, output_dir: str
) -> DataFrame:
    """Strictly parse extract files into a typed table, export its summaries, and return the summary rows.

    Raises ``InputRejectedError`` if every file was rejected, leaving the previous table and summaries unchanged.
    """
    outputs = OutputPaths(output_dir)
    with open_input(spark, extract) as records, versions.new_version(
        spark, outputs.prepared
    ) as folder:
        source = read_prepared_csv(records)
        raise_if_all_rejected(source, folder)
        prepared = write_parquet(source.rows, folder)
        report_refusals(source, folder)
    return list_summary_lines(spark, export_summaries(prepared, outputs.summaries))


def check_summaries(
    spark: SparkSession, output_dir: str, window: AnalysisWindow = DEFAULT_WINDOW
) -> Verdict:
    """Reconcile the typed table and summary files from ``build_summaries``, and check them against the window."""
    outputs = OutputPaths(output_dir)
    folder = versions.require_current(spark, outputs.summaries)
    monthly, states = (
        read_export(spark, folder, name) for name in ("monthly_volume", "state_summary")
    )
    return evaluate_checks(
        reconcile_summaries(
            read_table(spark, outputs.prepared), monthly, states, window
        ),
        "Summaries",
    )


def list_summary_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Union the six exported summaries into rows of summary name, up to two group keys, and complaint count."""

    def read_summary(name: str) -> DataFrame:
        first_key, second_key, *_ = (*SUMMARIES[name].key, "NULL")
        return read_export(spark, folder, name).selectExpr(
            f"'{name}' AS summary_name",
            f"string({first_key}) AS group_1",
            f"coalesce(string({second_key}), '') AS group_2",
            "complaint_count",
        )

    return union_all(map(read_summary, SUMMARIES))
