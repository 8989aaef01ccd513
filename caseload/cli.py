"""The command line: ``python -m caseload JOB ...``. The exit status is 1 if a job or its checks fail."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseload import schemas
from caseload.errors import CaseloadError, SplitOutput
from caseload.names import FACT, LANDING, MONTHLY_MART
from caseload.operators.census import compute_id_stats
from caseload.operators.preparation import filter_window
from caseload.plans import (
    dashboard,
    extract,
    gate,
    landing,
    merge,
    models,
    profile,
    refresh,
    repair,
    risk,
)
from caseload.plans.outputs import OutputPaths
from caseload.plans.verdicts import Verdict
from caseload.queries.catalog import all_queries
from caseload.scratch import checkpoint
from caseload.session import get_session
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow
from caseload.sources import fact_table, versions
from caseload.sources.csv_records import open_input
from caseload.sources.extracts import validate_extract_files
from caseload.sources.tables import publish_table, read_table
from caseload.streaming import intake, monthly, status, update_log
from caseload.streaming.runner import Pace

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
_ROWS_SHOWN = 50
_FEED_STREAMS = {
    "log": update_log.start_update_log,
    "status": status.start_complaint_status,
    "intake": intake.start_channel_intake,
}
# The stream tables that ``sql`` offers, by the name of their stream.
_STREAM_VIEWS = {
    "log": ("update_log", update_log.read_update_log),
    "status": ("complaint_status", status.read_complaint_status),
    "intake": ("channel_intake", intake.read_channel_intake),
    "monthly": ("live_monthly_operations", monthly.read_monthly_operations),
}


def _show_table(table: DataFrame, save: str | None = None) -> None:
    """Print the first rows, after publishing all of them if a path is given."""
    (publish_table(table, save) if save else table).show(_ROWS_SHOWN, truncate=False)


def _report_checks(verdict: Verdict) -> None:
    _show_table(verdict.table)
    verdict.raise_on_failure()


def _report_run_result(spark: SparkSession, result: refresh.Refresh) -> None:
    _show_table(result.report(spark))
    print(f"Refused files: {result.refused_files}")
    result.raise_on_failure()


def _read_landing(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_table(spark, OutputPaths(args.out).landing, schemas.LANDING)


def _read_models(spark: SparkSession, args: Arguments) -> dict[str, DataFrame]:
    return models.read_models(_read_landing(spark, args), OutputPaths(args.out).models)


def _read_fact_in_window(spark: SparkSession, args: Arguments) -> DataFrame:
    months = f"month_start BETWEEN DATE '{args.window.start.replace(day=1)}' AND DATE '{args.window.last_day}'"
    fact = fact_table.read_fact(spark, OutputPaths(args.out).models)
    return filter_window(fact.filter(months), "date_received", args.window)


def _resolve_window(spark: SparkSession, args: Arguments) -> AnalysisWindow:
    """The days given, or else those that the output folder's models were built for, or else the default ones."""
    built = args.out and versions.list_live_versions(
        spark, OutputPaths(args.out).models
    )
    usual = (
        fact_table.read_stored_window(spark, OutputPaths(args.out).models)
        if built
        else DEFAULT_WINDOW
    )
    return AnalysisWindow(args.start or usual.start, args.end or usual.end)


def _read_state_names(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return read_table(spark, args.state_names) if args.state_names else None


def _prepare(spark: SparkSession, args: Arguments) -> None:
    """Clean a download into the 19-column CSV extract."""
    if args.profile:
        _show_table(
            profile.prepare_and_profile(spark, args.files, args.out, args.window)
        )
    else:
        extract.prepare_extract(spark, args.files, args.out, args.window)


def _profile(spark: SparkSession, args: Arguments) -> None:
    """Profile a download and its extract."""
    _show_table(profile.profile_download(spark, args.files, args.out, args.window))


def _summarize(spark: SparkSession, args: Arguments) -> None:
    """Read extract files strictly, export the six summaries, and check them against the extract."""
    extract.build_summaries(spark, args.files, args.out)
    _report_checks(extract.check_summaries(spark, args.out, args.window))


def _validate(spark: SparkSession, args: Arguments) -> None:
    """List the extract files that a load would refuse or misread."""
    with open_input(spark, args.files, one_line_header=True) as records:
        faulty = checkpoint(
            validate_extract_files(records).filter(
                "status = 'MALFORMED' OR NOT header_matches"
            )
        )
    _show_table(faulty.orderBy("file_id"), args.save)
    for file in faulty.toLocalIterator():
        log.warning("Not fit to load: %s", file.file_id)
    if count := faulty.count():
        raise CaseloadError(f"{count} extract files are not fit to load")


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load extract files into the landing table."""
    audit = landing.load_extract(
        spark,
        args.files,
        OutputPaths(args.out).landing,
        replace=args.replace,
        strict=args.strict,
    )
    for file in audit.files.toLocalIterator():
        log.info("%s: %s, %d rows", *file)


def _build(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the fact, dimensions and marts from the landing table."""
    built = models.build_models(
        _read_landing(spark, args), OutputPaths(args.out).models, args.window
    )
    _show_table(models.describe_models(built))


def _check(spark: SparkSession, args: Arguments) -> None:
    """Evaluate the data rules on the built models."""
    built = _read_models(spark, args)
    _report_checks(
        gate.check_models(
            built,
            OutputPaths(args.out).rule_results,
            compute_id_stats(built[LANDING], args.window),
        )
    )


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Reconcile the landing table, the fact and the marts."""
    _report_checks(
        gate.reconcile_models(
            _read_models(spark, args), OutputPaths(args.out).reconciliation
        )
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the built marts as CSV, without checking them."""
    gate.export_marts(_read_models(spark, args), OutputPaths(args.out).exports)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Build the dashboard extract from the exports, checked against any built fact, or else from the summaries."""
    out = OutputPaths(args.out)
    names = _read_state_names(spark, args)
    fact = (
        fact_table.read_base_fact(spark, out.models)
        if versions.list_live_versions(spark, out.models)
        else None
    )
    _show_table(
        dashboard.build_dashboard_extract(
            spark, out.exports, out.summaries, out.dashboard, names, fact
        )
    )


def _compare(spark: SparkSession, args: Arguments) -> None:
    """List the dashboard's counts that differ between the summaries and the exported marts."""
    out = OutputPaths(args.out)
    verdict = dashboard.compare_dashboard_sources(
        spark, out.summaries, out.exports, _read_state_names(spark, args)
    )
    _show_table(verdict.table.filter("difference_value <> 0"), args.save)
    verdict.raise_on_failure()


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Load, build, check and reconcile, and export only if everything passes."""
    if bool(args.files) == args.skip_load:
        raise CaseloadError("Give either extract files or --skip-load")
    options = {
        "skip_load": args.skip_load,
        "strict": args.strict,
        "window": args.window,
    }
    _report_run_result(
        spark, refresh.refresh_warehouse(spark, args.files, args.out, **options)
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Go the whole way from a download to the dashboard extract."""
    names = _read_state_names(spark, args)
    _report_run_result(
        spark,
        refresh.run_dashboard_pipeline(
            spark, args.files, args.out, state_names=names, window=args.window
        ),
    )


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Set aside the landed rows that do not reach the fact."""
    rejected = repair.quarantine_rejected_rows(
        _read_landing(spark, args), OutputPaths(args.out).quarantine, args.window
    )
    _show_table(rejected.groupBy("reject_reason").count())


def _deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Write a copy of the built fact with one row per complaint id."""
    out = OutputPaths(args.out)
    repair.deduplicate_fact(fact_table.read_fact(spark, out.models), out.deduplicated)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet feed of updates into the built fact."""
    merge.merge_updates(
        read_table(spark, args.feed, schemas.UPDATES), OutputPaths(args.out).models
    )


def _restate(spark: SparkSession, args: Arguments) -> None:
    """Bring the built monthly mart up to date with a Parquet feed of updates."""
    built = _read_models(spark, args)
    feed = read_table(spark, args.feed, schemas.UPDATES)
    months = merge.restate_monthly(
        built[MONTHLY_MART],
        built[FACT],
        feed,
        OutputPaths(args.out).restated,
        args.window,
    )
    _show_table(months.filter("is_restated").orderBy("month_start"))


def _train(spark: SparkSession, args: Arguments) -> None:
    """Learn the risk of a late response from the built fact's complaints of the window."""
    risk.train_risk_model(
        _read_fact_in_window(spark, args), OutputPaths(args.out).risk_model
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score the built fact's complaints of the window with the trained model."""
    out = OutputPaths(args.out)
    risk.score_complaints(
        _read_fact_in_window(spark, args), out.risk_model, out.risk_scores
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current with the Parquet files that arrive in a folder."""
    target = f"{OutputPaths(args.out).streams}/{args.table}"
    pace = Pace(args.every)
    if args.table in _FEED_STREAMS:
        query = _FEED_STREAMS[args.table](spark, args.folder, target, pace)
    else:
        query = monthly.start_monthly_operations(
            spark, args.folder, target, pace, args.window
        )
    query.awaitTermination()


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement on the stream tables and the built models, whose fact has all merges."""
    out = OutputPaths(args.out)
    if versions.list_live_versions(spark, out.models):
        _read_models(spark, args)
        fact_table.read_fact(spark, out.models).createOrReplaceTempView(FACT)
    for stream, (view, read) in _STREAM_VIEWS.items():
        read(spark, f"{out.streams}/{stream}").createOrReplaceTempView(view)
    _show_table(spark.sql(args.statement), args.save)


def _current(spark: SparkSession, args: Arguments) -> None:
    """Print the folder that holds the current version of an output, or the folders of one model."""
    if args.model:
        print(*models.model_folders(spark, args.path, args.model), sep="\n")
        return
    try:
        print(versions.require_current(spark, args.path))
    except SplitOutput as error:
        raise SplitOutput(
            f"{error}. Name a --model, or read it with the sql job"
        ) from None


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of input tables."""
    _show_table(all_queries()[args.name](spark, args.data_dir), args.save)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="caseload", description="Complaint workload analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.set_defaults(start=None, end=None, out=None)
    jobs = parser.add_subparsers(title="jobs", required=True, metavar="JOB")

    def add(
        run: Callable,
        *,
        files: str | None = None,
        writes: bool = True,
        windowed: bool = True,
    ) -> argparse.ArgumentParser:
        job = jobs.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        job.set_defaults(run=run)
        if files:
            job.add_argument(
                "files",
                nargs=files,
                help="CSV files, folders or patterns, plain or compressed",
            )
        if writes:
            job.add_argument(
                "--out", required=True, help="the output folder that the jobs share"
            )
        if writes and windowed:
            day = {"type": date.fromisoformat, "default": argparse.SUPPRESS}
            job.add_argument(
                "--start",
                help=f"first day of the window (as built, or {DEFAULT_WINDOW.start})",
                **day,
            )
            job.add_argument(
                "--end",
                help=f"first day after the window (as built, or {DEFAULT_WINDOW.end})",
                **day,
            )
        return job

    state_names = {
        "help": "Parquet table of state_code and state_name (default: US states)"
    }
    save = {"help": "publish the whole result as a Parquet table at this path"}
    strict = {"action": "store_true", "help": "load nothing if any file is refused"}
    add(_run, files="+").add_argument("--state-names", **state_names)
    refresh_job = add(_refresh, files="*")
    load = add(_load, files="+", windowed=False)
    refresh_job.add_argument(
        "--skip-load", action="store_true", help="keep the landing table"
    )
    load.add_argument("--replace", action="store_true", help="supersede loaded rows")
    for job in (refresh_job, load):
        job.add_argument("--strict", **strict)
    add(_prepare, files="+").add_argument(
        "--profile", action="store_true", help="also record what each file gave"
    )
    for job in (_profile, _summarize):
        add(job, files="+")
    add(_validate, files="+", writes=False).add_argument("--save", **save)
    for job in (_build, _quarantine, _train, _score):
        add(job)
    for job in (_check, _reconcile, _export, _deduplicate):
        add(job, windowed=False)
    add(_dashboard, windowed=False).add_argument("--state-names", **state_names)
    compare = add(_compare, windowed=False)
    compare.add_argument("--state-names", **state_names)
    compare.add_argument("--save", **save)
    for job in (_merge, _restate):
        add(job, windowed=False).add_argument("feed")
    stream = add(_stream)
    stream.add_argument("table", choices=[*_FEED_STREAMS, "monthly"])
    stream.add_argument("folder", help="updates, or landed rows for the monthly table")
    stream.add_argument(
        "--every",
        help='batch interval, such as "5 minutes" (default: catch up and stop)',
    )
    sql = add(_sql, windowed=False)
    sql.add_argument("statement")
    sql.add_argument("--save", **save)
    current = add(_current, writes=False)
    current.add_argument("path", help="such as OUT/exports")
    current.add_argument(
        "--model",
        choices=[FACT, *models.AGGREGATES],
        metavar="NAME",
        help="a table in OUT/models",
    )
    query = add(_query, writes=False)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    query.add_argument("--save", **save)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("caseload").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session(args.master)
    try:
        args.window = _resolve_window(spark, args)
    except ValueError as error:
        parser.error(str(error))
    try:
        args.run(spark, args)
    except CaseloadError as error:
        log.error("%s", error)
        return 1
    return 0
