"""End-to-end tests of the jobs and the CLI, from CSV input to published outputs."""

from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from caseload import cli, schemas, scratch
from caseload.errors import ChecksFailedError, MissingInputError
from caseload.layouts import MARTS, SUMMARIES
from caseload.names import FACT, MONTHLY_MART, QUALITY_MART
from caseload.operators.preparation import prepare_complaints
from caseload.plans import dashboard, extract, gate, models, profile, refresh, repair
from caseload.plans.landing import read_landing
from caseload.plans.outputs import OutputPaths
from caseload.queries import warehouse
from caseload.sources import fact_table, versions
from caseload.sources.exports import export_tables, read_export
from caseload.sources.tables import read_table
from tests.support import (
    RECORDS_SCHEMA,
    csv_lines,
    extract_lines,
    make_fact_df,
    inject_failure,
    landing,
    read_csv_files,
    read_evidence,
    collect_rows,
    make_source_df,
    source_row,
    stages_run,
    update_row,
    collect_values,
    write_lines,
    write_parquet_file,
)

# Synthetic sensitive values, used to detect leaks into downstream outputs.
STORY = 'private-story, "quoted"\nsecond line'
ZIP_CODE = "private-zip"
TAG = "private-tag"


def write_download(path, *rows):
    headers = {"narrative": "Consumer complaint narrative"} | schemas.SOURCE_HEADERS
    sensitive_fields = {"narrative": STORY, "zip_code": ZIP_CODE, "tags": TAG}
    source_rows = [
        source_row(**sensitive_fields | {"complaint_id": str(i)} | row)
        for i, row in enumerate(rows)
    ]
    return write_lines(path, csv_lines(headers, source_rows))


def read_stored_text(folder):
    """Return the contents of all CSV, JSON and Parquet files under a directory as one string."""
    tables = [
        str(pq.ParquetFile(path).read().to_pylist())
        for path in Path(folder).rglob("*.parquet")
    ]
    texts = [
        path.read_text()
        for pattern in ("*.csv", "*.json")
        for path in Path(folder).rglob(pattern)
    ]
    return "".join(tables + texts)


def collect_step_statuses(spark, result):
    return [
        (status, count) for _, _, status, count in collect_rows(result.report(spark))
    ]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Run the dashboard pipeline on a valid download and return the output paths and run result."""
    run_dir = tmp_path_factory.mktemp("run")
    download = write_download(
        run_dir / "download.csv",
        {"company": ' Smith, "Sons"\n& Co '},
        {"date_received": "2025-01-31T23:30:00-05:00", "timely_response": " no"},
        {"date_received": "2012-01-01"},
    )
    return OutputPaths(f"{run_dir}/out"), refresh.run_dashboard_pipeline(
        spark, download, f"{run_dir}/out"
    )


def test_valid_download_publishes_dashboard(spark, published):
    outputs, result = published
    result.raise_on_failure()
    assert collect_step_statuses(spark, result) == [
        ("PASS", 2),
        ("PASS", 2),
        ("PASS", 31),
        ("PASS", 6),
        ("PASS", 18),
    ]
    metadata = read_evidence(spark, outputs.dashboard, "about.json")
    assert metadata["data_mode"] == "marts" and len(metadata["sheets"]) == 12
    states = read_csv_files(
        f"{versions.require_current(spark, outputs.dashboard)}/state_summary"
    )
    assert states == [[["state", "complaint_count"], ["Texas", "2"]]]


def test_each_mart_is_exported_as_single_csv(spark, published):
    outputs, result = published
    export_dir = versions.require_current(spark, outputs.exports)
    assert sorted(
        path.parent.name for path in Path(export_dir).rglob("*.csv")
    ) == sorted(MARTS)
    for name in MARTS:
        assert collect_rows(read_export(spark, export_dir, name)) == collect_rows(
            result.models[name]
        )
    ((header, first_row, _),) = read_csv_files(f"{export_dir}/{MONTHLY_MART}")
    assert (
        first_row[0] == "2024-03-01"
        and first_row[header.index("prior_month_complaint_volume")] == ""
    )


def test_sensitive_fields_do_not_leak_downstream(published):
    outputs, _ = published
    assert "private-story" not in read_stored_text(Path(outputs.extract).parent)
    assert ZIP_CODE in read_stored_text(outputs.extract)
    for output_dir in (
        outputs.landing,
        outputs.models,
        outputs.exports,
        outputs.dashboard,
    ):
        assert "Acme" in read_stored_text(
            output_dir
        ) and "private" not in read_stored_text(output_dir)


def test_built_models_can_be_reloaded_and_queried_by_name(spark, published):
    outputs, result = published
    reloaded_models = models.read_models(
        read_landing(spark, outputs.landing), outputs.models
    )
    assert {name: table.dtypes for name, table in reloaded_models.items()} == {
        name: table.dtypes for name, table in result.models.items()
    }
    assert (
        spark.sql(
            "SELECT count(*) FROM fct_complaints JOIN dim_state USING (state_code)"
        ).first()[0]
        == 2
    )


def test_failed_quality_gate_preserves_previous_exports(spark, tmp_path, out):
    outputs = OutputPaths(out)
    previous_version = gate.export_marts(
        models.build_marts_from_landing(landing(spark, {})), outputs.exports
    )

    duplicates_csv = write_lines(
        tmp_path / "repeated.csv",
        extract_lines({"complaint_id": "7"}, {"complaint_id": "7"}),
    )
    result = refresh.refresh_warehouse(spark, duplicates_csv, out)
    assert collect_step_statuses(spark, result) == [
        ("PASS", 2),
        ("PASS", 2),
        ("FAIL", 28),
        ("SKIPPED", None),
        ("SKIPPED", None),
    ]
    assert read_evidence(spark, outputs.rule_results, "rules.json")["status"] == "FAIL"

    out_of_window_csv = write_lines(
        tmp_path / "old.csv", extract_lines({}, {"date_received": "2020-01-01"})
    )
    result = refresh.refresh_warehouse(spark, out_of_window_csv, out)
    assert collect_step_statuses(spark, result) == [
        ("PASS", 2),
        ("PASS", 1),
        ("PASS", 31),
        ("FAIL", 3),
        ("SKIPPED", None),
    ]
    evidence = read_evidence(spark, outputs.reconciliation, "reconciliation.json")
    assert (
        evidence["status"] == "FAIL"
        and evidence["checks"]["raw_to_fact_row_count"]["difference"] == -1
    )

    result = refresh.refresh_warehouse(
        spark, write_lines(tmp_path / "empty.csv", extract_lines()), out
    )
    assert collect_step_statuses(spark, result) == [
        ("FAIL", 0),
        *[("SKIPPED", None)] * 4,
    ]
    with pytest.raises(ChecksFailedError):
        result.raise_on_failure()
    assert versions.require_current(spark, outputs.exports) == previous_version


def test_failed_export_is_not_published(spark, published, out):
    _, result = published
    previous_version = gate.export_marts(result.models, out)
    with pytest.raises(PySparkException):
        gate.export_marts(
            result.models
            | {QUALITY_MART: inject_failure(result.models[QUALITY_MART], "status")},
            out,
        )
    assert versions.require_current(spark, out) == previous_version


def test_dashboard_falls_back_to_summaries_when_a_mart_is_missing(
    spark, published, out
):
    outputs, (_, result) = OutputPaths(out), published
    with pytest.raises(MissingInputError):
        dashboard.read_extracts(spark, outputs.exports, outputs.summaries)
    extract.export_summaries(
        prepare_complaints(make_source_df(spark, {})), outputs.summaries
    )
    export_tables(
        spark,
        {name: result.models[name] for name in MARTS if name != QUALITY_MART},
        outputs.exports,
    )
    sheets_df = dashboard.build_dashboard_extract(
        spark, outputs.exports, outputs.summaries, outputs.dashboard
    )
    assert collect_rows(
        sheets_df, "sheet_name", "data_mode", "complaint_total"
    ) == sorted((layout.sheet, "summaries", 1) for layout in SUMMARIES.values())


def test_hand_edited_exports_treat_invalid_counts_as_zero_and_fail_reconciliation(
    spark, tmp_path, out
):
    for name, layout in MARTS.items():
        edited_lines = (
            ["2024,TX,n/a,,,,,", "2025,TX,5,,,,,", "2025,NY,,,,,,"]
            if name == "mart_state_workload"
            else []
        )
        write_lines(
            tmp_path / f"{name}.csv",
            [",".join(layout.schema), *edited_lines],
            end="\r\n",
        )
    with pytest.raises(ChecksFailedError):
        dashboard.build_dashboard_extract(
            spark, str(tmp_path), "unused", out, fact=make_fact_df(spark, {})
        )
    assert versions.find_current(spark, out) is None
    dashboard.build_dashboard_extract(spark, str(tmp_path), "unused", out)
    assert collect_rows(
        read_export(spark, versions.require_current(spark, out), "state_summary")
    ) == [("New York", 0), ("Texas", 5)]


def test_extract_is_replaced_on_rerun_and_produces_sorted_summaries(
    spark, tmp_path, out
):
    outputs = OutputPaths(out)
    with pytest.raises(MissingInputError):
        extract.prepare_extract(spark, f"{tmp_path}/absent.csv", out)
    extract.prepare_extract(
        spark, make_source_df(spark, {"product": "Superseded"}), out
    )
    extract.prepare_extract(
        spark,
        write_download(tmp_path / "d.csv", *({"product": p} for p in "cbba")),
        out,
    )
    assert read_csv_files(versions.require_current(spark, outputs.extract))[0][
        0
    ] == list(schemas.EXTRACT_HEADERS.values())

    extract.build_summaries(spark, outputs.extract, out)
    assert read_table(spark, outputs.prepared).dtypes == list(schemas.PREPARED.items())
    assert read_csv_files(
        f"{versions.require_current(spark, outputs.summaries)}/product_summary"
    ) == [
        [
            ["product", "complaint_count", "share_pct"],
            ["b", "2", "50.0"],
            ["a", "1", "25.0"],
            ["c", "1", "25.0"],
        ]
    ]


def test_profile_report_writes_json_and_csv_outputs(spark, out):
    source_df = make_source_df(
        spark, {}, {"state": None}, {"date_received": "2012-05-06"}
    )
    profile.profile_report(
        source_df, out, generated_at=datetime(2026, 7, 1, tzinfo=timezone.utc)
    )
    report = read_evidence(spark, out, "profile.json")
    assert report["generated_at_utc"] == "2026-07-01T00:00:00+00:00"
    assert report["analysis_window"]["years"] == [2023, 2024, 2025]
    assert report["extent"] == {
        "row_count": 3,
        "first_day": "2012-05-06",
        "last_day": "2024-03-05",
    }
    assert report["keys"] == {
        "row_count": 2,
        "distinct_keys": 1,
        "surplus_rows": 1,
        "repeated_keys": 1,
    }
    assert report["rows_per_year"] == {"2024": 2}
    assert (
        report["missing_counts"]["state"],
        report["category_cardinality"]["state"],
    ) == (1, 2)
    version_dir = versions.require_current(spark, out)
    assert read_csv_files(f"{version_dir}/missing_counts")[0][1] == ["state", "1"]
    assert [
        len(read_csv_files(f"{version_dir}/{name}")[0])
        for name in ("checks", "top_values")
    ] == [11, 13]


def test_deduplication_keeps_latest_load_and_returns_dropped_duplicates(spark, out):
    older, newer = (
        {
            "complaint_id": "7",
            "issue": f"day {day}",
            "loaded_at": datetime(2026, 1, day),
        }
        for day in (1, 2)
    )
    deduped_df, duplicates_df = repair.deduplicate_fact(
        make_fact_df(spark, {}, older, newer, newer | {"complaint_id": "07.0"}), out
    )
    assert deduped_df.columns == [*schemas.FACT, "version_count"]
    assert collect_rows(deduped_df, "complaint_id", "issue", "version_count") == [
        (1, "Fees", 1),
        (7, "day 2", 3),
    ]
    assert collect_rows(duplicates_df, "complaint_id", "issue", "version_count") == [
        (7, "day 1", 1),
        (7, "day 2", 1),
    ]


def test_cli_runs_pipeline_step_by_step(spark, tmp_path, out):
    def run_cli(*args):
        return cli.main([*args, "--out", out])

    outputs = OutputPaths(out)
    valid_csv = write_lines(
        tmp_path / "good.csv", extract_lines({}, {"date_received": "2020-06-01"})
    )
    assert cli.main(["validate", valid_csv]) == 0
    assert (
        cli.main(["validate", write_lines(tmp_path / "bad.csv", ["a,b", "1,2"])]) == 1
    )
    assert run_cli("build") == 1
    assert (run_cli("load", valid_csv), run_cli("load", valid_csv)) == (0, 1)
    assert (
        run_cli("build"),
        run_cli("check"),
        run_cli("reconcile"),
        run_cli("quarantine"),
    ) == (0, 0, 1, 0)
    assert collect_values(read_table(spark, outputs.quarantine), "reject_reason") == [
        "outside_window"
    ]

    # Simulate partially written models left by an interrupted run.
    Path(outputs.models, "v00000007-00000000", FACT).mkdir(parents=True)
    landing_version = versions.require_current(spark, outputs.landing)
    assert run_cli("refresh", "--skip-load", "--start", "2020-01-01") == 0
    assert versions.require_current(spark, outputs.landing) == landing_version

    feed_path = write_parquet_file(
        tmp_path / "feed" / "1.parquet", schemas.UPDATES, [update_row(1, 1, "withdraw")]
    )
    assert (
        run_cli("export"),
        run_cli("dashboard"),
        run_cli("deduplicate"),
        run_cli("sql", "FROM dim_state SELECT *"),
    ) == (0, 0, 0, 0)
    assert (
        run_cli("merge", feed_path),
        run_cli("restate", feed_path),
        run_cli("stream", "log", feed_path),
    ) == (0, 0, 0)
    assert collect_values(read_table(spark, outputs.restated), "received_year") == [
        2020
    ]
    assert [
        run_cli(job, "--start", "2020-01-01") for job in ("score", "train", "score")
    ] == [1, 0, 0]
    assert collect_rows(read_table(spark, outputs.risk_scores)) == [
        (2, "Acme", "Loan", 0.0)
    ]


def test_cli_runs_extract_jobs_without_warehouse(spark, tmp_path, out):
    download = write_download(tmp_path / "download.csv", {})
    window_args = ["--start", "2024-03-01", "--end", "2024-04-01"]
    assert [
        cli.main([job, download, "--out", out]) for job in ("prepare", "profile")
    ] == [0, 0]
    assert (
        cli.main(["summarize", OutputPaths(out).extract, "--out", out, *window_args])
        == 0
    )
    assert [
        row["check_name"] for row in extract.check_summaries(spark, out).failures
    ] == ["Monthly periods"]


def test_cli_runs_named_query(spark, sample_dir, out, capsys):
    assert cli.main(["query", "year_over_year", sample_dir, "--save", out]) == 0
    assert cli.main(["current", out]) == 0
    version_dir = capsys.readouterr().out.splitlines()[-1]
    assert collect_values(spark.read.parquet(version_dir), "received_year") == [
        2023,
        2024,
        2025,
    ]


def test_fully_rejected_input_preserves_current_versions(spark, tmp_path, out):
    outputs = OutputPaths(out)
    invalid_csv = write_lines(tmp_path / "wrong.csv", ["a,b", "1,2"])
    profile.prepare_and_profile(
        spark, write_download(tmp_path / "download.csv", {}), out
    )
    extract.build_summaries(spark, outputs.extract, out)
    targets = (outputs.extract, outputs.profile, outputs.prepared, outputs.summaries)
    previous_versions = [versions.require_current(spark, target) for target in targets]
    assert [
        cli.main([job, invalid_csv, "--out", out])
        for job in ("prepare", "profile", "summarize", "run")
    ] == [1] * 4
    assert [
        versions.require_current(spark, target) for target in targets
    ] == previous_versions


def test_profile_lists_input_files_and_cleans_up_scratch_data(
    spark, tmp_path, out, monkeypatch
):
    scratch_dir = tmp_path / "shared"
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(scratch_dir))
    download = write_download(
        tmp_path / "a.csv", {}, {"date_received": "2012-01-01"}, {"date_received": "?"}
    )
    files_df = profile.prepare_and_profile(
        spark, [download, write_lines(tmp_path / "b.csv", ["a,b"])], out
    )
    assert [(Path(path).name, *stats) for path, *stats in collect_rows(files_df)] == [
        ("a.csv", "READ", 3, 1, date(2012, 1, 1), date(2024, 3, 5)),
        ("b.csv", "REFUSED", 0, 0, None, None),
    ]
    outputs = OutputPaths(out)
    assert read_evidence(spark, outputs.profile, "profile.json")[
        "extract"
    ] == versions.require_current(spark, outputs.extract)
    assert scratch_dir.is_dir() and not list(scratch_dir.rglob("*.parquet"))


def test_refresh_shuffles_all_ids_twice_and_counts_rejected_files(spark, tmp_path, out):
    lines_by_file = {"good.csv": extract_lines(*[{}] * 500), "bad.csv": ["a", "b"]}
    paths = [
        write_lines(tmp_path / name, lines) for name, lines in lines_by_file.items()
    ]
    with stages_run(spark) as stages:
        result = refresh.refresh_warehouse(spark, paths, out)
    assert result.published and result.refused_files == 1
    assert sum(stage.shuffleWriteRecords() >= 500 for stage in stages) == 2
    assert cli.main(["refresh", *paths, "--strict", "--out", out]) == 1


def test_fact_readers_return_same_rows_after_merge(spark, tmp_path, out, capsys):
    def run_cli(*args):
        return cli.main([*args, "--out", out])

    models_path = OutputPaths(out).models
    lines = extract_lines(
        {"date_received": "2020-06-01"}, {}, {"date_received": "2025-01-01"}
    )
    updates = [
        update_row(1, 1, "withdraw", complaint_id="2"),
        update_row(2, 1, date_received="2020-06-02"),
    ]
    feed_path = write_parquet_file(
        tmp_path / "feed" / "1.parquet", schemas.UPDATES, updates
    )
    assert (
        run_cli("load", write_lines(tmp_path / "a.csv", lines))
        == run_cli("build", "--start", "2020-01-01")
        == 0
    )
    assert (
        run_cli("merge", feed_path)
        == run_cli("sql", f"FROM {FACT} SELECT *", "--save", f"{tmp_path}/saved")
        == 0
    )
    assert cli.main(["current", models_path]) == 1
    capsys.readouterr()
    assert cli.main(["current", models_path, "--model", FACT]) == 0
    parquet_df = spark.read.parquet(*capsys.readouterr().out.split())
    for df in (
        parquet_df,
        read_table(spark, f"{tmp_path}/saved"),
        fact_table.read_fact(spark, models_path),
    ):
        assert collect_rows(df, "complaint_id", "date_received") == [
            (1, date(2020, 6, 2)),
            (3, date(2025, 1, 1)),
        ]


def test_dashboard_job_rejects_tampered_export(spark, out):
    outputs = OutputPaths(out)
    built_models = models.build_models(
        landing(spark, {}, {"date_received": "2025-01-01"}), outputs.models
    )
    gate.export_marts(built_models, outputs.exports)
    assert cli.main(["dashboard", "--out", out]) == 0
    previous_version = versions.require_current(spark, outputs.dashboard)
    tampered_marts = {
        MONTHLY_MART: built_models[MONTHLY_MART].limit(1),
        QUALITY_MART: built_models[QUALITY_MART].replace("PASS", "ok"),
    }
    for name, mart_df in tampered_marts.items():
        gate.export_marts(built_models | {name: mart_df}, outputs.exports)
        assert cli.main(["dashboard", "--out", out]) == 1
    assert versions.require_current(spark, outputs.dashboard) == previous_version


def test_saved_validation_report_lists_every_invalid_file(spark, tmp_path, out):
    for i in range(60):
        write_lines(tmp_path / f"{i}.csv", ["a,b", "1,2"][: i % 3])
    assert cli.main(["validate", f"{tmp_path}/*.csv", "--save", out]) == 1
    assert read_table(spark, out).count() == 60


def test_window_rollover_blocks_exports_until_landing_table_matches_window(
    spark, tmp_path
):
    days = ("2023-02-01", "2023-07-01", "2024-03-01", "2025-04-01")
    complaints = [
        source_row(complaint_id=str(i), date_received=day) for i, day in enumerate(days)
    ]
    lines = csv_lines(schemas.SOURCE_HEADERS, complaints)
    rows = [
        {"file_id": 0, "record_no": i, "record_text": line}
        for i, line in enumerate(lines)
    ]
    write_parquet_file(tmp_path / "download_records.parquet", RECORDS_SCHEMA, rows)
    assert collect_rows(warehouse.run_window_rollover(spark, str(tmp_path))) == [
        (1, 3, 3, 31, 6, True, date(2023, 2, 1), date(2024, 3, 1), 3),
        (2, 3, 1, 31, 3, False, date(2023, 2, 1), date(2024, 3, 1), 3),
        (3, 2, 2, 31, 6, True, date(2024, 3, 1), date(2025, 4, 1), 2),
    ]
