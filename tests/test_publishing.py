"""Tests for atomic publishing and for protecting the landing table from accidental overwrites."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from caseload import schemas, scratch
from caseload.errors import (
    CaseloadError,
    InputRejectedError,
    MissingInputError,
    NoRowsLoadedError,
    SplitOutput,
    TargetNotEmptyError,
)
from caseload.plans.landing import load_extract, load_landing, read_landing
from caseload.session import run_concurrently
from caseload.sources import versions
from caseload.sources.exports import REJECTED_FILES
from caseload.sources.tables import publish_table, read_table
from tests.support import (
    extract_lines,
    inject_failure,
    landing_row,
    landing,
    read_csv_files,
    collect_rows,
    collect_values,
    write_lines,
    write_parquet_file,
)


def test_rerun_replaces_table_without_affecting_existing_readers(spark, out):
    first_df = publish_table(spark.range(2), out)
    first_version = versions.require_current(spark, out)
    publish_table(spark.range(5, 6), out)
    assert collect_values(read_table(spark, out), "id") == [5]
    assert collect_values(first_df, "id") == [0, 1]
    assert versions.list_superseded_versions(spark, out) == [first_version]


def test_uncommitted_files_from_interrupted_run_are_not_read(spark, out):
    with pytest.raises(KeyboardInterrupt), versions.new_version(
        spark, out
    ) as version_dir:
        spark.range(3).write.parquet(version_dir)
        raise KeyboardInterrupt
    with pytest.raises(MissingInputError):
        read_table(spark, out)
    assert collect_values(publish_table(spark.range(1), out), "id") == [0]


def test_live_versions_are_latest_full_version_and_later_increments(spark, out):
    version_dirs = []
    for incremental in (False, True, False, True, True):
        with versions.new_version(spark, out, incremental=incremental) as version_dir:
            version_dirs.append(version_dir)
    assert versions.list_live_versions(spark, out) == version_dirs[2:]
    assert versions.list_superseded_versions(spark, out) == version_dirs[:2]
    with pytest.raises(SplitOutput):
        versions.require_current(spark, out)


def test_load_into_non_empty_target_requires_replace(spark, out):
    assert load_landing(
        landing(spark, {"complaint_id": "7"}, {"complaint_id": "7"}), out
    )[:2] == (2, 1)
    with pytest.raises(TargetNotEmptyError):
        load_landing(landing(spark, {}), out)
    assert read_landing(spark, out).count() == 2
    for _ in range(2):
        assert load_landing(landing(spark, {}), out, replace=True)[:2] == (1, 1)
    assert read_landing(spark, out).count() == 1


def test_overwrite_protection_covers_externally_written_table(spark, out):
    write_parquet_file(
        f"{out}/rows.parquet", schemas.LANDING, [landing_row(complaint_id="9")]
    )
    with pytest.raises(TargetNotEmptyError):
        load_landing(landing(spark, {}), out)
    with pytest.raises(PySparkException):
        load_landing(inject_failure(landing(spark, {}), "issue_raw"), out, replace=True)
    assert collect_values(read_landing(spark, out), "complaint_id_raw") == ["9"]


def test_empty_failed_or_rejected_load_leaves_table_unchanged(spark, out):
    def reject_load(audit):
        raise ValueError(audit)

    load_landing(landing(spark, {"complaint_id": "9"}), out)
    with pytest.raises(NoRowsLoadedError):
        load_landing(landing(spark), out, replace=True)
    with pytest.raises(PySparkException):
        load_landing(inject_failure(landing(spark, {}), "issue_raw"), out, replace=True)
    with pytest.raises(ValueError):
        load_landing(landing(spark, {}), out, replace=True, approve=reject_load)
    assert collect_values(read_landing(spark, out), "complaint_id_raw") == ["9"]


def test_load_records_rejected_files(spark, tmp_path, out):
    lines = extract_lines({}, {})
    paths = [
        write_lines(tmp_path / "good.csv", lines),
        write_lines(tmp_path / "bad.csv", [*lines, "short"]),
    ]
    assert load_extract(spark, paths, out)[:3] == (2, 2, 1)
    report_files = read_csv_files(
        f"{versions.require_current(spark, out)}/{REJECTED_FILES}"
    )
    assert [
        (Path(path).name, reason) for rows in report_files for path, reason in rows[1:]
    ] == [("bad.csv", "record 3 is malformed")]
    assert read_landing(spark, out).count() == 2


def test_load_of_only_invalid_files_publishes_nothing_and_records_all_rejections(
    spark, tmp_path, out
):
    paths = [
        write_lines(tmp_path / f"{i}.csv", [*extract_lines({}), "short"])
        for i in range(25)
    ]
    with pytest.raises(NoRowsLoadedError) as exc_info:
        load_extract(spark, paths, out)
    assert (
        exc_info.value.refused_files == 25 and versions.find_current(spark, out) is None
    )
    (report_dir,) = Path(out).glob(f"*/{REJECTED_FILES}")
    assert sum(len(rows) - 1 for rows in read_csv_files(report_dir)) == 25 and str(
        report_dir
    ) in str(exc_info.value)


def test_strict_load_aborts_if_any_file_is_rejected(spark, tmp_path, out):
    lines = extract_lines({}, {})
    valid_csv = write_lines(tmp_path / "good.csv", lines)
    invalid_csv = write_lines(tmp_path / "bad.csv", [*lines, "short"])
    load_landing(landing(spark, {"complaint_id": "9"}), out)
    with pytest.raises(InputRejectedError) as exc_info:
        load_extract(spark, [valid_csv, invalid_csv], out, replace=True, strict=True)
    assert collect_rows(exc_info.value.files, "file_status", "rows_loaded") == [
        ("ABORTED", 0),
        ("REFUSED", 0),
    ]
    assert collect_values(read_landing(spark, out), "complaint_id_raw") == ["9"]
    audit = load_extract(spark, valid_csv, out, replace=True, strict=True)
    assert collect_rows(audit.files, "file_status", "rows_loaded") == [("LOADED", 2)]


def make_stub_session(master, checkpoint_dir=None):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=spark_context
    )


def test_scratch_space_requires_shared_storage_on_cluster():
    assert scratch.make_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/caseload-x-")
    assert Path(scratch.shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(CaseloadError):
        scratch.shared_folder(make_stub_session("yarn"))


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "bad": lambda: 1 / 0,
                "slow": lambda: results.append(spark.range(9).count()),
            },
        )
    assert results == [9]
