"""Test that batch and streaming merges of the update feed tolerate out-of-order data, duplicates and failures."""

import os
import random
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from caseload import schemas
from caseload.names import FACT
from caseload.operators.marts import monthly_operations
from caseload.operators.staging import build_fact_from_landing
from caseload.plans import merge
from caseload.plans.landing import load_landing
from caseload.queries import inputs, updates_sql
from caseload.settings import AnalysisWindow
from caseload.sources import files, versions
from caseload.sources.tables import publish_table, read_table
from caseload.streaming import intake, monthly, seen_ids, status, update_log
from caseload.streaming.runner import Pace
from tests.support import (
    assert_matches_sql,
    make_fact_df,
    inject_failure,
    landing_row,
    landing,
    collect_rows,
    table,
    update_row,
    collect_values,
    write_parquet_file,
)


def feed(spark, *rows):
    return table(spark, schemas.UPDATES, rows)


def test_merge_applies_inserts_updates_and_deletes(spark, out):
    merge.publish_fact(
        make_fact_df(spark, *({"complaint_id": key} for key in "1122345")), out
    )
    updates_df = feed(
        spark,
        update_row(1, 9, complaint_id="2.0", issue="latest"),
        update_row(2, 3, complaint_id="2", issue="delivered last, but older"),
        update_row(3, 5, complaint_id="3", issue="loses the tie"),
        update_row(4, 5, "withdraw", complaint_id="3"),
        update_row(5, 5, complaint_id="4", date_received="2026-01-02"),
        update_row(6, 5, "publish", complaint_id="6", issue="new"),
        update_row(7, 5, complaint_id="five"),
    )
    merged_df = merge.merge_updates(updates_df, out)
    expected = [(1, "Fees"), (1, "Fees"), (2, "latest"), (5, "Fees"), (6, "new")]
    assert collect_rows(merged_df, "complaint_id", "issue") == expected
    rejected_df = spark.read.parquet(
        f"{versions.list_live_versions(spark, out)[-1]}/{merge.REJECTED_UPDATES}"
    )
    assert collect_values(rejected_df, "update_id") == [7]


def rewritten_months(spark, table_path):
    return sorted(
        path.name[-10:]
        for path in Path(versions.list_live_versions(spark, table_path)[-1], FACT).glob(
            "*/month*"
        )
    )


def test_merge_rewrites_only_affected_partitions_and_handles_emptied_partition(
    spark, out
):
    received_dates = ("2023-01-01", "2024-01-01", "2025-01-01", "2025-06-09")
    merge.publish_fact(
        make_fact_df(spark, *({"date_received": day} for day in received_dates)), out
    )
    merged_df = merge.merge_updates(
        feed(spark, update_row(1, 1, complaint_id="1", date_received="2025-06-01")), out
    )
    assert collect_rows(merged_df, "complaint_id", "received_year") == [
        (1, 2025),
        (2, 2024),
        (3, 2025),
        (4, 2025),
    ]
    assert rewritten_months(spark, out) == ["2025-06-01"]


def test_merge_respects_fact_analysis_window(spark, out):
    window = AnalysisWindow(date(2020, 1, 1), date(2021, 1, 1))
    merge.publish_fact(
        build_fact_from_landing(
            landing(spark, {"date_received": "2020-05-01"}), window
        ),
        out,
        window,
    )
    in_window = update_row(1, 1, date_received="2020-05-01", issue="revised")
    out_of_window = update_row(2, 1, complaint_id="2")
    assert collect_values(
        merge.merge_updates(feed(spark, in_window, out_of_window), out), "issue"
    ) == ["revised"]


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, out):
    merge.publish_fact(make_fact_df(spark, {}), out)
    updates_df = feed(spark, update_row(1, 1, "withdraw"))
    with pytest.raises(PySparkException):
        merge.merge_updates(inject_failure(updates_df, "issue_raw"), out)
    assert merge.read_fact(spark, out).count() == 1
    assert merge.merge_updates(updates_df, out).count() == 0


def test_incremental_merges_match_full_merge_and_are_idempotent(spark, odd_dir, out):
    merge.publish_fact(inputs.fact(spark, odd_dir), out)
    updates_df = inputs.table(spark, odd_dir, "complaint_updates")
    for batch_filter in ("update_id >= 250", "update_id < 300"):
        merged_df = merge.merge_updates(updates_df.filter(batch_filter), out)
    assert_matches_sql(merged_df, updates_sql.MERGED_FACT, odd_dir)
    assert_matches_sql(
        merge.merge_updates(updates_df, out), updates_sql.MERGED_FACT, odd_dir
    )
    assert not rewritten_months(spark, out)


def test_mart_restatement_matches_full_rebuild_and_is_idempotent(spark, tmp_path, out):
    fact_df = make_fact_df(
        spark, *({"date_received": f"2024-0{month}-01"} for month in (1, 2, 3, 3))
    )
    updates_df = feed(
        spark, update_row(1, 1, complaint_id="2", date_received="2024-05-01")
    )
    base_mart_df = publish_table(monthly_operations(fact_df), out)
    changes_df = merge.restate_monthly(base_mart_df, fact_df, updates_df, out)
    assert collect_rows(
        changes_df.filter("is_restated"), "month_start", "volume_change"
    ) == [
        (date(2024, 2, 1), -1),
        (date(2024, 5, 1), 1),
    ]
    assert (
        merge.restate_monthly(base_mart_df, fact_df, updates_df, out)
        .filter("is_restated")
        .isEmpty()
    )

    merge.publish_fact(fact_df, f"{tmp_path}/fact")
    rebuilt_df = monthly_operations(merge.merge_updates(updates_df, f"{tmp_path}/fact"))
    assert collect_rows(read_table(spark, out)) == collect_rows(rebuilt_df)


STREAMS = {
    "log": (
        "complaint_updates",
        update_log.start_update_log,
        update_log.read_update_log,
        updates_sql.UPDATE_LOG,
    ),
    "status": (
        "complaint_updates",
        status.start_complaint_status,
        status.read_complaint_status,
        updates_sql.COMPLAINT_STATUS,
    ),
    "intake": (
        "complaint_updates",
        intake.start_channel_intake,
        intake.read_channel_intake,
        updates_sql.CHANNEL_INTAKE,
    ),
    "monthly": (
        "landed_complaints",
        monthly.start_monthly_operations,
        monthly.read_monthly_operations,
        updates_sql.LIVE_MONTHLY_OPERATIONS,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_batches_and_recovers_from_failures(
    spark, odd_dir, tmp_path, out, monkeypatch, name
):
    input_name, start_stream, read_output, reference_sql = STREAMS[name]
    input_table = pq.read_table(inputs.path(odd_dir, input_name))
    shuffled_indices = random.Random(5).sample(
        range(len(input_table)), len(input_table)
    )
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def ingest_batches(*batch_ids):
        for batch_id in batch_ids:
            pq.write_table(
                input_table.take(shuffled_indices[batch_id::4]),
                source_dir / f"{batch_id}.parquet",
            )
        start_stream(
            spark, str(source_dir), out, Pace(max_files_per_batch=1)
        ).awaitTermination()

    original_write_text = files.write_text

    def fail_before_commit(*_):
        raise RuntimeError("stopped")

    def fail_after_commit(*args):
        original_write_text(*args)
        raise RuntimeError("stopped")

    ingest_batches(0)
    for failing_write, batch_ids in (
        (fail_before_commit, [1]),
        (fail_after_commit, []),
    ):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "write_text", failing_write)
            ingest_batches(*batch_ids)
    ingest_batches(2, 3)
    assert_matches_sql(
        read_output(spark, out).drop(*schemas.RAW_FIELDS), reference_sql, odd_dir
    )


def test_running_stream_ingests_new_files_and_preserves_session_config(
    spark, tmp_path, out
):
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    write_parquet_file(
        tmp_path / "landed" / "1.parquet", schemas.LANDING, [landing_row()]
    )
    query = monthly.start_monthly_operations(
        spark, f"{tmp_path}/landed", out, Pace("100 milliseconds")
    )
    try:
        query.processAllAvailable()
        assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
        # Files must appear in the source directory atomically, so write elsewhere and rename.
        staged_path = write_parquet_file(
            tmp_path / "2.parquet", schemas.LANDING, [landing_row()] * 2
        )
        Path(staged_path).rename(tmp_path / "landed" / "2.parquet")
        # The first call may return based on a directory listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(
        monthly.read_monthly_operations(spark, out), "complaint_volume"
    ) == [3]


def test_stream_ingests_file_with_old_modification_time(spark, tmp_path, out):
    for update_id, age_in_days in ((1, 0), (2, 30)):
        path = write_parquet_file(
            f"{tmp_path}/feed/{update_id}.parquet",
            schemas.UPDATES,
            [update_row(update_id, 1)],
        )
        modified_at = time.time() - age_in_days * 86_400
        os.utime(path, (modified_at, modified_at))
        update_log.start_update_log(spark, f"{tmp_path}/feed", out).awaitTermination()
    assert collect_values(update_log.read_update_log(spark, out), "update_id") == [1, 2]


def test_late_update_does_not_restore_withdrawn_complaint_after_compaction(spark, out):
    updates = [
        update_row(1, 5, "publish"),
        update_row(2, 9, "withdraw"),
        update_row(3, 2),
        update_row(4, 7),
    ]
    for update in updates:
        status.upsert_status(feed(spark, update), out, compact_after=2)
    assert len(versions.list_live_versions(spark, out)) == 2
    ((_, first_update_at, last_update_at, *rest),) = collect_rows(
        status.read_complaint_status(spark, out)
    )
    assert (first_update_at.day, last_update_at.day, *rest) == (
        2,
        9,
        2,
        True,
        None,
        None,
    )


def test_monthly_stream_reads_only_published_landing_versions(spark, tmp_path, out):
    landing_path = f"{tmp_path}/landing"
    for landing_df in (
        landing(spark, {}, {}, {"date_received": "2025-01-01"}),
        landing(spark, {}),
    ):
        load_landing(landing_df, landing_path, replace=True)
        with pytest.raises(KeyboardInterrupt), versions.new_version(
            spark, landing_path
        ) as unpublished_path:
            landing_df.write.parquet(unpublished_path)
            raise KeyboardInterrupt
        monthly.start_monthly_operations(spark, landing_path, out).awaitTermination()
        expected = collect_rows(
            monthly_operations(build_fact_from_landing(landing_df)),
            *monthly.MONTHLY_SCHEMA,
        )
        assert collect_rows(monthly.read_monthly_operations(spark, out)) == expected


def test_starting_monthly_stream_does_not_modify_caller_session_config(
    spark, tmp_path, out, monkeypatch
):
    path = write_parquet_file(
        tmp_path / "landed" / "1.parquet", schemas.LANDING, [landing_row()]
    )
    monkeypatch.setattr(
        spark.conf, "set", lambda *_: pytest.fail("a setting was changed")
    )
    monthly.start_monthly_operations(spark, path, out).awaitTermination()


def test_id_index_limits_run_count_and_deduplicates_oldest_id(spark, out):
    assert (
        max(
            len(seen_ids.list_index_runs(["batch"] * batch_count))
            for batch_count in range(1, 51)
        )
        == 5
    )
    for update_id in range(1, 10):
        duplicates = [
            update_row(seen_id, 1)
            for seen_id in {1, update_id - 1, update_id // 2} - {0}
        ]
        update_log.append_updates(
            feed(spark, update_row(update_id, 1), *duplicates), out
        )
    assert collect_values(update_log.read_update_log(spark, out), "update_id") == list(
        range(1, 10)
    )
    run_paths = seen_ids.list_index_runs(versions.list_live_versions(spark, out))
    assert [
        collect_values(spark.read.parquet(path), "update_id") for path in run_paths
    ] == [[9], list(range(1, 9))]
