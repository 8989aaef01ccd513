"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from caseload import frames
from caseload.operators import marts, monitoring, profiling, staging
from caseload.operators.preparation import prepare_complaints
from caseload.plans.merge import publish_fact
from caseload.queries import (
    dashboard,
    dashboard_sql,
    ingest,
    ingest_sql,
    inputs,
    predictions,
    profiles,
    quality,
    quality_sql,
    updates,
    updates_sql,
)
from tests.support import (
    assert_matches_sql,
    physical_plan,
    collect_rows,
    stages_run,
    collect_values,
)

# The JVM does not JIT-compile larger methods; they run interpreted, which is several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def source(spark, sample_dir):
    return inputs.table(spark, sample_dir, "source_complaints")


@pytest.fixture
def fact(spark, sample_dir):
    return inputs.fact(spark, sample_dir)


@pytest.fixture
def tiny_limits(set_conf, monkeypatch):
    """Disable lookup broadcasts and treat any key with over 20 rows as a hot key."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(frames, "HOT_KEY_ROWS", 20)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_broadcast_size_estimate_accounts_for_value_length(spark, monkeypatch, kind):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 1000)
    small_df, large_df = (
        spark.range(3).select("id", F.lit("x" * size).cast(kind).alias("value"))
        for size in (10, 1000)
    )
    assert frames.fits_broadcast(small_df) and not frames.fits_broadcast(large_df)


def columns_read(df):
    return set(
        re.findall(
            r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", physical_plan(df))[1]
        )
    )


def test_scans_prune_columns_and_push_down_date_filters(set_conf, source, fact):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    mart_df = marts.channel_mix(fact)
    assert columns_read(mart_df) == {
        "date_received_raw",
        "complaint_id_raw",
        "submitted_via_raw",
    }
    assert "GreaterThanOrEqual(date_received_raw,2023-01-01)" in physical_plan(mart_df)
    yearly_df = profiling.profile_years(prepare_complaints(source))
    assert columns_read(yearly_df) == {"date_received"}
    assert "GreaterThanOrEqual(date_received,2022-12-31)" in physical_plan(yearly_df)


def test_row_level_layers_do_not_shuffle(source, fact):
    assert "Exchange" not in physical_plan(prepare_complaints(source)) + physical_plan(
        fact
    )


def test_year_filter_prunes_published_fact_partitions(fact, out):
    plan = physical_plan(publish_fact(fact, out).filter("received_year = 2024"))
    assert re.search(r"PartitionFilters: \[[^]]*received_year", plan)


def test_training_and_scoring_push_down_separate_date_ranges(
    spark, sample_dir, set_conf, monkeypatch
):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    original_train = predictions.train_risk_model
    plans = []

    def capture_plan_and_train(history, target):
        plans.append(physical_plan(history))
        return original_train(history, target)

    monkeypatch.setattr(predictions, "train_risk_model", capture_plan_and_train)
    plans.append(physical_plan(predictions.late_response_risk(spark, sample_dir)))
    pushed_bounds = [
        re.findall(r"ThanOrEqual\(date_received_raw,([\d-]+)\)", plan) for plan in plans
    ]
    assert pushed_bounds == [["2023-01-01", "2024-12-31"], ["2025-01-01", "2025-12-31"]]


def test_profile_scans_source_three_times(spark, sample_dir, source):
    row_count = source.count()
    with stages_run(spark) as stages:
        profiles.profile_report(spark, sample_dir)
    assert sum(stage.inputRecords() >= row_count for stage in stages) == 3


def test_top_k_applies_partial_limit_before_shuffle(source, fact):
    for df in (
        profiling.profile_top_values(profiling.count_values(source)),
        monitoring.review_sample(fact),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", physical_plan(df))


def test_totals_reuse_shuffle_instead_of_rescanning(set_conf, fact):
    set_conf("spark.sql.adaptive.enabled", "false")
    for df in (monitoring.review_sample(fact), monitoring.heavy_company_issues(fact)):
        assert physical_plan(df).count("FileScan") == 1


def test_filters_on_csv_fields_do_not_repeat_parsing(spark, sample_dir):
    assert (
        physical_plan(
            prepare_complaints(ingest.read_source_csv(spark, sample_dir))
        ).count("from_csv")
        == 1
    )


def test_wide_projections_stay_within_jit_method_size_limit(
    spark, sample_dir, set_conf, capsys, source, fact
):
    set_conf("spark.sql.adaptive.enabled", "false")
    wide_dfs = [
        prepare_complaints(source),
        staging.stage(inputs.landing(spark, sample_dir)),
        fact,
    ]
    for df in (
        *wide_dfs,
        ingest.read_source_csv(spark, sample_dir),
        ingest.read_prepared_csv(spark, sample_dir),
    ):
        df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ingest.read_prepared_csv, ingest_sql.PREPARED_CSV_ROWS),
        (quality.deduplicate_fact, quality_sql.LATEST_FACT_ROWS),
        (updates.merge_complaint_updates, updates_sql.MERGED_FACT),
        (dashboard.selected_company_share, dashboard_sql.SELECTED_COMPANY_SHARE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_when_lookups_are_too_large_to_broadcast(
    spark, odd_dir, tiny_limits, query, sql
):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(
    spark, tiny_limits, set_conf, how
):
    set_conf("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = frames.join_lookup(skewed_df, lookup_df, "key", how)
    assert collect_rows(joined_df) == collect_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert (
        max(collect_values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 600
    )
