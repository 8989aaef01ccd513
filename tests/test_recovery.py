"""Test that results based on row numbering are deterministic when recomputed after an executor's shuffle files are lost."""

import random

from caseload.queries import labels
from caseload.sources.csv_records import read_csv_records
from tests.support import csv_record, collect_rows, write_lines


def simulate_shuffle_loss(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_multiline_csv_records_are_deterministic_after_shuffle_loss(
    spark, tmp_path, set_conf
):
    rng = random.Random(1)
    lines = [
        csv_record([record_id, "line\n" * rng.randint(0, 3)])
        for record_id in range(20_000)
    ]
    set_conf("spark.sql.files.maxPartitionBytes", "20000")
    records_df = read_csv_records(spark, [write_lines(tmp_path / "file.csv", lines)])
    for _ in range(2):
        assert [text for _, _, text in collect_rows(records_df)] == lines
        simulate_shuffle_loss(spark)


def test_company_name_variants_are_deterministic_after_shuffle_loss(spark, odd_dir):
    variants_df = labels.company_name_variants(spark, odd_dir)
    expected = collect_rows(variants_df)
    simulate_shuffle_loss(spark)
    assert collect_rows(variants_df) == expected
