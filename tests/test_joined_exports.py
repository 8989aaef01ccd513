"""Tests that part files of unbounded exports are merged into one file, using file system concat where supported."""

from pathlib import Path

import pytest

from caseload.sources import files
from caseload.sources.exports import export_csv


@pytest.fixture(params=["concatenating", "plain"])
def storage(request, spark, monkeypatch):
    """Run with and without native concat support.

    The raw local file system (no checksum layer) supports concat, so part files must not be read back when using it.
    """
    if request.param == "concatenating":
        hadoop = spark._jvm.org.apache.hadoop.fs
        raw_fs = hadoop.FileSystem.getLocal(
            spark._jsc.hadoopConfiguration()
        ).getRawFileSystem()
        monkeypatch.setattr(files, "_open", lambda _, path: (raw_fs, hadoop.Path(path)))
        monkeypatch.delattr(files, "_reading")


@pytest.mark.parametrize("parts", [1, 5])
def test_part_files_are_concatenated_in_order_with_single_header(
    spark, out, storage, set_conf, parts
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", str(parts))
    export_csv(spark.range(100), out, ["-id"], open_ended=True)
    (csv_file,) = Path(out).glob("*.csv")
    assert csv_file.read_text().splitlines() == ["id", *map(str, range(99, -1, -1))]
