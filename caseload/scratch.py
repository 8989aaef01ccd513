"""Helpers for materializing intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from caseload.errors import CaseloadError


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="caseload-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise CaseloadError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/caseload-{purpose}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Use for aggregates that several branches read in full."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def spill(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet. Use for wide tables whose consumers benefit from column pruning."""
    return _materialize(rows, make_scratch_path(rows.sparkSession, purpose))


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory on shared storage and delete only that directory on exit."""
    path = make_scratch_path(spark, purpose)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_spills(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a ``spill`` function whose files are deleted on exit. Its DataFrames must not be read afterwards."""
    with temporary_folder(spark, "job") as temp_dir:
        yield lambda rows, purpose: _materialize(
            rows, f"{temp_dir}/{purpose}-{uuid4().hex}"
        )
