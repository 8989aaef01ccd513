"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing, suppress
from datetime import datetime, timezone
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from caseload.errors import MissingInputError


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves identically in every process."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_path(spark: SparkSession, pattern: str) -> str:
    """Return the path or glob pattern, or raise ``MissingInputError`` if nothing matches it."""
    fs, hadoop_path = _open(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise MissingInputError(f"Input not found: {pattern}")
    return pattern


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist. For a file, list its own name."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _open(spark, folder)
    fs.mkdirs(hadoop_path)


def write_text(
    spark: SparkSession, path: str, text: str, followed_by: Iterable[str] = ()
) -> None:
    """Write a short string to a new file, then append the ``followed_by`` files. Fails if the file already exists."""
    fs, hadoop_path = _open(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
        for source_path in followed_by:
            with _reading(spark, source_path) as source:
                source.transferTo(stream)
    finally:
        stream.close()


def concat_parts(
    spark: SparkSession, path: str, text: str, parts: Sequence[str]
) -> None:
    """Like ``write_text``, for part files that share one scratch folder and may be deleted by the operation.

    Uses native concat when the source and destination are on one file system that supports it, such as HDFS.
    Otherwise, or if concat fails (e.g. in an encryption zone), the bytes are copied through the driver.
    """
    fs, hadoop_path = _open(spark, path)
    if parts and not fs.exists(hadoop_path):
        header_path = f"{parts[0]}.head"
        concat_path = f"{parts[0]}.joined"
        scratch_fs, target = _open(spark, concat_path)
        if scratch_fs.getUri().equals(fs.getUri()) and scratch_fs.hasPathCapability(
            target, "fs.capability.paths.concat"
        ):
            # Start with an empty target, since some file systems append to it and others replace it.
            write_text(spark, concat_path, "")
            write_text(spark, header_path, text)
            sources = [_open(spark, part)[1] for part in (header_path, *parts)]
            sources = [
                source
                for source in sources
                if scratch_fs.getFileStatus(source).getLen()
            ]
            java_sources = spark.sparkContext._gateway.new_array(
                spark._jvm.org.apache.hadoop.fs.Path, len(sources)
            )
            for index, source in enumerate(sources):
                java_sources[index] = source
            with suppress(Py4JJavaError, PySparkException):
                scratch_fs.concat(target, java_sources)
                text, parts = "", [concat_path]
                if fs.mkdirs(hadoop_path.getParent()) and fs.rename(
                    target, hadoop_path
                ):
                    return
    write_text(spark, path, text, followed_by=parts)


def _reading(spark: SparkSession, path: str) -> closing:
    fs, hadoop_path = _open(spark, path)
    return closing(fs.open(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    with _reading(spark, path) as source:
        return json.loads(source.readAllBytes())


def write_evidence(
    spark: SparkSession,
    document: Mapping[str, Any],
    path: str,
    generated_at: datetime | None = None,
) -> None:
    """Write a nested JSON document of totals and validation results, with a UTC generation timestamp."""
    timestamp = (generated_at or datetime.now()).astimezone(timezone.utc).isoformat()
    write_text(
        spark,
        path,
        json.dumps({"generated_at_utc": timestamp, **document}, indent=2, default=str)
        + "\n",
    )
