"""Read CSV files as a table of unparsed records: ``file_id``, ``record_no`` and ``record_text``.

``record_no`` orders the records within a file, and record 0 is the header. The strict readers operate on this table,
so they support both files on disk and records that an ingestion service has already stored.

Spark's multi-line CSV mode reads each file in a single task, regardless of size. This module reads lines in parallel,
and each task assembles its own records. Only records that cross a split boundary are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.errors import MissingInputError
from caseload.frames import create_literal_df, union_all
from caseload.functions import csv_text
from caseload.scratch import spill, temporary_spills
from caseload.sources import csv_lines, files, versions

# A DataFrame, a Parquet table path (ending in .parquet), or CSV file paths and glob patterns.
CsvInput = DataFrame | str | Sequence[str]

_RECORDS_SCHEMA = {"file_id": "string", "record_no": "bigint", "record_text": "string"}


@contextmanager
def open_input(
    spark: SparkSession, source: CsvInput, *, one_line_header: bool = False
) -> Iterator[DataFrame]:
    """Yield the input as a DataFrame. CSV files are read as records, and their scratch data is deleted on exit."""
    if isinstance(source, DataFrame):
        yield source
        return
    paths = [source] if isinstance(source, str) else list(source)
    if not paths:
        raise MissingInputError("No input files were given")
    if all(path.rstrip("/").endswith(".parquet") for path in paths):
        yield spark.read.parquet(*(files.require_path(spark, path) for path in paths))
        return
    paths = [versions.find_current(spark, path) or path for path in paths]
    with temporary_spills(spark) as store:
        yield read_csv_records(
            spark, paths, one_line_header=one_line_header, store=store
        )


def read_csv_records(
    spark: SparkSession,
    paths: Sequence[str],
    *,
    one_line_header: bool = False,
    store: Callable[[DataFrame, str], DataFrame] = spill,
) -> DataFrame:
    """Split plain or compressed CSV files into records, which may span any number of lines.

    ``file_id`` is the file path and ``record_no`` is the record's zero-based position in the file. A record ends at
    the first line with invalid quoting. If it is already long at that point, or its quote is never closed, its lines
    are not concatenated and its text is null. An empty file gets an empty header. With ``one_line_header``, the
    first line is a complete record regardless of its content.
    """
    text_df = spark.read.text(
        [files.require_path(spark, path) for path in dict.fromkeys(paths)], lineSep="\n"
    )
    lines = text_df.select(
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        (F.lit(one_line_header) & (F.col("_metadata.file_block_start") == 0)).alias(
            "skips_line"
        ),
        _quote_state_transition("value").alias("effect"),
        csv_text.closes_record("value").alias("closes"),
        F.col("value").cast("binary").alias("line"),
    )
    # Collects one small row per split, comparable to the metadata Spark already holds to plan the scan.
    splits = csv_lines.resolve_splits(
        lines.drop("line")
        .mapInArrow(csv_lines.summarize, csv_lines.SUMMARY_SCHEMA)
        .collect()
    )
    lines = lines.select("split", "skips_line", "effect", "line")
    spans = {(split.file_id, span) for split in splits.values() for span in split.spans}

    complete_records = lines.mapInArrow(
        partial(csv_lines.whole_records, splits=splits), csv_lines.RECORDS_SCHEMA
    )
    record_dfs = [
        complete_records.withColumn("record_text", F.col("record_text").cast("string"))
    ]
    if any(span.is_sound for _, span in spans):
        fragments = lines.mapInArrow(
            partial(csv_lines.fragments, splits=splits), csv_lines.FRAGMENTS_SCHEMA
        )
        sorted_lines = F.sort_array(
            F.collect_list(
                F.struct("line_no", F.col("line").cast("string").alias("line"))
            )
        )
        record_text = F.array_join(sorted_lines["line"], "\n").alias("record_text")
        record_dfs.append(
            store(fragments.groupBy("file_id", "record_no").agg(record_text), "records")
        )

    non_empty_files = {_normalize_path(split.file_id) for split in splits.values()}
    placeholders = [
        (path, 0, "")
        for path in map(_normalize_path, text_df.inputFiles())
        if path not in non_empty_files
    ]
    placeholders += [
        (file_id, span.first, None) for file_id, span in spans if not span.is_sound
    ]
    if placeholders:
        record_dfs.append(create_literal_df(spark, _RECORDS_SCHEMA, placeholders))

    record = F.col("record_text")
    without_trailing_cr = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return union_all(record_dfs).withColumn("record_text", without_trailing_cr)


def _quote_state_transition(line: str) -> Column:
    odd_case = F.when(csv_text.opens_record(line), csv_lines.SWAPS).otherwise(
        csv_lines.ENDS
    )
    even_case = F.when(csv_text.continues_record(line), csv_lines.KEEPS).otherwise(
        csv_lines.ENDS
    )
    has_quotes = F.col(line).contains('"')
    return (
        F.when(~has_quotes, csv_lines.KEEPS)
        .when(csv_text.has_odd_quotes(line), odd_case)
        .otherwise(even_case)
        .cast("byte")
    )


def _normalize_path(path: str) -> str:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark uses both forms for paths without a host."""
    return re.sub(r"^(\w+):///", r"\1:/", path)
