"""Shared helpers for the strict CSV readers: column lookup, record parsing and file-level rejection.

One bad record rejects the whole file, because a partial load could be mistaken for a complete one. Each file
is validated with a partial aggregation that is joined back to the records, so no task holds an entire file.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.frames import join_lookup
from caseload.functions.csv_text import is_well_formed, split_record
from caseload.functions.reuse import built_once, prevent_filter_pushdown

log = logging.getLogger(__name__)

IS_HEADER = "record_no = 0"
IS_DATA = "record_no <> 0"


@dataclass(frozen=True)
class CsvRead:
    """A CSV read result: ``rows`` from accepted files, and ``files`` with each ``file_id`` and any rejection ``reason``."""

    rows: DataFrame
    files: DataFrame | None = None
    accepted_count: int = 0
    refused_count: int = 0

    @property
    def refused(self) -> DataFrame | None:
        """The rejected files, or None if there are none."""
        return (
            self.files.filter("reason IS NOT NULL").select("file_id", "reason")
            if self.refused_count
            else None
        )


def aggregate_with_headers(records: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate records by file and add ``header``, an array of column names that is null if its quoting is invalid."""
    header_text = F.get(
        F.collect_list(F.when(F.expr(IS_HEADER), F.col("record_text"))), 0
    ).alias("header")
    header = F.when(is_well_formed("header"), split_record("header"))
    return (
        records.groupBy("file_id")
        .agg(*agg_exprs, header_text)
        .withColumn("header", header)
    )


def find_header_positions(names: Iterable[str]) -> Column:
    """Return the zero-based position of each name's first occurrence in ``header``, or null if any is missing."""
    positions = F.transform(
        text_array(*names),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    return F.when(~F.array_contains(positions, -1), positions)


@built_once
def text_array(*values: str) -> Column:
    """Build an array column of string literals."""
    return F.array(*map(F.lit, values))


def split_fields(records: DataFrame, field_count: int) -> DataFrame:
    """Add ``fields``, an array with at least the first ``field_count`` fields of each well-formed record.

    Empty fields become null. Uses Spark's CSV parser except where it is known to fail: on U+0000 and
    U+FFFF, which it treats as end of input, and on records long enough to exceed its column limit.
    """
    record = F.col("record_text")
    needs_fallback = (
        record.contains(chr(0))
        | record.contains(chr(0xFFFF))
        | (F.octet_length(record) > 20_000)
    )
    schema = ", ".join(f"field_{index} string" for index in range(field_count))
    parsed = F.when(~needs_fallback, F.from_csv(record, schema, {"escape": '"'}))
    fields = F.when(F.isnull("parsed"), split_record("record_text")).otherwise(
        F.array("parsed.*")
    )
    return (
        records.withColumn("parsed", parsed)
        .withColumn("fields", prevent_filter_pushdown(fields))
        .drop("parsed")
    )


def fields_by_position(columns: Iterable[str]) -> list[str]:
    """Build SQL expressions that select and alias ``fields`` at the file's ``positions``. Missing fields are null."""
    return [
        f"get(fields, positions[{index}]) AS `{name}`"
        for index, name in enumerate(columns)
    ]


def filter_accepted_files(records: DataFrame, validation_df: DataFrame) -> CsvRead:
    """Keep the data records of files with no rejection ``reason``, and log the rejected files."""
    accepted_df = join_lookup(
        records.filter(IS_DATA),
        validation_df.filter("reason IS NULL").drop("reason"),
        "file_id",
    )
    counts = validation_df.selectExpr(
        "count_if(reason IS NULL)", "count(reason)"
    ).first()
    result = CsvRead(accepted_df, validation_df.select("file_id", "reason"), *counts)
    if result.refused_count:
        for file_id, reason in result.refused.toLocalIterator():
            log.warning("Refused file %s: %s", file_id, reason)
    return result
