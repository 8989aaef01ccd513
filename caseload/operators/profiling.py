"""Exact profiling statistics for the source data, the prepared extract and the landing table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseload import schemas
from caseload.frames import create_literal_df
from caseload.functions.dates import in_window
from caseload.functions.measures import total
from caseload.functions.parsing import parse_utc_date
from caseload.operators.preparation import (
    fill_categories,
    null_missing_markers,
    parse_utc_dates,
    filter_to_window,
)
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow


def profile_extent(source: DataFrame, column: str = "date_received") -> DataFrame:
    """Return the source row count and UTC date range, before filtering to an analysis window."""
    return source.select(parse_utc_date(column).alias("day")).selectExpr(
        "count(*) AS row_count", "min(day) AS first_day", "max(day) AS last_day"
    )


def _with_missing_as_null(source: DataFrame, columns: Sequence[str]) -> DataFrame:
    date_cols = [name for name in columns if name in schemas.DATE_FIELDS]
    return null_missing_markers(
        parse_utc_dates(source, date_cols),
        [name for name in columns if name not in date_cols],
    )


def _missing_counts(columns: Iterable[str]) -> list[str]:
    return [f"count(*) - count(`{name}`) AS `{name}`" for name in columns]


def profile_missing(
    source: DataFrame, columns: Iterable[str] = schemas.SOURCE
) -> DataFrame:
    """Count nulls, missing-value markers and unparseable dates per column across the entire source."""
    columns = list(columns)
    counts = _with_missing_as_null(source, columns).selectExpr(_missing_counts(columns))
    return counts.unpivot([], None, "column_name", "missing_count")


def profile_overview(
    source: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW, by: Sequence[str] = ()
) -> DataFrame:
    """Compute row count, date range and missing counts by ``year`` (null outside the window) in one scan."""
    year = F.when(in_window("date_received", window), F.year("date_received")).alias(
        "year"
    )
    extent_exprs = (
        "count(*) AS row_count",
        "min(date_received) AS first_day",
        "max(date_received) AS last_day",
    )
    agg_exprs = map(F.expr, (*extent_exprs, *_missing_counts(schemas.SOURCE)))
    return (
        _with_missing_as_null(source, list(schemas.SOURCE))
        .groupBy(*by, year)
        .agg(*agg_exprs)
    )


def profile_keys(table: DataFrame, key: str = "complaint_id") -> DataFrame:
    """Count rows, distinct keys, excess duplicate rows and duplicated keys. All nulls count as one key."""
    return (
        table.groupBy(key)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            "count(*) AS distinct_keys",
            "coalesce(sum(count - 1), 0) AS surplus_rows",
            "count_if(count > 1) AS repeated_keys",
        )
    )


def profile_years(prepared: DataFrame) -> DataFrame:
    """Count rows per year to check that the years are complete and comparable."""
    return prepared.groupBy("year").agg(F.count("*").alias("row_count"))


def count_values(
    source: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
    columns: Sequence[str] = schemas.CATEGORY_FIELDS,
) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and cleaned ``category`` within the analysis window.

    Raw values are aggregated first, so cleaning runs once per distinct value instead of once per row.
    """
    stack_args = ", ".join(f"'{name}', `{name}`" for name in columns)
    return (
        filter_to_window(source, window)
        .selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, category)")
        .groupBy("column_name", "category")
        .count()
        .transform(null_missing_markers, ["category"])
        .transform(fill_categories, ["category"])
        .groupBy("column_name", "category")
        .agg(total("count", "row_count"))
    )


def profile_cardinality(
    value_counts: DataFrame, columns: Sequence[str] = schemas.CATEGORY_FIELDS
) -> DataFrame:
    """Return each column's exact distinct count, including ``Unknown``, from the ``count_values`` output."""
    schema = {"column_name": "string", "distinct_count": "bigint"}
    zeros = create_literal_df(
        value_counts.sparkSession, schema, [(name, 0) for name in columns]
    )
    ones = value_counts.selectExpr("column_name", "1L AS distinct_count")
    return ones.unionByName(zeros).groupBy("column_name").agg(total("distinct_count"))


def profile_top_values(value_counts: DataFrame, k: int = 50) -> DataFrame:
    """Return each column's top ``k`` values from the ``count_values`` output, breaking ties by ascending value.

    Spark applies the limit within each task before the shuffle, so no task receives all values of a column.
    """
    by_frequency = Window.partitionBy("column_name").orderBy(
        F.desc("row_count"), "category"
    )
    return value_counts.withColumn(
        "value_rank", F.row_number().over(by_frequency)
    ).filter(f"value_rank <= {k:d}")


def load_audit(landing: DataFrame) -> DataFrame:
    """Count landing rows and distinct IDs. IDs are compared as strings, so ``7`` and ``7.0`` are distinct."""
    return landing.selectExpr(
        "count(*) AS total_rows", "count(DISTINCT complaint_id_raw) AS distinct_ids"
    )
