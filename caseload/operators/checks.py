"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.errors import ColumnMismatchError
from caseload.frames import cross_join_aggregates
from caseload.functions.measures import VOLUME, total
from caseload.operators.dimensions import FOREIGN_KEYS

CALENDAR_MISMATCH_CONDITION = "source_year <> year(date_received) OR source_month_start <> trunc(date_received, 'month')"


def _count_rows(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).count().withColumnRenamed("count", "row_count")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where the column is null. On Parquet, predicate pushdown skips row groups without nulls."""
    return df.filter(F.isnull(column))


def check_unique(df: DataFrame, *columns: str) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    not_null_condition = " AND ".join(f"`{column}` IS NOT NULL" for column in columns)
    return _count_rows(df.filter(not_null_condition), *columns).filter("row_count > 1")


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return the distinct values not in ``values`` with their ``row_count``. Nulls are allowed."""
    return _count_rows(df.filter(~F.col(column).isin(*values)), column)


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return non-null foreign keys that are missing from the parent, with their ``row_count``.

    The child is aggregated by key first, so the join stays cheap even with skewed keys or a large parent.
    """
    key_counts = _count_rows(child.filter(F.isnotnull(column)), column)
    return key_counts.join(
        parent.selectExpr(f"`{parent_column}` AS `{column}`"), column, "left_anti"
    )


def check_calendar_fields(staged: DataFrame) -> DataFrame:
    """Return staged rows whose audit year or month does not match the received date. Nulls are allowed."""
    return staged.filter(CALENDAR_MISMATCH_CONDITION).select(
        "complaint_id", "date_received", "source_year", "source_month_start"
    )


def check_mart_total(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Return one row if the mart's total volume differs from the fact row count. An empty mart sums to 0."""
    totals = cross_join_aggregates(
        fact.selectExpr("count(*) AS expected_volume"),
        mart.agg(total(VOLUME, "actual_volume")),
    )
    return totals.filter("expected_volume <> actual_volume")


def check_contract(
    df: DataFrame, columns: Iterable[str], table_name: str = "table"
) -> None:
    """Raise ``ColumnMismatchError`` unless the DataFrame has exactly these columns, in this order."""
    if df.columns != list(columns):
        raise ColumnMismatchError(
            f"{table_name} has the columns {df.columns}, but must have {list(columns)}"
        )


def find_missing_dimension_keys(incoming: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the date, company and state keys in ``incoming`` that are not yet in the fact table's dimensions."""
    return _count_dimension_keys(incoming).join(
        _count_dimension_keys(fact), ["dimension", "missing_key"], "left_anti"
    )


def _count_dimension_keys(fact: DataFrame) -> DataFrame:
    dim_names = F.lit([name for name, _ in FOREIGN_KEYS.values()])
    counts = count_keys(fact, list(FOREIGN_KEYS))
    return counts.select(
        dim_names[F.col("position")].alias("dimension"),
        F.col("key").alias("missing_key"),
        "row_count",
    )


def count_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per non-null value of each column in a single scan.

    Returns ``position`` (the index in ``columns``), ``key`` (the value as a string) and ``row_count``.
    """
    unique_columns = list(dict.fromkeys(columns))
    keys = F.posexplode(
        F.array(*(F.col(column).cast("string") for column in columns))
    ).alias("position", "key")
    counts = df.groupingSets(
        [[column] for column in unique_columns], *unique_columns
    ).count()
    return counts.select(keys, F.col("count").alias("row_count")).filter(
        "key IS NOT NULL"
    )
