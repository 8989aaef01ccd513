"""Dimension tables built from the fact table's distinct values, with natural keys and no history tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.staging import add_calendar_columns
from caseload.scratch import checkpoint


def dim_date(fact: DataFrame) -> DataFrame:
    """Return the distinct received dates with their calendar attributes. Gaps are not filled."""
    return add_calendar_columns(
        fact.selectExpr("date_received AS date_day").distinct(), "date_day"
    )


def dim_company(fact: DataFrame) -> DataFrame:
    """Return the distinct company names. Spelling variants are not merged."""
    return fact.select("company_name").distinct()


def dim_product(fact: DataFrame) -> DataFrame:
    """Return the distinct product and sub-product pairs. Renamed products are not merged."""
    return fact.select("product", "sub_product").distinct()


def dim_state(fact: DataFrame) -> DataFrame:
    """Return the distinct state codes, including any that are missing from lookup tables."""
    return fact.select("state_code").distinct()


DIMENSIONS = {
    "dim_date": dim_date,
    "dim_company": dim_company,
    "dim_product": dim_product,
    "dim_state": dim_state,
}

# Maps each foreign key in the fact table to the (dimension, column) it references.
FOREIGN_KEYS = {
    "date_received": ("dim_date", "date_day"),
    "company_name": ("dim_company", "company_name"),
    "state_code": ("dim_state", "state_code"),
}
_FACT_COLUMNS = {name: [key] for key, (name, _) in FOREIGN_KEYS.items()} | {
    "dim_product": ["product", "sub_product"]
}


def build_dimensions(fact: DataFrame) -> dict[str, DataFrame]:
    """Build all four dimensions in one scan of the fact table."""
    columns = [
        column for dim_columns in _FACT_COLUMNS.values() for column in dim_columns
    ]
    grouping_flags = [
        (F.grouping(dim_columns[0]) == 0).alias(name)
        for name, dim_columns in _FACT_COLUMNS.items()
    ]
    distinct_values = checkpoint(
        fact.groupingSets(list(_FACT_COLUMNS.values()), *columns).agg(*grouping_flags)
    )
    return {
        name: build_dimension(distinct_values.filter(name))
        for name, build_dimension in DIMENSIONS.items()
    }
