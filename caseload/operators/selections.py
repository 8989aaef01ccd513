"""Apply saved dashboard filters (selections) to the marts.

A selection has a list of values for each of year, product, state and channel. A null or empty list selects
everything; otherwise values match exactly, duplicates are ignored and nulls match nothing. Each list only
filters the marts that have its column. All selections are evaluated in a single query.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.frames import union_all
from caseload.functions.measures import VOLUME, response_rates, share_within, total
from caseload.layouts import MARTS
from caseload.scratch import checkpoint
from caseload.settings import COMPANY_MIN_VOLUME

SELECTIONS_SCHEMA = {
    "selection_id": "bigint",
    "selected_years": "array<int>",
    "selected_products": "array<string>",
    "selected_states": "array<string>",
    "selected_channels": "array<string>",
}

_SELECTION_COLUMNS = {
    "received_year": "selected_years",
    "product": "selected_products",
    "state_code": "selected_states",
    "submitted_via": "selected_channels",
}


def slice_marts(
    marts: Mapping[str, DataFrame],
    years: Sequence[int] = (),
    products: Sequence[str] = (),
    states: Sequence[str] = (),
    channels: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Filter the marts by one selection given as arguments. Stored shares, ranks and lags are not recomputed."""
    filters = dict(zip(_SELECTION_COLUMNS, (years, products, states, channels)))
    sliced = {}
    for name, mart in marts.items():
        for column, values in filters.items():
            if values and column in mart.columns:
                mart = mart.filter(F.col(column).isin(*values))
        sliced[name] = mart
    return sliced


def apply_selections(mart: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the mart rows that match each selection, tagged with its ``selection_id``.

    Uses a null-safe equi-join with null as a wildcard key. A selection is exploded to its listed values, or null
    if it has none, and a mart row to both its value and null. This avoids a cross join.
    """
    columns = [column for column in _SELECTION_COLUMNS if column in mart.columns]
    keyed_mart, keyed_selections = mart, selections
    for column in columns:
        selection_column = _SELECTION_COLUMNS[column]
        join_keys = f"if(size({selection_column}) > 0, array_except({selection_column}, array(NULL)), array(NULL))"
        keyed_selections = keyed_selections.selectExpr(
            "*", f"explode({join_keys}) AS wanted_{column}"
        )
        keyed_mart = keyed_mart.selectExpr(
            "*", f"explode(array_distinct(array({column}, NULL))) AS offered_{column}"
        )
    join_condition = F.expr(
        " AND ".join(f"offered_{column} <=> wanted_{column}" for column in columns)
    )
    return keyed_mart.join(keyed_selections, join_condition).selectExpr(
        "selection_id", *mart.columns
    )


def selected_product_share(products: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute each product's share of complaints per selection and year from the product mart."""
    selected = apply_selections(
        products.select("received_year", "product", VOLUME), selections
    )
    return selected.withColumn(
        "product_share", share_within("selection_id", "received_year")
    )


def selected_company_share(
    companies: DataFrame, selections: DataFrame, threshold: int = COMPANY_MIN_VOLUME
) -> DataFrame:
    """Compute each company's share and timely rate per selection from counts by year, company and product.

    Only rows with a volume of at least ``threshold`` are included, so a company's low-volume products are excluded.
    """
    counts = (VOLUME, "timely_response_count", "timely_response_denominator")
    eligible = companies.filter(F.col(VOLUME) >= threshold).select(
        "received_year", "company_name", "product", *counts
    )
    by_company = apply_selections(eligible, selections).groupBy(
        "selection_id", "company_name"
    )
    company_totals = checkpoint(by_company.agg(*map(total, counts)))
    selection_totals = company_totals.groupBy("selection_id").agg(
        total(VOLUME, "selection_volume")
    )
    return company_totals.join(selection_totals, "selection_id").select(
        "selection_id",
        "company_name",
        VOLUME,
        F.try_divide(VOLUME, "selection_volume").alias("company_share"),
        response_rates()["timely_response_rate"].alias("timely_response_rate"),
    )


def top_issues(issues: DataFrame, selections: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` issues for each selected product and year. Ties can yield more than ``k`` rows."""
    rank_column = "issue_volume_rank_within_product"
    top_ranked = issues.filter(F.col(rank_column) <= k).select(
        "received_year", "product", "issue", VOLUME, rank_column
    )
    return apply_selections(top_ranked, selections)


def union_mart_slices(
    marts: Mapping[str, DataFrame], selections: DataFrame
) -> DataFrame:
    """Apply every selection to every workload mart and union the results in long format.

    Metrics are not recomputed after filtering: January keeps its growth rate even if December is filtered out.
    """
    return union_all(
        apply_selections(mart, selections).selectExpr(_long_format_exprs(name))
        for name, mart in marts.items()
    )


def _long_format_exprs(mart_name: str) -> list[str]:
    layout = MARTS[mart_name]
    labels = [
        f"string({column})" for column in layout.key if column != "received_year"
    ] + ["''"]

    def build_measure_expr(measure: str, data_type: str) -> str:
        column = next(
            (name for name in layout.schema if f"_{measure}_" in name), "NULL"
        )
        return f"cast({column} AS {data_type}) AS stored_{measure}"

    return [
        "selection_id",
        f"'{mart_name}' AS mart_name",
        "received_year",
        f"{labels[0]} AS label_1",
        f"{labels[1]} AS label_2",
        VOLUME,
        build_measure_expr("share", "double"),
        build_measure_expr("rank", "int"),
        build_measure_expr("growth", "double"),
    ]
