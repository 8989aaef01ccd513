"""Reconciliation checks that verify totals match between pipeline layers.

Each side is aggregated to one row before the comparison. An empty table sums to 0, so missing data fails
the check instead of passing on a null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.frames import create_literal_df, cross_join_aggregates, union_all
from caseload.functions.measures import VOLUME, fact_counts, total
from caseload.functions.parsing import parse_id
from caseload.layouts import SUMMARIES
from caseload.names import (
    FACT,
    FAIL,
    LANDING,
    MONTHLY_MART,
    PASS,
    PRODUCT_MART,
    QUALITY_MART,
    RESPONSE_MART,
)
from caseload.operators.census import IdStats
from caseload.operators.profiling import load_audit, profile_keys
from caseload.operators.rollups import add_state_names
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow

# Maps each check name to the SQL expressions for its (expected, actual) values.
Comparisons = Mapping[str, tuple[str, str]]


def _status_expr(condition: str, alias: str = "status") -> str:
    return f"if({condition}, '{PASS}', '{FAIL}') AS {alias}"


def _unpivot_comparisons(comparisons: Comparisons, dtype: str = "bigint") -> str:
    rows = ", ".join(
        f"'{name}', {dtype}({left}), {dtype}({right})"
        for name, (left, right) in comparisons.items()
    )
    return f"stack({len(comparisons)}, {rows}) AS (check_name, expected_value, actual_value)"


def _comparison_result_exprs(difference_col: str = "difference_value") -> list[str]:
    return [
        f"actual_value - expected_value AS {difference_col}",
        _status_expr("actual_value = expected_value"),
    ]


def _counts_to_df(df: DataFrame, **counts: int) -> DataFrame:
    return create_literal_df(
        df.sparkSession, dict.fromkeys(counts, "bigint"), [list(counts.values())]
    )


def reconcile_source(
    landing: DataFrame, fact: DataFrame, id_stats: IdStats | None = None
) -> DataFrame:
    """Build the quality mart, checking that every landing row reached the fact table with a unique ID and a date.

    IDs are compared numerically, so ``7`` and ``7.0`` are detected as duplicates. The landing table is not
    scanned if precomputed ``id_stats`` are provided.
    """
    if id_stats:
        landed = _counts_to_df(
            landing, landed_rows=id_stats.rows, landed_ids=id_stats.distinct_numbers
        )
    else:
        parsed_ids = landing.select(parse_id("complaint_id_raw").alias("id"))
        landed = parsed_ids.selectExpr(
            "count(*) AS landed_rows", "count(DISTINCT id) AS landed_ids"
        )
    totals = cross_join_aggregates(
        landed,
        fact.selectExpr(
            "count(*) AS fact_rows",
            "count(complaint_id) AS ids",
            "count(date_received) AS dates",
        ),
    )
    comparisons = {
        "Raw row count equals fact row count": ("landed_rows", "fact_rows"),
        "Raw distinct Complaint ID count equals fact row count": (
            "landed_ids",
            "fact_rows",
        ),
        "Missing Complaint IDs in fact": ("0", "fact_rows - ids"),
        "Invalid Date received values in fact": ("0", "fact_rows - dates"),
    }
    return totals.selectExpr(_unpivot_comparisons(comparisons)).selectExpr(
        "*", *_comparison_result_exprs()
    )


def reconcile_layers(
    tables: Mapping[str, DataFrame], id_stats: IdStats | None = None
) -> DataFrame:
    """Run six checks across the landing, fact and mart layers, and add their ``overall_status``."""
    landing = tables[LANDING]
    totals = cross_join_aggregates(
        (
            _counts_to_df(
                landing, total_rows=id_stats.rows, distinct_ids=id_stats.distinct_texts
            )
            if id_stats
            else load_audit(landing)
        ),
        tables[FACT].selectExpr("count(*) AS fact_rows"),
        *(
            tables[mart].agg(total(VOLUME, mart))
            for mart in (MONTHLY_MART, PRODUCT_MART, RESPONSE_MART)
        ),
        tables[QUALITY_MART].selectExpr(
            f"count_if(status = '{PASS}') AS passed", "count(*) AS checked"
        ),
    )
    comparisons = {
        "raw_to_fact_row_count": ("total_rows", "fact_rows"),
        "raw_distinct_id_to_fact_count": ("distinct_ids", "fact_rows"),
        "monthly_mart_to_fact_count": ("fact_rows", MONTHLY_MART),
        "product_mart_to_fact_count": ("fact_rows", PRODUCT_MART),
        "response_mart_to_fact_count": ("fact_rows", RESPONSE_MART),
        "dbt_quality_mart": ("passed", "checked"),
    }
    all_match = " AND ".join(
        f"{expected} = {actual}" for expected, actual in comparisons.values()
    )
    return totals.selectExpr(
        _unpivot_comparisons(comparisons), _status_expr(all_match, "overall_status")
    ).selectExpr(
        "check_name",
        "expected_value",
        "actual_value",
        *_comparison_result_exprs("difference"),
        "overall_status",
    )


def reconcile_summaries(
    prepared: DataFrame,
    monthly: DataFrame,
    states: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Run eight checks on an extract and its monthly and state summaries: grain, dates, totals and privacy."""
    months = prepared.groupBy("month_start").agg(
        F.min("date_received").alias("first_day"),
        F.max("date_received").alias("last_day"),
    )
    totals = cross_join_aggregates(
        profile_keys(prepared),
        months.selectExpr(
            "count(month_start) AS months",
            "min(first_day) AS first_day",
            "max(last_day) AS last_day",
        ),
        monthly.agg(total("complaint_count", "monthly_total")),
        states.agg(total("complaint_count", "state_total")),
    )
    has_narrative = any("narrative" in name.lower() for name in prepared.columns)
    date_check = "Analysis date range"
    comparisons = {
        "Processed rows": ("row_count", "row_count"),
        "Unique Complaint IDs": ("row_count", "distinct_keys"),
        "Duplicate Complaint IDs": ("0", "repeated_keys"),
        date_check: (
            f"'{window.start} to {window.last_day}'",
            "concat(first_day, ' to ', last_day)",
        ),
        "Monthly periods": (str(window.month_count), "months"),
        "Monthly-summary total": ("row_count", "monthly_total"),
        "State-summary total": ("row_count", "state_total"),
        "Consumer narrative in processed extract": (
            "'No'",
            "'Yes'" if has_narrative else "'No'",
        ),
    }
    dates_in_window = (
        f"first_day >= DATE '{window.start}' AND last_day < DATE '{window.end}'"
    )
    pass_condition = (
        f"if(check_name = '{date_check}', dates_fit, expected_value = actual_value)"
    )
    return totals.selectExpr(
        _unpivot_comparisons(comparisons, "string"), f"{dates_in_window} AS dates_fit"
    ).selectExpr(
        "check_name", "expected_value", "actual_value", _status_expr(pass_condition)
    )


# Check name -> (fact count column, adapter name, adapter column, whether the adapter has a year column).
_ROLLUP_CHECKS = {
    "monthly_total": (VOLUME, "monthly_volume", "complaint_count", True),
    "product_total": (VOLUME, "product_summary", "complaint_count", False),
    "response_total": (VOLUME, "response_performance", "complaint_count", True),
    "timely_numerator": (
        "timely_response_count",
        "response_performance",
        "timely_yes_count",
        True,
    ),
    "timely_denominator": (
        "timely_response_denominator",
        "response_performance",
        "timely_known_count",
        True,
    ),
}


def reconcile_rollups(fact: DataFrame, adapters: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile dashboard totals and timely counts against the fact table, overall and per year."""
    yearly_counts = fact.groupBy(F.col("received_year").alias("year")).agg(
        *fact_counts()
    )
    tables = {FACT: yearly_counts, **adapters}
    stack_rows: dict[str, list[str]] = {}
    for check, (expected, adapter, actual, has_years) in _ROLLUP_CHECKS.items():
        for scope in ("'all'", "string(year)") if has_years else ("'all'",):
            stack_rows.setdefault(FACT, []).append(
                f"'{check}', {scope}, {expected}, 0L"
            )
            stack_rows.setdefault(adapter, []).append(
                f"'{check}', {scope}, 0L, {actual}"
            )
    unpivoted_dfs = (
        tables[name].selectExpr(
            f"stack({len(rows)}, {', '.join(rows)}) AS (check_name, scope, expected_value, actual_value)"
        )
        for name, rows in stack_rows.items()
    )
    overall_checks = create_literal_df(
        fact.sparkSession,
        {"check_name": "string", "scope": "string"},
        [(check, "all") for check in _ROLLUP_CHECKS],
    )
    return (
        union_all([*unpivoted_dfs, overall_checks])
        .groupBy("check_name", "scope")
        .agg(total("expected_value"), total("actual_value"))
        .selectExpr("*", *_comparison_result_exprs())
    )


# Tables that exist as both a summary and an adapter, mapped to (segment column, count columns).
COMPARED_SOURCES = {
    "monthly_volume": ("month_start", ["complaint_count"]),
    "product_summary": ("product", ["complaint_count"]),
    "state_summary": ("state", ["complaint_count"]),
    "response_performance": (
        "year",
        [
            "complaint_count",
            "known_public_response_count",
            "timely_yes_count",
            "timely_known_count",
        ],
    ),
}


def compare_sources(
    summaries: Mapping[str, DataFrame],
    adapters: Mapping[str, DataFrame],
    state_names: DataFrame,
) -> DataFrame:
    """Compare each dashboard count between the summaries and the adapters. Missing counts default to 0."""
    enriched = {
        **summaries,
        "state_summary": add_state_names(
            summaries["state_summary"], "state", state_names
        ),
    }

    def unpivot_counts(name: str, table: DataFrame, value_col: str) -> DataFrame:
        segment, measures = COMPARED_SOURCES[name]
        sheet = table.selectExpr(
            f"'{SUMMARIES[name].sheet}' AS sheet_name",
            f"string({segment}) AS segment",
            *measures,
        )
        return sheet.unpivot(["sheet_name", "segment"], measures, "measure", value_col)

    sides = {"summary_value": enriched, "adapter_value": adapters}
    return (
        union_all(
            unpivot_counts(name, dfs[name], side)
            for side, dfs in sides.items()
            for name in COMPARED_SOURCES
        )
        .groupBy("sheet_name", "segment", "measure")
        .agg(*map(total, sides))
        .selectExpr(
            "*",
            "adapter_value - summary_value AS difference_value",
            _status_expr("adapter_value = summary_value"),
        )
    )
