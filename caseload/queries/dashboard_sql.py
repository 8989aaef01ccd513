"""DuckDB reference SQL for the ``dashboard`` queries."""

from __future__ import annotations

from caseload import schemas
from caseload.queries import marts_sql, summaries_sql
from caseload.queries.ingest_sql import (
    LANDED_EXTRACT,
    PREPARED_CSV_ROWS,
    SOURCE_CSV_ROWS,
)
from caseload.queries.inputs_sql import (
    FACT_ROWS,
    PREPARED_EXTRACT,
    union_all_sql,
    strip_whitespace,
)
from caseload.queries.marts_sql import (
    MARTS,
    TIMELY_METRICS,
    TIMELY_RATE,
    share_sql,
    grouped_counts_sql,
)
from caseload.queries.quality_sql import LAYER_RECONCILIATION, RULE_RESULTS

MONTHLY_ROLLUP = f"""
SELECT strftime(month_start, '%Y-%m') AS month_start, received_year AS year, n AS complaint_count
FROM {grouped_counts_sql("month_start, received_year")}
"""

PRODUCT_ROLLUP = f"SELECT product, n AS complaint_count, n / sum(n) OVER () AS share_pct FROM {grouped_counts_sql('product')}"

STATE_ROLLUP = f"""
SELECT coalesce(state_name, nullif(code, ''), 'Unknown') AS state, count(*) AS complaint_count
FROM (SELECT upper({strip_whitespace("state_code")}) AS code FROM ({FACT_ROWS})) LEFT JOIN state_names ON code = state_code
GROUP BY ALL
"""

RESPONSE_ROLLUP = f"""
SELECT received_year AS year, n AS complaint_count, answered AS known_public_response_count,
    100 * answered / n AS response_coverage_pct, on_time AS timely_yes_count, on_time + late AS timely_known_count,
    100 * on_time / nullif(on_time + late, 0) AS timely_response_rate_pct
FROM {grouped_counts_sql("received_year")}
"""

_KPIS = f"""n AS total_complaints, {TIMELY_METRICS},
    answered AS company_response_count, answered / n AS known_response_coverage_rate"""
_PERIODS = f"""SELECT *, unnest(['all', 'year', 'month']) AS grain,
    unnest(['all', received_year::VARCHAR, strftime(month_start, '%Y-%m')]) AS period FROM ({FACT_ROWS})"""

KPI_TOTALS = f"""
SELECT grain, period, {_KPIS},
    if(grain = 'month', n / lag(n) OVER (PARTITION BY grain ORDER BY period) - 1, NULL)
        AS month_over_month_volume_growth_rate
FROM {grouped_counts_sql("grain, period", _PERIODS)}
"""

PRODUCT_RESPONSE_KPIS = f"SELECT received_year, product, {_KPIS} FROM {grouped_counts_sql('received_year, product')}"


def _selection_predicate(selection_column: str, column: str) -> str:
    return f"(coalesce(len({selection_column}), 0) = 0 OR list_contains({selection_column}, {column}))"


_SELECTED = f"JOIN dashboard_selections ON {_selection_predicate('selected_years', 'received_year')}"
_BY_PRODUCT = _selection_predicate("selected_products", "product")

SELECTED_PRODUCT_SHARE = f"""
SELECT selection_id, received_year, product, n AS complaint_volume,
    {share_sql("selection_id, received_year")} AS product_share
FROM {grouped_counts_sql("received_year, product")} {_SELECTED} AND {_BY_PRODUCT}
"""

SELECTED_COMPANY_SHARE = f"""
SELECT selection_id, company_name, n AS complaint_volume, {share_sql("selection_id")} AS company_share, {TIMELY_RATE}
FROM (
    SELECT selection_id, company_name, sum(cell.n)::BIGINT AS n, sum(on_time) AS on_time, sum(late) AS late
    FROM {grouped_counts_sql("received_year, company_name, product")} AS cell {_SELECTED} AND {_BY_PRODUCT}
    WHERE cell.n >= 100 GROUP BY ALL)
"""

TOP_ISSUES = f"""
SELECT selection_id, mart.* EXCLUDE (issue_share_within_product)
FROM ({marts_sql.ISSUE_WORKLOAD}) AS mart {_SELECTED} AND {_BY_PRODUCT}
WHERE issue_volume_rank_within_product <= 5
"""

# Workload mart name -> (two label expressions, share/rank/growth expressions, predicate added to the year filter).
_SLICES = {
    "mart_monthly_operations": (
        "month_start::VARCHAR, ''",
        "NULL, NULL, month_over_month_volume_growth_rate",
        "true",
    ),
    "mart_product_workload": (
        "product, ''",
        "COLUMNS('_share_|_rank_'), NULL",
        _BY_PRODUCT,
    ),
    "mart_issue_workload": (
        "product, issue",
        "COLUMNS('_share_|_rank_'), NULL",
        _BY_PRODUCT,
    ),
    "mart_response_performance": (
        "product, company_response_to_consumer",
        "NULL, NULL, NULL",
        _BY_PRODUCT,
    ),
    "mart_company_concentration": (
        "company_name, product",
        "COLUMNS('_share_|_rank_'), NULL",
        _BY_PRODUCT,
    ),
    "mart_channel_mix": (
        "submitted_via, ''",
        "COLUMNS('_share_|_rank_'), NULL",
        _selection_predicate("selected_channels", "submitted_via"),
    ),
    "mart_state_workload": (
        "state_code, ''",
        "COLUMNS('_share_|_rank_'), NULL",
        _selection_predicate("selected_states", "state_code"),
    ),
}
_SLICE_ROWS = union_all_sql(
    f"""SELECT selection_id, '{name}', received_year, {labels}, complaint_volume, {metrics}
    FROM ({MARTS[name]}) {_SELECTED} AND {predicate}"""
    for name, (labels, metrics, predicate) in _SLICES.items()
)

MART_SLICES = f"""
SELECT * FROM ({_SLICE_ROWS}) AS slices(selection_id, mart_name, received_year, label_1, label_2,
    complaint_volume, stored_share, stored_rank, stored_growth)
"""

# Check name -> (fact expression to sum, rollup query, rollup year expression, rollup column to compare).
_ROLLUP_CHECKS = {
    "monthly_total": ("1", MONTHLY_ROLLUP, "year", "complaint_count"),
    "product_total": ("1", PRODUCT_ROLLUP, "NULL", "complaint_count"),
    "response_total": ("1", RESPONSE_ROLLUP, "year", "complaint_count"),
    "timely_numerator": (
        "is_timely_response",
        RESPONSE_ROLLUP,
        "year",
        "timely_yes_count",
    ),
    "timely_denominator": (
        "has_timely_response_status",
        RESPONSE_ROLLUP,
        "year",
        "timely_known_count",
    ),
}

ROLLUP_RECONCILIATION = union_all_sql(
    f"""SELECT '{check_name}' AS check_name, coalesce(year::VARCHAR, 'all') AS scope,
        coalesce(sum(expected), 0)::BIGINT AS expected_value, coalesce(sum(actual), 0)::BIGINT AS actual_value,
        actual_value - expected_value AS difference_value, if(difference_value = 0, 'PASS', 'FAIL') AS status
    FROM (
        SELECT received_year AS year, {fact_expr} AS expected, 0 AS actual FROM ({FACT_ROWS})
        UNION ALL SELECT {year_expr}, 0, {rollup_column} FROM ({rollup_query}))
    GROUP BY ROLLUP (year) HAVING grouping(year) = 1 OR {year_expr} IS NOT NULL"""
    for check_name, (
        fact_expr,
        rollup_query,
        year_expr,
        rollup_column,
    ) in _ROLLUP_CHECKS.items()
)


def describe_sheets(data_mode: str, sheets: dict[str, tuple[str, str | None]]) -> str:
    """Build SQL with one summary row per sheet. ``sheets`` maps names to (query, complaint count column)."""
    return union_all_sql(
        f"""SELECT '{sheet_name}' AS sheet_name, '{data_mode}' AS data_mode,
            (SELECT string_agg(column_name, ',') FROM (DESCRIBE {query})) AS header, count(*) AS row_count,
            {f"coalesce(sum({count_column}), 0)" if count_column else "NULL"}::BIGINT AS complaint_total
        FROM ({query})""" for sheet_name, (query, count_column) in sheets.items()
    )


DASHBOARD_SHEETS = describe_sheets(
    "marts",
    {
        "Monthly Operations": (marts_sql.MONTHLY_OPERATIONS, "complaint_volume"),
        "Product Workload": (marts_sql.PRODUCT_WORKLOAD, "complaint_volume"),
        "Issue Workload": (marts_sql.ISSUE_WORKLOAD, "complaint_volume"),
        "Response Performance by Product": (
            marts_sql.RESPONSE_PERFORMANCE,
            "complaint_volume",
        ),
        "Channel Mix": (marts_sql.CHANNEL_MIX, "complaint_volume"),
        "State Workload": (marts_sql.STATE_WORKLOAD, "complaint_volume"),
        "Company Concentration": (marts_sql.COMPANY_CONCENTRATION, "complaint_volume"),
        "Quality Reconciliation": (marts_sql.QUALITY_RECONCILIATION, None),
        "Monthly Volume": (MONTHLY_ROLLUP, "complaint_count"),
        "Product Summary": (PRODUCT_ROLLUP, "complaint_count"),
        "State Summary": (STATE_ROLLUP, "complaint_count"),
        "Response Performance": (RESPONSE_ROLLUP, "complaint_count"),
    },
)

_LANDING_PROJECTION = ", ".join(
    f"nullif({name}::VARCHAR, 'NULL') AS {name}_raw" for name in schemas.PREPARED
)

DOWNLOAD_MONTHS = f"""
WITH source_complaints AS (SELECT *, NULL AS narrative FROM ({SOURCE_CSV_ROWS})),
landed_complaints AS (SELECT {_LANDING_PROJECTION}, TIMESTAMP '2026-07-01' AS loaded_at FROM ({PREPARED_EXTRACT})),
verdicts AS (SELECT status FROM ({RULE_RESULTS}) UNION ALL SELECT status FROM ({LAYER_RECONCILIATION}))
SELECT month_start, complaint_volume, timely_response_count, timely_response_denominator, company_response_count,
    month_over_month_volume_growth_rate, (SELECT bool_and(status = 'PASS') FROM verdicts) AS published
FROM ({marts_sql.MONTHLY_OPERATIONS})
"""

_NAMED_STATE_SUMMARY = f"""
SELECT coalesce(state_name, nullif(code, ''), 'Unknown') AS state, complaint_count
FROM (SELECT upper({strip_whitespace("state")}) AS code, complaint_count FROM ({summaries_sql.STATE_SUMMARY}))
LEFT JOIN state_names ON code = state_code
"""


def _dashboard_counts(
    monthly_query: str, product_query: str, state_query: str, response_query: str
) -> str:
    count_specs = [
        ("Monthly Volume", monthly_query, "month_start", "complaint_count"),
        ("Product Summary", product_query, "product", "complaint_count"),
        ("State Summary", state_query, "state", "complaint_count"),
    ]
    for measure in (
        "complaint_count",
        "known_public_response_count",
        "timely_yes_count",
        "timely_known_count",
    ):
        count_specs.append(("Response Performance", response_query, "year", measure))
    return union_all_sql(
        f"""SELECT '{sheet_name}' AS sheet_name, {segment}::VARCHAR AS segment, '{measure}' AS measure,
            sum({measure})::BIGINT AS n FROM ({query}) GROUP BY {segment}"""
        for sheet_name, query, segment, measure in count_specs
    )


_SUMMARY_COUNTS = _dashboard_counts(
    summaries_sql.MONTHLY_SUMMARY,
    summaries_sql.PRODUCT_SUMMARY,
    _NAMED_STATE_SUMMARY,
    summaries_sql.RESPONSE_SUMMARY,
)

SOURCE_DIFFERENCES = f"""
WITH prepared_complaints AS (SELECT * RENAME (year AS received_year) FROM ({PREPARED_CSV_ROWS})),
landed_complaints AS ({LANDED_EXTRACT})
SELECT sheet_name, segment, measure, coalesce(summary.n, 0) AS summary_value, coalesce(adapter.n, 0) AS adapter_value,
    adapter_value - summary_value AS difference_value, if(difference_value = 0, 'PASS', 'FAIL') AS status
FROM ({_SUMMARY_COUNTS}) AS summary
FULL JOIN ({_dashboard_counts(MONTHLY_ROLLUP, PRODUCT_ROLLUP, STATE_ROLLUP, RESPONSE_ROLLUP)}) AS adapter
USING (sheet_name, segment, measure)
"""
