"""DuckDB reference SQL for the ``warehouse`` queries."""

from __future__ import annotations

from caseload.queries.ingest_sql import LANDED_EXTRACT
from caseload.queries.inputs_sql import FACT_ROWS, union_all_sql
from caseload.queries.marts_sql import MARTS
from caseload.queries.quality_sql import LAYER_RECONCILIATION, RULE_RESULTS

# Each mart's leading sort columns and the key columns used as a tiebreaker.
_SORT_AND_KEY_COLUMNS = {
    "mart_monthly_operations": ("month_start", "month_start"),
    "mart_product_workload": ("received_year", "received_year, product"),
    "mart_issue_workload": (
        "received_year, product, -complaint_volume",
        "received_year, product, issue",
    ),
    "mart_response_performance": (
        "received_year",
        "received_year, product, company_response_to_consumer",
    ),
    "mart_channel_mix": (
        "received_year, -complaint_volume",
        "received_year, submitted_via",
    ),
    "mart_state_workload": (
        "received_year, -complaint_volume",
        "received_year, state_code",
    ),
    "mart_company_concentration": (
        "received_year, -complaint_volume",
        "received_year, company_name, product",
    ),
    "mart_data_quality_reconciliation": ("check_name", "check_name"),
}

EXPORT_LINES = union_all_sql(
    f"""SELECT '{mart_name}' AS mart_name, row_number() OVER (ORDER BY {sort_columns}, {key_columns}) AS line_no,
        concat_ws('|', {key_columns}) AS row_key, {"NULL" if key_columns == "check_name" else "complaint_volume"}
    FROM ({MARTS[mart_name]})"""
    for mart_name, (sort_columns, key_columns) in _SORT_AND_KEY_COLUMNS.items()
)


def _build_steps_sql(load_result_sql: str) -> str:
    check_result_sql = "min(status), count(*) FILTER (status = 'PASS')"
    return f"""
    SELECT step_no, step, if(is_skipped, 'SKIPPED', outcome) AS status, if(is_skipped, NULL, items) AS item_count
    FROM (
        SELECT *, step_no > min(step_no) FILTER (outcome = 'FAIL') OVER () AS is_skipped
        FROM (
            SELECT 1, 'load', {load_result_sql}
            UNION ALL SELECT 2, 'model', 'PASS', count(*) FROM ({FACT_ROWS})
            UNION ALL SELECT 3, 'test', {check_result_sql} FROM ({RULE_RESULTS})
            UNION ALL SELECT 4, 'reconcile', {check_result_sql} FROM ({LAYER_RECONCILIATION})
            UNION ALL SELECT 5, 'export', 'PASS', count(*) FROM ({EXPORT_LINES})
        ) AS steps(step_no, step, outcome, items))"""


RESUME_STEPS = _build_steps_sql("'SKIPPED', NULL")

REFRESH_STEPS = f"WITH landed_complaints AS ({LANDED_EXTRACT})" + _build_steps_sql(
    "if(count(*) > 0, 'PASS', 'FAIL'), count(*) FROM landed_complaints"
)
