"""DuckDB reference SQL for the ``quality`` queries."""

from __future__ import annotations

from caseload import schemas
from caseload.queries.inputs_sql import (
    FACT_ROWS,
    IN_WINDOW,
    as_date,
    as_id,
    build_fact_sql,
    union_all_sql,
)
from caseload.queries.models_sql import STAGED_ROWS, WITH_MODELS

_DAY = as_date("date_received_raw")
_ID = as_id("complaint_id_raw")

NULL_VIOLATIONS = union_all_sql(
    f"""SELECT '{target}' AS target, complaint_id_raw, date_received_raw, company_raw, product_raw, loaded_at
    FROM landed_complaints WHERE {condition}"""
    for target, condition in {
        "landed_complaints.complaint_id_raw": "complaint_id_raw IS NULL",
        "landed_complaints.date_received_raw": "date_received_raw IS NULL",
        "stg_complaints.complaint_id": f"{_DAY} {IN_WINDOW} AND {_ID} IS NULL",
    }.items()
)

REPEATED_IDS = f"""
SELECT *, count(*) AS row_count FROM (
    SELECT 'landed_complaints.complaint_id_raw' AS target, complaint_id_raw AS key_value FROM landed_complaints
    UNION ALL SELECT 'fct_complaints.complaint_id', complaint_id::VARCHAR FROM ({FACT_ROWS}))
GROUP BY ALL HAVING count(key_value) > 1
"""

UNACCEPTED_VALUES = """
SELECT column_name, found_value, count(*) AS row_count
FROM landed_complaints UNPIVOT (
    found_value FOR column_name IN (timely_response_raw, timely_response_flag_raw, has_company_response_raw))
WHERE NOT list_contains(if(column_name LIKE 'timely%', ['Yes', 'No', 'Unknown'], ['0', '1']), found_value)
GROUP BY ALL
"""

_INCOMING = build_fact_sql(
    "(SELECT *, published_at AS loaded_at FROM complaint_updates WHERE change_type <> 'withdraw')"
)
_FOREIGN_KEYS = {
    "dim_date": "date_received",
    "dim_company": "company_name",
    "dim_state": "state_code",
}

MISSING_DIMENSION_KEYS = f"WITH fact AS ({FACT_ROWS}), incoming AS ({_INCOMING}) " + union_all_sql(
    f"""SELECT '{dimension}' AS dimension, {key}::VARCHAR AS missing_key, count(*) AS row_count
    FROM incoming WHERE {key} NOT IN (SELECT {key} FROM fact) GROUP BY ALL"""
    for dimension, key in _FOREIGN_KEYS.items()
)

CALENDAR_MISMATCHES = f"""
SELECT complaint_id, date_received, source_year, source_month_start FROM ({STAGED_ROWS})
WHERE source_year <> year(date_received) OR date_diff('month', source_month_start, date_received) <> 0
"""

REJECTED_ROWS = f"""
SELECT CASE
    WHEN date_received_raw IS NULL THEN 'missing_date' WHEN {_DAY} IS NULL THEN 'invalid_date'
    WHEN {_DAY} NOT {IN_WINDOW} THEN 'outside_window'
    WHEN complaint_id_raw IS NULL THEN 'missing_id' WHEN {_ID} IS NULL THEN 'invalid_id' END AS reject_reason, *
FROM landed_complaints WHERE reject_reason IS NOT NULL
"""

LATEST_FACT_ROWS = f"""
SELECT DISTINCT ON (complaint_id) complaint_id, loaded_at, count(*) OVER (PARTITION BY complaint_id) AS version_count,
    date_received, product, company_name, company_response_to_consumer
FROM ({FACT_ROWS}) ORDER BY loaded_at DESC, {", ".join(column + " DESC NULLS LAST" for column in schemas.FACT)}
"""

_PRIMARY_KEYS = (
    "landed_complaints.complaint_id_raw",
    "stg_complaints.complaint_id",
    "fct_complaints.complaint_id",
    "dim_date.date_day",
    "dim_company.company_name",
    "dim_state.state_code",
    "mart_monthly_operations.month_start",
    "mart_data_quality_reconciliation.check_name",
)
_PARENTS = {
    "fct_complaints.date_received": "SELECT date_day FROM dim_date",
    "fct_complaints.company_name": "FROM dim_company",
    "fct_complaints.state_code": "FROM dim_state",
}
_REQUIRED = (
    *_PRIMARY_KEYS,
    *_PARENTS,
    "landed_complaints.date_received_raw",
    "stg_complaints.date_received",
    "dim_product.product",
    "dim_product.sub_product",
    "mart_monthly_operations.complaint_volume",
)
_ACCEPTED = {
    "stg_complaints.timely_response": "'Yes', 'No', 'Unknown'",
    "mart_data_quality_reconciliation.status": "'PASS', 'FAIL'",
}


def _rule_sql(target: str, rule: str, violation_clause: str) -> str:
    violations_sql = f"SELECT 1 FROM {target.partition('.')[0]} {violation_clause}"
    return f"SELECT '{target}' AS target, '{rule}' AS rule, count(*) AS failure_count FROM ({violations_sql})"


_RULES = [
    *(_rule_sql(target, "not_null", f"WHERE {target} IS NULL") for target in _REQUIRED),
    *(
        _rule_sql(target, "unique", f"GROUP BY {target} HAVING count({target}) > 1")
        for target in _PRIMARY_KEYS
    ),
    *(
        _rule_sql(target, "relationship", f"WHERE {target} NOT IN ({keys_sql})")
        for target, keys_sql in _PARENTS.items()
    ),
    *(
        _rule_sql(
            target,
            "accepted_values",
            f"WHERE {target} NOT IN ({accepted_values}) GROUP BY {target}",
        )
        for target, accepted_values in _ACCEPTED.items()
    ),
    f"SELECT 'stg_complaints.date_received', 'calendar_fields', count(*) FROM ({CALENDAR_MISMATCHES})",
    """SELECT 'mart_monthly_operations.complaint_volume', 'mart_total',
        (coalesce(sum(complaint_volume), 0) <> (SELECT count(*) FROM fct_complaints))::BIGINT
    FROM mart_monthly_operations""",
]

RULE_RESULTS = f"{WITH_MODELS} SELECT *, if(failure_count = 0, 'PASS', 'FAIL') AS status FROM ({union_all_sql(_RULES)})"

_FACT_COUNT = "(SELECT count(*) FROM fct_complaints)"
_MART_SUM = "coalesce(sum(complaint_volume), 0)::BIGINT"

LAYER_RECONCILIATION = f"""
{WITH_MODELS}, pairs(check_name, expected_value, actual_value) AS (
    SELECT 'raw_to_fact_row_count', count(*), {_FACT_COUNT} FROM landed_complaints
    UNION ALL SELECT 'raw_distinct_id_to_fact_count', count(DISTINCT complaint_id_raw), {_FACT_COUNT}
        FROM landed_complaints
    UNION ALL SELECT 'monthly_mart_to_fact_count', {_FACT_COUNT}, {_MART_SUM} FROM mart_monthly_operations
    UNION ALL SELECT 'product_mart_to_fact_count', {_FACT_COUNT}, {_MART_SUM} FROM mart_product_workload
    UNION ALL SELECT 'response_mart_to_fact_count', {_FACT_COUNT}, {_MART_SUM} FROM mart_response_performance
    UNION ALL SELECT 'dbt_quality_mart', count(*) FILTER (difference_value = 0), count(*)
        FROM mart_data_quality_reconciliation)
SELECT *, actual_value - expected_value AS difference, if(difference = 0, 'PASS', 'FAIL') AS status,
    min(status) OVER () AS overall_status
FROM pairs
"""
