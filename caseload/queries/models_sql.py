"""DuckDB reference SQL for the ``models`` queries."""

from __future__ import annotations

from caseload.queries.inputs_sql import (
    FACT_ROWS,
    IN_WINDOW,
    as_answer,
    as_date,
    as_id,
    as_integer,
    as_label,
    calendar_columns_sql,
    union_all_sql,
)
from caseload.queries.marts_sql import MARTS


def _label_columns(*column_names: str) -> str:
    return ", ".join(f"{as_label(name + '_raw')} AS {name}" for name in column_names)


STAGED_ROWS = f"""
SELECT {as_id("complaint_id_raw")} AS complaint_id, {as_date("date_received_raw")} AS date_received,
    {_label_columns("product", "sub_product", "issue", "sub_issue", "company_public_response", "company")},
    {as_label("upper(state_raw)")} AS state_code, {_label_columns("submitted_via")},
    {as_date("date_sent_to_company_raw")} AS date_sent_to_company, {_label_columns("company_response_to_consumer")},
    {as_answer("timely_response_raw")} AS timely_response, {as_integer("year_raw")} AS source_year,
    {as_date("(month_start_raw || '-01')")} AS source_month_start,
    map(['1', 'true', 'yes', '0', 'false', 'no'], [1, 1, 1, 0, 0, 0])[lower(trim(has_company_response_raw, ' '))]
        AS source_has_company_response,
    {as_answer("timely_response_flag_raw")} AS source_timely_response_flag,
    loaded_at, complaint_id IS NOT NULL AS is_valid_complaint
FROM landed_complaints WHERE date_received {IN_WINDOW}
"""

ENRICHED_ROWS = f"""
SELECT * EXCLUDE (is_valid_complaint), {calendar_columns_sql("date_received")},
    (company_response_to_consumer <> 'Unknown')::INTEGER AS has_company_response,
    (timely_response <> 'Unknown')::INTEGER AS has_timely_response_status,
    (timely_response = 'Yes')::INTEGER AS is_timely_response
FROM ({STAGED_ROWS}) WHERE is_valid_complaint
"""

DATE_DIMENSION = f"SELECT DISTINCT date_received AS date_day, month_start, COLUMNS('^received_') FROM ({FACT_ROWS})"
COMPANY_DIMENSION = f"SELECT DISTINCT company_name FROM ({FACT_ROWS})"
PRODUCT_DIMENSION = f"SELECT DISTINCT product, sub_product FROM ({FACT_ROWS})"
STATE_DIMENSION = f"SELECT DISTINCT state_code FROM ({FACT_ROWS})"

_VIEWS = {"stg_complaints": STAGED_ROWS, "int_complaints_enriched": ENRICHED_ROWS}
_MODELS = {
    **_VIEWS,
    "fct_complaints": FACT_ROWS,
    "dim_date": DATE_DIMENSION,
    "dim_company": COMPANY_DIMENSION,
    "dim_product": PRODUCT_DIMENSION,
    "dim_state": STATE_DIMENSION,
    **MARTS,
}

WITH_MODELS = "WITH " + ", ".join(
    f"{name} AS ({query})" for name, query in _MODELS.items()
)

MODEL_SIZES = union_all_sql(
    f"""SELECT '{name}' AS model_name, '{"view" if name in _VIEWS else "table"}' AS kind, count(*) AS row_count,
        (SELECT count(*)::INTEGER FROM (DESCRIBE {query})) AS column_count
    FROM ({query})"""
    for name, query in _MODELS.items()
)
