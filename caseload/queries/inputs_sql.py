"""DuckDB reference SQL for the cleaning rules shared by most queries."""

from __future__ import annotations

from caseload.functions.labels import MISSING_MARKERS
from caseload.schemas import CATEGORY_FIELDS

IN_WINDOW = "BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'"


def sql_string_list(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


def union_all_sql(queries) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def as_id(text: str) -> str:
    return rf"nullif(regexp_extract({text}, '^([0-9]{{1,18}})(\.0)?$', 1), '')::BIGINT"


def as_integer(text: str) -> str:
    return f"nullif(regexp_extract({text}, '^[0-9]{{1,9}}$'), '')::INTEGER"


def as_date(text: str) -> str:
    is_iso = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {is_iso} THEN try_cast({text} AS DATE) END"


def as_utc_day(text: str) -> str:
    hour_minute_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]"
    date_expr = as_date(f"{text}[1:10]")
    offset_expr = f"if({text}[-6] IN ('+', '-'), try_cast(replace({text}[-6:], '+', '') || ':00' AS INTERVAL), '0s')"
    return rf"""CASE
        WHEN length({text}) = 10 THEN {date_expr}
        WHEN regexp_full_match({text}[11:], '[T ]{hour_minute_pattern}:[0-5][0-9](\.[0-9]+)?(Z|[+-]{hour_minute_pattern})?')
        THEN ({date_expr} + try_cast({text}[12:19] AS TIME) - {offset_expr})::DATE
    END"""


def as_label(text: str) -> str:
    return f"coalesce(nullif(trim({text}, ' '), ''), 'Unknown')"


def as_answer(text: str) -> str:
    return f"CASE lower(trim({text}, ' ')) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' ELSE 'Unknown' END"


def null_if_missing_marker(text: str) -> str:
    return (
        f"CASE WHEN {text} NOT IN ({sql_string_list(MISSING_MARKERS)}) THEN {text} END"
    )


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def calendar_columns_sql(date_expr: str) -> str:
    return f"""date_trunc('month', {date_expr})::DATE AS month_start, year({date_expr})::INTEGER AS received_year,
        quarter({date_expr})::INTEGER AS received_quarter, isodow({date_expr})::INTEGER AS received_weekday_number,
        strftime({date_expr}, '%a') AS received_weekday"""


def _clean_category(name: str) -> str:
    trimmed_expr = strip_whitespace(null_if_missing_marker(name))
    return f"CASE WHEN {trimmed_expr} NOT IN ('', 'nan', 'None') THEN {trimmed_expr} ELSE 'Unknown' END AS {name}"


PREPARED_EXTRACT = f"""
SELECT *, year(date_received)::INTEGER AS year, strftime(date_received, '%Y-%m') AS month_start,
    (company_response_to_consumer <> 'Unknown')::INTEGER AS has_company_response,
    if(timely_response IN ('Yes', 'No'), timely_response, 'Unknown') AS timely_response_flag
FROM (
    SELECT * EXCLUDE (narrative) REPLACE (
        {as_utc_day("date_received")} AS date_received,
        {as_utc_day("date_sent_to_company")} AS date_sent_to_company,
        {", ".join(map(_clean_category, CATEGORY_FIELDS))},
        coalesce(nullif({strip_whitespace(null_if_missing_marker("zip_code"))}, ''), 'Unknown') AS zip_code,
        nullif({strip_whitespace(null_if_missing_marker("complaint_id"))}, '') AS complaint_id)
    FROM source_complaints)
WHERE date_received {IN_WINDOW}
"""


def build_fact_sql(raw_table: str) -> str:
    """Build SQL that derives fact rows from a table with the raw complaint columns and ``loaded_at``."""
    return f"""
    SELECT {as_id("complaint_id_raw")} AS complaint_id, date_received, {calendar_columns_sql("date_received")},
        {as_label("product_raw")} AS product, {as_label("sub_product_raw")} AS sub_product,
        {as_label("issue_raw")} AS issue, {as_label("sub_issue_raw")} AS sub_issue,
        {as_label("company_public_response_raw")} AS company_public_response,
        {as_label("company_raw")} AS company_name, {as_label("upper(state_raw)")} AS state_code,
        {as_label("submitted_via_raw")} AS submitted_via,
        {as_date("date_sent_to_company_raw")} AS date_sent_to_company,
        {as_label("company_response_to_consumer_raw")} AS company_response_to_consumer,
        {as_answer("timely_response_raw")} AS timely_response,
        (company_response_to_consumer <> 'Unknown')::INTEGER AS has_company_response,
        (timely_response <> 'Unknown')::INTEGER AS has_timely_response_status,
        (timely_response = 'Yes')::INTEGER AS is_timely_response, loaded_at
    FROM (SELECT *, {as_date("date_received_raw")} AS date_received FROM {raw_table})
    WHERE complaint_id IS NOT NULL AND date_received {IN_WINDOW}"""


FACT_ROWS = build_fact_sql("landed_complaints")
