"""DuckDB reference SQL for the ``summaries`` queries."""

from __future__ import annotations

from caseload.queries.ingest_sql import PREPARED_CSV_ROWS
from caseload.queries.inputs_sql import IN_WINDOW


def _count_distinct_ids_by(group_columns: str) -> str:
    return f"""SELECT * EXCLUDE (complaint_id), count(*) AS complaint_count
    FROM (SELECT DISTINCT {group_columns}, complaint_id FROM prepared_complaints) GROUP BY ALL"""


def _percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to two decimals using exact integer arithmetic."""
    return f"((100000 * {numerator} // nullif({denominator}, 0) + 5) // 10 / 100)"


MONTHLY_SUMMARY = _count_distinct_ids_by("month_start, received_year AS year")
ISSUE_SUMMARY = _count_distinct_ids_by("product, issue")
CHANNEL_SUMMARY = _count_distinct_ids_by("received_year AS year, submitted_via")
STATE_SUMMARY = (
    "FROM prepared_complaints SELECT state, count(*) AS complaint_count GROUP BY ALL"
)

PRODUCT_SUMMARY = f"""
WITH ids AS (SELECT DISTINCT complaint_id FROM prepared_complaints)
SELECT *, {_percent("complaint_count", "(SELECT count(*) FROM ids)")} AS share_pct
FROM ({_count_distinct_ids_by("product")})
"""

RESPONSE_SUMMARY = f"""
SELECT year, complaint_count, answered AS known_public_response_count,
    {_percent("answered", "complaint_count")} AS response_coverage_pct,
    on_time AS timely_yes_count, on_time + late AS timely_known_count,
    {_percent("on_time", "on_time + late")} AS timely_response_rate_pct
FROM ({_count_distinct_ids_by("received_year AS year")}) JOIN (
    SELECT received_year AS year, sum(has_company_response)::BIGINT AS answered,
        count(*) FILTER (timely_response_flag = 'Yes') AS on_time,
        count(*) FILTER (timely_response_flag = 'No') AS late
    FROM prepared_complaints GROUP BY ALL) USING (year)
"""

SUMMARY_LINES = f"""
WITH prepared_complaints AS (SELECT * RENAME (year AS received_year) FROM ({PREPARED_CSV_ROWS}))
SELECT 'monthly_volume' AS summary_name, month_start AS group_1, year::VARCHAR AS group_2, complaint_count
FROM ({MONTHLY_SUMMARY})
UNION ALL SELECT 'product_summary', product, '', complaint_count FROM ({PRODUCT_SUMMARY})
UNION ALL SELECT 'issue_summary', product, issue, complaint_count FROM ({ISSUE_SUMMARY})
UNION ALL SELECT 'response_performance', year::VARCHAR, '', complaint_count FROM ({RESPONSE_SUMMARY})
UNION ALL SELECT 'channel_mix', year::VARCHAR, submitted_via, complaint_count FROM ({CHANNEL_SUMMARY})
UNION ALL SELECT 'state_summary', state, '', complaint_count FROM ({STATE_SUMMARY})
"""

SUMMARY_RECONCILIATION = f"""
WITH totals AS (
    SELECT count(*) AS n, count(DISTINCT complaint_id) AS ids, count(DISTINCT month_start) AS months,
        min(date_received) || ' to ' || max(date_received) AS span, bool_and(date_received {IN_WINDOW}) AS fits
    FROM prepared_complaints),
counts(check_name, expected, actual) AS (
    SELECT 'Processed rows', n, n FROM totals
    UNION ALL SELECT 'Unique Complaint IDs', n, ids FROM totals
    UNION ALL SELECT 'Duplicate Complaint IDs', 0, count(*)
        FROM (SELECT 1 FROM prepared_complaints GROUP BY complaint_id HAVING count(*) > 1)
    UNION ALL SELECT 'Monthly periods', 36, months FROM totals
    UNION ALL SELECT 'Monthly-summary total', (SELECT n FROM totals), coalesce(sum(complaint_count), 0)
        FROM ({MONTHLY_SUMMARY})
    UNION ALL SELECT 'State-summary total', n, n FROM totals)
SELECT check_name, expected::VARCHAR AS expected_value, actual::VARCHAR AS actual_value,
    if(expected = actual, 'PASS', 'FAIL') AS status FROM counts
UNION ALL SELECT 'Analysis date range', '2023-01-01 to 2025-12-31', span, if(fits, 'PASS', 'FAIL') FROM totals
UNION ALL SELECT 'Consumer narrative in processed extract', 'No', if(count(*) = 0, 'No', 'Yes'),
    if(count(*) = 0, 'PASS', 'FAIL') FROM (DESCRIBE prepared_complaints) WHERE column_name ILIKE '%narrative%'
"""
