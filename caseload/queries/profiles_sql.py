"""DuckDB reference SQL for the ``profiles`` queries."""

from __future__ import annotations

from caseload.queries.inputs_sql import (
    PREPARED_EXTRACT,
    as_utc_day,
    union_all_sql,
    null_if_missing_marker,
)
from caseload.schemas import CATEGORY_FIELDS, DATE_FIELDS, SOURCE

SOURCE_EXTENT = f"""
SELECT count(*) AS row_count, min(day) AS first_day, max(day) AS last_day
FROM (SELECT {as_utc_day("date_received")} AS day FROM source_complaints)
"""

KEY_COUNTS = f"""
SELECT count(*) AS row_count, count(*) FILTER (copy = 1) AS distinct_keys,
    count(*) FILTER (copy > 1) AS surplus_rows, count(*) FILTER (copy = 2) AS repeated_keys
FROM (SELECT row_number() OVER (PARTITION BY complaint_id) AS copy FROM ({PREPARED_EXTRACT}))
"""

PROFILE_HEADLINES = f"""
WITH extent AS ({SOURCE_EXTENT}), ids AS ({KEY_COUNTS})
SELECT 'Raw row count' AS check_name, row_count::VARCHAR AS check_value FROM extent
UNION ALL SELECT 'Raw date minimum', first_day::VARCHAR FROM extent
UNION ALL SELECT 'Raw date maximum', last_day::VARCHAR FROM extent
UNION ALL SELECT 'Processed row count', row_count::VARCHAR FROM ids
UNION ALL SELECT 'Processed unique Complaint IDs', distinct_keys::VARCHAR FROM ids
UNION ALL SELECT 'Duplicate rows in processed window', surplus_rows::VARCHAR FROM ids
UNION ALL SELECT 'Duplicate Complaint IDs in processed window', repeated_keys::VARCHAR FROM ids
UNION ALL VALUES ('Analysis start', '2023-01-01'), ('Analysis end', '2025-12-31'), ('Narrative included', 'No')
"""

ROWS_PER_YEAR = (
    f"SELECT year, count(*) AS row_count FROM ({PREPARED_EXTRACT}) GROUP BY year"
)

MISSING_COUNTS = union_all_sql(
    f"""SELECT '{column}' AS column_name, count(*) AS missing_count FROM source_complaints
    WHERE {as_utc_day(column) if column in DATE_FIELDS else null_if_missing_marker(column)} IS NULL"""
    for column in SOURCE
)

CATEGORY_CARDINALITIES = f"WITH prepared AS ({PREPARED_EXTRACT}) " + union_all_sql(
    f"SELECT '{column}' AS column_name, count(DISTINCT {column}) AS distinct_count FROM prepared"
    for column in CATEGORY_FIELDS
)

TOP_CATEGORY_VALUES = f"WITH prepared AS ({PREPARED_EXTRACT}) " + union_all_sql(
    f"""SELECT '{column}' AS column_name, {column} AS category, count(*) AS row_count,
        row_number() OVER (ORDER BY count(*) DESC, {column})::INTEGER AS value_rank
    FROM prepared GROUP BY {column} ORDER BY value_rank LIMIT 50"""
    for column in CATEGORY_FIELDS
)
