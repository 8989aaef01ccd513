"""DuckDB reference SQL for the ``ingest`` queries."""

from __future__ import annotations

from caseload import schemas
from caseload.queries.inputs_sql import (
    as_date,
    as_integer,
    sql_string_list,
    null_if_missing_marker,
)

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'


def _split_records(records_table: str) -> str:
    """Build SQL adding each record's parsed ``fields`` and file ``header``, each null if its quoting is malformed."""
    return f"""
    SELECT *, any_value(fields) FILTER (record_no = 0) OVER (PARTITION BY file_id) AS header
    FROM (
        SELECT *, CASE WHEN regexp_full_match(record_text || ',', '(({_CSV_FIELD_PATTERN}),)+') THEN list_transform(
            regexp_extract_all(record_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) END AS fields
        FROM {records_table})"""


def _field_by_header(header: str) -> str:
    return f"fields[list_position(header, '{header}')]"


def _cast_field(name: str) -> str:
    field_expr = f"nullif({_field_by_header(schemas.EXTRACT_HEADERS[name])}, '')"
    return {"date": as_date, "int": as_integer, "string": str}[schemas.PREPARED[name]](
        field_expr
    ) + f" AS {name}"


_SOURCE_COLUMNS = [
    f"{null_if_missing_marker(_field_by_header(header))} AS {name}"
    for name, header in schemas.SOURCE_HEADERS.items()
]
_NOT_NULL_CONDITIONS = [
    f"{name} IS NOT NULL"
    for name in schemas.PREPARED
    if name not in schemas.PREPARED_OPTIONAL
]
_LANDED_COLUMNS = [
    f"nullif(nullif(fields[{position}], ''), 'NULL') AS {name}"
    for position, name in zip((*range(1, 9), *range(11, 20)), schemas.LANDING)
]

DOWNLOAD_FILE_FAULTS = f"""
SELECT file_id, record_count, first_broken_record, nullif(array_to_string(list_filter(
    [{sql_string_list(schemas.SOURCE_HEADERS.values())}], lambda name: list_position(header, name) IS NULL), ', '), ''
) AS missing_headers
FROM (
    SELECT file_id, header, count(*) FILTER (record_no <> 0 AND record_text <> '') AS record_count,
        min(record_no) FILTER (fields IS NULL) AS first_broken_record
    FROM ({_split_records("download_records")}) GROUP BY ALL)
"""

SOURCE_CSV_ROWS = f"""
SELECT {", ".join(_SOURCE_COLUMNS)}
FROM (FROM ({_split_records("download_records")}) QUALIFY bool_and(fields IS NOT NULL) OVER (PARTITION BY file_id))
WHERE record_no <> 0 AND record_text <> ''
    AND list_has_all(header, [{sql_string_list(schemas.SOURCE_HEADERS.values())}])
"""

PREPARED_CSV_ROWS = f"""
SELECT * EXCLUDE (file_id, record_no, width)
FROM (
    SELECT file_id, record_no, coalesce(len(fields), 0) AS width, {", ".join(map(_cast_field, schemas.PREPARED))}
    FROM ({_split_records("extract_records")}))
QUALIFY bool_and(width = 19 AND (record_no = 0 OR {" AND ".join(_NOT_NULL_CONDITIONS)})) OVER (PARTITION BY file_id)
    AND record_no <> 0
"""

EXTRACT_FILE_STATUS = f"""
SELECT file_id, count(*) FILTER (record_no <> 0) AS record_count,
    count(*) FILTER (is_malformed) AS malformed_count,
    min(record_no) FILTER (is_malformed) AS first_malformed_record,
    bool_and(header IS NOT DISTINCT FROM [{sql_string_list(schemas.EXTRACT_HEADERS.values())}]) AS header_matches,
    if(record_count = 0, 'EMPTY', if(malformed_count = 0, 'LOADABLE', 'MALFORMED')) AS status
FROM (
    SELECT *, record_no <> 0 AND len(fields) IS DISTINCT FROM 19 AS is_malformed
    FROM ({_split_records("extract_records")}))
GROUP BY file_id
"""

LANDED_EXTRACT = f"""
SELECT {", ".join(_LANDED_COLUMNS)}, TIMESTAMP '2026-07-01' AS loaded_at
FROM ({_split_records("extract_records")})
WHERE record_no <> 0
QUALIFY bool_and(len(fields) IS NOT DISTINCT FROM 19) OVER (PARTITION BY file_id)
"""

LOAD_AUDIT = """
SELECT coalesce(sum(n), 0)::BIGINT AS total_rows, count(id) AS distinct_ids
FROM (SELECT complaint_id_raw AS id, count(*) AS n FROM landed_complaints GROUP BY id)
"""
