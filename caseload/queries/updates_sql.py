"""DuckDB reference SQL for the ``updates`` queries."""

from __future__ import annotations

from caseload.queries.inputs_sql import (
    FACT_ROWS,
    as_answer,
    as_date,
    as_id,
    as_label,
    build_fact_sql,
)
from caseload.queries.marts_sql import (
    MONTHLY_OPERATIONS,
    monthly_operations_sql,
    share_sql,
)

_LATEST_UPDATES = f"""
SELECT DISTINCT ON (id) *, published_at AS loaded_at, min(published_at) OVER (PARTITION BY id) AS first_published_at
FROM (SELECT *, {as_id("complaint_id_raw")} AS id FROM complaint_updates)
WHERE id IS NOT NULL ORDER BY published_at DESC, update_id DESC
"""

MERGED_FACT = f"""
WITH latest AS MATERIALIZED ({_LATEST_UPDATES}), upserts AS (FROM latest WHERE change_type <> 'withdraw')
SELECT * FROM ({FACT_ROWS}) WHERE complaint_id NOT IN (SELECT id FROM latest)
UNION ALL {build_fact_sql("upserts")}
"""


def _counts(table_alias: str) -> str:
    columns = (
        "complaint_volume",
        "timely_response_count",
        "timely_response_denominator",
        "company_response_count",
    )
    return (
        f"[{', '.join(f'coalesce({table_alias}.{column}, 0)' for column in columns)}]"
    )


MONTHLY_RESTATEMENT = f"""
SELECT month_start, coalesce(a.complaint_volume, 0) AS volume_before, coalesce(b.complaint_volume, 0) AS volume_after,
    volume_after - volume_before AS volume_change,
    a.timely_response_rate AS timely_rate_before, b.timely_response_rate AS timely_rate_after,
    b.month_over_month_volume_growth_rate AS growth_rate_after,
    b.rolling_3_month_avg_complaint_volume AS rolling_avg_after, {_counts("a")} <> {_counts("b")} AS is_restated
FROM ({MONTHLY_OPERATIONS}) AS a FULL JOIN ({monthly_operations_sql(MERGED_FACT)}) AS b USING (month_start)
"""

UPDATE_LOG = f"""
SELECT DISTINCT update_id, published_at, change_type, {as_id("complaint_id_raw")} AS complaint_id,
    {as_date("date_received_raw")} AS date_received,
    NOT (complaint_id IS NULL OR (date_received IS NULL AND change_type <> 'withdraw')) AS is_valid_update
FROM complaint_updates
"""

LIVE_MONTHLY_OPERATIONS = f"SELECT month_start, complaint_volume, COLUMNS('_response_') FROM ({MONTHLY_OPERATIONS})"

COMPLAINT_STATUS = f"""
SELECT id AS complaint_id, first_published_at, published_at AS last_published_at, update_id AS last_update_id,
    change_type = 'withdraw' AS is_withdrawn,
    if(is_withdrawn, NULL, {as_label("company_response_to_consumer_raw")}) AS company_response_to_consumer,
    if(is_withdrawn, NULL, {as_answer("timely_response_raw")}) AS timely_response
FROM ({_LATEST_UPDATES})
"""

CHANNEL_INTAKE = f"""
SELECT window_start, submitted_via, n AS published_count, {share_sql("window_start")} AS channel_share
FROM (
    SELECT published_at::DATE - age::INTEGER AS window_start, {as_label("submitted_via_raw")} AS submitted_via,
        count(DISTINCT update_id) AS n
    FROM (SELECT *, unnest(range(7)) AS age FROM complaint_updates WHERE change_type = 'publish') GROUP BY ALL)
"""
