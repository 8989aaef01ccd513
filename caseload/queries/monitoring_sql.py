"""DuckDB reference SQL for the ``monitoring`` queries."""

from __future__ import annotations

from caseload.queries.inputs_sql import FACT_ROWS
from caseload.queries.marts_sql import dense_rank_sql, share_sql, grouped_counts_sql

UNKNOWN_LABEL_COVERAGE = f"""
SELECT month_start, field_name, count(*) AS complaint_volume,
    count(*) FILTER (value = 'Unknown' OR (field_name = 'state' AND value = 'UNKNOWN')) AS unknown_count,
    unknown_count / complaint_volume AS unknown_share
FROM (SELECT *, company_name AS company, state_code AS state FROM ({FACT_ROWS})) UNPIVOT (
    value FOR field_name IN (product, sub_product, issue, sub_issue, company_public_response, company, state,
        submitted_via, company_response_to_consumer, timely_response))
GROUP BY month_start, field_name
"""

PRODUCT_CAPACITY_REVIEW = f"""
SELECT product, month_start, n AS complaint_volume, {share_sql("month_start")} AS share_of_month,
    n - recent[-2] AS month_over_month_volume_change, n / recent[-2] - 1 AS month_over_month_volume_growth_rate,
    list_avg(recent[-3:]) AS rolling_3_month_avg_complaint_volume
FROM (
    SELECT *, list(n) OVER (PARTITION BY product ORDER BY month_start) AS recent
    FROM {grouped_counts_sql("product, month_start")})
"""

MONTHLY_ISSUE_RANKS = f"""
WITH ranked AS (
    SELECT month_start, product, issue, n AS complaint_volume, {dense_rank_sql("month_start, product")} AS issue_rank
    FROM {grouped_counts_sql("month_start, product, issue")})
SELECT *, prior_month_rank - issue_rank AS rank_change
FROM ranked LEFT JOIN (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, product, issue, issue_rank AS prior_month_rank
    FROM ranked) USING (month_start, product, issue)
"""

ISSUE_PARETO = f"""
WITH pairs AS {grouped_counts_sql("received_year, product, issue")}
SELECT received_year, this.product, this.issue, this.n AS complaint_volume,
    sum(if(other.n >= this.n, other.n, 0)) / sum(other.n) AS cumulative_share,
    100 * sum(if(other.n > this.n, other.n, 0)) < 80 * sum(other.n) AS drives_workload
FROM pairs AS this JOIN pairs AS other USING (received_year) GROUP BY ALL
"""

WEB_INTAKE_HEALTH = f"""
WITH days AS (
    SELECT date_day, count(complaint_id) AS complaint_volume,
        count(*) FILTER (submitted_via = 'Web') AS web_volume
    FROM (SELECT DATE '2023-01-01' + range::INTEGER AS date_day FROM range(1096))
    LEFT JOIN ({FACT_ROWS}) ON date_received = date_day GROUP BY ALL),
baselines AS (
    SELECT date_day + lag AS date_day, median(web_volume::DOUBLE) AS baseline_web_volume
    FROM (SELECT *, unnest([7, 14, 21, 28]) AS lag FROM days) GROUP BY 1 HAVING count(*) = 4)
SELECT days.*, web_volume / nullif(complaint_volume, 0) AS web_share, baseline_web_volume,
    (baseline_web_volume >= 10 AND 2 * web_volume < baseline_web_volume) IS TRUE AS is_alert
FROM days LEFT JOIN baselines USING (date_day)
"""

COMPANY_TIMELINESS_REVIEW = f"""
SELECT received_year, company_name, count(*) AS complaint_volume, count(is_late) AS known_count,
    count(*) FILTER (is_late = 1) AS late_count,
    coalesce(sum(late_rate) FILTER (is_late IS NOT NULL), 0) AS expected_late_count,
    late_count / nullif(expected_late_count, 0) AS late_ratio
FROM (
    SELECT *, CASE timely_response WHEN 'No' THEN 1 WHEN 'Yes' THEN 0 END AS is_late,
        avg(is_late) OVER (PARTITION BY received_year, product) AS late_rate
    FROM ({FACT_ROWS}))
GROUP BY received_year, company_name HAVING complaint_volume >= 100
"""

REVIEW_SAMPLE = f"""
SELECT received_year, product, issue,
    row_number() OVER (stratum ORDER BY sha256('review:' || complaint_id))::INTEGER AS draw_no,
    complaint_id, count(*) OVER stratum AS stratum_size
FROM {grouped_counts_sql("received_year, product, issue, complaint_id")}
WINDOW stratum AS (PARTITION BY received_year, product, issue) QUALIFY draw_no <= 20
"""
