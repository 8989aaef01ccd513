"""DuckDB reference SQL for the ``marts`` queries."""

from __future__ import annotations

from caseload.queries.inputs_sql import FACT_ROWS, as_id


def grouped_counts_sql(group_by: str, fact_query: str = FACT_ROWS) -> str:
    """Build a subquery with total (``n``), ``on_time``, ``late`` and ``answered`` counts per group."""
    return f"""(
    SELECT {group_by}, count(*) AS n, count(*) FILTER (timely_response = 'Yes') AS on_time,
        count(*) FILTER (timely_response = 'No') AS late,
        count(*) FILTER (company_response_to_consumer <> 'Unknown') AS answered
    FROM ({fact_query}) GROUP BY ALL)"""


def share_sql(partition_by: str) -> str:
    return f"n / sum(n) OVER (PARTITION BY {partition_by})"


def dense_rank_sql(partition_by: str) -> str:
    return f"dense_rank() OVER (PARTITION BY {partition_by} ORDER BY n DESC)::INTEGER"


def yearly_ranking_sql(rank_prefix: str) -> str:
    return f"""n AS complaint_volume, {share_sql("received_year")} AS complaint_share_of_year,
        {dense_rank_sql("received_year")} AS {rank_prefix}_volume_rank_in_year"""


TIMELY_COUNTS = (
    "on_time AS timely_response_count, on_time + late AS timely_response_denominator"
)
TIMELY_RATE = "on_time / nullif(on_time + late, 0) AS timely_response_rate"
TIMELY_METRICS = f"{TIMELY_COUNTS}, {TIMELY_RATE}"


def monthly_operations_sql(fact_query: str) -> str:
    return f"""
    SELECT month_start, received_year, n AS complaint_volume, {TIMELY_METRICS},
        answered AS company_response_count, answered / n AS company_response_coverage_rate,
        recent[-2] AS prior_month_complaint_volume, n - recent[-2] AS month_over_month_volume_change,
        n / recent[-2] - 1 AS month_over_month_volume_growth_rate,
        list_avg(recent[-3:]) AS rolling_3_month_avg_complaint_volume
    FROM (SELECT *, list(n) OVER (ORDER BY month_start) AS recent FROM {grouped_counts_sql("month_start, received_year", fact_query)})
    """


MONTHLY_OPERATIONS = monthly_operations_sql(FACT_ROWS)

PRODUCT_WORKLOAD = f"""
SELECT received_year, product, {yearly_ranking_sql("product")}, {TIMELY_METRICS} FROM {grouped_counts_sql("received_year, product")}
"""

STATE_WORKLOAD = f"""
SELECT received_year, state_code, {yearly_ranking_sql("state")}, {TIMELY_METRICS} FROM {grouped_counts_sql("received_year, state_code")}
"""

CHANNEL_MIX = f"""
SELECT received_year, submitted_via, {yearly_ranking_sql("channel")} FROM {grouped_counts_sql("received_year, submitted_via")}
"""

ISSUE_WORKLOAD = f"""
SELECT received_year, product, issue, n AS complaint_volume,
    {share_sql("received_year, product")} AS issue_share_within_product,
    {dense_rank_sql("received_year, product")} AS issue_volume_rank_within_product
FROM {grouped_counts_sql("received_year, product, issue")}
"""

RESPONSE_PERFORMANCE = f"""
SELECT * EXCLUDE (n, on_time, late, answered), n AS complaint_volume, {TIMELY_COUNTS},
    answered AS company_response_count, {TIMELY_RATE}, answered / n AS company_response_coverage_rate
FROM {grouped_counts_sql("received_year, product, company_response_to_consumer")}
"""

COMPANY_CONCENTRATION = f"""
SELECT received_year, company_name, product, {yearly_ranking_sql("company")},
    if(n < 100, 'Below 100 complaints', '100+ complaints') AS volume_threshold_band, {TIMELY_METRICS}
FROM {grouped_counts_sql("received_year, company_name, product")}
"""

QUALITY_RECONCILIATION = f"""
WITH fact AS ({FACT_ROWS}), pairs(check_name, expected_value, actual_value) AS (
    SELECT 'Raw row count equals fact row count', count(*), (SELECT count(*) FROM fact) FROM landed_complaints
    UNION ALL SELECT 'Raw distinct Complaint ID count equals fact row count',
        count(DISTINCT {as_id("complaint_id_raw")}), (SELECT count(*) FROM fact) FROM landed_complaints
    UNION ALL SELECT 'Missing Complaint IDs in fact', 0, count(*) FROM fact WHERE complaint_id IS NULL
    UNION ALL SELECT 'Invalid Date received values in fact', 0, count(*) FROM fact WHERE date_received IS NULL)
SELECT *, actual_value - expected_value AS difference_value, if(difference_value = 0, 'PASS', 'FAIL') AS status
FROM pairs
"""

MARTS = {
    "mart_monthly_operations": MONTHLY_OPERATIONS,
    "mart_product_workload": PRODUCT_WORKLOAD,
    "mart_issue_workload": ISSUE_WORKLOAD,
    "mart_response_performance": RESPONSE_PERFORMANCE,
    "mart_channel_mix": CHANNEL_MIX,
    "mart_state_workload": STATE_WORKLOAD,
    "mart_company_concentration": COMPANY_CONCENTRATION,
    "mart_data_quality_reconciliation": QUALITY_RECONCILIATION,
}
