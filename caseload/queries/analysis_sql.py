"""DuckDB reference queries for ``analysis``."""

from __future__ import annotations

from caseload.queries.inputs_sql import FACT_ROWS
from caseload.queries.marts_sql import (
    MONTHLY_OPERATIONS,
    TIMELY_METRICS,
    TIMELY_RATE,
    dense_rank_sql,
    share_sql,
    yearly_ranking_sql,
    grouped_counts_sql,
)

YEARLY_GRAIN_AUDIT = f"""
SELECT received_year, sum(n)::BIGINT AS complaint_volume, count(*) AS distinct_complaint_ids,
    sum(n - 1)::BIGINT AS duplicate_complaint_id_rows
FROM {grouped_counts_sql("received_year, complaint_id")} GROUP BY ALL
"""

MONTH_OVER_MONTH = f"SELECT month_start, complaint_volume, COLUMNS('^month_over') FROM ({MONTHLY_OPERATIONS})"

YEAR_OVER_YEAR = f"""
WITH years AS {grouped_counts_sql("received_year")}
SELECT this.received_year, this.n AS complaint_volume, earlier.n AS prior_year_complaint_volume,
    this.n / earlier.n - 1 AS year_over_year_volume_growth_rate
FROM years AS this ASOF LEFT JOIN years AS earlier ON this.received_year > earlier.received_year
"""

PRODUCT_RANKING = f"SELECT received_year, product, {yearly_ranking_sql('product')} FROM {grouped_counts_sql('received_year, product')}"

STATE_RANKING = f"SELECT received_year, state_code, {yearly_ranking_sql('state')} FROM {grouped_counts_sql('received_year, state_code')}"

COMPANY_RANKING = f"""
SELECT received_year, company_name, n AS complaint_volume, {share_sql("received_year")} AS complaint_share_of_year,
    {TIMELY_RATE}, {dense_rank_sql("received_year")} AS company_volume_rank_in_year
FROM {grouped_counts_sql("received_year, company_name")} WHERE n >= 100
"""

ISSUE_BANDS = f"""
SELECT received_year, product, issue, n AS complaint_volume,
    if(n < 1000, 'Low-volume issue', if(n < 10000, 'Moderate-volume issue', 'High-volume issue')) AS volume_band,
    {dense_rank_sql("received_year, product")} AS issue_volume_rank_within_product
FROM {grouped_counts_sql("received_year, product, issue")}
"""

YEARLY_RESPONSE_RATES = f"""
SELECT received_year, n AS complaint_volume, {TIMELY_METRICS},
    answered AS known_company_response_count, answered / n AS known_company_response_coverage_rate
FROM {grouped_counts_sql("received_year")}
"""

EXPLAINED_SHARE = f"""
SELECT grain, segment, count(*) FILTER (outcome <> 'Unknown') AS known_outcome_count,
    count(*) FILTER (outcome = 'Closed with explanation') AS closed_with_explanation_count,
    closed_with_explanation_count / nullif(known_outcome_count, 0) AS closed_with_explanation_share
FROM (
    SELECT unnest(['all', 'year', 'product']) AS grain,
        unnest(['all', received_year::VARCHAR, product]) AS segment, company_response_to_consumer AS outcome
    FROM ({FACT_ROWS}))
GROUP BY grain, segment
"""

ISSUE_DRILLDOWN = f"""
SELECT received_year, product, '' AS sub_product, '' AS issue, '' AS sub_issue, 1 AS depth,
    n AS complaint_volume, {share_sql("received_year")} AS share_of_parent
FROM {grouped_counts_sql("received_year, product")}
UNION ALL SELECT received_year, product, sub_product, '', '', 2, n, {share_sql("received_year, product")}
FROM {grouped_counts_sql("received_year, product, sub_product")}
UNION ALL SELECT received_year, product, sub_product, issue, '', 3, n,
    {share_sql("received_year, product, sub_product")}
FROM {grouped_counts_sql("received_year, product, sub_product, issue")}
UNION ALL SELECT received_year, product, sub_product, issue, sub_issue, 4, n,
    {share_sql("received_year, product, sub_product, issue")}
FROM {grouped_counts_sql("received_year, product, sub_product, issue, sub_issue")}
"""
