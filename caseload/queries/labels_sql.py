"""DuckDB reference SQL for the ``labels`` queries. Name variants are tested against a brute-force search."""

from __future__ import annotations

from caseload.queries.inputs_sql import FACT_ROWS
from caseload.queries.marts_sql import share_sql, grouped_counts_sql

CROSSWALK_CANDIDATES = f"""
WITH mixes AS (
    SELECT product, issue, {share_sql("product")} AS part, began, ended
    FROM {grouped_counts_sql("product, issue")} JOIN (
        SELECT product, min(date_received) AS began, max(date_received) AS ended FROM ({FACT_ROWS}) GROUP BY ALL
    ) USING (product) WHERE product <> 'Unknown')
SELECT a.product AS earlier_product, b.product AS later_product, sum(least(a.part, b.part)) AS issue_overlap,
    (b.began - a.ended)::INTEGER AS handover_days
FROM mixes AS a JOIN mixes AS b ON a.issue = b.issue AND a.began < b.began GROUP BY ALL
"""

BRIDGED_PRODUCT_WORKLOAD = f"""
WITH RECURSIVE links AS (
    SELECT product, first(successor_product ORDER BY effective_date DESC NULLS LAST, successor_product) AS successor
    FROM product_crosswalk WHERE review_status = 'approved' AND product <> successor_product GROUP BY product),
reached(product, label) AS (
    FROM links
    UNION SELECT reached.product, successor FROM reached JOIN links ON links.product = label),
ends AS (FROM reached WHERE label NOT IN (SELECT product FROM links))
SELECT received_year, bridged_product, n AS complaint_volume, label_count,
    {share_sql("received_year")} AS complaint_share_of_year
FROM (
    SELECT received_year, coalesce(label, product) AS bridged_product, count(*) AS n,
        count(DISTINCT product) AS label_count
    FROM ({FACT_ROWS}) LEFT JOIN ends USING (product) GROUP BY ALL)
"""
