"""Constants for warehouse table and view names, and for check statuses."""

LANDING = "landed_complaints"
STAGED = "stg_complaints"
ENRICHED = "int_complaints_enriched"
FACT = "fct_complaints"
MONTHLY_MART = "mart_monthly_operations"
PRODUCT_MART = "mart_product_workload"
RESPONSE_MART = "mart_response_performance"
QUALITY_MART = "mart_data_quality_reconciliation"

PASS, FAIL, SKIPPED = "PASS", "FAIL", "SKIPPED"
