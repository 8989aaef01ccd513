"""Schemas for every row-level layer, from the source download to the fact table.

A schema is an ordered mapping from column name to Spark SQL type. Schemas are never inferred from text files.
"""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


# Columns retained from the published download, mapped to their CSV headers. The consumer narrative is excluded.
SOURCE_HEADERS = {
    "date_received": "Date received",
    "product": "Product",
    "sub_product": "Sub-product",
    "issue": "Issue",
    "sub_issue": "Sub-issue",
    "company_public_response": "Company public response",
    "company": "Company",
    "state": "State",
    "zip_code": "ZIP code",
    "tags": "Tags",
    "submitted_via": "Submitted via",
    "date_sent_to_company": "Date sent to company",
    "company_response_to_consumer": "Company response to consumer",
    "timely_response": "Timely response?",
    "complaint_id": "Complaint ID",
}
SOURCE = dict.fromkeys(SOURCE_HEADERS, "string")

DATE_FIELDS = ("date_received", "date_sent_to_company")
CATEGORY_FIELDS = tuple(
    name for name in SOURCE if name not in (*DATE_FIELDS, "zip_code", "complaint_id")
)

# Potential PII. These columns remain in the prepared extract but are never loaded into the warehouse.
PRIVATE_FIELDS = ("zip_code", "tags")

# Derived during preparation; the warehouse recomputes them and uses these copies only for validation.
AUDIT_FIELDS = {
    "year": "int",
    "month_start": "string",
    "has_company_response": "int",
    "timely_response_flag": "string",
}

PREPARED = SOURCE | dict.fromkeys(DATE_FIELDS, "date") | AUDIT_FIELDS
PREPARED_OPTIONAL = ("date_sent_to_company", "timely_response_flag")
EXTRACT_HEADERS = SOURCE_HEADERS | {name: name for name in AUDIT_FIELDS}

RAW_FIELDS = {f"{name}_raw": "string" for name in SOURCE if name not in PRIVATE_FIELDS}
RAW_AUDIT_FIELDS = {f"{name}_raw": "string" for name in AUDIT_FIELDS}
LANDING = RAW_FIELDS | RAW_AUDIT_FIELDS | {"loaded_at": "timestamp_ntz"}

# The publisher's change feed of late publications, revisions and withdrawals.
UPDATES = {
    "update_id": "bigint",
    "published_at": "timestamp_ntz",
    "change_type": "string",
} | RAW_FIELDS

FACT = {
    "complaint_id": "bigint",
    "date_received": "date",
    "month_start": "date",
    "received_year": "int",
    "received_quarter": "int",
    "received_weekday_number": "int",
    "received_weekday": "string",
    "product": "string",
    "sub_product": "string",
    "issue": "string",
    "sub_issue": "string",
    "company_public_response": "string",
    "company_name": "string",
    "state_code": "string",
    "submitted_via": "string",
    "date_sent_to_company": "date",
    "company_response_to_consumer": "string",
    "timely_response": "string",
    "has_company_response": "int",
    "has_timely_response_status": "int",
    "is_timely_response": "int",
    "loaded_at": "timestamp_ntz",
}
