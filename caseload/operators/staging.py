"""Transform the raw string landing table into the complaint fact table, using only narrow transformations.

Rows are never deduplicated here: duplicate ids indicate a bad load and must reach the data quality checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload import schemas
from caseload.functions.dates import calendar_attributes
from caseload.functions.labels import (
    UNKNOWN,
    standardize_label,
    standardize_state,
    yes_no_unknown,
)
from caseload.functions.parsing import (
    is_id,
    parse_date,
    parse_flag,
    parse_id,
    parse_integer,
    parse_month,
)
from caseload.functions.reuse import built_once
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow


@built_once
def received_in(window: AnalysisWindow) -> Column:
    """Return a predicate for landing rows with a valid received date inside the window.

    ISO dates sort lexicographically, so the bounds are compared as strings to allow Parquet predicate pushdown.
    """
    raw_date = F.col("date_received_raw")
    return (
        raw_date.between(str(window.start), str(window.last_day))
        & parse_date("date_received_raw").isNotNull()
    )


def parse_audit_fields(landing: DataFrame) -> DataFrame:
    """Parse the audit fields written during preparation into typed ``source_`` columns."""
    return landing.withColumns(
        {
            "source_year": parse_integer("year_raw"),
            "source_month_start": parse_month("month_start_raw"),
            "source_has_company_response": parse_flag("has_company_response_raw"),
            "source_timely_response_flag": yes_no_unknown("timely_response_flag_raw"),
        }
    )


def flag_valid(landing: DataFrame) -> DataFrame:
    """Add ``is_valid_complaint``, true when the id is valid. Expects landing rows that have a received date."""
    return landing.withColumn("is_valid_complaint", is_id("complaint_id_raw"))


@built_once
def _staged_columns() -> tuple[Column, ...]:
    def clean_label(name: str) -> Column:
        return standardize_label(f"{name}_raw").alias(name)

    return (
        parse_id("complaint_id_raw").alias("complaint_id"),
        # The window filter has already validated this date's format.
        F.col("date_received_raw").try_cast("date").alias("date_received"),
        *map(
            clean_label,
            (
                "product",
                "sub_product",
                "issue",
                "sub_issue",
                "company_public_response",
                "company",
            ),
        ),
        standardize_state("state_raw").alias("state_code"),
        clean_label("submitted_via"),
        parse_date("date_sent_to_company_raw").alias("date_sent_to_company"),
        clean_label("company_response_to_consumer"),
        yes_no_unknown("timely_response_raw").alias("timely_response"),
        *(F.col(f"source_{name}") for name in schemas.AUDIT_FIELDS),
        F.col("loaded_at"),
        F.col("is_valid_complaint"),
    )


def stage(landing: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Cast and standardize the landing rows received within the window.

    Every staged row has a received date. Rows without a valid id are kept, with ``is_valid_complaint`` false.
    """
    in_window = landing.filter(received_in(window))
    return flag_valid(parse_audit_fields(in_window)).select(*_staged_columns())


def add_calendar_columns(df: DataFrame, column: str = "date_received") -> DataFrame:
    """Add the month, year, quarter and weekday of a received date."""
    return df.withColumns(calendar_attributes(column))


@built_once
def _response_flags() -> dict[str, Column]:
    conditions = {
        "has_company_response": F.col("company_response_to_consumer") != UNKNOWN,
        "has_timely_response_status": F.col("timely_response") != UNKNOWN,
        "is_timely_response": F.col("timely_response") == "Yes",
    }
    return {name: condition.cast("int") for name, condition in conditions.items()}


def add_response_flags(df: DataFrame) -> DataFrame:
    """Add the 0/1 flags used to compute response rates: response known, timely status known, and timely."""
    return df.withColumns(_response_flags())


def enrich(staged: DataFrame) -> DataFrame:
    """Filter to valid staged rows and add calendar attributes and response flags."""
    valid = staged.filter("is_valid_complaint").drop("is_valid_complaint")
    return add_response_flags(add_calendar_columns(valid))


def build_fact(enriched: DataFrame) -> DataFrame:
    """Project the enriched rows onto the fact schema, dropping the audit columns."""
    return enriched.withColumnRenamed("company", "company_name").selectExpr(
        *schemas.FACT
    )


def build_fact_from_landing(
    landing: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build fact rows from a batch or streaming landing table."""
    return build_fact(enrich(stage(landing, window)))


def get_rejected_rows(
    landing: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the raw landing rows excluded from the fact table, each with the first matching ``reject_reason``."""
    reason = (
        F.when(F.isnull("date_received_raw"), "missing_date")
        .when(parse_date("date_received_raw").isNull(), "invalid_date")
        .when(~received_in(window), "outside_window")
        .when(F.isnull("complaint_id_raw"), "missing_id")
        .otherwise("invalid_id")
    )
    is_accepted = received_in(window) & is_id("complaint_id_raw")
    return landing.filter(~is_accepted).select(reason.alias("reject_reason"), "*")
