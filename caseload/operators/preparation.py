"""Clean the published source data into the 19-column extract. All transformations are narrow (no shuffles)."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload import schemas
from caseload.functions.dates import in_window, month_label
from caseload.functions.labels import MISSING_MARKERS, UNKNOWN, replace_missing, strip
from caseload.functions.parsing import parse_utc_date
from caseload.functions.reuse import built_once, prevent_filter_pushdown
from caseload.settings import DEFAULT_WINDOW, AnalysisWindow

# Values that indicate a missing category after surrounding whitespace is stripped.
_BLANK_CATEGORIES = ("", "nan", "None")


def select_allowed_columns(table: DataFrame, allowed: Iterable[str]) -> DataFrame:
    """Select only allowlisted columns, so sensitive fields added upstream cannot leak into the output."""
    return table.selectExpr([f"`{name}`" for name in allowed])


def null_missing_markers(
    table: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace strings that exactly match a missing-value marker, such as ``N/A``, with null."""
    return table.withColumns(
        {
            name: replace_missing(name, MISSING_MARKERS)
            for name in columns or table.columns
        }
    )


def parse_utc_dates(
    table: DataFrame, columns: Iterable[str] = schemas.DATE_FIELDS
) -> DataFrame:
    """Parse date and timestamp strings into UTC dates. Unparseable values become null."""
    return table.withColumns({name: parse_utc_date(name) for name in columns})


def filter_window(
    table: DataFrame, column: str, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Filter to rows whose date is in the analysis window. Rows with a null date are dropped."""
    return table.filter(in_window(column, window))


def fill_categories(
    table: DataFrame, columns: Iterable[str] = schemas.CATEGORY_FIELDS
) -> DataFrame:
    """Trim categorical columns and fill missing values with ``Unknown`` so they are still counted."""
    columns = list(columns)
    stripped = table.withColumns({name: strip(name) for name in columns})
    return stripped.withColumns(
        {name: replace_missing(name, _BLANK_CATEGORIES, UNKNOWN) for name in columns}
    )


def clean_identifiers(table: DataFrame) -> DataFrame:
    """Trim ZIP codes and IDs, keeping them as strings. Blank ZIP codes become ``Unknown``; blank IDs become null."""
    defaults = {"zip_code": UNKNOWN, "complaint_id": None}
    stripped = table.withColumns({name: strip(name) for name in defaults})
    return stripped.withColumns(
        {name: replace_missing(name, ("",), fill) for name, fill in defaults.items()}
    )


@built_once
def _audit_fields() -> dict[str, Column]:
    timely = F.col("timely_response")
    return {
        "year": F.year("date_received"),
        "month_start": month_label("date_received"),
        "has_company_response": (F.col("company_response_to_consumer") != UNKNOWN).cast(
            "int"
        ),
        "timely_response_flag": F.when(timely.isin("Yes", "No"), timely).otherwise(
            UNKNOWN
        ),
    }


def derive_audit_fields(table: DataFrame) -> DataFrame:
    """Add the year, month, known outcome flag and timely status (``Unknown`` unless exactly ``Yes`` or ``No``)."""
    return table.withColumns(_audit_fields())


def filter_to_window(
    source: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Select the allowed source columns and filter to the analysis window, parsing only the dates."""
    # Prefilter on the raw string so the predicate is pushed down to the scan. This is safe because ISO dates
    # sort lexicographically and a UTC offset shifts a date by at most one day.
    one_day = timedelta(days=1)
    prefilter = f"date_received >= '{window.start - one_day}' AND date_received < '{window.end + one_day}'"
    return (
        select_allowed_columns(source, schemas.SOURCE)
        .filter(prefilter)
        .withColumn(
            "date_received", prevent_filter_pushdown(parse_utc_date("date_received"))
        )
        .transform(filter_window, "date_received", window)
        .transform(parse_utc_dates, ["date_sent_to_company"])
    )


def prepare_complaints(
    source: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Clean the source rows in the analysis window. Duplicate IDs are kept so quality checks can detect them."""
    return (
        filter_to_window(source, window)
        .transform(
            null_missing_markers,
            [name for name in schemas.SOURCE if name not in schemas.DATE_FIELDS],
        )
        .transform(fill_categories)
        .transform(clean_identifiers)
        .transform(derive_audit_fields)
    )
