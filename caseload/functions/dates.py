"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions.reuse import built_once
from caseload.settings import AnalysisWindow


@built_once
def in_window(column: str, window: AnalysisWindow) -> Column:
    """Return whether the date is within the analysis window, or null for a null date."""
    return F.col(column).between(
        F.expr(f"DATE '{window.start}'"), F.expr(f"DATE '{window.last_day}'")
    )


@built_once
def month_label(column: str) -> Column:
    """Format the date as yyyy-MM."""
    return F.substring(F.col(column).cast("string"), 1, 7)


@built_once
def calendar_attributes(column: str) -> dict[str, Column]:
    """Derive month start, year, quarter, ISO weekday (Monday is 1) and weekday name from a received date."""
    return {
        "month_start": F.trunc(column, "month"),
        "received_year": F.year(column),
        "received_quarter": F.quarter(column),
        "received_weekday_number": F.weekday(column) + 1,
        "received_weekday": F.dayname(column),
    }
