"""Strict parsers for IDs, numbers and dates. Strings in any other format parse to null.

Spark's casts are much more lenient (``2024`` casts to a date), so each cast is guarded by a
regex. Results are independent of the session time zone and ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions.labels import is_in_ignore_case
from caseload.functions.reuse import built_once

_ID_PATTERN = r"\A\d{1,18}+(?:\.0)?+\z"
_INTEGER_PATTERN = r"\A\d{1,9}+\z"
_DAY_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE_PATTERN = rf"\A{_DAY_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"\A{_DAY_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


@built_once
def is_id(column: str) -> Column:
    """Return whether the value is 1 to 18 digits, with an optional ``.0`` suffix left by float conversion."""
    text = F.col(column)
    return text.isNotNull() & text.rlike(_ID_PATTERN)


@built_once
def parse_id(column: str) -> Column:
    """Parse a complaint ID as a bigint, so ``7``, ``07`` and ``7.0`` normalize to the same ID."""
    return F.when(is_id(column), F.substring_index(column, ".", 1).cast("bigint"))


@built_once
def parse_integer(column: str) -> Column:
    """Parse an unsigned integer of 1 to 9 digits."""
    text = F.col(column)
    return F.when(text.rlike(_INTEGER_PATTERN), text.cast("int"))


@built_once
def parse_flag(column: str) -> Column:
    """Parse 1/true/yes as 1 and 0/false/no as 0, ignoring case."""
    return F.when(is_in_ignore_case(column, "1", "true", "yes"), 1).when(
        is_in_ignore_case(column, "0", "false", "no"), 0
    )


def _parse_iso_date(text: Column) -> Column:
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


@built_once
def parse_date(column: str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _parse_iso_date(F.col(column))


@built_once
def parse_month(column: str) -> Column:
    """Parse a yyyy-MM string as the first day of that month."""
    return _parse_iso_date(F.concat(column, F.lit("-01")))


@built_once
def parse_utc_date(column: str) -> Column:
    """Parse a yyyy-MM-dd date, or an ISO timestamp with an optional offset, as a UTC date."""
    text = F.col(column)
    local_time = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    offset = F.when(
        F.substring(text, -6, 1).isin("+", "-"), F.substring(text, -6, 6)
    ).otherwise("+00:00")
    utc_time = local_time - offset.try_cast("interval hour to minute")
    return _parse_iso_date(text).when(
        text.rlike(_TIMESTAMP_PATTERN), utc_time.cast("date")
    )
