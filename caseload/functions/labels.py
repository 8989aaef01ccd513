"""String cleaning and label standardization.

Preparation and staging intentionally use different rules. Preparation strips all Unicode whitespace
and recognizes common missing-value markers; staging trims ASCII spaces only and preserves every other label.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions.reuse import built_once

UNKNOWN = "Unknown"

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


@built_once
def replace_missing(
    column: str, markers: tuple[str, ...], default: str | None = None
) -> Column:
    """Replace nulls and exact matches of ``markers`` with ``default``."""
    text = F.col(column)
    return F.when(~text.isin(*markers), text).otherwise(default)


@built_once
def strip(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(column, F.lit(WHITE_SPACE))


def _fill_unknown(text: Column) -> Column:
    return F.when(text != "", text).otherwise(UNKNOWN)


@built_once
def standardize_label(column: str) -> Column:
    """Trim the label, preserving case. Null or blank values become ``Unknown``."""
    return _fill_unknown(F.trim(column))


@built_once
def standardize_state(column: str) -> Column:
    """Trim and uppercase the state code. Blanks become ``Unknown``, but a literal Unknown becomes ``UNKNOWN``."""
    return _fill_unknown(F.upper(F.trim(column)))


def is_in_ignore_case(column: str, *words: str) -> Column:
    """Return whether the trimmed value matches one of a few short words, ignoring case.

    Enumerating their case variants is faster than lowercasing every value.
    """
    case_variants = (
        "".join(letters)
        for word in words
        for letters in product(*zip(word, word.swapcase()))
    )
    return F.trim(column).isin(*dict.fromkeys(case_variants))


@built_once
def yes_no_unknown(column: str) -> Column:
    """Normalize case-insensitive yes/no values to ``Yes`` or ``No``, and anything else to ``Unknown``."""
    return (
        F.when(is_in_ignore_case(column, "Yes"), "Yes")
        .when(is_in_ignore_case(column, "No"), "No")
        .otherwise(UNKNOWN)
    )
