"""RFC 4180 validation and parsing for CSV records stored in a string column.

Spark's CSV parser silently repairs malformed quoting, so records are validated with regular expressions.
Possessive quantifiers keep matching linear in time and constant in stack depth, regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions.reuse import built_once

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
_UNCLOSED_RECORD = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}'


@built_once
def is_well_formed(column: str, field_count: int | None = None) -> Column:
    """Return whether the record has valid quoting and, if specified, exactly ``field_count`` fields."""
    record = F.col(column)
    quantifier = "*" if field_count is None else f"{{{field_count - 1}}}"
    return record.isNotNull() & record.rlike(rf"\A{_FIELD}(?:,{_FIELD}){quantifier}+\z")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


@built_once
def split_record(column: str) -> Column:
    """Split a well-formed record into an array of unquoted fields. Empty fields become null."""
    fields = F.regexp_extract_all(
        F.concat(column, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.transform(fields, _unquote)


@built_once
def has_odd_quotes(column: str) -> Column:
    """Return whether a line has an odd number of quotes, meaning it opens or closes a multiline field."""
    without_quotes = F.replace(column, F.lit('"'), F.lit(""))
    return (F.octet_length(column) - F.octet_length(without_quotes)) % 2 == 1


@built_once
def opens_record(column: str) -> Column:
    """Return whether a line is a valid first line of a multiline record."""
    return F.col(column).rlike(rf"\A{_UNCLOSED_RECORD}\z")


@built_once
def continues_record(column: str) -> Column:
    """Return whether a line is a valid continuation line, starting and ending inside quotes."""
    return F.col(column).rlike(rf'\A{_QUOTED_TEXT}(?:",{_UNCLOSED_RECORD})?\z')


@built_once
def closes_record(column: str) -> Column:
    """Return whether a line is a valid last line of a multiline record."""
    line = F.col(column)
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')
