"""Write CSV exports and read them back. An export is a folder containing a single file with a header."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.errors import InputRejectedError
from caseload.frames import union_all
from caseload.functions.csv_text import is_well_formed
from caseload.layouts import LAYOUTS
from caseload.operators.checks import check_contract
from caseload.schemas import to_ddl
from caseload.scratch import temporary_folder
from caseload.session import run_concurrently
from caseload.sources import files
from caseload.sources.csv_files import IS_DATA, CsvRead, split_fields, text_array
from caseload.sources.csv_records import read_csv_records

REJECTED_FILES = "_refused_files"

# Use RFC 4180 quoting and preserve whitespace; by default Spark trims values and escapes with a backslash.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write CSV files in parallel, with nulls as empty fields and dates as yyyy-MM-dd."""
    df.write.options(**_DIALECT, lineSep="\n").csv(path, header=header)


def read_csv_text(spark: SparkSession, path: str, headers: Iterable[str]) -> DataFrame:
    """Read ``write_csv`` output as string columns. Fails on a header mismatch or malformed record."""
    reader = spark.read.schema(to_ddl(dict.fromkeys(headers, "string")))
    return reader.options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path)


def report_refusals(read: CsvRead, folder: str) -> None:
    """Write the full list of rejected input files to ``folder``, under a name that data readers ignore."""
    if read.refused_count:
        write_csv(read.refused, f"{folder}/{REJECTED_FILES}")


def raise_if_all_rejected(read: CsvRead, folder: str) -> None:
    """If all files were rejected, list them in ``folder`` and raise ``InputRejectedError``.

    This prevents an empty result from overwriting existing data.
    """
    if read.refused_count and not read.accepted_count:
        report_refusals(read, folder)
        message = f"All {read.refused_count} files were refused; they are listed in {folder}/{REJECTED_FILES}"
        raise InputRejectedError(message, read.refused_count, read.files)


def export_csv(
    table: DataFrame, path: str, order_by: Sequence[str], open_ended: bool = False
) -> None:
    """Write an aggregate as a single sorted file with a header. A leading minus in ``order_by`` means descending.

    An ``open_ended`` table, which grows with the input, is sorted and encoded in parallel regardless of size. Its
    part files are then concatenated in order.
    """
    sort_cols = [
        F.desc(name[1:]) if name.startswith("-") else F.asc(name) for name in order_by
    ]
    if not open_ended:
        write_csv(table.repartition(1).sortWithinPartitions(*sort_cols), path)
        return
    spark = table.sparkSession
    with temporary_folder(spark, "export") as scratch:
        write_csv(table.orderBy(*sort_cols), f"{scratch}/parts", header=False)
        names = files.list_names(spark, f"{scratch}/parts")
        parts = [f"{scratch}/parts/{name}" for name in names if name.endswith(".csv")]
        files.concat_parts(
            spark, f"{path}/part-00000.csv", ",".join(table.columns) + "\n", parts
        )


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Export marts, summaries or adapters using their layouts. Nothing is written if any has a schema mismatch."""
    exports = {}
    for name, table in tables.items():
        layout = LAYOUTS[name]
        check_contract(table, layout.schema, name)
        exports[name] = partial(
            export_csv, table, f"{folder}/{name}", layout.sort_order, layout.open_ended
        )
    run_concurrently(spark, exports)


def _resolve_export_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of ``name.csv`` if another tool wrote one, otherwise the table's export folder."""
    single_file = f"{folder}/{name}.csv"
    return single_file if files.exists(spark, single_file) else f"{folder}/{name}"


def has_export(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the folder contains a CSV export of the named table."""
    return any(
        file.endswith(".csv")
        for file in files.list_names(spark, _resolve_export_path(spark, folder, name))
    )


def _read_export_text(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an export as string columns plus ``line_no``. Fails on a header mismatch or malformed record."""
    path = _resolve_export_path(spark, folder, name)
    layout = LAYOUTS[name]
    if not layout.open_ended:
        # A single task reads the file from the start, so the generated IDs are consecutive record numbers.
        return read_csv_text(spark, path, layout.schema).withColumn(
            "line_no", F.monotonically_increasing_id() + 1
        )
    records = split_fields(read_csv_records(spark, [path]), len(layout.schema))
    is_data = F.expr(IS_DATA)
    is_header = F.col("fields") == text_array(*layout.schema)
    is_valid = is_well_formed("record_text", len(layout.schema)) & (is_data | is_header)
    parse_error = F.raise_error(f"{path} has another header or a damaged record")
    fields = (
        f"get(fields, {index}) AS `{column}`"
        for index, column in enumerate(layout.schema)
    )
    return records.filter(F.when(is_valid, is_data).otherwise(parse_error)).selectExpr(
        *fields, "record_no AS line_no"
    )


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported table and cast it to its schema. Blank or non-numeric measures become null."""
    cast_exprs = [
        f"try_cast(`{column}` AS {dtype}) AS `{column}`"
        for column, dtype in LAYOUTS[name].schema.items()
    ]
    return _read_export_text(spark, folder, name).selectExpr(cast_exprs)


def list_export_lines(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> DataFrame:
    """Return ``table_name``, ``line_no``, ``row_key`` and ``volume`` for each exported record."""
    return union_all(
        _read_export_text(spark, folder, name).selectExpr(
            f"'{name}' AS table_name",
            "line_no",
            f"concat_ws('|', {', '.join(LAYOUTS[name].key)}) AS row_key",
            f"try_cast({LAYOUTS[name].volume_column or 'NULL'} AS bigint) AS volume",
        )
        for name in names
    )
