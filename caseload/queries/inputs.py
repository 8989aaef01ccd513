"""Input tables, stored as ``<data_dir>/<name>.parquet``. A query requires only the tables it reads.

``download_records``      downloaded CSV files, unparsed, one row per record
``source_complaints``     downloaded complaints parsed into string columns
``extract_records``       prepared extracts as unparsed CSV records
``prepared_complaints``   a prepared extract with typed columns
``landed_complaints``     the warehouse landing table, with raw fields stored as strings
``complaint_updates``     the publisher's change feed of late-arriving records, revisions and withdrawals
``state_names``           lookup from state code to display name
``product_crosswalk``     manually maintained mapping from product labels to their successors
``dashboard_selections``  saved dashboard filters
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseload import schemas
from caseload.operators.selections import SELECTIONS_SCHEMA
from caseload.operators.staging import build_fact_from_landing
from caseload.sources import files
from caseload.sources.states import STATE_NAMES_SCHEMA
from caseload.sources.tables import read_parquet

# Use a fixed load timestamp so that query output is deterministic.
LOAD_TIME = datetime(2026, 7, 1)

_RECORDS = {"file_id": "bigint", "record_no": "bigint", "record_text": "string"}

INPUT_SCHEMAS = {
    "download_records": _RECORDS,
    "source_complaints": schemas.SOURCE,
    "extract_records": _RECORDS,
    "prepared_complaints": {
        "received_year" if name == "year" else name: data_type
        for name, data_type in schemas.PREPARED.items()
    },
    "landed_complaints": schemas.LANDING,
    "complaint_updates": schemas.UPDATES,
    "state_names": STATE_NAMES_SCHEMA,
    "product_crosswalk": {
        "product": "string",
        "successor_product": "string",
        "effective_date": "date",
        "review_status": "string",
    },
    "dashboard_selections": SELECTIONS_SCHEMA,
}


def path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Raises ``MissingInputError`` if it does not exist."""
    return read_parquet(
        spark,
        INPUT_SCHEMAS[table_name],
        files.require_path(spark, path(data_dir, table_name)),
    )


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "landed_complaints")


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact rows without materializing them, so a query parses only the landing columns it uses."""
    return build_fact_from_landing(landing(spark, data_dir))


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "prepared_complaints").withColumnRenamed(
        "received_year", "year"
    )
