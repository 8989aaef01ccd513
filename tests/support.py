"""Test data builders and assertion helpers. All complaints, companies and people are fictional."""

import csv
import io
import json
import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caseload import schemas
from caseload.frames import create_literal_df
from caseload.operators.staging import build_fact_from_landing
from caseload.sources import versions

RECORDS_SCHEMA = {"file_id": "bigint", "record_no": "bigint", "record_text": "string"}

_DEFAULT_COMPLAINT = {
    "date_received": "2024-03-05",
    "product": "Loan",
    "sub_product": "Car loan",
    "issue": "Fees",
    "sub_issue": "Late fee",
    "company_public_response": "No comment",
    "company": "Acme",
    "state": "TX",
    "zip_code": "00501",
    "tags": "Veteran",
    "submitted_via": "Web",
    "date_sent_to_company": "2024-03-06",
    "company_response_to_consumer": "Closed with explanation",
    "timely_response": "Yes",
    "complaint_id": "1",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def source_row(**overrides):
    return _DEFAULT_COMPLAINT | overrides


def extract_row(**overrides):
    day = source_row(**overrides)["date_received"] or ""
    audit = {
        "year": day[:4],
        "month_start": day[:7],
        "has_company_response": "1",
        "timely_response_flag": "Yes",
    }
    return _DEFAULT_COMPLAINT | audit | overrides


def landing_row(loaded_at=datetime(2026, 1, 5), **overrides):
    return {
        f"{name}_raw": value for name, value in extract_row(**overrides).items()
    } | {"loaded_at": loaded_at}


def update_row(update_id, day, change_type="revise", **overrides):
    """Build an update row published on the given day of February 2026."""
    metadata = {
        "update_id": update_id,
        "published_at": datetime(2026, 2, day, 12),
        "change_type": change_type,
    }
    return landing_row(**overrides) | metadata


def table(spark, schema, rows):
    return create_literal_df(
        spark, schema, [[row[name] for name in schema] for row in rows]
    )


def make_source_df(spark, *rows):
    return table(spark, schemas.SOURCE, [source_row(**row) for row in rows])


def landing(spark, *rows):
    """Build a landing DataFrame from valid defaults and unique IDs, applying each row's overrides."""
    rows_with_ids = [
        landing_row(**{"complaint_id": str(i), **row}) for i, row in enumerate(rows, 1)
    ]
    return table(spark, schemas.LANDING, rows_with_ids)


def make_fact_df(spark, *rows):
    return build_fact_from_landing(landing(spark, *rows))


def inject_failure(df, column):
    """Return a DataFrame that raises when evaluated, to simulate an interrupted job."""
    failing_col = F.when(
        F.monotonically_increasing_id() >= 0, F.raise_error("stopped")
    ).otherwise(F.col(column))
    return df.repartition(1).withColumn(column, failing_col)


def csv_record(values, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def csv_lines(headers, rows):
    return [
        csv_record(headers.values()),
        *(csv_record([row[name] for name in headers]) for row in rows),
    ]


def extract_lines(*rows):
    rows_with_ids = [
        extract_row(**{"complaint_id": str(i), **row}) for i, row in enumerate(rows, 1)
    ]
    return csv_lines(schemas.EXTRACT_HEADERS, rows_with_ids)


def records(spark, *files):
    rows = [
        (file_id, record_no, text)
        for file_id, lines in enumerate(files)
        for record_no, text in enumerate(lines)
    ]
    return create_literal_df(spark, RECORDS_SCHEMA, rows)


def write_lines(path, lines, end="\n"):
    Path(path).write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def write_parquet_file(path, schema, rows):
    columns = {
        name: pa.array([row[name] for row in rows], _ARROW_TYPES[dtype])
        for name, dtype in schema.items()
    }
    Path(path).parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def read_csv_files(directory):
    """Parse each CSV file in a directory with the standard library, independently of the code under test."""
    paths = sorted(Path(directory).glob("*.csv"))
    return [
        list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
        for path in paths
    ]


def read_evidence(spark, target, name):
    return json.loads(Path(versions.require_current(spark, target), name).read_text())


def _row_sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def collect_rows(df, *columns):
    """Collect the rows as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages += [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    relation = connection.sql(sql)
    dtypes = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    return list(zip(relation.columns, dtypes)), sorted(
        relation.fetchall(), key=_row_sort_key
    )


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, abs_tol=1e-12)
            )
            assert a == b or is_close, f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(collect_rows(df), expected_rows)
