"""Tests for reading and writing CSV files on disk. The corrupt records are synthetic."""

import csv
import gzip
import random
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from caseload import schemas
from caseload.errors import ColumnMismatchError, MissingInputError
from caseload.frames import create_literal_df
from caseload.functions.csv_text import is_well_formed
from caseload.layouts import MARTS
from caseload.operators import marts
from caseload.sources import exports, extracts
from caseload.sources.csv_files import split_fields
from caseload.sources.csv_records import read_csv_records
from caseload.sources.downloads import read_source_csv
from tests.support import (
    csv_lines,
    csv_record,
    extract_lines,
    make_fact_df,
    physical_plan,
    read_csv_files,
    records,
    collect_rows,
    source_row,
    stages_run,
    collect_values,
    write_lines,
)

SPECIAL_CHARS = "a \",\n\r\\\t#'" + "".join(
    map(chr, (0, 0xE9, 0xFEFF, 0xFFFF, 0x1F600))
)
special_char_rows = st.lists(
    st.tuples(*[st.text(SPECIAL_CHARS, max_size=6)] * 3), min_size=30, max_size=60
)
few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def unpack_csv_read(read_result):
    return read_result.rows, read_result.refused


def collect_rejections(read_result):
    return [
        (path.rpartition("/")[2], reason)
        for path, reason in collect_rows(read_result.refused)
    ]


def collect_ordered_texts(records_df):
    record_numbers, texts = zip(*collect_rows(records_df, "record_no", "record_text"))
    assert record_numbers == tuple(range(len(texts)))
    return list(texts)


@few_examples
@given(special_char_rows, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_split_fields_parses_stdlib_csv_output(spark, rows, quoting):
    records_df = records(spark, [csv_record(row, quoting) for row in rows]).repartition(
        1
    )
    parsed_df = split_fields(records_df.filter(is_well_formed("record_text", 3)), 3)
    assert [fields for _, fields in collect_rows(parsed_df, "record_no", "fields")] == [
        [value or None for value in row] for row in rows
    ]


@few_examples
@given(special_char_rows)
def test_written_files_round_trip(spark, tmp_path_factory, rows):
    output_dir = str(tmp_path_factory.mktemp("csv") / "table")
    exports.write_csv(
        create_literal_df(spark, dict.fromkeys("abc", "string"), rows).coalesce(1),
        output_dir,
    )
    assert read_csv_files(output_dir) == [[["a", "b", "c"], *map(list, rows)]]
    assert (
        list(
            map(
                tuple,
                exports.read_csv_text(spark, output_dir, "abc").fillna("").collect(),
            )
        )
        == rows
    )


@pytest.mark.parametrize(
    "record", ['a,"b', 'a,b"c', 'a,"b"c', 'a, "b"', "a,b\nc", "a", "a,b,c", "", None]
)
def test_malformed_records(spark, record):
    assert (
        records(spark, [record]).select(is_well_formed("record_text", 2)).first()[0]
        is False
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_reassembled_across_partitions_and_batches(
    spark, tmp_path, set_conf, line_end
):
    rng = random.Random(3)
    tokens = ["word ", '"', ",", "\n", "\n\n", "\r\n"]
    lines = [
        csv_record([i, "".join(rng.choices(tokens, k=rng.randint(0, 25)))])
        for i in range(400)
    ]
    path = write_lines(tmp_path / "file.csv", lines, line_end)
    set_conf("spark.sql.files.maxPartitionBytes", "997")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    assert spark.read.text(path).rdd.getNumPartitions() > 10
    assert collect_ordered_texts(read_csv_records(spark, [path])) == lines


def test_handles_gzip_bom_and_missing_trailing_newline(spark, tmp_path):
    lines = extract_lines({"company": "Two\nlines"}, {})
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    (tmp_path / "b.csv").write_bytes("\n".join(lines).encode("utf-8-sig"))
    valid_df, rejected_df = unpack_csv_read(
        extracts.read_prepared_csv(read_csv_records(spark, [str(tmp_path)]))
    )
    assert collect_values(valid_df, "company") == [
        "Acme",
        "Acme",
        "Two\nlines",
        "Two\nlines",
    ]
    assert rejected_df is None


@pytest.mark.parametrize("split_bytes", ["50000", "128m"])
def test_multiline_fields_have_no_line_limit(spark, tmp_path, set_conf, split_bytes):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    issues = ["Fees"] * 50 + ["x\n" * 150_000 + '"end"'] + ["Fees"] * 49
    lines = csv_lines(
        schemas.SOURCE_HEADERS, [source_row(issue=issue) for issue in issues]
    )
    valid_df, rejected_df = unpack_csv_read(
        read_source_csv(
            read_csv_records(spark, [write_lines(tmp_path / "long.csv", lines)])
        )
    )
    assert rejected_df is None and collect_values(valid_df, "issue") == sorted(issues)


@pytest.mark.parametrize("split_bytes", ["2000", "128m"])
def test_unbalanced_quote_rejects_file_without_assembling_record(
    spark, tmp_path, set_conf, split_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    header, record = csv_lines(schemas.SOURCE_HEADERS, [source_row()])
    write_lines(tmp_path / "good.csv", [header, record])
    write_lines(tmp_path / "never_closed.csv", [header, '"' + record, *[record] * 60])
    write_lines(
        tmp_path / "wrongly_closed.csv",
        [header, '"' + record, *[record] * 60, 'a,"b",c', record],
    )
    records_df = read_csv_records(spark, [f"{tmp_path}/*.csv"])
    assert (
        collect_values(records_df, "record_text")
        == [record] * 2 + [header] * 3 + [None] * 2
    )
    read_result = read_source_csv(records_df)
    assert read_result.rows.count() == 1
    assert collect_rejections(read_result) == [
        ("never_closed.csv", "broken quoting"),
        ("wrongly_closed.csv", "broken quoting"),
    ]


def test_only_records_that_cross_a_split_are_shuffled(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "20000")
    path = write_lines(
        tmp_path / "file.csv", [csv_record([i, "one\ntwo\nthree"]) for i in range(5000)]
    )
    with stages_run(spark) as stages:
        records_df = read_csv_records(spark, [path])
        assert len(records_df.collect()) == 5000
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) <= 12
    assert "InMemoryTableScan" not in physical_plan(records_df)


def test_empty_files_are_reported(spark, tmp_path):
    (tmp_path / "no bytes.csv").touch()
    (tmp_path / "nothing.csv.gz").write_bytes(gzip.compress(b""))
    write_lines(tmp_path / "some rows.csv", extract_lines({}))
    records_df = read_csv_records(spark, [str(tmp_path)])
    validation_results = collect_rows(
        extracts.validate_extract_files(records_df), "status", "header_matches"
    )
    assert validation_results == [
        ("EMPTY", False),
        ("EMPTY", False),
        ("LOADABLE", True),
    ]
    assert [name for name, _ in collect_rejections(read_source_csv(records_df))] == [
        "no%20bytes.csv",
        "nothing.csv.gz",
    ]


def test_one_line_header_ignores_unclosed_quote(spark, tmp_path):
    lines = ['"broken header', 'a,"two\nlines"']
    path = write_lines(tmp_path / "file.csv", lines)
    assert (
        collect_ordered_texts(read_csv_records(spark, [path], one_line_header=True))
        == lines
    )


def test_missing_input_fails(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_csv_records(spark, [f"{tmp_path}/absent.csv"])
    with pytest.raises(MissingInputError):
        read_csv_records(spark, [f"{tmp_path}/*.csv"])


def test_source_reader_maps_columns_by_name_and_tolerates_ragged_records(spark, caplog):
    headers = {
        "complaint_id": "Complaint ID",
        "story": "Consumer complaint narrative",
    } | schemas.SOURCE_HEADERS
    header, record = csv_lines(
        headers, [source_row(story='He said, "no".\nTwice\\', tags="N/A")]
    )
    valid_df, rejected_df = unpack_csv_read(
        read_source_csv(
            records(spark, [header, record + ",surplus", "", "2"], [header[1:], record])
        )
    )
    assert valid_df.columns == [*schemas.SOURCE, "file_id"]
    assert collect_rows(valid_df, "complaint_id", "zip_code", "tags") == [
        ("1", "00501", None),
        ("2", None, None),
    ]
    assert collect_values(rejected_df, "file_id") == [1]
    assert "Refused file 1" in caplog.text


def test_prepared_reader_rejects_entire_file_on_single_error(spark):
    valid_lines = extract_lines({"date_sent_to_company": "", "tags": "NULL"})
    files = (
        valid_lines,
        extract_lines({}, {"zip_code": ""}),
        [*valid_lines, "short"],
        [valid_lines[0].upper(), valid_lines[1]],
    )
    valid_df, rejected_df = unpack_csv_read(
        extracts.read_prepared_csv(records(spark, *files))
    )
    assert collect_rows(valid_df, "date_sent_to_company", "tags", "year") == [
        (None, "NULL", 2024)
    ]
    assert collect_rows(rejected_df) == [
        (1, "a required value is missing"),
        (2, "a record is malformed"),
        (3, "header is absent or lacks a needed column"),
    ]


def test_landing_reader_maps_columns_by_position_and_sets_utc_load_time(spark):
    _, record = extract_lines({"product": "NULL", "issue": "", "company": " Acme "})
    noon_in_tokyo = datetime(2026, 7, 1, 12, tzinfo=timezone(timedelta(hours=9)))
    records_df = records(spark, ['"unread', record], ["", record, "a,b"])
    valid_df, rejected_df = unpack_csv_read(
        extracts.read_landing_csv(records_df, noon_in_tokyo)
    )
    assert valid_df.dtypes == list(schemas.LANDING.items())
    assert collect_rows(
        valid_df, "product_raw", "issue_raw", "company_raw", "loaded_at"
    ) == [(None, None, " Acme ", datetime(2026, 7, 1, 3))]
    assert collect_rows(rejected_df) == [(1, "record 2 is malformed")]


def test_export_sorted_across_multiple_tasks_produces_single_file(spark, out, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    name = "mart_company_concentration"
    companies = [f"Firm {i:02}" for i in range(30)]
    mart_df = marts.company_concentration(
        make_fact_df(
            spark, *({"company": company} for company in [*companies, "Firm 17"])
        )
    )
    with stages_run(spark) as stages:
        exports.export_tables(spark, {name: mart_df}, out)
    assert [stage.numTasks() for stage in stages if stage.outputRecords()] == [8]
    expected = ["Firm 17", *(company for company in companies if company != "Firm 17")]

    files = read_csv_files(f"{out}/{name}")
    assert len(files) == 1 and files[0][0] == mart_df.columns
    assert [record[1] for file in files for record in file[1:]] == expected
    lines = collect_rows(
        exports.list_export_lines(spark, out, [name]), "line_no", "row_key"
    )
    assert lines == [
        (line_no, f"2024|{company}|Loan") for line_no, company in enumerate(expected, 1)
    ]
    assert collect_rows(exports.read_export(spark, out, name)) == collect_rows(mart_df)


@pytest.mark.parametrize("name", ["mart_company_concentration", "mart_channel_mix"])
def test_read_export_fails_on_header_mismatch_or_missing_fields(spark, tmp_path, name):
    header = ",".join(MARTS[name].schema)
    for lines in (
        [header.replace("received_year", "year"), "," * header.count(",")],
        [header, "2024,Web"],
    ):
        write_lines(tmp_path / f"{name}.csv", lines)
        with pytest.raises((PySparkException, Py4JJavaError)):
            exports.read_export(spark, str(tmp_path), name).collect()


def test_export_fails_on_column_order_mismatch(spark, tmp_path, out):
    reordered_df = create_literal_df(
        spark, {"complaint_count": "bigint", "state": "string"}, [(1, "TX")]
    )
    with pytest.raises(ColumnMismatchError):
        exports.export_tables(spark, {"state_summary": reordered_df}, out)
    assert not list(tmp_path.iterdir())
