"""Value-level tests for the preparation and staging cleaning rules. The invalid values are synthetic."""

from datetime import date

import pytest

from caseload import schemas
from caseload.frames import create_literal_df
from caseload.functions import labels, parsing
from caseload.operators import profiling, staging
from caseload.operators.preparation import prepare_complaints
from caseload.settings import AnalysisWindow
from tests.support import (
    make_fact_df,
    landing,
    collect_rows,
    make_source_df,
    collect_values,
)

NBSP = chr(0xA0)

CASES = {
    parsing.parse_id: {
        **{"12": 12, "012": 12, "12.0": 12, "9" * 18: 10**18 - 1},
        **dict.fromkeys(
            [None, "", "12.5", "12.0.0", ".0", "x", " 12", "12\n", "-12", "9" * 19]
        ),
    },
    parsing.parse_integer: {
        "2024": 2024,
        "007": 7,
        **dict.fromkeys(["2024.0", "1" * 10, "+1", ""]),
    },
    parsing.parse_flag: {
        "1": 1,
        " TRUE ": 1,
        "Yes": 1,
        "0": 0,
        "false": 0,
        "NO": 0,
        "2": None,
        "y": None,
    },
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024",
                "2024-3-5",
                "2024-03-5 ",
                "2024-03-05T00:00:00",
                "0000-01-01",
            ]
        ),
    },
    parsing.parse_month: {
        "2024-03": date(2024, 3, 1),
        **dict.fromkeys(["2024-13", "2024-3", "2024-03-01", None]),
    },
    parsing.parse_utc_date: {
        "2024-03-05": date(2024, 3, 5),
        "2024-03-05 23:59:59": date(2024, 3, 5),
        "2024-03-05T23:59:59.9999999Z": date(2024, 3, 5),
        "2025-12-31T23:30:00-05:00": date(2026, 1, 1),
        "2024-03-05T23:30:00-00:30": date(2024, 3, 6),
        "2024-03-01T01:40:00+09:00": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2024-02-30",
                "2024",
                "10:00:00",
                "2024-03-05T25:00:00",
                "2024-03-05T10:00:00+0900",
            ]
        ),
    },
    labels.strip: {
        f" \t{NBSP}a b{chr(0x2003)}\r\n": "a b",
        "a": "a",
        " ": "",
        None: None,
    },
    labels.standardize_label: {
        " a ": "a",
        "a\t": "a\t",
        "nan": "nan",
        "  ": "Unknown",
        None: "Unknown",
    },
    labels.standardize_state: {
        " tx ": "TX",
        "Unknown": "UNKNOWN",
        "": "Unknown",
        None: "Unknown",
    },
    labels.yes_no_unknown: {
        " yEs ": "Yes",
        "NO": "No",
        "Yes\t": "Unknown",
        "Y": "Unknown",
        None: "Unknown",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function(spark, set_conf, function, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    input_df = create_literal_df(
        spark, {"text": "string"}, zip(CASES[function])
    ).repartition(1)
    assert dict(input_df.select("text", function("text")).collect()) == CASES[function]


def test_window_includes_start_and_excludes_end(spark):
    rows = [
        {"date_received": day}
        for day in ("2022-12-31", "2023-01-01", "2025-12-31", "2026-01-01", None)
    ]
    expected = [date(2023, 1, 1), date(2025, 12, 31)]
    assert (
        collect_values(
            prepare_complaints(make_source_df(spark, *rows)), "date_received"
        )
        == expected
    )
    assert (
        collect_values(staging.stage(landing(spark, *rows)), "date_received")
        == expected
    )


def test_custom_window_applies_to_preparation_and_staging(spark):
    window = AnalysisWindow(date(2020, 2, 1), date(2020, 3, 1))
    rows = [
        {"date_received": day} for day in ("2020-01-31", "2020-02-29", "2020-03-01")
    ]
    assert collect_values(
        prepare_complaints(make_source_df(spark, *rows), window), "date_received"
    ) == [date(2020, 2, 29)]
    assert collect_values(
        staging.stage(landing(spark, *rows), window), "date_received"
    ) == [date(2020, 2, 29)]
    assert (window.day_count, window.month_count, window.years) == (29, 1, [2020])


def test_window_must_not_be_empty():
    with pytest.raises(ValueError):
        AnalysisWindow(date(2024, 1, 1), date(2024, 1, 1))


def test_window_filter_applies_after_utc_conversion(spark):
    timestamps = (
        "2022-12-31T23:30:00-05:00",
        "2023-01-01T01:00:00+09:00",
        "2025-12-31T23:30:00-05:00",
    )
    prepared_df = prepare_complaints(
        make_source_df(
            spark, *({"date_received": ts, "complaint_id": ts} for ts in timestamps)
        )
    )
    assert collect_values(prepared_df, "complaint_id") == [timestamps[0]]


def test_missing_categories_become_unknown_but_padded_na_is_preserved(spark):
    products = (None, "", "\t", "nan", " None ", "N/A", " N/A", f"{NBSP}loan ")
    prepared_df = prepare_complaints(
        make_source_df(spark, *({"product": product} for product in products))
    )
    assert collect_values(prepared_df, "product") == ["N/A", *["Unknown"] * 6, "loan"]


def test_identifiers_remain_strings(spark):
    rows = [
        {"zip_code": " 00501", "complaint_id": "7.0 "},
        {"zip_code": "  ", "complaint_id": " "},
    ]
    assert collect_rows(
        prepare_complaints(make_source_df(spark, *rows)), "zip_code", "complaint_id"
    ) == [("00501", "7.0"), ("Unknown", None)]


def test_invalid_sent_date_does_not_drop_row(spark):
    row = {"date_sent_to_company": "soon"}
    assert collect_values(
        prepare_complaints(make_source_df(spark, row)), "date_sent_to_company"
    ) == [None]
    assert collect_values(make_fact_df(spark, row), "date_sent_to_company") == [None]


def test_timely_response_is_case_insensitive_only_in_staging(spark):
    row = {"timely_response": "yes"}
    assert collect_values(
        prepare_complaints(make_source_df(spark, row)), "timely_response_flag"
    ) == ["Unknown"]
    assert collect_rows(
        make_fact_df(spark, row), "timely_response", "is_timely_response"
    ) == [("Yes", 1)]


def test_layers_match_declared_schemas(spark):
    assert prepare_complaints(make_source_df(spark, {})).dtypes == list(
        schemas.PREPARED.items()
    )
    assert make_fact_df(spark, {}).dtypes == list(schemas.FACT.items())
    assert not any(
        pii_term in name
        for name in schemas.LANDING
        for pii_term in ("zip", "tags", "narrative")
    )


def test_row_with_invalid_id_is_staged_but_excluded_from_fact(spark):
    landing_df = landing(
        spark, {"complaint_id": "7"}, {"complaint_id": "7.0"}, {"complaint_id": "x"}
    )
    assert collect_rows(
        staging.stage(landing_df), "complaint_id", "is_valid_complaint"
    ) == [(7, True), (7, True), (None, False)]
    assert collect_values(
        staging.build_fact_from_landing(landing_df), "complaint_id"
    ) == [7, 7]


def test_weeks_start_on_monday(spark):
    fact_df = make_fact_df(
        spark, {"date_received": "2024-01-07"}, {"date_received": "2024-10-07"}
    )
    assert collect_rows(
        fact_df,
        "month_start",
        "received_quarter",
        "received_weekday_number",
        "received_weekday",
    ) == [
        (date(2024, 1, 1), 1, 7, "Sun"),
        (date(2024, 10, 1), 4, 1, "Mon"),
    ]


def test_landing_rows_are_loaded_or_rejected_with_first_failure_reason(spark):
    invalid_rows = {
        "missing_date": {"date_received": None, "complaint_id": None},
        "invalid_date": {"date_received": ""},
        "outside_window": {"date_received": "2026-01-01", "complaint_id": "x"},
        "missing_id": {"complaint_id": None},
        "invalid_id": {"complaint_id": ""},
    }
    landing_df = landing(
        spark,
        {},
        *(overrides | {"issue": reason} for reason, overrides in invalid_rows.items()),
    )
    assert collect_rows(
        staging.get_rejected_rows(landing_df), "reject_reason", "issue_raw"
    ) == sorted(zip(invalid_rows, invalid_rows))
    assert staging.build_fact_from_landing(landing_df).count() == 1


def test_key_profile_spans_partitions_and_treats_nulls_as_one_key(spark):
    source_df = make_source_df(
        spark, *({"complaint_id": key} for key in ("1", "1", "1", "2", None, None))
    ).repartition(6)
    assert collect_rows(profiling.profile_keys(source_df)) == [(6, 3, 3, 2)]


def test_missing_counts_include_all_years_and_unparseable_dates(spark):
    rows = [
        {"date_received": "2012-01-01", "tags": "n/a"},
        {"date_received": "2024"},
        {"tags": " "},
    ]
    counts = dict(profiling.profile_missing(make_source_df(spark, *rows)).collect())
    assert counts == dict.fromkeys(schemas.SOURCE, 0) | {"date_received": 1, "tags": 1}
