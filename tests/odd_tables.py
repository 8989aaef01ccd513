"""Generate small input tables full of edge cases. All data, including the corrupt records, is synthetic."""

import csv
import random
from datetime import date, datetime, timedelta

from caseload import schemas
from caseload.queries.inputs import INPUT_SCHEMAS
from tests.support import (
    csv_lines,
    csv_record,
    extract_row,
    landing_row,
    write_parquet_file,
)

NBSP = chr(0xA0)
EM_SPACE = chr(0x2003)
ARABIC_SEVEN = chr(0x667)

LABELS = [
    *(
        None,
        "",
        "   ",
        "\t",
        "Unknown",
        " Unknown ",
        "unknown",
        "nan",
        " None ",
        "N/A",
        " N/A",
        "NULL",
        " NULL",
    ),
    *(
        "A, B",
        'say "when"',
        "two\nlines",
        "two\r\nlines",
        "back\\slash\\",
        "#first",
        "a|b",
        "x" * 1300,
    ),
    *(
        f"Loan{NBSP}",
        f"{EM_SPACE}Loan",
        " Loan",
        "LOAN",
        "Cr" + chr(0xE9) + "dit",
        chr(0x1F600),
        chr(0xFF5E),
    ),
]
DATES = [
    *(
        None,
        "",
        "N/A",
        "2022-12-31",
        "2023-01-01",
        "2025-12-31",
        "2026-01-01",
        "2024-02-29",
        "2023-02-29",
    ),
    *(
        "2024-13-01",
        "2024",
        "2024-03",
        "2024-3-5",
        "2024-03-5 ",
        " 2024-03-05",
        "2024-03-05\n",
        "03/05/2024",
    ),
    *(
        "2024-03-05T",
        "10:00:00",
        "0000-01-01",
        "1500-03-01",
        "9999-12-31",
        "2024-03-05T10:00",
        "2024-03-05 24:00:00",
    ),
    *(
        "2025-12-31T23:30:00-05:00",
        "2022-12-31T23:30:00-00:45",
        "2026-01-01T01:40:00+09:00",
        "2023-02-29T10:00:00Z",
    ),
    *(
        "2023-01-01T00:10:00+00:30",
        "2024-06-30 23:59:59.9999999999",
        "2024-06-30T23:59:59.5Z",
    ),
]
IDS = [
    *(
        None,
        "",
        " ",
        "7",
        "07",
        "7.0",
        "7.00",
        "7.0.0",
        "7.5",
        ".0",
        "0",
        "-7",
        "+7",
        " 7",
        "7\n",
        "1e3",
        "x7",
        "NA",
    ),
    *("9" * 18, "9" * 19, "9" * 18 + ".0", ARABIC_SEVEN),
]
ANSWERS = [None, "", "yes", " NO ", "No", "No", "Yes\t", "Y", "true", "Unknown"]
STATES = [
    None,
    "",
    " tx ",
    "Unknown",
    "unknown",
    "TX\t",
    f"ny{NBSP}",
    "\t",
    "AE",
    "Far islands",
    "NA",
]
PRODUCTS = ["Loan", "Loan", "Loan", "Card", "Old card", "Ring", "Circle"]
COMPANIES = ["Acme Holdings, Inc."] * 8 + [
    "ACME HOLDINGS INC",
    "Acme Holding Inc",
    "Bolt",
    "Bolts",
    "!!",
    "??",
]


class RandomRowGenerator(random.Random):
    def odd(self, default, edge_cases, rate=0.25):
        return self.choice(edge_cases) if self.random() < rate else default

    def day(self):
        """Return a random date string from selected months of 2023 or 2025, leaving gaps between periods."""
        return str(
            date(
                self.choice([2023, 2025]),
                self.choice([1, 2, 4, 11, 12]),
                self.randint(1, 28),
            )
        )

    def complaint(self):
        defaults = {
            "product": self.choice(PRODUCTS),
            "sub_product": self.choice("ab"),
            "issue": self.choice(["Fees", "Fees", *"cdefghi"]),
            "sub_issue": self.choice("xy"),
            "company_public_response": "No comment",
            "company": self.choice(COMPANIES),
            "zip_code": "00501",
            "tags": "Veteran",
            "submitted_via": self.choice(["Web", "Web", "Phone"]),
            "company_response_to_consumer": self.choice(
                ["Closed with explanation", "Closed"]
            ),
        }
        return {
            name: self.odd(value, LABELS, 0.15) for name, value in defaults.items()
        } | {
            "date_received": self.odd(self.day(), DATES),
            "date_sent_to_company": self.odd(self.day(), DATES),
            "state": self.odd(self.choice(["TX", "NY", "NZ"]), STATES),
            "timely_response": self.odd("Yes", ANSWERS, 0.4),
            "complaint_id": self.odd(str(self.randint(10, 900)), IDS),
        }

    def landed(self):
        return landing_row(
            **self.complaint(),
            year=self.odd(
                "2025", [None, "", "2023", "2025.0", "02025", "1" * 10, "-1"]
            ),
            month_start=self.odd(
                "2025-01", [None, "2023-02", "2025-13", "2025-1", "2025-01-01"]
            ),
            has_company_response=self.odd("1", [None, "", "0", " TRUE ", "no", "2"]),
            timely_response_flag=self.odd("Yes", ANSWERS),
            loaded_at=datetime(2026, 1, self.randint(1, 3)),
        )

    def update(self, update_id):
        published_at = datetime(2026, 1, 1) + timedelta(
            hours=12 * self.randint(0, 30), microseconds=-self.randint(0, 1)
        )
        change_type = self.choice(
            ["publish", "publish", "revise", "withdraw", "Withdraw"]
        )
        return self.landed() | {
            "update_id": update_id,
            "published_at": published_at,
            "change_type": change_type,
        }

    def extracted(self):
        filled_row = {
            name: value or "Unknown" for name, value in self.complaint().items()
        }
        return extract_row(
            **filled_row
            | {
                "date_received": self.day(),
                "timely_response_flag": self.choice(ANSWERS),
            }
        )

    def prepared(self):
        row = self.extracted()
        date_fields = {
            "date_received": date.fromisoformat(row["date_received"]),
            "date_sent_to_company": None,
        }
        return (
            row
            | date_fields
            | {
                "received_year": int(row["year"]),
                "has_company_response": self.randint(0, 1),
            }
        )


def _as_records(files):
    return [
        {"file_id": file_id, "record_no": record_no, "record_text": text}
        for file_id, lines in enumerate(files)
        for record_no, text in enumerate(lines)
        if text is not None
    ]


def _make_malformed_files(lines):
    """Return files with generic CSV defects, such as bad headers, wrong field counts and broken quoting."""
    header, first, *rest = lines
    return [
        [header],
        [None, first, *rest],
        ["", first],
        ['"' + header, first],
        [header.lower(), first],
        [header + ",Product", first + ",Other"],
        [header + ",Extra", first],
        [header, first, first],
        *(
            [header, first, bad_line, *rest]
            for bad_line in (
                "",
                " ",
                "a,b",
                first + ",",
                first + ',"cut',
                'a"b' + first,
            )
        ),
        [header, first + ',"closed"early'],
        [header, first + ",bare\nbreak"],
    ]


def _make_download_records(generator):
    headers = {"narrative": "Consumer complaint narrative"} | schemas.SOURCE_HEADERS
    rows = [
        generator.complaint()
        | {"narrative": generator.choice([*LABELS, 'long "story",\n' * 3000])}
        for _ in range(400)
    ]
    return _as_records(
        [
            csv_lines(headers, rows[:200]),
            csv_lines(dict(reversed(headers.items())), rows[200:300]),
            csv_lines(schemas.SOURCE_HEADERS, rows[300:]),
            *_make_malformed_files(csv_lines(headers, rows[:3])),
        ]
    )


def _make_extract_records(generator):
    headers = schemas.EXTRACT_HEADERS
    rows = [generator.extracted() for _ in range(200)]
    invalid_overrides = [
        {"zip_code": ""},
        {"complaint_id": ""},
        {"year": "2024.0"},
        {"date_received": "2023-02-29"},
    ]
    return _as_records(
        [
            csv_lines(headers, rows),
            csv_lines(dict(reversed(headers.items())), rows[:20]),
            [
                csv_record([row[name] for name in headers], csv.QUOTE_ALL)
                for row in [headers, *rows[:20]]
            ],
            *(
                csv_lines(headers, [rows[0], rows[1] | override])
                for override in invalid_overrides
            ),
            *_make_malformed_files(csv_lines(headers, rows[:3])),
        ]
    )


_STATE_NAMES = [
    ("TX", "Texas"),
    ("NY", "New York"),
    ("NZ", "New York"),
    ("ae", "Never matched"),
]
_CROSSWALK = [
    ("Old card", "Card", date(2023, 1, 1), "approved"),
    ("Old card", "Ancient", None, "approved"),
    ("Card", "Plastic", date(2024, 1, 1), "approved"),
    ("Card", "Wallet", date(2024, 1, 1), "approved"),
    ("Plastic", "Payments", None, "approved"),
    ("Plastic", "Plastic", date(2025, 1, 1), "approved"),
    ("Ring", "Circle", None, "approved"),
    ("Circle", "Ring", None, "approved"),
    ("LOAN", "Ring", None, "approved"),
    ("Loan", "Card", date(2025, 1, 1), "Approved"),
    ("Loan", None, date(2025, 1, 1), "approved"),
    (None, "Loan", None, "approved"),
]
_SELECTIONS = [
    (1, None, None, None, None),
    (2, [], [], [], []),
    (
        3,
        [2025, 2025, None],
        ["Loan", "Loan", None, "Moon bonds"],
        ["Unknown", "TX"],
        ["Web"],
    ),
    (4, [None], None, None, None),
    (5, None, [None], [None], [None]),
    (6, [2023], ["Unknown", "", "two\nlines"], ["tx"], []),
]


def write(output_dir, empty=False):
    """Write all input tables to ``output_dir`` and return its path. If ``empty`` is set, write only the schemas."""
    generator = RandomRowGenerator(7)
    updates = [generator.update(update_id) for update_id in range(500)]
    lookups = {
        "state_names": _STATE_NAMES,
        "product_crosswalk": _CROSSWALK,
        "dashboard_selections": _SELECTIONS,
    }
    tables = {
        "download_records": _make_download_records(generator),
        "source_complaints": [
            generator.complaint() | {"narrative": "A story."} for _ in range(1500)
        ],
        "extract_records": _make_extract_records(generator),
        "prepared_complaints": [generator.prepared() for _ in range(300)] * 2,
        "landed_complaints": [generator.landed() for _ in range(2000)]
        + [landing_row(date_received="2025-04-01")] * 1000,
        "complaint_updates": updates + generator.choices(updates, k=100),
        **{
            name: [dict(zip(INPUT_SCHEMAS[name], row)) for row in rows]
            for name, rows in lookups.items()
        },
    }
    for name, rows in tables.items():
        schema = INPUT_SCHEMAS[name] | (
            {"narrative": "string"} if name == "source_complaints" else {}
        )
        write_parquet_file(
            output_dir / f"{name}.parquet", schema, [] if empty else rows
        )
    return str(output_dir)
