"""Small test tables covering edge cases, ties and hot keys.

All values are synthetic, and the malformed ones are intentional.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from visadocket.schema import DATE, FILING_TYPES, NUMBER, TEXT
from visadocket.sources.tables import TABLE_TYPES

ARROW_TYPES_BY_NAME = {
    TEXT: pa.string(),
    DATE: pa.timestamp("us"),
    NUMBER: pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}

# The first value in each list is the hot key: it appears in more than a third of the rows.
STATES = ["CA", "TX", "NY", "ca", "CA ", "", " ", "All", "N/A", None]
CITIES = ["Springfield", " springfield", "Shelby Falls", "Cañon", "Ogden", "", None]
UNITS = [
    "Year",
    "Hour",
    "Bi-Weekly",
    "Bi-Monthly",
    "MONTH",
    "bi-hourly",
    "Annual",
    "",
    None,
]
TEXT_VALUES = {
    "case_status": [
        "Certified",
        "denied ",
        "Withdrawn",
        "Certified -\tWithdrawn",
        "",
        "?",
        None,
    ],
    "job_title": [
        "Software Engineer",
        "software developer",
        "Data Engineer",
        "Developer - c++",
        'Lead, "Ops"\r\nTeam\\',
        "Straßenbauer",
        "\U0001f600 Tester",
        "Ａ Tester",
        "Analyst " + "of everything " * 300,
        "\x1c",
        "None",
        None,
    ],
    "soc_code": [
        "15-1211.00",
        "15-1252.00",
        " 15-1211.00",
        "15-12",
        "17-2011.00",
        "",
        None,
    ],
    "soc_title": ["Software Practitioners", "data practitioners ", "Others", "", None],
    "employer_name": [
        "Acme Systems Inc.",
        "ACME  SYSTEMS INC.\n",
        "Acme Systems Inc",
        "Initech Consulting",
        "Initech Consultings",
        "Groß Soft, Inc.",
        "aaa",
        "aaaa",
        "ab",
        "\U0001f600\U0001f600\U0001f600 Labs",
        "\U0001f600\U0001f600\U0001f600 Labs.",
        *(f"Firm {number} LLC" for number in range(30)),
        " ",
        "",
        None,
    ],
    "employer_fein": [None, "", *(f"12-34567{number:02d}" for number in range(3))],
    "employer_state": STATES,
    "worksite_state": STATES,
    "employer_city": CITIES,
    "worksite_city": CITIES,
    "naics_code": ["541511", "5", "61", " 541", "٥٤", "other", None],
    "amended_petition": ["0", "2", " 1.5 ", "Y", "-1", "1e999", "12d", None],
    "wage_unit_of_pay": UNITS,
    "pw_unit_of_pay": UNITS,
}
DEFAULT_TEXT_VALUES = ["I", "II", "007", " padded ", "", None]
NUMBERS = [100_000, 0, -15_000.5, 1, 2.5, 48.13, 99_999.5, 100_001, 250_000, 1e9, None]
NON_FINITE_NUMBERS = [float("nan"), float("inf"), float("-inf")]
INVALID_NUMBERS = [
    "$1,000",
    "12d",
    "inf",
    "1e999",
    "0x1p3",
    "1\n",
    "\t1",
    ".",
    "1e",
    " ",
    " N/A",
]
EDGE_CASE_NUMBERS = ["1e3", " 12 ", "+.5", "7.", "NaN", ""]
INVALID_DATES = [
    "2023-02-30",
    "13/1/2023",
    "2023-1-5",
    "2023-01-05 24:00:00",
    "2023",
    "2023-01-05\n",
]


def write_table(
    data_dir: Path, table_name: str, rows: Sequence[Mapping[str, Any]]
) -> None:
    """Write rows to a Parquet table in ``data_dir``, filling missing columns with null."""
    column_types = dict(TABLE_TYPES[table_name])
    if table_name == "release_rows":
        column_types |= {"secondary_entity_name": TEXT, "case_notes": TEXT}
    schema = pa.schema(
        {column: ARROW_TYPES_BY_NAME[dtype] for column, dtype in column_types.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), data_dir / f"{table_name}.parquet"
    )


def write_empty_tables(data_dir: Path) -> str:
    for table_name in TABLE_TYPES:
        write_table(data_dir, table_name, [])
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    stored_filings = [
        {**_random_filing(rng), "case_number": case_number, "source_tag": "OLD"}
        for case_number in [None, "", *(f"C-{number}" for number in range(1200))]
    ]
    case_numbers = [
        None,
        "N/A",
        "c-1",
        "C-1 ",
        *(f"C-{number}" for number in range(1100, 1350)),
    ]
    release_rows = [
        {
            **_random_sheet_row(rng),
            "case_number": _skewed_choice(rng, ["C-1", *case_numbers]),
            "row_id": row_id,
            "release_id": rng.choice([1, 2, 3, 5, 9]),
        }
        for row_id in range(1000)
    ]
    release_rows += [release_rows[0]] * 300 + rng.sample(release_rows, 100)
    rng.shuffle(release_rows)
    releases = [
        {
            "release_id": release_id,
            "source_tag": f"R{release_id}",
            "period_start": date(2021 + release_id, 1, 1),
            "period_end": date(2021 + release_id, 3, 31),
        }
        for release_id in (1, 2, 3, 4, 5)
    ]
    selections = [
        {**_random_selection(rng), "selection_id": number} for number in range(40)
    ]
    write_table(data_dir, "stored_filings", stored_filings)
    write_table(data_dir, "release_rows", release_rows)
    write_table(data_dir, "releases", releases)
    write_table(data_dir, "selections", selections)
    return str(data_dir)


def _skewed_choice(rng: random.Random, values: Sequence[Any], hot: float = 0.35) -> Any:
    return values[0] if rng.random() < hot else rng.choice(values)


def _random_timestamp(rng: random.Random) -> datetime | None:
    random_day = datetime(2021, 9, 1) + timedelta(days=rng.randrange(1400))
    edge_cases = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2022, 9, 30, 23, 59, 59, 999_999),
        datetime(2022, 10, 1),
        datetime(2024, 2, 29),
        datetime(2025, 1, 1, 12),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    return rng.choice([random_day, random_day, rng.choice(edge_cases), None, None])


def _random_filing(rng: random.Random) -> dict[str, Any]:
    generators = {
        TEXT: lambda column: _skewed_choice(
            rng, TEXT_VALUES.get(column, DEFAULT_TEXT_VALUES)
        ),
        DATE: lambda column: _random_timestamp(rng),
        NUMBER: lambda column: _skewed_choice(rng, NUMBERS + NON_FINITE_NUMBERS),
    }
    filing = {
        column: generators[dtype](column) for column, dtype in FILING_TYPES.items()
    }
    return {
        **filing,
        "employer_fein": _skewed_choice(rng, TEXT_VALUES["employer_fein"], hot=0.97),
    }


def _random_sheet_row(rng: random.Random) -> dict[str, str | None]:
    def format_cell(dtype: str, value: Any) -> str | None:
        if dtype == TEXT:
            return value
        if value is None or rng.random() < 0.05:
            dirty_values = (
                INVALID_DATES if dtype == DATE else INVALID_NUMBERS + EDGE_CASE_NUMBERS
            )
            return _skewed_choice(rng, [None, *dirty_values])
        if dtype == NUMBER:
            return str(value)
        date_formats = [
            "%Y-%m-%d",
            " %Y-%m-%d ",
            "%Y-%m-%d %H:%M:%S",
            "%Y-%m-%dT%H:%M:%S",
            "%m/%d/%Y",
        ]
        return value.strftime(rng.choice(date_formats))

    return {
        column: format_cell(FILING_TYPES[column], value)
        for column, value in _random_filing(rng).items()
    }


def _random_selection(rng: random.Random) -> dict[str, Any]:
    choices = {
        "year_type": ["Fiscal Year", "Calendar Year", "fiscal year", None],
        "pick_year": [2023, 2022, 1999, None],
        "worksite_state": ["All", "CA", "ca", "", None],
        "employer_query": ["", "\tacme ", "soft|init", "(", "  ", None],
        "job_query": ["", "^data", r"c\+\+", "[", None],
        "job_titles": [
            [],
            ["SOFTWARE ENGINEER"] * 2,
            ["", None],
            [None],
            ["data engineer"],
            None,
        ],
        "soc_prefix": ["", " 15-12 ", "15.", None],
        "soc_titles": [[], ["SOFTWARE PRACTITIONERS", None], None],
    }
    return {
        column: _skewed_choice(rng, values, hot=0.55)
        for column, values in choices.items()
    }
