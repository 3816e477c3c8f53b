"""Tests for schema conformance, enrichment and latest-version deduplication."""

from datetime import datetime

import pytest

from tests.support import make_df, release_rows, tuples
from visadocket.jobs.clean import clean_tables
from visadocket.operators.conform import (
    align_columns,
    conform,
    repair_cells,
    union_releases,
    cast_cells,
)
from visadocket.operators.enrich import enrich
from visadocket.operators.versions import latest_from_cells, latest_per_case
from visadocket.schema import DATE, FILING_TYPES, HELPER_TYPES, TEXT, YEAR

VERSIONS = [
    ("A", "2023-09-01", "2023-10-05"),
    ("A", "2023-09-01", "2023-09-08"),
    ("B", "2023-09-01", "2023-09-08"),
    ("B", "2023-11-01", None),
    ("C", None, "not a date"),
    ("C", "2023-09-01", "2023-09-08"),
    ("D", "2023-09-01", "2023-09-08"),
    ("D", "2023-09-02", "9/8/2023"),
    (None, "2023-01-01", None),
    ("N/A", "2023-02-01", None),
]


@pytest.fixture
def versions(spark):
    columns = ("case_number", "received_date", "decision_date")
    return release_rows(spark, (dict(zip(columns, version)) for version in VERSIONS))


def test_conforms_arbitrary_columns_to_schema(spark):
    raw_df = spark.sql(
        "SELECT '1e3' AS ` Prevailing_Wage `, 5415 AS NAICS_CODE, 'x' AS `a.b`"
    )
    conformed_df = conform(align_columns(raw_df))
    assert conformed_df.dtypes == list((FILING_TYPES | HELPER_TYPES).items())
    actual = tuples(
        conformed_df, "prevailing_wage", "naics_code", "job_title", "worksite_location"
    )
    assert actual == [(1000, "5415", None, ", ")]


def test_rejects_duplicate_normalized_column_names(spark):
    with pytest.raises(ValueError, match="job_title"):
        align_columns(spark.sql("SELECT 'a' AS job_title, 'b' AS `JOB_TITLE `"))


def test_union_keeps_duplicates_and_dedup_breaks_ties_by_latest_release(
    spark, tmp_path
):
    older_df = spark.sql(
        "SELECT * FROM VALUES ('A', 'x'), ('A', 'x') AS t(CASE_NUMBER, JOB_TITLE)"
    )
    newer_df = spark.sql("SELECT 'y' AS visa_class, 'A' AS case_number")
    assert union_releases({"Q1": older_df, "Q2": newer_df}).count() == 3
    result = clean_tables({"Q1": older_df, "Q2": newer_df}, str(tmp_path))
    assert result.row_count == 1
    assert tuples(result.filings, "source_tag", "job_title", "visa_class") == [
        ("Q2", None, "y")
    ]


@pytest.mark.parametrize(
    ("column", "values"),
    [
        (
            "prevailing_wage",
            {" $1,234.50": 1234.5, "9 USD": 9, "Two": 2, "-1e3": -1000},
        ),
        (
            "prevailing_wage",
            dict.fromkeys(["12,34", "1.234,50", "12d", "-$5", "USD", "N/A", None]),
        ),
        (
            "end_date",
            {"45200": datetime(2023, 10, 1), "1.10.2023": datetime(2023, 10, 1)},
        ),
        (
            "end_date",
            {"1/10/2023": datetime(2023, 1, 10), "31.02.2023": None, "2023": None},
        ),
        ("pw_oes_year", {"7/1/2025 - 6/30/2026": 2025, "2024": 2024}),
    ],
)
def test_repairs_only_unambiguous_values(spark, column, values):
    repaired_df = cast_cells(
        repair_cells(release_rows(spark, ({column: cell} for cell in values)))
    )
    assert tuples(repaired_df, "row_id", column) == list(enumerate(values.values()))


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_version_is_independent_of_partitioning(versions, partitions):
    latest_df = latest_from_cells(versions.union(versions).repartition(partitions))
    assert tuples(latest_df, "row_id") == [(0,), (3,), (4,), (7,), (9,)]


def test_latest_per_case_can_prefer_dated_versions(versions):
    latest_df = latest_per_case(cast_cells(versions), undated_wins=False)
    assert tuples(latest_df, "row_id") == [(0,), (3,), (5,), (7,), (9,)]


@pytest.mark.parametrize(
    ("saved_years", "expected"),
    [
        ([None, None], [(2023, "2023-10", 2024)] * 2),
        ([None, 1999], [(None, "saved", None), (1999, "saved", 1999)]),
    ],
)
def test_recomputes_year_column_only_when_all_null(spark, saved_years, expected):
    types = {
        "end_date": DATE,
        "received_year": YEAR,
        "received_month": TEXT,
        "fiscal_year": YEAR,
    }
    rows = [
        dict(zip(types, (datetime(2023, 10, 1), year, "saved", year)))
        for year in saved_years
    ]
    enriched_df = enrich(make_df(spark, types, rows))
    assert (
        tuples(enriched_df, "received_year", "received_month", "fiscal_year")
        == expected
    )


def test_enrich_handles_missing_optional_columns_and_is_idempotent(spark):
    df = enrich(make_df(spark, {"employer_name": TEXT}, [{"employer_name": " a  b"}]))
    assert tuples(df, "employer_name_norm", "fiscal_year", "wage_annual_from") == [
        ("A B", None, None)
    ]
    assert "job_title_norm" not in df.columns
    assert (enrich(df).columns, tuples(enrich(df))) == (df.columns, tuples(df))
