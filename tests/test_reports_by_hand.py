"""Test reports on small sets of synthetic filings against hand-computed results."""

from datetime import date, datetime

import pytest

from tests.awkward_tables import write_empty_tables, write_table
from tests.support import assert_same_rows, tuples
from visadocket.operators.selection import Selection
from visadocket.plans.catalog import named_queries
from visadocket.schema import CALENDAR, DATE_COLUMNS, FISCAL

parse_datetime = datetime.fromisoformat
WAGE_COLUMN = "wage_rate_of_pay_from"


@pytest.fixture
def folder(tmp_path):
    write_empty_tables(tmp_path)
    return tmp_path


@pytest.fixture
def report(spark, folder):
    return lambda name, *options: named_queries()[name](spark, str(folder), *options)


def write_stored_filings(folder, columns, *rows):
    """Write stored filings, defaulting to yearly pay for one SOC code in California in 2023."""
    defaults = dict(soc_code="1", worksite_state="CA", wage_unit_of_pay="Year")
    defaults["received_date"] = "2023-03-01"
    filings = [
        {"case_number": str(index), **defaults, **dict(zip(columns.split(), row))}
        for index, row in enumerate(rows)
    ]
    parsed_filings = [
        row | {key: parse_datetime(row[key]) for key in DATE_COLUMNS if row.get(key)}
        for row in filings
    ]
    write_table(folder, "stored_filings", parsed_filings)


def release(folder, columns, *rows):
    release_rows = [
        dict(zip(columns.split(), row), row_id=row_id)
        for row_id, row in enumerate(rows)
    ]
    write_table(folder, "release_rows", release_rows)


def test_merge_preview(folder, report):
    columns = "case_number received_date job_title employer_city"
    cases = ("tie", "stale", "same")
    write_stored_filings(
        folder, columns, *((case, "2023-03-01", "Cook", None) for case in cases)
    )
    unchanged_values = ("1", "CA", "Year", 1)
    release(
        folder,
        f"{columns} soc_code worksite_state wage_unit_of_pay release_id",
        ("tie", "3/1/2023", "N/A", "Reno", "2", "CA", "Year", 1),
        ("stale", "2023-02-28", "Chef", None, *unchanged_values),
        ("same", "2023-03-01", "Cook", "", *unchanged_values),
        ("new", "2023-03-01", "Chef", None, *unchanged_values),
    )
    assert tuples(report("merge_preview")) == [
        ("tie", 1, 0, ["employer_city"], ["job_title"], ["soc_code"])
    ]


def test_release_drift(folder, report):
    states_by_release = {
        1: ["CA", "CA", "CA", "TX"],
        4: ["CA", "N/A"],
        5: ["CA", None, "CA", ""],
    }
    rows = (
        (release_id, state)
        for release_id, states in states_by_release.items()
        for state in states
    )
    release(folder, "release_id worksite_state", *rows)
    drift_df = (
        report("release_drift")
        .filter("column_name = 'worksite_state'")
        .drop("column_name")
    )
    assert tuples(drift_df) == [(4, 0.5, "", 0.5), (5, 0.0, "", 0.0)]


def test_split_case_numbers(folder, report):
    write_stored_filings(folder, "case_number", ["I-1"], ["I-2"], [" "])
    cases = ("i-1", " I-1", "i-1", "I-2", "\t")
    release(folder, "case_number release_id", *((case, 1) for case in cases))
    assert tuples(report("split_case_numbers")) == [
        ("I-1", 3, 4, [" I-1", "I-1", "i-1"])
    ]


def test_wage_outliers_and_pay_unit_suggestions(folder, report):
    outlier_wages = [
        (50, "Year"),
        (100_000, "Hour"),
        (8000, "Year"),
        (1, "Year"),
        (0, "Year"),
    ]
    boundary_wages = [(400_000, "Year"), (25_000, "Year")]
    write_stored_filings(
        folder,
        f"{WAGE_COLUMN} wage_unit_of_pay",
        *outlier_wages,
        *boundary_wages,
        *[(100_000, "Year")] * 13,
    )
    outliers = tuples(report("wage_outliers"), "case_number", "direction")
    assert outliers == list(zip("01234", ["low", "high", "low", "low", "low"]))
    columns = ("case_number", "suggested_unit", "suggested_wage")
    suggestions = tuples(report("pay_unit_suggestions"), *columns)
    assert suggestions == [
        ("0", "Hour", 104_000),
        ("1", "Year", 100_000),
        ("2", "Month", 96_000),
    ]


def test_rankings_break_ties_at_cutoff_by_name_ascending(folder, report):
    names = [*"ZYXWVUTSRQPONMLKJIHGFEDCBA", "a", "a", None, None, None]
    write_stored_filings(folder, "employer_name job_title", *zip(names, names))
    ranked_df = report("top_employers", Selection())
    employers = tuples(ranked_df, "list_rank", "employer_name", "filings")
    assert (employers[:2], employers[-1]) == ([(1, "a", 2), (2, "A", 1)], (25, "X", 1))
    titles = tuples(
        report("top_job_titles", Selection()), "list_rank", "job_title_norm", "filings"
    )
    assert (titles[:3], titles[-1]) == (
        [(1, "", 3), (2, "A", 3), (3, "B", 1)],
        (25, "X", 1),
    )


def test_wage_histogram_and_percentiles(folder, report):
    write_stored_filings(
        folder,
        WAGE_COLUMN,
        [-1],
        [0],
        [9999.5],
        [10_000],
        [30_000],
        [None],
        [float("nan")],
    )
    assert tuples(
        report("wage_histogram", Selection()), "int(bin_start)", "filings"
    ) == [
        (-10_000, 1),
        (0, 2),
        (10_000, 1),
        (30_000, 1),
    ]
    expected_percentiles = [(2023, "1", 5, -0.6, 0.0, 9999.5, 10_000.0, 22_000.0)]
    assert_same_rows(
        tuples(report("occupation_wage_percentiles")), expected_percentiles
    )


def test_year_coverage_across_fiscal_year_boundary(folder, report):
    before = "2023-09-30 23:59:59"
    after = "2023-10-01"
    write_stored_filings(folder, "received_date", [before], [after], [after], [None])
    assert tuples(report("year_coverage")) == [
        (CALENDAR, None, 1, None, None, 0),
        (CALENDAR, 2023, 3, parse_datetime(before), parse_datetime(after), 2),
        (FISCAL, None, 1, None, None, 0),
        (FISCAL, 2023, 1, parse_datetime(before), parse_datetime(before), 1),
        (FISCAL, 2024, 2, parse_datetime(after), parse_datetime(after), 1),
    ]


def test_employer_reports_across_two_years(folder, report):
    employers_by_date = {"2022-05-01": "AABBC", "2023-05-01": "aCCCD"}
    rows = (
        (name, received_date)
        for received_date, names in employers_by_date.items()
        for name in names
    )
    write_stored_filings(
        folder, "employer_name received_date", *rows, (" ", "2023-05-01")
    )
    assert tuples(report("employer_name_variants")) == [("A", 2, 3, "A", 2)]
    assert tuples(report("employer_rank_changes")) == [
        ("A", 2, 1, 1, 2, -1),
        ("B", 2, 0, 1, None, None),
        ("C", 1, 3, 3, 1, 2),
        ("D", 0, 1, None, 2, None),
    ]
    expected_retention = [
        (2022, 2022, 3, 1.0),
        (2022, 2023, 2, 2 / 3),
        (2023, 2023, 1, 1.0),
    ]
    assert_same_rows(tuples(report("employer_cohort_retention")), expected_retention)
    expected_concentration = [
        (2022, "1", 5, 3, 9 / 25, 1.0),
        (2023, "1", 5, 3, 11 / 25, 1.0),
    ]
    assert_same_rows(tuples(report("employer_concentration")), expected_concentration)


def test_wage_market_position_uses_midrank_for_ties(folder, report):
    write_stored_filings(
        folder,
        f"employer_name {WAGE_COLUMN}",
        ("A", 10),
        ("A", 19.5),
        ("B", 20.4),
        (None, 30),
    )
    assert tuples(report("wage_market_position")) == [("A", 2, 0.3125), ("B", 1, 0.5)]


def test_state_flows_and_industry_demand(folder, report):
    rows = [
        ("ca ", "TX", "54"),
        ("CA", "TX", "541"),
        ("TX", "CA", "62"),
        ("CA", "CA", "54"),
    ]
    write_stored_filings(
        folder, "employer_state worksite_state naics_code", *rows, (None, "CA", "x")
    )
    expected_flows = [
        ("CA", "CA", 1, 1 / 3, 0),
        ("CA", "TX", 2, 2 / 3, 1),
        ("TX", "CA", 1, 1.0, -1),
    ]
    assert_same_rows(tuples(report("state_flows").drop("fiscal_year")), expected_flows)
    expected_demand = [
        ("CA", "54", 1, 2 / 3),
        ("CA", "62", 1, 2.0),
        ("TX", "54", 2, 4 / 3),
    ]
    assert_same_rows(
        tuples(report("industry_demand_by_state").drop("positions")), expected_demand
    )


def test_active_positions_include_begin_and_end_dates(folder, report):
    write_stored_filings(
        folder,
        "case_status begin_date end_date total_worker_positions",
        ("Certified", "2024-01-01 18:00:00", "2024-03-01", 2),
        (" certified", "2024-01-02", "2024-02-29", None),
        ("Certified", "2024-03-01", "2024-01-01", 9),
        ("Denied", "2024-01-01", "2024-03-01", 9),
    )
    expected = [
        ("CA", date(2024, month, 1), count, 2)
        for month, count in [(1, 1), (2, 2), (3, 1)]
    ]
    assert tuples(report("active_positions_by_month")) == expected


def test_history_reports_track_case_corrections(folder, report):
    release(
        folder,
        "case_number release_id received_date case_status",
        ("A", 1, "2024-01-31 23:00:00", "Certified"),
        ("A", 2, "2024-01-21", "certified"),
        ("A", 3, "2024-02-01", "Withdrawn"),
        ("A", 4, "2024-02-01", "Withdrawn"),
    )
    validity_ranges = tuples(
        report("case_version_history"), "row_id", "from_release_id", "to_release_id"
    )
    assert validity_ranges == [(0, 1, 3), (2, 3, 4), (3, 4, None)]
    assert tuples(report("status_transitions")) == [
        ("CERTIFIED", "WITHDRAWN", 1, 1, 1.0)
    ]
    assert tuples(report("monthly_trend_restatements")) == [
        (1, "2024-01", 1, 1),
        (2, "2024-01", 1, 0),
        (3, "2024-01", 0, -1),
        (3, "2024-02", 1, 1),
        (4, "2024-02", 1, 0),
    ]


def test_refiled_cases_at_window_boundaries(folder, report):
    cases = [
        ("a", "same day", "Denied", "2022-12-01"),
        ("a1", "same day", None, "2023-01-01 23:00:00"),
        ("b", "day 90", "Withdrawn", "2022-12-01"),
        ("b2", "day 90", None, "2023-04-01"),
        ("b1", "day 90", "Certified", "2023-04-01 23:00:00"),
        ("c", "day 91", "Denied", "2022-12-01"),
        ("c1", "day 91", None, "2023-04-02"),
        ("d", "not itself", "Denied", "2023-01-02"),
        ("d1", "not itself", None, "2023-01-05"),
    ]
    columns = (
        "case_number job_title case_status received_date decision_date employer_name"
    )
    write_stored_filings(
        folder, columns, *((*case, "2023-01-01", "Acme") for case in cases)
    )
    assert tuples(report("refiled_cases")) == [
        ("a", None, None, None),
        ("b", "b1", "CERTIFIED", 90),
        ("c", None, None, None),
        ("d", "d1", "", 4),
    ]


def test_filter_options(folder, report):
    write_stored_filings(
        folder,
        "worksite_state received_date job_title",
        ("ca", "2023-09-30", " cook "),
        ("CA ", "2023-10-01", "COOK"),
        ("ca", "2023-12-31 23:59:59", "Baker"),
        (None, "2023-01-01", None),
        ("", None, "Cook"),
    )
    assert tuples(report("available_states")) == [("", 1), ("CA ", 2), ("ca", 3)]
    assert tuples(report("filings_by_state")) == [("CA ", 1, 2), ("ca", 2, 1)]
    assert tuples(report("available_years")) == [
        (CALENDAR, 2023, date(2023, 1, 1), date(2023, 12, 31), True),
        (FISCAL, 2023, date(2022, 10, 1), date(2023, 9, 30), False),
        (FISCAL, 2024, date(2023, 10, 1), date(2024, 9, 30), True),
    ]
    assert tuples(report("popular_titles")) == [
        ("job_title", "", 2),
        ("job_title", "BAKER", 3),
        ("job_title", "COOK", 1),
        ("soc_title", "", 1),
    ]


def test_search_and_selection_preview(folder, report):
    write_stored_filings(
        folder,
        "employer_name job_title received_date decision_date",
        ("Softer  inc", "data clerk", "2023-10-01", None),
        ("Acme Systems", "Big Data C", "2023-01-01", "2023-06-01"),
        (None, "C++ Engineer", "2023-03-01", None),
        ("Systems", "engineer - c++", "2022-10-01", "2023-03-01"),
    )
    expected_matches = [("0", "Softer  inc", "data clerk", "2023-10-01", 1, "FY2024")]
    assert tuples(report("search_employer_and_job")) == expected_matches
    literal_matches = tuples(
        report("search_job_titles_literal"), "case_number", "job_title_norm"
    )
    assert literal_matches == [("2", "C++ ENGINEER"), ("3", "ENGINEER - C++")]
    preview = tuples(
        report("preview_selection"), "row_no", "primary_date_str", "fiscal_quarter"
    )
    assert preview == [(1, "2023-03-01", 2), (2, "2022-10-01", 1), (3, "2023-01-01", 2)]


def test_rankings_and_kpi_cube_handle_missing_names_and_locations(folder, report):
    write_stored_filings(
        folder,
        f"employer_name worksite_city worksite_state soc_code soc_title {WAGE_COLUMN}",
        ("b", "reno", "NV", "2", "Cook", 10),
        ("B", " Reno", "NV", "2", " cook", 40),
        (None, "Elko", "NV", "2", None, None),
        ("b", "", "NV", "1", "Cook", 20),
        ("C", "Reno", None, None, "Cook", 90),
    )
    expected_occupations = [("1", "COOK", 1, 2), ("2", "", 1, 3), ("2", "COOK", 2, 1)]
    assert tuples(report("top_occupations")) == expected_occupations
    expected_employers = [
        (2023, "NV", 1, "b", 2, 2 / 3),
        (2023, "NV", 2, "B", 1, 1 / 3),
    ]
    assert_same_rows(tuples(report("top_employers_per_state_year")), expected_employers)
    expected_locations = [
        (2023, 1, "RENO, NV", 2, 1, 25),
        (2023, 2, "ELKO, NV", 1, 1, None),
    ]
    assert tuples(report("top_worksite_locations")) == expected_locations
    assert tuples(report("kpi_cube")) == [
        (year_type, 2023, *kpis)
        for year_type in (CALENDAR, FISCAL)
        for kpis in [(False, "NV", 4, 2, 20), (True, None, 5, 3, 30)]
    ]


def test_employer_profiles(folder, report):
    write_stored_filings(
        folder,
        f"employer_name received_date worksite_state soc_code {WAGE_COLUMN}",
        ("a", "2021-01-01", "CA", "9", 10),
        ("A ", "2023-01-01", "ca", "10", 15),
        ("A", None, None, None, None),
        ("B", None, None, None, None),
        (" ", "2020-01-01", "CA", "1", 1),
    )
    assert tuples(report("employer_profiles")) == [
        (
            "A",
            3,
            parse_datetime("2021-01-01"),
            parse_datetime("2023-01-01"),
            2,
            "10",
            12.5,
        ),
        ("B", 1, None, None, 0, None, None),
    ]


def test_state_monthly_growth_fills_missing_months(folder, report):
    rows = (
        [("CA", "2022-01-31")] * 2 + [("CA", "2023-01-01")] * 3 + [("TX", "2023-02-01")]
    )
    write_stored_filings(folder, "worksite_state received_date", *rows)
    series = tuples(report("state_monthly_growth"))
    assert len(series) == 2 * 14
    assert series[11:15] == [
        ("CA", "2022-12", 0, 2, None),
        ("CA", "2023-01", 3, 3, 0.5),
        ("CA", "2023-02", 0, 3, None),
        ("TX", "2022-01", 0, 0, None),
    ]


def test_case_outcomes_count_days_to_first_decision(folder, report):
    write_stored_filings(
        folder,
        "case_status received_date original_cert_date decision_date",
        (" certified", "2023-03-01 23:00:00", None, "2023-03-02"),
        ("Certified -  Withdrawn", "2023-03-01", "2023-03-09", "2023-09-01"),
        ("Denied", "2023-03-01", None, "2023-02-28"),
        (None, "2023-03-01", None, None),
        ("Denied", None, None, None),
    )
    assert tuples(report("case_outcomes")) == [
        (2023, None, 4, 1, 1, 0, 1, 1, 0.25, 4.5)
    ]


def test_employment_type_mix_sums_only_positive_numbers(folder, report):
    columns = "new_employment change_employer amended_petition received_date"
    rows = [
        (2, -5, "Y", "2023-03-01"),
        (1, None, "1", "2023-03-01"),
        (0, 0, "0", "2024-03-01"),
    ]
    write_stored_filings(folder, columns, *rows)
    mix_rows = tuples(report("employment_type_mix"))
    expected_nonzero = [
        (2023, "amended_petition", 1, 0.25),
        (2023, "new_employment", 3, 0.75),
    ]
    assert [row for row in mix_rows if row[2]] == expected_nonzero
    assert [row[2:] for row in mix_rows if not row[2]] == [(0, 0)] * 4 + [(0, None)] * 6


def test_biweekly_correction_and_prevailing_wage_comparison(folder, report):
    write_stored_filings(
        folder,
        f"{WAGE_COLUMN} wage_unit_of_pay prevailing_wage pw_unit_of_pay",
        (100, "Bi-Weekly", 5, "Hour"),
        (0, "Bi-Weekly", 5, "Hour"),
        (99, "Year", 100, "Year"),
        (7, None, 1, "Year"),
    )
    assert tuples(report("biweekly_wage_correction")) == [
        (None, 1, None, None, None, None),
        ("Bi-Weekly", 2, 52, 26, 2600, 1300),
        ("Year", 1, 1, 1, 99, 99),
    ]
    assert_same_rows(
        tuples(report("wage_against_prevailing")), [(2023, None, 2, 1, 0.745)]
    )


def test_wage_trend_requires_twenty_plausible_wages_across_two_years(folder, report):
    wage_2021 = (10_000, "2021-03-01")
    wage_2023 = (12_100, "2023-03-01")
    wages_by_soc_code = {
        "growing": [wage_2021] * 15 + [wage_2023] * 5 + [(1_000_001, "2023-03-01")],
        "too few": [wage_2021] * 14 + [wage_2023] * 5 + [(9999, "2021-03-01")],
        "one year": [wage_2023] * 20,
    }
    rows = (
        (soc_code, *wage)
        for soc_code, wages in wages_by_soc_code.items()
        for wage in wages
    )
    write_stored_filings(folder, f"soc_code {WAGE_COLUMN} received_date", *rows)
    assert_same_rows(tuples(report("occupation_wage_trend")), [("growing", 20, 1.1)])


def test_late_rows_and_latest_versions_at_release_period_boundaries(folder, report):
    quarter = {"period_start": date(2024, 1, 1), "period_end": date(2024, 3, 31)}
    write_table(folder, "releases", [{"release_id": 1, "source_tag": "Q", **quarter}])
    release(
        folder,
        "case_number release_id received_date decision_date",
        ("A", 1, "2023-12-31 23:59:59", None),
        ("A", 1, "2020-01-01", "2024-03-31 23:59:59"),
        ("A", 1, "soon", None),
        (None, 1, "2024-04-01", None),
        (None, 1, "12/28/2023", None),
        ("N/A", 2, "2024-04-01", None),
    )
    assert tuples(report("late_rows_by_release")) == [(1, "Q", 1, 2, 1, 1, 2.5)]
    assert tuples(report("latest_dated_versions").drop("case_status")) == [
        (None, 5, 2, parse_datetime("2024-04-01"), 3, False),
        ("A", 1, 1, parse_datetime("2024-03-31 23:59:59"), 3, True),
    ]


def test_unparseable_cells_are_reported_with_repairs(folder, report):
    cells = ["1", "1.0", "N/A", None, " N/A", "$1,000", "inf"]
    release(folder, f"release_id {WAGE_COLUMN}", *((1, cell) for cell in cells))
    expected_unparseable = [
        (row_id, WAGE_COLUMN, 1, "number", cells[row_id]) for row_id in (4, 5, 6)
    ]
    assert tuples(report("unreadable_cells")) == expected_unparseable
    assert [row[-2:] for row in tuples(report("cell_repairs"))] == [("money", "1000")]
    stats_by_column = {
        row[1]: row[2:] for row in tuples(report("release_column_profile"))
    }
    assert stats_by_column.pop(WAGE_COLUMN) == (7, 2, 3, 1, 6)
    assert list(stats_by_column.values()) == [(7, 7, 0, 0, None)] * 37
