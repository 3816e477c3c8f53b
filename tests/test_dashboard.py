"""Tests for selection filters, the dashboard job and CSV exports."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import filings, make_df, sort_rows, tuples
from visadocket.analytics import dashboard
from visadocket.jobs.dashboard import publish_dashboard
from visadocket.jobs.export import EXPORT_COLUMNS, export_saved_selections
from visadocket.operators.enrich import enrich
from visadocket.operators.saved_selections import SavedSelections
from visadocket.operators.selection import Selection, select_filings
from visadocket.plans.dashboard import export_selection
from visadocket.plans.saved_selections import saved_selection_kpis
from visadocket.schema import DATE, FISCAL, TEXT
from visadocket.sources.tables import load_filings, read_table

COLUMNS = (
    "case_number",
    "received_date",
    "worksite_state",
    "employer_name",
    "soc_code",
)
ROWS = [
    ("a", datetime(2023, 9, 30), "CA", "a.b corp", "15-1252.00"),
    ("b", datetime(2023, 10, 1), "ca", " AXB  CORP", "15-2051.00"),
    ("c", datetime(2022, 10, 1), None, "o'hare", None),
    ("d", None, "CA", None, "15-1252.00"),
]


def read_exported_records(export_dir):
    """Read all part files with Python's CSV reader and return the sorted records."""
    records = []
    for part_file in Path(export_dir).glob("part-*"):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert tuple(header) == EXPORT_COLUMNS
        records += map(tuple, rows)
    return sort_rows(records)


@pytest.mark.parametrize(
    ("selection", "cases"),
    [
        (Selection(), "ab"),
        (Selection(FISCAL), "b"),
        (Selection(FISCAL, 2023), "ac"),
        (Selection(year=1990), ""),
        (Selection(state="CA"), "a"),
        (
            Selection(state="All", employer_query=" ", soc_prefix="\t", job_titles=[]),
            "ab",
        ),
        (Selection(employer_query=" a.b c"), "ab"),
        (Selection(employer_query=" a.b c", literal=True), "a"),
        (Selection(year=2022, employer_query="o'h"), "c"),
        (Selection(soc_prefix=" 15-12 "), "a"),
        (Selection(soc_prefix="15."), ""),
        (Selection(job_titles=[""], soc_titles=["", "X"]), "ab"),
    ],
)
def test_selection_filters_filings(spark, selection, cases):
    filings_df = filings(spark, (dict(zip(COLUMNS, row)) for row in ROWS))
    assert tuples(select_filings(filings_df, selection), "case_number") == list(
        zip(cases)
    )


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="year_type"):
        Selection("Lunar Year")
    with pytest.raises(ValueError, match="width"):
        dashboard.compute_wage_histogram(filings(spark, []), 0)


def test_dashboard_raises_when_no_filing_has_a_year(spark, tmp_path):
    with pytest.raises(ValueError, match="no year"):
        publish_dashboard(
            filings(spark, [{"case_number": "a"}]), Selection(), str(tmp_path)
        )


def test_dashboard_is_complete_and_totals_reconcile(spark, sample_dir, tmp_path):
    page = publish_dashboard(
        load_filings(spark, sample_dir), Selection(FISCAL), str(tmp_path)
    )
    total = page.panels.filter("label = 'filings'").first().amount
    assert page.selection.year == 2024
    assert tuples(page.panels.filter("panel = 'quarter'"), "sum(amount)") == [(total,)]
    assert page.export_path.endswith("_selection_2024_FY.csv")
    assert len(read_exported_records(page.export_path)) == total
    assert (page.preview.count(), page.titles.count()) == (50, 400)
    assert ("CA",) in tuples(page.states, "worksite_state")
    assert tuples(page.years.filter("is_default"), "caption") == [
        ("Jan 01, 2024 — Dec 31, 2024",),
        ("Oct 01, 2023 — Sep 30, 2024",),
    ]


def test_dashboard_omits_outputs_for_missing_columns(spark, tmp_path):
    types = {"end_date": DATE, "employer_name": TEXT, "worksite_state": TEXT}
    df = enrich(
        make_df(spark, types, [dict(zip(types, (datetime(2020, 1, 1), "Acme", "CA")))])
    )
    page = publish_dashboard(
        df, Selection(job_query="x", soc_prefix="15"), str(tmp_path)
    )
    assert {row.panel for row in page.panels.collect()} == {
        "kpi",
        "employer",
        "state",
        "month",
    }
    assert page.titles.isEmpty()
    assert page.preview.count() == 1
    assert "job_title" not in spark.read.csv(page.export_path, header=True).columns


def test_exported_csv_matches_returned_rows(spark, awkward_dir, tmp_path):
    exported_df = export_selection(spark, awkward_dir, output_dir=str(tmp_path))
    expected = tuples(
        exported_df, *(f"coalesce(string({name}), '')" for name in EXPORT_COLUMNS)
    )
    assert read_exported_records(tmp_path / "filings_selection_2023_FY.csv") == expected


def test_saved_exports_overwrite_previous_output_and_match_manifest(
    spark, awkward_dir, tmp_path
):
    filings_df = load_filings(spark, awkward_dir)
    selections_df = read_table(spark, awkward_dir, "selections")
    for predicate in ("selection_id < 10", "selection_id >= 10"):
        saved_selections = SavedSelections(
            selections_df.filter(predicate), years_from=filings_df
        )
        manifest_df = export_saved_selections(
            filings_df, saved_selections, str(tmp_path)
        )
    exports_dir = tmp_path / "exports"
    assert len(list(exports_dir.glob("selection_id=*"))) == 30
    for entry in manifest_df.collect():
        (output_dir,) = exports_dir.glob(
            f"selection_id={entry.selection_id}/*{entry.name_suffix}"
        )
        assert list(output_dir.glob("part-*"))
        assert len(read_exported_records(output_dir)) == entry.row_count


def test_invalid_patterns_are_logged(spark, awkward_dir, caplog):
    assert saved_selection_kpis(spark, awkward_dir).count() == 40
    assert "has an invalid pattern" in caplog.text
