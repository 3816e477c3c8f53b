"""Test rebuilding the clean table from all source types."""

from datetime import datetime

import pytest

from tests.awkward_tables import write_table
from tests.support import tuples
from tests.xlsx_files import table
from visadocket.operators.conform import cast_cells
from visadocket.plans import cleaning, storage
from visadocket.schema import CLEAN_TYPES
from visadocket.sources.tables import read_table

DAY = "2024-01-02"


def test_rebuild_keeps_latest_version_and_breaks_ties_by_source_priority(
    spark, tmp_path
):
    csv_lines = [f"{case},{DAY},csv" for case in "ABCD"] + ["E,2025-01-01,csv", ",,csv"]
    csv_text = "\n".join(["CASE_NUMBER,DECISION_DATE,JOB_TITLE", *csv_lines])
    write_table(tmp_path, "csv_files", [{"file_id": 1, "file_text": csv_text}])

    base_filing = {"decision_date": datetime.fromisoformat(DAY), "job_title": "stored"}
    cases = [*"BCDE", None]
    write_table(
        tmp_path,
        "stored_filings",
        [{**base_filing, "case_number": case} for case in cases],
    )

    def make_workbook_row(workbook_id, release_id, cases):
        rows = ([case, DAY, f"workbook {workbook_id}"] for case in cases)
        content = table(["CASE_NUMBER", "DECISION_DATE", "JOB_TITLE"], *rows)
        return {
            "workbook_id": workbook_id,
            "release_id": release_id,
            "file_bytes": content,
        }

    write_table(
        tmp_path,
        "workbooks",
        [make_workbook_row(1, 2, "F"), make_workbook_row(2, 1, "CDEF")],
    )
    base_row = {"release_id": 1, "decision_date": DAY, "job_title": "row"}
    rows = [
        {**base_row, "row_id": row_id, "case_number": case}
        for row_id, case in enumerate("DEF")
    ]
    write_table(tmp_path, "release_rows", rows * 2)
    write_table(tmp_path, "releases", [{"release_id": 1, "source_tag": "Q1"}])

    rebuilt_df = cleaning.rebuild_clean_table(spark, str(tmp_path))
    assert rebuilt_df.dtypes == list(CLEAN_TYPES.items())
    assert tuples(rebuilt_df, "case_number", "job_title", "source_tag") == [
        (None, "csv", None),
        ("A", "csv", None),
        ("B", "stored", None),
        ("C", "workbook 2", "Q1"),
        ("D", "row", "Q1"),
        ("E", "csv", None),
        ("F", "workbook 1", None),
    ]


def test_rebuild_keeps_latest_date_for_each_sample_case(spark, sample_dir):
    source_dfs = [
        storage.load_csv_fallback(spark, sample_dir),
        read_table(spark, sample_dir, "stored_filings"),
        cast_cells(cleaning.read_workbooks(spark, sample_dir)),
        cleaning.conform_release_rows(spark, sample_dir),
    ]
    columns = (
        "case_number",
        "coalesce(decision_date, received_date, TIMESTAMP_NTZ'9999-12-31')",
    )
    latest_dates = {}
    for case, version_date in (
        version for df in source_dfs for version in tuples(df, *columns)
    ):
        latest_dates[case] = max(version_date, latest_dates.get(case, version_date))
    rebuilt_rows = tuples(cleaning.rebuild_clean_table(spark, sample_dir), *columns)
    assert (len(rebuilt_rows), dict(rebuilt_rows)) == (len(latest_dates), latest_dates)


def test_rebuild_returns_empty_table_for_empty_sources(spark, empty_dir):
    assert cleaning.rebuild_clean_table(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "rewrite", [cleaning.rebuild_clean_table, storage.year_partitioned_store]
)
def test_rewrite_rejects_overwriting_input_table(spark, tmp_path, rewrite):
    write_table(tmp_path, "stored_filings", [{"case_number": "A"}])
    with pytest.raises(ValueError, match="its own input"):
        rewrite(spark, str(tmp_path), f"file://{tmp_path}/")
    assert read_table(spark, str(tmp_path), "stored_filings").count() == 1
