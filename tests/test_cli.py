"""End-to-end CLI tests, from input files to saved results."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.awkward_tables import write_table
from tests.support import assert_matches_sql, tuples
from tests.xlsx_files import table
from visadocket.cli import main
from visadocket.plans.catalog import named_queries
from visadocket.plans.duckdb_sql import query_sql
from visadocket.sources.parquet_table import read_parquet
from visadocket.sources.tables import load_filings

HEADER = ["CASE_NUMBER", "RECEIVED_DATE", "EMPLOYER_NAME", "WORKSITE_STATE"]

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(command):
    main(command.split())


def test_builds_filtered_dashboard_from_workbooks(spark, tmp_path, caplog):
    old_path = tmp_path / "old.xlsx"
    new_path = tmp_path / "new.xlsx"
    old_path.write_bytes(
        table(HEADER, ["A", "10/2/2023", "Old", "TX"], ["B", "1/1/2024", "B", "CA"])
    )
    new_path.write_bytes(table(HEADER, ["A", "2023-10-02", "New", "TX"]))
    run_cli(
        f"clean-workbooks --source Q1={old_path} --source Q2={new_path} --output {tmp_path}/clean"
    )
    assert "Saved 2 cases" in caplog.text

    run_cli(
        f"dashboard --data {tmp_path}/clean --year-type fiscal --state TX --output {tmp_path}/page"
    )
    panels_df = spark.read.parquet(f"{tmp_path}/page/panels.parquet")
    assert tuples(panels_df.filter("panel = 'employer'"), "label", "amount") == [
        ("New", 1)
    ]
    assert (tmp_path / "page/filings_selection_2024_FY.csv").is_dir()


@pytest.mark.parametrize(
    ("command", "result"),
    [
        ("clean-releases", "stored_filings.csv"),
        ("refresh --year-type fiscal --job engineer", "panels.parquet"),
        ("validate", "published/1"),
        ("merge", "commits/1.json"),
        ("load --stop-after 1", "commits/0.json"),
        ("query top_employers", "top_employers.parquet"),
        (
            "query monthly_filing_forecast",
            "monthly_filing_forecast/forecast_metrics.json",
        ),
    ],
)
def test_commands_write_expected_output(tiny_dir, tmp_path, command, result):
    run_cli(f"{command} --data {tiny_dir} --output {tmp_path}")
    assert (tmp_path / result).exists()


@pytest.mark.parametrize(
    ("option", "median"), [("", 52_000), ("--fix-biweekly", 26_000)]
)
def test_dashboard_can_correct_biweekly_pay(spark, tmp_path, option, median):
    wage_fields = {"wage_rate_of_pay_from": 1000, "wage_unit_of_pay": "Bi-Weekly"}
    write_table(
        tmp_path,
        "stored_filings",
        [{"received_date": datetime(2024, 1, 1), **wage_fields}],
    )
    run_cli(f"dashboard {option} --data {tmp_path} --output {tmp_path}/page")
    panels_df = spark.read.parquet(f"{tmp_path}/page/panels.parquet")
    assert tuples(panels_df.filter("label = 'median_wage'"), "amount") == [(median,)]


def test_watch_ingests_workbooks_from_folder(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/1_1.xlsx").write_bytes(table(HEADER, ["A"]))
    run_cli(f"watch workbooks --folder {tmp_path}/inbox --output {tmp_path}/ingest")
    assert tuples(spark.read.parquet(f"{tmp_path}/ingest/table"), "case_number") == [
        ("A",)
    ]


def test_watch_history_requires_releases_table(spark, tiny_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_table(
        tmp_path / "inbox", "release_rows", [{"row_id": 1, "release_id": 20}] * 2
    )
    command = f"watch history --folder {tmp_path}/inbox --output {tmp_path}/history"
    with pytest.raises(SystemExit, match="releases"):
        run_cli(command)
    run_cli(f"{command} --data {tiny_dir}")
    history_df = spark.read.parquet(f"{tmp_path}/history/table")
    assert tuples(history_df, "row_id", "source_tag") == [(1, "FY2024_Q4")]


def test_completed_load_publishes_clean_table(spark, tiny_dir, tmp_path):
    run_cli(
        f"load --data {tiny_dir} --output {tmp_path}/store --publish {tmp_path}/clean"
    )
    published_df = read_parquet(spark, f"{tmp_path}/clean/stored_filings.parquet")
    assert_matches_sql(published_df, tiny_dir, query_sql("clean_releases"))


@pytest.mark.parametrize(("option", "wage"), [("", None), ("--repair", 1000)])
def test_merge_can_repair_cells_and_publish(spark, tmp_path, option, wage):
    row = {
        "row_id": 1,
        "release_id": 1,
        "case_number": "B",
        "prevailing_wage": "$1,000",
    }
    write_table(tmp_path, "release_rows", [row])
    write_table(
        tmp_path, "stored_filings", [{"case_number": "A", "prevailing_wage": 5}]
    )
    write_table(tmp_path, "releases", [])
    run_cli(
        f"merge {option} --data {tmp_path} --output {tmp_path}/store --publish {tmp_path}/clean"
    )
    published_df = load_filings(spark, f"{tmp_path}/clean")
    assert tuples(published_df, "case_number", "prevailing_wage") == [
        ("A", 5),
        ("B", wage),
    ]


def test_retract_removes_merged_release_and_logs_stale_directories(
    spark, tmp_path, caplog
):
    write_table(
        tmp_path, "release_rows", [{"row_id": 1, "release_id": 7, "case_number": "B"}]
    )
    write_table(tmp_path, "stored_filings", [{"case_number": "A"}])
    write_table(tmp_path, "releases", [])
    for command in ("merge", "retract --release 7"):
        run_cli(
            f"{command} --data {tmp_path} --output {tmp_path}/store --publish {tmp_path}/clean"
        )
    assert tuples(load_filings(spark, f"{tmp_path}/clean"), "case_number") == [("A",)]
    assert caplog.text.count("may hold retracted rows") == 2


def test_source_option_requires_tag(capsys):
    with pytest.raises(SystemExit):
        run_cli("clean-workbooks --source a.xlsx --output out")
    assert "TAG=PATH" in capsys.readouterr().err


def test_readme_lists_every_named_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in named_queries() if f"| `{name}` |" not in readme] == []
