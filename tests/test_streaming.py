"""Test that streaming jobs match their batch results despite crashes and late-arriving rows."""

import os
from datetime import date
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import write_table
from tests.support import (
    CRASH_MESSAGE,
    assert_matches_sql,
    crash_before_publishing,
    tuples,
)
from tests.xlsx_files import table
from visadocket.plans import streams
from visadocket.plans.duckdb_sql import query_sql
from visadocket.sources import keyed_table
from visadocket.sources.tables import read_table
from visadocket.streaming.cases import LatestFilings, MonthlyTrend
from visadocket.streaming.ingest import RowHistory, WorkbookIngest
from visadocket.streaming.monitors import EmployerBursts, SelectionAlerts, StateWindows
from visadocket.streaming.replay import (
    NUM_REPLAY_BATCHES,
    replay_release_rows,
    replay_workbooks,
)
from visadocket.streaming.sources import release_row_stream, workbook_stream


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    """Return a helper that writes release rows to the inbox and runs a job on pending input."""

    def write_and_process(job, rows):
        batch_dir = inbox / str(len(list(inbox.iterdir())))
        batch_dir.mkdir()
        write_table(batch_dir, "release_rows", rows)
        job.catch_up(release_row_stream(spark, str(inbox)))

    return write_and_process


def inject_failure_after(method):
    def wrapper(*args):
        method(*args)
        raise RuntimeError(CRASH_MESSAGE)

    return wrapper


@pytest.mark.parametrize(
    ("job_type", "tables", "query"),
    [
        (LatestFilings, [], "stream_latest_filings"),
        (MonthlyTrend, [], "stream_monthly_trend"),
        (SelectionAlerts, ["selections"], "stream_selection_alerts"),
        (StateWindows, [], "stream_state_windows"),
        (EmployerBursts, [], "stream_employer_bursts"),
    ],
)
def test_exactly_once_with_crashes_before_and_after_commit(
    spark, awkward_dir, tmp_path, deliver, job_type, tables, query
):
    rows = pq.read_table(f"{awkward_dir}/release_rows.parquet").to_pylist()
    readers = (partial(read_table, spark, awkward_dir, name) for name in tables)
    job = job_type(spark, str(tmp_path), *readers)
    deliver(job, rows[:400])
    with crash_before_publishing("table/commits/1.json"):
        deliver(job, rows[400:900])
    with patch.object(job, "apply", inject_failure_after(job.apply)):
        with pytest.raises(Exception, match=CRASH_MESSAGE):
            deliver(job, [])
    deliver(job, rows[900:] + rows[:50])
    assert_matches_sql(job.result(), awkward_dir, query_sql(query))


@pytest.mark.parametrize(
    ("job_type", "query"),
    [
        (LatestFilings, "stream_latest_filings"),
        (MonthlyTrend, "stream_monthly_trend"),
        (EmployerBursts, "stream_employer_bursts"),
    ],
)
def test_per_batch_pruning_of_large_table_preserves_results(
    spark, awkward_dir, tmp_path, job_type, query
):
    job = job_type(spark, str(tmp_path))
    with patch.object(keyed_table, "ROWS_PER_BUCKET", 50):
        result = replay_release_rows(
            read_table(spark, awkward_dir, "release_rows"), job
        )
    assert len(job.table.commits()) == NUM_REPLAY_BATCHES
    assert_matches_sql(result, awkward_dir, query_sql(query))


def test_backfilled_job_resumes_from_live_source(spark, awkward_dir, tmp_path, deliver):
    rows = pq.read_table(f"{awkward_dir}/release_rows.parquet").to_pylist()
    write_table(tmp_path, "release_rows", rows[:900])
    streams.stream_state_windows(spark, str(tmp_path), str(tmp_path / "job"))
    job = StateWindows(spark, str(tmp_path / "job"))
    deliver(job, rows[800:])
    assert_matches_sql(job.result(), awkward_dir, query_sql("stream_state_windows"))


def test_failed_backfill_completes_on_rerun(spark, tmp_path):
    files = [
        {
            "workbook_id": workbook_id,
            "release_id": 1,
            "file_bytes": table(["CASE_NUMBER"], [case]),
        }
        for workbook_id, case in enumerate("ABCDE")
    ]
    write_table(tmp_path, "workbooks", files)
    archive = read_table(spark, str(tmp_path), "workbooks")
    job = WorkbookIngest(spark, str(tmp_path / "job"))
    with patch.object(job, "append", inject_failure_after(job.append)):
        with pytest.raises(Exception, match=CRASH_MESSAGE):
            replay_workbooks(archive, job)
    for _ in range(2):
        assert tuples(replay_workbooks(archive, job), "case_number") == list(
            zip("ABCDE")
        )


def test_row_history_deduplicates_redelivered_rows(
    spark, awkward_dir, tmp_path, deliver
):
    read_releases = partial(read_table, spark, awkward_dir, "releases")
    for row_ids in ([1, 1, 2], [3], [2, 4]):
        job = RowHistory(spark, str(tmp_path), read_releases)
        deliver(job, [{"row_id": row_id, "release_id": 1} for row_id in row_ids])
    assert tuples(job.result(), "row_id", "source_tag") == [
        (n, "R1") for n in (1, 2, 3, 4)
    ]


def test_running_jobs_pick_up_new_releases_and_selections(spark, tmp_path, inbox):
    def write_batch(batch_id):
        ids = range(1, batch_id + 1)
        write_table(
            tmp_path,
            "releases",
            [{"release_id": n, "source_tag": f"R{n}"} for n in ids],
        )
        write_table(tmp_path, "selections", [{"selection_id": n} for n in ids])
        write_table(
            tmp_path, "release_rows", [{"row_id": batch_id, "release_id": batch_id}]
        )
        (tmp_path / "release_rows.parquet").rename(inbox / f"{batch_id}.parquet")

    read = partial(read_table, spark, str(tmp_path))
    history = RowHistory(spark, str(tmp_path / "history"), partial(read, "releases"))
    alerts = SelectionAlerts(
        spark, str(tmp_path / "alerts"), partial(read, "selections")
    )
    stream = release_row_stream(spark, str(inbox))
    queries = [
        job.start(stream, processingTime="100 milliseconds")
        for job in (history, alerts)
    ]
    try:
        for batch_id in (0, 1, 2):
            write_batch(batch_id)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert tuples(history.result(), "row_id", "source_tag") == [
        (0, None),
        (1, "R1"),
        (2, "R2"),
    ]
    assert tuples(alerts.result()) == [(1, 1, 1, 1), (1, 2, 1, 2), (2, 2, 1, 2)]


def test_only_newer_version_updates_case_month(spark, tmp_path, deliver):
    job = MonthlyTrend(spark, str(tmp_path))
    steps = [
        ("2024-02-01", "2024-02"),
        ("2024-01-01", "2024-02"),
        ("2024-03-01", "2024-03"),
    ]
    for row_id, (day, expected_month) in enumerate(steps):
        version = {
            "row_id": row_id,
            "release_id": 1,
            "case_number": "A",
            "received_date": day,
        }
        deliver(job, [version])
        assert tuples(job.result()) == [(expected_month, 1)]


def test_late_row_merges_two_bursts(spark, tmp_path, deliver):
    def make_filings(*days):
        return [
            {"row_id": day, "employer_name": "Acme", "received_date": f"1/{day}/2024"}
            for day in days
        ]

    job = EmployerBursts(spark, str(tmp_path))
    deliver(job, make_filings(2, 3, 4, 5, 6, 12, 13, 14, 15, 16))
    assert job.result().count() == 2
    deliver(job, make_filings(9, 1, 20))
    assert tuples(job.result()) == [("ACME", date(2024, 1, 1), date(2024, 1, 16), 12)]


def test_each_workbook_is_ingested_exactly_once(spark, tmp_path, inbox):
    job = WorkbookIngest(spark, str(tmp_path))
    stream = workbook_stream(spark, str(inbox))
    (inbox / "3_1.xlsx").write_bytes(table(["CASE_NUMBER"], ["A"]))
    # Simulate a download that returned an error page instead of a workbook.
    (inbox / "3_2.xlsx").write_bytes(b"<html>Not found</html>")
    with patch.object(job, "append", inject_failure_after(job.append)):
        with pytest.raises(Exception, match=CRASH_MESSAGE):
            job.catch_up(stream)
    (inbox / "any name.xlsx").write_bytes(table(["CASE_NUMBER"], ["B"]))
    (inbox / "notes.txt").write_text("not a workbook")
    job.catch_up(stream)
    job.catch_up(stream)
    rows = tuples(job.result(), "case_number", "release_id", "workbook_id")
    assert rows == [("A", 3, 1), ("B", None, None)]
    assert tuples(job.rejected(), "workbook_id", "status") == [(2, "unreadable")]


def test_file_with_old_mtime_is_not_skipped(spark, tmp_path, inbox):
    job = WorkbookIngest(spark, str(tmp_path))
    for case, mtime in [("A", 1_700_000_000), ("B", 1_000_000_000)]:
        (inbox / f"{case}.xlsx").write_bytes(table(["CASE_NUMBER"], [case]))
        os.utime(inbox / f"{case}.xlsx", (mtime, mtime))
        job.catch_up(workbook_stream(spark, str(inbox)))
    assert tuples(job.result(), "case_number") == [("A",), ("B",)]
