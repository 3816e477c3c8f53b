"""Backfills for the streaming jobs. Each replays a full table and returns the job's result.

A job started later with the same ``output_dir`` resumes from the backfill using a live source.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from visadocket.sources.tables import read_table
from visadocket.streaming.cases import LatestFilings, MonthlyTrend
from visadocket.streaming.ingest import RowHistory, WorkbookIngest
from visadocket.streaming.monitors import EmployerBursts, SelectionAlerts, StateWindows
from visadocket.streaming.replay import replay_release_rows, replay_workbooks
from visadocket.workspace import generate_scratch_path


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each workbook in a landing directory exactly once and return the typed rows."""
    job = WorkbookIngest(
        spark, output_dir or generate_scratch_path(spark, "workbook-ingest")
    )
    return replay_workbooks(read_table(spark, data_dir, "workbooks"), job).drop("path")


def stream_conform_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming rows to a typed history table, deduplicating redelivered rows."""
    load_releases = partial(read_table, spark, data_dir, "releases")
    job = RowHistory(
        spark, output_dir or generate_scratch_path(spark, "row-history"), load_releases
    )
    return replay_release_rows(read_table(spark, data_dir, "release_rows"), job)


def stream_latest_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the cleaned filings table up to date, handling out-of-order rows."""
    job = LatestFilings(
        spark, output_dir or generate_scratch_path(spark, "latest-filings")
    )
    return replay_release_rows(read_table(spark, data_dir, "release_rows"), job)


def stream_monthly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly counts, reassigning a case when a later version changes its month."""
    job = MonthlyTrend(
        spark, output_dir or generate_scratch_path(spark, "monthly-trend")
    )
    return replay_release_rows(read_table(spark, data_dir, "release_rows"), job)


def stream_selection_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the incoming rows that match each saved selection, per release."""
    load_selections = partial(read_table, spark, data_dir, "selections")
    job = SelectionAlerts(
        spark, output_dir or generate_scratch_path(spark, "alerts"), load_selections
    )
    return replay_release_rows(read_table(spark, data_dir, "release_rows"), job)


def stream_state_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows and positions per state in four-week sliding windows, including late data."""
    job = StateWindows(
        spark, output_dir or generate_scratch_path(spark, "state-windows")
    )
    return replay_release_rows(read_table(spark, data_dir, "release_rows"), job)


def stream_employer_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize filings by employer, merging sessions when a late row closes the gap."""
    job = EmployerBursts(spark, output_dir or generate_scratch_path(spark, "bursts"))
    return replay_release_rows(read_table(spark, data_dir, "release_rows"), job)
