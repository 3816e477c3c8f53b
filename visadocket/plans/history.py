"""Queries over case history, including the versions that deduplication discards."""

from pyspark.sql import DataFrame, SparkSession

from visadocket.analytics import history
from visadocket.operators.conform import cast_cells
from visadocket.sources.tables import read_table
from visadocket.workspace import save_named


def latest_dated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's latest version, preferring dated rows, and show the cases this affects."""
    return history.get_latest_dated_versions(_load_versions(spark, data_dir))


def case_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each case's version history with the release range in which each version was current."""
    version_history = history.build_version_history(_load_versions(spark, data_dir))
    return save_named(version_history, "case_version_history", output_dir)


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and report the columns the releases would change in each stored filing."""
    stored_filings = read_table(spark, data_dir, "stored_filings")
    return history.find_pending_changes(_load_versions(spark, data_dir), stored_filings)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and elapsed time of case status transitions."""
    return history.summarize_status_transitions(_load_versions(spark, data_dir))


def monthly_trend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend as of each release to show restatements of earlier months."""
    return history.compute_monthly_restatements(_load_versions(spark, data_dir))


def _load_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_cells(read_table(spark, data_dir, "release_rows"))
