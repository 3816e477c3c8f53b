"""Parse and deduplicate sheet rows or workbook files into one typed row per case.

The output directory can be used as the data directory for the dashboard and all reports.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from visadocket.operators.conform import add_helper_columns, union_releases, tag_sources
from visadocket.operators.versions import latest_from_cells
from visadocket.schema import STORED_TYPES
from visadocket.session import use_job_settings
from visadocket.sources import workbooks
from visadocket.sources.csv_table import write_csv
from visadocket.sources.parquet_table import write_by_year
from visadocket.sources.tables import STORED_FILINGS
from visadocket.workspace import computed_once, run_concurrently, save_table

log = logging.getLogger(__name__)

# Tie-breakers for versions with the same date: latest release, then latest download, then last row.
WORKBOOK_ORDER = ("release_id", "workbook_id", "sheet_row")


@dataclass(frozen=True)
class CleanTable:
    """The saved filings table and its row count."""

    filings: DataFrame
    row_count: int


def clean_release_rows(
    release_rows: DataFrame, releases: DataFrame, output_dir: str, csv_copy: bool = True
) -> CleanTable:
    """Parse the extracted sheet rows of all releases and save the latest version of each case."""
    latest_filings = latest_from_cells(release_rows)
    return save_clean_table(tag_sources(latest_filings, releases), output_dir, csv_copy)


def clean_tables(releases: Mapping[str, DataFrame], output_dir: str) -> CleanTable:
    """Clean tables of any schema (e.g. CSV extracts), keyed by source tag and ordered oldest first."""
    return save_clean_table(latest_from_cells(union_releases(releases)), output_dir)


def clean_workbook_files(files: DataFrame, output_dir: str) -> CleanTable:
    """Clean workbooks from ``content``, ``release_id``, ``workbook_id`` and ``source_tag`` columns.

    Invalid files are recorded in ``rejected_workbooks.parquet`` and do not fail the job.
    """
    with computed_once(workbooks.decode_workbooks(files)) as decoded_df:
        with use_job_settings(
            files.sparkSession, workbooks.decoding_settings(files.sparkSession)
        ):
            _save_rejected_workbooks(
                decoded_df, f"{output_dir}/rejected_workbooks.parquet"
            )
        latest_filings = latest_from_cells(
            workbooks.sheet_rows(decoded_df), WORKBOOK_ORDER
        )
        return save_clean_table(latest_filings, output_dir)


def save_clean_table(
    filings: DataFrame, output_dir: str, csv_copy: bool = True
) -> CleanTable:
    """Add helper columns and write Parquet partitioned by year, with an optional CSV copy."""
    clean_df = add_helper_columns(filings.select(*STORED_TYPES))
    saved_df = write_by_year(clean_df, f"{output_dir}/{STORED_FILINGS}.parquet")
    actions = [saved_df.count]
    if csv_copy:
        actions.append(
            lambda: write_csv(saved_df, f"{output_dir}/{STORED_FILINGS}.csv")
        )
    with use_job_settings(filings.sparkSession):
        row_count, *_ = run_concurrently(filings.sparkSession, *actions)
    log.info("Saved %d cases after deduplication to %s", row_count, output_dir)
    return CleanTable(saved_df, row_count)


def _save_rejected_workbooks(decoded_df: DataFrame, path: str) -> None:
    if rejected_count := save_table(
        workbooks.rejected_workbooks(decoded_df), path
    ).count():
        log.warning(
            "Rejected %d workbooks; the reasons are in %s", rejected_count, path
        )
