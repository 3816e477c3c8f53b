"""Fully rebuild the clean table from all sources, e.g. after a migration or data loss."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visadocket.jobs.clean import CleanTable, save_clean_table
from visadocket.operators.conform import tag_sources, cast_cells
from visadocket.operators.versions import latest_per_case
from visadocket.schema import STORED_TYPES
from visadocket.sources.workbooks import decode_workbooks, sheet_rows


def rebuild_from_all_sources(
    *,
    saved_csv: DataFrame,
    stored: DataFrame,
    workbook_files: DataFrame,
    release_rows: DataFrame,
    releases: DataFrame,
    output_dir: str,
) -> CleanTable:
    """Keep each case's latest version across all sources, in one shuffle, and save it as Parquet.

    Ties on version date are broken by source precedence: releases, then the stored table, then
    the legacy CSV files. Within a release, extracted sheet rows take precedence over workbook rows.
    """

    def conform_release_rows(raw_rows: DataFrame) -> DataFrame:
        return cast_cells(tag_sources(raw_rows, releases))

    workbook_rows = sheet_rows(decode_workbooks(workbook_files))
    versions = (
        _with_precedence(saved_csv, 0, "file_id", "record_no"),
        _with_precedence(stored, 1),
        _with_precedence(
            conform_release_rows(workbook_rows),
            2,
            "release_id",
            0,
            "workbook_id",
            "sheet_row",
        ),
        _with_precedence(
            conform_release_rows(release_rows), 2, "release_id", 1, "row_id"
        ),
    )
    latest = latest_per_case(reduce(DataFrame.union, versions), ["precedence"])
    return save_clean_table(latest, output_dir, csv_copy=False)


def _with_precedence(filings: DataFrame, *sort_keys: int | str) -> DataFrame:
    """Select the stored columns and a ``precedence`` array built from ``sort_keys``.

    Each key is a literal rank or a column name. Greater arrays take precedence.
    """
    sort_cols = (F.lit(key) if isinstance(key, int) else key for key in sort_keys)
    return filings.select(*STORED_TYPES, F.array(*sort_cols).alias("precedence"))
