"""Queries that build the clean table from workbook files and sheet rows."""

from pyspark.sql import DataFrame, SparkSession

from visadocket.jobs.clean import clean_release_rows, clean_workbook_files
from visadocket.jobs.incremental import FilingStore, ReleaseLoader
from visadocket.jobs.rebuild import rebuild_from_all_sources
from visadocket.jobs.validate import validate_and_publish_rows
from visadocket.operators.conform import conform, tag_sources, cast_cells
from visadocket.schema import CELL_TYPES, CLEAN_TYPES, ORIGIN_TYPES
from visadocket.sources import workbooks
from visadocket.sources.saved_csv import read_archived_tables
from visadocket.sources.tables import read_table
from visadocket.workspace import generate_scratch_path, resolve_output_dir


def clean_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate all workbook files to one typed row per case and write Parquet and CSV."""
    files = tag_sources(
        _load_workbook_files(spark, data_dir), read_table(spark, data_dir, "releases")
    )
    return clean_workbook_files(
        files, output_dir or generate_scratch_path(spark, "clean")
    ).filings


def clean_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate all releases' sheet rows to one typed row per case and write Parquet and CSV."""
    return clean_release_rows(
        read_table(spark, data_dir, "release_rows"),
        read_table(spark, data_dir, "releases"),
        output_dir or generate_scratch_path(spark, "clean"),
    ).filings


def rebuild_clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean table from archived CSVs, stored filings, workbooks and sheet rows."""
    return rebuild_from_all_sources(
        output_dir=resolve_output_dir(spark, output_dir, data_dir),
        saved_csv=read_archived_tables(read_table(spark, data_dir, "csv_files")),
        stored=read_table(spark, data_dir, "stored_filings"),
        workbook_files=_load_workbook_files(spark, data_dir),
        release_rows=read_table(spark, data_dir, "release_rows"),
        releases=read_table(spark, data_dir, "releases"),
    ).filings


def conform_release_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every sheet row to the clean table's schema, keeping all versions and duplicates."""
    rows = read_table(spark, data_dir, "release_rows")
    tagged = tag_sources(rows, read_table(spark, data_dir, "releases"))
    return conform(tagged).select(*ORIGIN_TYPES, *CLEAN_TYPES)


def upsert_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new releases into a copy of the stored table and return each case's merge action."""
    store = FilingStore(spark, output_dir or generate_scratch_path(spark, "store"))
    store.start_from(read_table(spark, data_dir, "stored_filings"))
    return store.merge(
        read_table(spark, data_dir, "release_rows"),
        read_table(spark, data_dir, "releases"),
    )


def retract_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_id: int = 23,
) -> DataFrame:
    """Merge all releases into a copy of the stored table, retract one, and return the changes."""
    stored, rows, releases = (
        read_table(spark, data_dir, name)
        for name in ("stored_filings", "release_rows", "releases")
    )
    store = FilingStore(spark, output_dir or generate_scratch_path(spark, "store"))
    store.start_from(stored)
    if not store.table.has_commit(1):
        store.merge(rows, releases)
    return store.retract(release_id, stored, rows, releases)


def validate_and_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid sheet rows, publish the latest valid versions, and reconcile all rows."""
    return validate_and_publish_rows(
        read_table(spark, data_dir, "release_rows"),
        read_table(spark, data_dir, "releases"),
        output_dir or generate_scratch_path(spark, "validated"),
    )


def resume_release_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: int = 3,
) -> DataFrame:
    """Load ``first_run`` releases, stop, resume with the rest, and return the load ledger."""
    load_dir = output_dir or generate_scratch_path(spark, "load")
    rows = read_table(spark, data_dir, "release_rows")
    ReleaseLoader(spark, load_dir).load(rows, stop_after=first_run)
    resumed_loader = ReleaseLoader(spark, load_dir)
    resumed_loader.load(rows)
    return resumed_loader.ledger()


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all workbook cells as strings, with each row's source file and sheet row for lineage."""
    rows = workbooks.sheet_rows(
        workbooks.decode_workbooks(_load_workbook_files(spark, data_dir))
    )
    return cast_cells(rows.drop("path", "release_id"), CELL_TYPES)


def _load_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.read_archived_files(read_table(spark, data_dir, "workbooks"))
