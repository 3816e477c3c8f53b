"""Source data quality checks for values that cleaning would drop and for errors in releases."""

from pyspark.sql import DataFrame, SparkSession

from visadocket.analytics import quality
from visadocket.operators.conform import cast_cells
from visadocket.sources import workbooks
from visadocket.sources.tables import read_table
from visadocket.workspace import save_named


def workbook_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for corrupt workbooks and conflicting, missing or extra columns before ingestion."""
    archive = read_table(spark, data_dir, "workbooks")
    files = archive.select("workbook_id", archive["file_bytes"].alias("content"))
    # Decoding is expensive relative to file size, so repartition even a small archive.
    if files.rdd.getNumPartitions() < (
        parallelism := spark.sparkContext.defaultParallelism
    ):
        files = files.repartition(parallelism, "workbook_id")
    return workbooks.audit_headers(workbooks.decode_workbooks(files, with_rows=False))


def unreadable_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the date and numeric cells that cleaning casts to null so they can be repaired."""
    unparseable_cells = quality.find_unparseable_cells(
        read_table(spark, data_dir, "release_rows")
    )
    return save_named(unparseable_cells, "unreadable_cells", output_dir)


def cell_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable cells that can be repaired, for review before enabling repairs."""
    unparseable_cells = quality.find_unparseable_cells(
        read_table(spark, data_dir, "release_rows")
    )
    return quality.suggest_repairs(unparseable_cells)


def split_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate cases caused by padded or lowercase case numbers."""
    release_cases = cast_cells(
        read_table(spark, data_dir, "release_rows").select("case_number")
    )
    stored_cases = read_table(spark, data_dir, "stored_filings").select("case_number")
    return quality.find_case_number_variants(release_cases.union(stored_cases))


def release_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per release to detect format changes or missing values."""
    return quality.profile_columns(read_table(spark, data_dir, "release_rows"))


def release_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in status, state and unit distributions per release to detect recoding."""
    return quality.measure_drift(read_table(spark, data_dir, "release_rows"))


def late_rows_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each release that fall outside its reporting quarter."""
    return quality.measure_release_timeliness(
        read_table(spark, data_dir, "release_rows"),
        read_table(spark, data_dir, "releases"),
    )
