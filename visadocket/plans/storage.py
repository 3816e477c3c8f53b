"""Read and write the filings table in its supported formats and layouts."""

from pyspark.sql import DataFrame, SparkSession

from visadocket.analytics.dashboard import aggregate_date_ranges
from visadocket.jobs.star_schema import StarSchema
from visadocket.operators.conform import add_helper_columns
from visadocket.schema import STORED_TYPES
from visadocket.sources.csv_table import read_csv, write_csv
from visadocket.sources.parquet_table import YEAR_PARTITIONS, write_by_year
from visadocket.sources.saved_csv import read_archived_tables
from visadocket.sources.tables import STORED_FILINGS, load_filings, read_table
from visadocket.workspace import generate_scratch_path, resolve_output_dir


def load_stored_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored filings with filing date, periods, normalized names and annual wage."""
    return load_filings(spark, data_dir)


def load_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV-only tables, deriving any missing helper columns."""
    return read_archived_tables(read_table(spark, data_dir, "csv_files"))


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored filings to CSV and read them back."""
    path = (
        f"{output_dir or generate_scratch_path(spark, 'csv-copy')}/{STORED_FILINGS}.csv"
    )
    write_csv(read_table(spark, data_dir, STORED_FILINGS), path)
    return read_csv(spark, path, STORED_TYPES)


def year_partitioned_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table partitioned by year for partition pruning, and summarize each partition."""
    path = f"{resolve_output_dir(spark, output_dir, data_dir)}/{STORED_FILINGS}.parquet"
    filings = write_by_year(
        add_helper_columns(read_table(spark, data_dir, STORED_FILINGS)), path
    )
    return aggregate_date_ranges(filings, *YEAR_PARTITIONS)


def publish_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish stored and newly released filings as fact and dimension tables with stable keys."""
    star_schema = StarSchema(spark, output_dir or generate_scratch_path(spark, "star"))
    star_schema.start_from(read_table(spark, data_dir, STORED_FILINGS))
    star_schema.merge(read_table(spark, data_dir, "release_rows"))
    star_schema.check_keys()
    return star_schema.flattened()
