"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from visadocket.operators.enrich import enrich
from visadocket.schema import (
    CELL_TYPES,
    ID,
    ORIGIN_TYPES,
    STORED_TYPES,
    TEXT,
    YEAR,
    to_ddl,
)
from visadocket.sources.editions import resolve_current_edition
from visadocket.sources.filesystem import FileSystem
from visadocket.sources.parquet_table import read_parquet
from visadocket.sources.saved_csv import read_saved_tables

STORED_FILINGS = "stored_filings"

TABLE_TYPES = {
    STORED_FILINGS: STORED_TYPES,
    "release_rows": {**ORIGIN_TYPES, **CELL_TYPES},
    "releases": {
        "release_id": ID,
        "source_tag": TEXT,
        "period_start": "date",
        "period_end": "date",
    },
    "workbooks": {
        "workbook_id": ID,
        "release_id": ID,
        "file_name": TEXT,
        "file_bytes": "binary",
    },
    "csv_files": {"file_id": ID, "file_name": TEXT, "file_text": TEXT},
    "selections": {
        "selection_id": ID,
        "year_type": TEXT,
        "pick_year": YEAR,
        "worksite_state": TEXT,
        "employer_query": TEXT,
        "job_query": TEXT,
        "job_titles": "array<string>",
        "soc_prefix": TEXT,
        "soc_titles": "array<string>",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, dropping any extra data or partition columns."""
    types = TABLE_TYPES[name]
    df = spark.read.schema(to_ddl(types)).parquet(f"{data_dir}/{name}.parquet")
    return df if df.columns == list(types) else df.select(*types)


def load_filings(
    spark: SparkSession, data_dir: str, name: str = STORED_FILINGS
) -> DataFrame:
    """Load the enriched filing table from ``<name>.parquet`` if it exists, else ``<name>.csv``.

    The CSV source is one file or a directory of files whose headers may differ. A corrupt Parquet
    table raises an error, because falling back would mask the corruption with possibly stale data.
    """
    data_dir = resolve_current_edition(spark, data_dir)
    filesystem = FileSystem(spark, data_dir)
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if filesystem.exists(parquet_path):
        return enrich(read_parquet(spark, parquet_path))
    if filesystem.exists(csv_path):
        return read_saved_tables(spark, csv_path, all_columns=False).drop(
            "file_name", "record_no"
        )
    raise FileNotFoundError(f"Neither {parquet_path} nor {csv_path} exists")
