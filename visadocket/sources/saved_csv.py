"""Read separately saved CSV files, each with its own header.

Spark's CSV reader applies one header to all files, cannot number a file's records, and rewrites
quoted line breaks in CRLF files. Instead, tasks stream each file through Python's CSV parser in
bounded batches. The parsed records are materialized once, so even a single large file can be cast
in parallel and downstream queries do not have to parse it again.
"""

import csv
import io
from collections.abc import Iterator
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from visadocket.functions.cells import year_cell
from visadocket.functions.derived import derived_column
from visadocket.functions.text import null_to_empty
from visadocket.operators.conform import cast_cells
from visadocket.operators.enrich import NAME_COLUMNS
from visadocket.operators.joins import Lookup
from visadocket.schema import CLEAN_TYPES, NUMBER, TEXT, YEAR_COLUMNS, column_for_header
from visadocket.session import use_job_settings
from visadocket.sources.archive import unpack_files
from visadocket.sources.shared_files import list_files, open_file
from visadocket.workspace import materialize_with_metrics, create_temp_dir

_NORMALIZED_COLUMNS = [f"{name}_norm" for name in NAME_COLUMNS]
_TYPES = {
    **CLEAN_TYPES,
    **dict.fromkeys(_NORMALIZED_COLUMNS, TEXT),
    "wage_annual_from": NUMBER,
}
_DERIVED_COLUMNS = {
    "primary_date",
    "received_month",
    *YEAR_COLUMNS.values(),
    *_TYPES.keys() - CLEAN_TYPES,
}
# ``header`` is a bitmask of the columns present in a file.
_COLUMN_BITS = {name: 1 << position for position, name in enumerate(_TYPES)}
_ORIGIN_FIELDS = dict(
    uri=pa.string(), file_name=pa.string(), header=pa.int64(), record_no=pa.int32()
)
_RECORD_SCHEMA = pa.schema({**_ORIGIN_FIELDS, **dict.fromkeys(_TYPES, pa.string())})
_RECORDS_PER_BATCH = 5000
# Spark splits Parquet files by row group, so smaller row groups allow more parallel tasks.
_SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": "20000"}


def read_saved_tables(
    spark: SparkSession, path: str, all_columns: bool = True
) -> DataFrame:
    """Read all .csv files into one enriched row per record, with ``file_name`` and ``record_no``.

    Saved values in derived columns are preserved, including missing values. For each file, a derived
    column is computed if it is absent, and a year column also if it is entirely null. Deriving the
    calendar year also recomputes the month. Locations are never derived. If ``all_columns`` is false,
    non-derived columns that are absent from every file are omitted.
    """
    parsed_df = list_files(spark, path, "*.csv").mapInArrow(
        _parse, from_arrow_schema(_RECORD_SCHEMA)
    )
    with use_job_settings(spark, _SMALL_ROW_GROUPS):
        raw_df, metrics = materialize_with_metrics(
            parsed_df, "csv-cells", headers=F.bit_or("header")
        )
    year_count_exprs = (
        F.count(year_cell(name)).alias(f"{name}s") for name in YEAR_COLUMNS.values()
    )
    year_counts = Lookup(raw_df.groupBy("uri").agg(*year_count_exprs))
    enriched_df = _fill_derived_columns(
        cast_cells(year_counts.join(raw_df, ["uri"]), _TYPES)
    )
    column_mask = -1 if all_columns or not metrics["headers"] else metrics["headers"]
    columns = [
        name
        for name, bit in _COLUMN_BITS.items()
        if bit & column_mask or name in _DERIVED_COLUMNS
    ]
    return enriched_df.select("file_name", "record_no", *columns)


def read_archived_tables(archive_df: DataFrame) -> DataFrame:
    """Read the CSV tables in a (``file_id``, ``file_text``) archive, tagging each row with its ``file_id``."""
    temp_dir = create_temp_dir(archive_df.sparkSession, "saved-csv")
    unpack_tables(archive_df, temp_dir)
    file_id = F.substring_index("file_name", ".", 1).cast("bigint").alias("file_id")
    return (
        read_saved_tables(archive_df.sparkSession, temp_dir)
        .select(file_id, "*")
        .drop("file_name")
    )


def unpack_tables(archive_df: DataFrame, output_dir: str) -> None:
    """Write each ``file_text`` of an archive as ``<file_id>.csv``."""
    unpack_files(
        archive_df, output_dir, F.format_string("%d.csv", "file_id"), F.col("file_text")
    )


def _parse(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    file_entries = (entry for batch in files for entry in batch.to_pylist())
    records = (record for entry in file_entries for record in _read_records(**entry))
    while chunk := list(islice(records, _RECORDS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_RECORD_SCHEMA)


def _read_records(uri: str, file_name: str) -> Iterator[tuple]:
    """Yield one file's records as tuples matching ``_RECORD_SCHEMA``, skipping blank lines."""
    with io.TextIOWrapper(open_file(uri), "utf-8-sig", "replace", newline="") as stream:
        rows = filter(None, csv.reader(stream))
        header = list(map(column_for_header, next(rows, [])))
        header_mask = sum(bit for name, bit in _COLUMN_BITS.items() if name in header)
        select_fields = itemgetter(
            *(header.index(name) if name in header else -1 for name in _TYPES)
        )
        for record_no, fields in enumerate(rows, 1):
            padded_fields = fields + [None] * max(len(header) - len(fields), 1)
            yield uri, file_name, header_mask, record_no, *select_fields(padded_fields)


def _fill_derived_columns(df: DataFrame) -> DataFrame:
    should_derive = {
        name: F.col("header").bitwiseAND(_COLUMN_BITS[name]) == 0
        for name in _DERIVED_COLUMNS
    }
    should_derive |= {name: F.col(f"{name}s") == 0 for name in YEAR_COLUMNS.values()}
    should_derive["received_month"] |= should_derive["received_year"]

    def fill_column(name: str) -> Column:
        # CSV cannot distinguish null from an empty string, and a normalized name is never null.
        saved_col = null_to_empty(name) if name in _NORMALIZED_COLUMNS else F.col(name)
        return F.when(should_derive[name], derived_column(name)).otherwise(saved_col)

    with_date_df = df.withColumn("primary_date", fill_column("primary_date"))
    return with_date_df.withColumns(
        {name: fill_column(name) for name in _DERIVED_COLUMNS - {"primary_date"}}
    )
