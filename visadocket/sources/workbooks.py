"""Read .xlsx files with differing layouts into a single DataFrame of raw string values.

Spark lists the files, distributes them across tasks and reads their bytes. Workbooks are not
splittable, but the format limits a sheet to about a million rows, which bounds the work per task.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, islice
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from visadocket.schema import FILING_TYPES
from visadocket.sources.archive import unpack_files
from visadocket.sources.xlsx import DECODING_ERRORS, FirstSheet
from visadocket.workspace import create_temp_dir

# Downloads are named <release_id>_<workbook_id>.xlsx, so the file name alone determines their order.
_DOWNLOAD_PATTERN = r"/(-?\d+)_(-?\d+)\.xlsx\z"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_HEADERS = [name.upper() for name in FILING_TYPES]
_ROWS_PER_BATCH = 10_000

_SUMMARY_FIELDS = {
    "status": pa.string(),
    "reason": pa.string(),
    "headers": pa.list_(pa.string()),
    "data_rows": pa.int64(),
}
_ROW_FIELDS = {"sheet_row": pa.int32(), **dict.fromkeys(FILING_TYPES, pa.string())}


def unpack_downloads(archive_df: DataFrame, output_dir: str, *subdirs: Column) -> None:
    """Write the files of a workbook archive under their download names.

    ``subdirs`` specify optional subdirectories. An empty download is written as a single space so
    that it is rejected with a reason instead of being silently skipped.
    """
    file_name = F.format_string("%d_%d.xlsx", "release_id", "workbook_id")
    content = F.when(F.length("file_bytes") > 0, F.col("file_bytes")).otherwise(
        F.lit(b" ")
    )
    unpack_files(archive_df, output_dir, F.concat_ws("/", *subdirs, file_name), content)


def workbook_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Recursively load the ``path`` and ``content`` of each .xlsx file, in batch or streaming mode.

    Spark's file sources skip zero-byte files.
    """
    files_df = reader.load(
        path,
        "binaryFile",
        _FILE_SCHEMA,
        pathGlobFilter="*.xlsx",
        recursiveFileLookup=True,
    )
    return files_df.select("path", "content")


def downloaded_files(
    reader: DataFrameReader | DataStreamReader, input_dir: str
) -> DataFrame:
    """Load workbooks with IDs parsed from ``<release_id>_<workbook_id>.xlsx`` (null if no match)."""
    id_columns = {
        name: F.regexp_extract("path", _DOWNLOAD_PATTERN, group).try_cast("bigint")
        for group, name in enumerate(("release_id", "workbook_id"), start=1)
    }
    return workbook_files(reader, input_dir).withColumns(id_columns)


def read_archived_files(archive_df: DataFrame) -> DataFrame:
    """Unpack a workbook archive into a shared temporary directory and load the files from there."""
    temp_dir = create_temp_dir(archive_df.sparkSession, "downloads")
    unpack_downloads(archive_df, temp_dir)
    return downloaded_files(archive_df.sparkSession.read, temp_dir)


def read_tagged_files(
    spark: SparkSession, sources: Sequence[tuple[str, str]]
) -> DataFrame:
    """Load arbitrarily named workbooks from (source tag, path) pairs, given oldest first.

    Each path is a file, directory or glob. The source's index is used as ``release_id`` and the
    file path as ``workbook_id``. Zero-byte files are included so they are rejected with a reason.
    """

    def read_source(release_id: int, tag: str, path: str) -> DataFrame:
        files_df = workbook_files(spark.read, path)
        if not (uris := files_df.inputFiles()):
            raise FileNotFoundError(f"Source {tag} has no .xlsx file: {path}")
        all_paths = pa.table(
            {"path": [unquote(uri).replace(":///", ":/") for uri in uris]}
        )
        empty_files_df = spark.createDataFrame(all_paths).subtract(
            files_df.select("path")
        )
        return files_df.union(
            empty_files_df.withColumn("content", F.lit(b""))
        ).withColumns(
            {
                "release_id": F.lit(release_id),
                "workbook_id": F.col("path"),
                "source_tag": F.lit(tag),
            }
        )

    return reduce(
        DataFrame.union, (read_source(i, *source) for i, source in enumerate(sources))
    )


def decoding_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for small, balanced partitions, as decoding takes about a second per MB."""
    return {
        "spark.sql.files.openCostInBytes": str(4 * 1024),
        "spark.sql.files.maxPartitionBytes": str(16 * 2**20),
        "spark.sql.files.minPartitionNum": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }


def decode_workbooks(files_df: DataFrame, with_rows: bool = True) -> DataFrame:
    """Decode the ``content`` of each file into one summary record and its sheet rows.

    The other columns of ``files_df`` are copied to every record. Use :func:`sheet_rows`,
    :func:`rejected_workbooks` and :func:`audit_headers` to filter the result. The last two need
    only the summaries, so ``with_rows=False`` can be used to count rows without emitting them.
    """
    metadata_schema = to_arrow_schema(files_df.drop("content").schema)
    schema = pa.schema(
        [*metadata_schema, *_SUMMARY_FIELDS.items(), *_ROW_FIELDS.items()]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                (file,) = batch.slice(index, 1).to_pylist()
                try:
                    yield from _decode_file(file, schema, with_rows)
                except DECODING_ERRORS as error:
                    reason = f"{type(error).__name__}: {error}"
                    yield _record_batch(
                        file, schema, status=["unreadable"], reason=[reason]
                    )

    return files_df.mapInArrow(decode, from_arrow_schema(schema))


def sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the rows of accepted workbooks: ``sheet_row`` and the 38 filing columns as raw text."""
    return decoded_df.where(F.isnull("status")).drop(*_SUMMARY_FIELDS)


def rejected_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return the files rejected as unreadable or for duplicate headers, with the reason."""
    return decoded_df.where(F.col("status") != "ok").drop(
        "headers", "data_rows", *_ROW_FIELDS
    )


def audit_headers(decoded_df: DataFrame) -> DataFrame:
    """Report each file's status, row count, and missing and extra columns."""
    expected = F.lit(_HEADERS)
    return (
        decoded_df.where(F.isnotnull("status"))
        .withColumn(
            "missing_columns", F.sort_array(F.array_except(expected, "headers"))
        )
        .withColumn("extra_columns", F.sort_array(F.array_except("headers", expected)))
        .drop("reason", "headers", *_ROW_FIELDS)
    )


def _decode_file(
    file: dict[str, Any], schema: pa.Schema, with_rows: bool
) -> list[pa.RecordBatch]:
    """Decode one file, buffering all records because a later error rejects the entire file."""
    sheet = FirstSheet(file["content"])
    rows = sheet.rows()
    first_row = dict(islice(rows, 1))
    header_cells = first_row.pop(1, {})
    data_rows = chain(first_row.items(), rows)

    headers = {
        column: (sheet.text(cell) or "").strip().upper()
        for column, cell in header_cells.items()
    }
    header_counts = Counter(filter(None, headers.values()))
    summary = {"status": ["ok"], "headers": [list(header_counts)]}
    if duplicates := ", ".join(
        header for header in _HEADERS if header_counts[header] > 1
    ):
        summary |= {
            "status": ["clash"],
            "reason": [f"More than one header names {duplicates}"],
        }
    if duplicates or not with_rows:
        return [
            _record_batch(
                file, schema, data_rows=[sum(1 for _ in data_rows)], **summary
            )
        ]

    column_indexes = {
        header.lower(): column
        for column, header in headers.items()
        if header in _HEADERS
    }
    records = (
        [
            row_number,
            *[
                sheet.text(cells[i]) if i in cells else None
                for i in column_indexes.values()
            ],
        ]
        for row_number, cells in data_rows
    )
    batches = []
    while chunk := list(islice(records, _ROWS_PER_BATCH)):
        columns = dict(zip(["sheet_row", *column_indexes], zip(*chunk)))
        batches.append(_record_batch(file, schema, **columns))
    return [
        _record_batch(file, schema, data_rows=[sum(map(len, batches))], **summary),
        *batches,
    ]


def _record_batch(
    file: dict[str, Any], schema: pa.Schema, **columns: Sequence
) -> pa.RecordBatch:
    """Build a batch from ``columns``, with file metadata on every row and other fields null."""
    row_count = len(next(iter(columns.values())))
    column_values = {
        name: [value] * row_count for name, value in file.items()
    } | columns
    arrays = [
        column_values.get(field.name) or pa.nulls(row_count, field.type)
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
