"""Streaming file sources for release rows and workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from visadocket.schema import to_ddl
from visadocket.sources.tables import TABLE_TYPES
from visadocket.sources.workbooks import downloaded_files

# Maximum input size per micro-batch when processing a backlog. This also bounds the number of
# duplicates of a redelivered row that a single task has to drop.
MAX_BATCH_BYTES = 16 * 2**30

# By default Spark ignores files over a week older than the newest, which can skip copied downloads.
_UNLIMITED_FILE_AGE = "36500d"


def release_row_stream(
    spark: SparkSession, folder: str, batch_files: int = 0
) -> DataFrame:
    """Stream release rows from Parquet files in ``folder`` and its subdirectories.

    A positive ``batch_files`` limits each micro-batch by file count instead of total size.
    """
    return (
        _create_stream_reader(spark, batch_files)
        .schema(to_ddl(TABLE_TYPES["release_rows"]))
        .parquet(folder)
    )


def workbook_stream(
    spark: SparkSession, folder: str, batch_files: int = 0
) -> DataFrame:
    """Stream downloaded workbooks from ``folder`` and its subdirectories."""
    return downloaded_files(_create_stream_reader(spark, batch_files), folder)


def _create_stream_reader(spark: SparkSession, batch_files: int) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    if batch_files:
        return reader.option("maxFilesPerTrigger", batch_files)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
