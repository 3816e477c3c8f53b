"""Append incoming sheet rows and workbook files to history tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from visadocket.operators.conform import conform, tag_sources
from visadocket.schema import (
    CLEAN_TYPES,
    FILING_TYPES,
    HELPER_TYPES,
    ID,
    ORIGIN_TYPES,
    TEXT,
    to_ddl,
)
from visadocket.sources import workbooks
from visadocket.sources.filesystem import FileSystem
from visadocket.streaming.job import StreamJob
from visadocket.workspace import computed_once


class _AppendJob(StreamJob):
    """Base class for jobs that overwrite one partition per micro-batch, so replays are idempotent."""

    def _write(self, table: str, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(f"{self.folder}/{table}/batch={batch_id}", mode="overwrite")

    def _read(self, table: str, types: dict[str, str]) -> DataFrame:
        FileSystem(self.spark, self.folder).make_folder(f"{self.folder}/{table}")
        return (
            self.spark.read.schema(to_ddl(types))
            .parquet(f"{self.folder}/{table}")
            .drop("batch")
        )


class RowHistory(_AppendJob):
    """Casts release rows and appends every version of every case, deduplicating on ``row_id``.

    The streaming state holds only the row IDs seen so far. ``read_releases`` is called for every
    micro-batch, so rows from a release added while the job is running still get their source tag.
    """

    TYPES = {**ORIGIN_TYPES, **CLEAN_TYPES}

    def __init__(
        self, spark: SparkSession, folder: str, read_releases: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, folder)
        self._read_releases = read_releases

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.dropDuplicates(["row_id"]).writeStream.foreachBatch(
            self.append
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of new rows."""
        conformed_df = conform(tag_sources(batch_df, self._read_releases()))
        self._write("table", conformed_df.select(*self.TYPES), batch_id)

    def result(self) -> DataFrame:
        return self._read("table", self.TYPES)


class WorkbookIngest(_AppendJob):
    """Appends the typed rows of downloaded workbooks and records rejected files in a separate table.

    Each file is decoded once for both tables.
    """

    _ORIGIN = {"workbook_id": ID, "sheet_row": "int", "release_id": ID}
    TYPES = {**_ORIGIN, **FILING_TYPES, **HELPER_TYPES, "path": TEXT}
    REJECTED_TYPES = {"workbook_id": ID, "path": TEXT, "status": TEXT, "reason": TEXT}

    def settings(self) -> dict[str, str]:
        return super().settings() | workbooks.decoding_settings(self.spark)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return workbooks.decode_workbooks(stream_df).writeStream.foreachBatch(
            self.append
        )

    def append(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of decoded workbooks."""
        with computed_once(decoded_df):
            self._write("rejected", workbooks.rejected_workbooks(decoded_df), batch_id)
            self._write("table", conform(workbooks.sheet_rows(decoded_df)), batch_id)

    def result(self) -> DataFrame:
        return self._read("table", self.TYPES)

    def rejected(self) -> DataFrame:
        """Return the rejected files and their rejection reasons."""
        return self._read("rejected", self.REJECTED_TYPES)
