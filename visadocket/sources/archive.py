"""Extract a table with one file per row, such as a download archive, into a directory."""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from visadocket.sources.filesystem import FileSystem
from visadocket.sources.shared_files import published_file


def unpack_files(
    archive: DataFrame, output_dir: str, name: Column, content: Column
) -> None:
    """Write one file per row from the executors.

    Each file is written under a hidden name and then renamed, so failed or retried tasks never
    expose a partial file.

    Args:
        archive: DataFrame with one row per file.
        output_dir: Destination directory.
        name: Column containing the file path relative to ``output_dir``.
        content: Column containing the file's bytes, or text to encode as UTF-8.
    """
    fs = FileSystem(archive.sparkSession, output_dir)
    fs.make_folder(output_dir)
    uri = fs.uri(output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, file_content in zip(*batch.columns):
                with published_file(f"{uri}/{quote(file_name.as_py())}") as stream:
                    stream.write(file_content.as_buffer())
            yield batch.select(["name"])

    files = archive.select(name.alias("name"), content.cast("binary").alias("content"))
    files.mapInArrow(write_files, "name string").write.save(
        format="noop", mode="append"
    )
