"""Write web pages to WARC archives and read them back as complete payloads.

A large response is stored as a first segment plus continuation records, which may be in different
files. The reader groups segments by origin id, sorts them by segment number and validates them
against the declared total length. HTTP chunked encoding is decoded only after reassembly, since a
chunk may span two segments.
"""

import gzip
import io
import itertools
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from visadocket.functions.text import null_to_empty
from visadocket.llm import warc_format
from visadocket.llm.tasks import SLICE_BYTES, slice_by_bytes
from visadocket.operators.joins import Lookup
from visadocket.sources.filesystem import FileSystem
from visadocket.sources.shared_files import list_files, open_file, published_file
from visadocket.workspace import materialize

MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 31

# WARC headers extracted by the reader, keyed by column name.
_TEXT_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to_id": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_HEADERS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_SCAN_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_TEXT_HEADERS, "archive", "problem"], pa.string()),
        **dict.fromkeys(_NUMBER_HEADERS, pa.int64()),
        **dict.fromkeys(["block", "payload"], pa.binary()),
    }
)
_METADATA_COLUMNS = (
    "page_id url captured_at record_type record_id refers_to_id archive".split()
)


@dataclass(frozen=True)
class RecordLayout:
    """Response framing options. ``segment_bytes`` is the maximum block size of a single record."""

    chunk_bytes: int = 8 * 2**10
    segment_bytes: int = 32 * 2**10
    gzip_level: int = 1


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    layout: RecordLayout = RecordLayout(),
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, one archive per task.

    The payload is the UTF-8 HTML, or empty if ``html`` is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written as the response and
    the rest as revisit records. Duplicate rows are each written with the same record id. A null URL
    becomes ``about:blank``, and bytes not allowed in a URI are percent-encoded. Invalid UTF-8 in
    the payload is preserved. Other columns are ignored.

    Raises:
        FileExistsError: If ``folder`` is not empty.
    """
    fs = FileSystem(pages.sparkSession, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    uri = fs.uri(folder)
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["payload"])
        )
        if (first := next(sub_batches, None)) is None:
            return
        archive = f"{uri}/{TaskContext.get().partitionId():06d}.warc.gz"
        with published_file(archive) as stream:
            for sub_batch in itertools.chain([first], sub_batches):
                for capture in sub_batch.to_pylist():
                    for record in _serialize_capture(capture, date, layout):
                        stream.write(
                            zlib.compress(record, layout.gzip_level, _GZIP_WINDOW)
                        )
        yield pa.record_batch({"archive": [archive]})

    archives = _build_captures(pages, min_revisit_bytes).mapInArrow(
        write_partition, "archive string"
    )
    archives.write.save(format="noop", mode="append")


def read_archives(
    spark: SparkSession, folder: str, payload_exprs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc`` and ``.warc.gz`` files.

    The columns are ``page_id``, ``url``, ``captured_at``, ``record_type``, ``record_id``,
    ``refers_to_id``, ``archive``, ``problem``, ``payload`` and ``refers_to``. A revisit inherits
    ``payload`` and ``problem`` from the original response and has its page id as ``refers_to``;
    these are null if the response is not in the folder. Duplicate records yield one row per copy.

    Corrupt input never fails the job. It produces a row with a null payload and ``problem`` set to
    'missing segment', 'wrong total length', 'broken framing' or, when the rest of a file cannot be
    parsed, 'unreadable archive'.

    Args:
        spark: The Spark session.
        folder: The folder to search recursively for archives.
        payload_exprs: Expressions over ``payload`` to return in its place. They are evaluated
            during the scan, so only their results are materialized and joined.
    """
    exprs = payload_exprs or {"payload": F.col("payload")}
    payload_cols = [expr.alias(name) for name, expr in exprs.items()]
    paths = list_files(spark, folder, "*.{warc,warc.gz}")
    scanned = paths.mapInArrow(_scan, from_arrow_schema(_SCAN_SCHEMA))
    other_cols = [name for name in scanned.columns if name != "payload"]
    records = materialize(scanned.select(*other_cols, *payload_cols), "warc-records")

    is_unsegmented = F.col("segment").isNull()
    segments = records.where(~is_unsegmented).withColumn(
        "origin", F.coalesce("origin_id", "record_id")
    )
    blocks = _reassemble_segments(segments).withColumnRenamed("block", "payload")
    decoded = blocks.mapInArrow(_extract_payloads, blocks.schema.toNullable())
    reassembled = _expand_duplicate_records(
        decoded.select(*_METADATA_COLUMNS, "problem", *payload_cols, "copies"), segments
    )
    unsegmented = records.where(is_unsegmented).select(reassembled.columns)
    return _resolve_revisits(unsegmented.union(reassembled), [*exprs, "problem"])


def _expand_duplicate_records(decoded: DataFrame, segments: DataFrame) -> DataFrame:
    """Expand records with multiple ``copies`` to one row per first segment, with its metadata."""
    records = materialize(decoded, "warc-joined")
    is_duplicate = F.col("copies") > 1
    unique = records.where(~is_duplicate).drop("copies")
    duplicates = records.where(is_duplicate).withColumn("origin", F.col("record_id"))
    contents = Lookup(duplicates.drop("copies", *_METADATA_COLUMNS))
    if contents.is_empty:
        return unique
    first_segments = segments.where(F.col("segment") == 1).select(
        "origin", *_METADATA_COLUMNS
    )
    return unique.unionByName(contents.join(first_segments, ["origin"]).drop("origin"))


def _resolve_revisits(records: DataFrame, inherited_cols: Iterable[str]) -> DataFrame:
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    referenced_ids = revisits.select(
        F.col("refers_to_id").alias("record_id")
    ).distinct()
    originals = (
        Lookup(referenced_ids)
        .join(non_revisits, ["record_id"])
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(
            F.max(F.struct(F.col("page_id").alias("refers_to"), *inherited_cols)).alias(
                "original"
            )
        )
        .select("refers_to_id", "original.*")
    )
    resolved = Lookup(originals).join(
        revisits.drop(*inherited_cols), ["refers_to_id"], "left"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``identity`` hash and, for duplicate payloads, that of the ``original``."""
    url = F.col("url").cast("binary")
    payload = null_to_empty("html").cast("binary").alias("payload")
    captures = (
        pages.select("page_id", url, payload)
        .withColumn("digest", F.sha1("payload"))
        .withColumn("identity", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "identity")).alias("last"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .select("digest", F.col("last.identity").alias("original"))
    )
    return Lookup(originals).join(captures, ["digest"], "left")


def _serialize_capture(
    capture: dict, date: str, layout: RecordLayout
) -> Iterator[bytes]:
    """Serialize a capture as a revisit, a single response or the segments of a large response."""
    record_id = uuid.UUID(capture["identity"], version=3)
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"] or "about:blank", string.punctuation),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{capture['digest']}",
        "Page-ID": capture["page_id"],
    }
    if capture["original"] not in (None, capture["identity"]):
        original_id = f"<{uuid.UUID(capture['original'], version=3).urn}>"
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        yield warc_format.format_record(
            {**headers, "WARC-Type": "revisit", **revisit_headers}, b""
        )
        return

    headers["Content-Type"] = "application/http; msgtype=response"
    block = warc_format.format_chunked_response(capture["payload"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{uuid.uuid3(record_id, str(segment_number)).urn}>",
                **common_headers,
                "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        headers["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield warc_format.format_record(
            headers, block[offset : offset + layout.segment_bytes]
        )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in itertools.chain.from_iterable(
        batch["uri"].to_pylist() for batch in batches
    ):
        for row in _read_archive_records(uri):
            rows.append(row)
            buffered_bytes += len(row.get("block") or row.get("payload") or b"") + len(
                uri
            )
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _read_archive_records(uri: str) -> Iterator[dict]:
    """Stream the records of one archive."""
    with open_file(uri) as file:
        raw = io.BufferedReader(file, SLICE_BYTES)
        stream = gzip.open(raw) if file.read_at(2, 0) == _GZIP_MAGIC else raw
        file.seek(0)
        try:
            for headers, block in warc_format.parse_records(io.BufferedReader(stream)):
                if headers.get("warc-type") in ("response", "revisit", "continuation"):
                    row = {
                        column: headers.get(name)
                        for column, name in _TEXT_HEADERS.items()
                    }
                    row |= {
                        column: warc_format.parse_header_number(headers[name])
                        for column, name in _NUMBER_HEADERS.items()
                        if name in headers
                    }
                    yield {**row, **_parse_record_content(row, block), "archive": uri}
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
            yield {"archive": uri, "problem": "unreadable archive"}


def _parse_record_content(record: dict, block: bytes) -> dict:
    """Decode an unsegmented record, or keep a segment's block if it has an id for reassembly."""
    if "segment" not in record:
        return _decode_block(record, block)
    if record["origin_id"] or record["record_id"]:
        return {"block": block}
    return {"segment": None, "problem": "missing segment"}


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble the block of each segmented record, ignoring duplicate segments."""
    is_first = F.col("segment") == 1
    # Casting to string preserves the bytes, and allows comparison by value and a single array_join.
    part = F.struct("segment", F.col("block").cast("string").alias("bytes"))
    grouped = segments.groupBy("origin").agg(
        F.array_sort(F.collect_set(part)).alias("parts"),
        F.max(F.when(is_first, F.struct(*_METADATA_COLUMNS))).alias("first"),
        F.count_if(is_first).alias("copies"),
        F.max("total_length").alias("total_length"),
    )
    block = F.array_join("parts.bytes", "").cast("binary")
    in_sequence = F.col("parts.segment") == F.sequence(
        F.lit(1).cast("long"), F.size("parts")
    )
    problem = F.when(
        ~in_sequence | F.col("total_length").isNull(), "missing segment"
    ).when(F.length(block) != F.col("total_length"), "wrong total length")
    return (
        grouped.withColumns({"block": block, "problem": problem})
        .select("first.*", "origin", "copies", "block", "problem")
        .withColumn("record_id", F.col("origin"))
        .drop("origin")
    )


def _extract_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the raw block in the ``payload`` column with its decoded payload."""
    for batch in batches:
        schema = pa.schema([field.with_nullable(True) for field in batch.schema])
        for rows in slice_by_bytes(batch["payload"]):
            decoded = [
                row | _decode_block(row, row["payload"])
                for row in batch[rows].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(decoded, schema)


def _decode_block(record: dict, block: bytes) -> dict:
    """Decode a record's complete block into its ``payload`` and ``problem`` fields."""
    if record["record_type"] != "response" or record.get("problem"):
        return {"payload": None, "problem": record.get("problem")}
    payload = warc_format.response_payload(block)
    return {
        "payload": payload,
        "problem": "broken framing" if payload is None else None,
    }
