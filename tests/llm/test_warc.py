"""Tests for WARC round trips and third-party archives. All pages and records are synthetic."""

import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    override_broadcast_limit,
    fail_first_task_attempt,
    sort_rows,
    tuples,
)
from visadocket.llm import queries, warc_format
from visadocket.llm.warc import RecordLayout, read_archives, write_archives

CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        3
    )
    return with_conflicting_columns(df)


def segment(origin_id, number, block, total_length=None):
    headers = {
        "WARC-Type": "response" if number == 1 else "continuation",
        "WARC-Record-ID": origin_id if number == 1 else f"{origin_id}-{number}",
        "WARC-Segment-Origin-ID": None if number == 1 else origin_id,
        "WARC-Segment-Number": number,
        "WARC-Segment-Total-Length": total_length,
    }
    return warc_format.format_record(headers, block)


@settings(deadline=None, database=None)
@given(st.binary(max_size=200), st.integers(1, 40))
def test_payload_round_trips_through_chunking_and_framing(payload, chunk_bytes):
    record = warc_format.format_record(
        {}, warc_format.format_chunked_response(payload, chunk_bytes)
    )
    blocks = [block for _, block in warc_format.parse_records(io.BytesIO(2 * record))]
    assert list(map(warc_format.response_payload, blocks)) == [payload, payload]


@pytest.mark.parametrize(
    ("block", "payload"),
    [
        (
            CHUNKED_HTTP_HEADER
            + b"A;name=value\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n",
            b"0123456789",
        ),
        (b"HTTP/1.0 200 OK\n\n3\r\nabc", b"3\r\nabc"),
        (b"not HTTP", b"not HTTP"),
        (CHUNKED_HTTP_HEADER + b"5\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_HTTP_HEADER + b"3\r\nabc\r\n", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_transfer_framing(block, payload):
    assert warc_format.response_payload(block) == payload


@pytest.mark.parametrize("limit", [0, 10**6])
def test_edge_case_pages_round_trip_through_segments_and_revisits(
    spark, tmp_path, limit
):
    large = "é" * 500
    small = "x" * 999
    huge = generate_text(0, 100_000)
    injected_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n"
    rows = [(n, f"http://a.example/{n}", large) for n in [None, *range(30), 29, 3]]
    rows += [
        (40, None, None),
        (41, "", ""),
        (42, "http://é.example/\r\nPage-ID: 1", injected_record),
    ]
    rows += [(43, "u", small), (44, "u", small), (45, "u", huge)]
    archive_dir = tmp_path / "100% sure é"
    with override_broadcast_limit(spark, limit):
        write_archives(
            fail_first_task_attempt(make_pages_df(spark, rows)),
            str(archive_dir),
            layout=RecordLayout(77, 301),
        )
        records_df = read_archives(spark, str(archive_dir))
        actual = tuples(
            records_df, "page_id", "record_type", "refers_to", "payload", "problem"
        )

    def make_expected_row(page_id, _, html):
        type_and_ref = (
            ("revisit", 29) if html == large and page_id != 29 else ("response", None)
        )
        return page_id, *type_and_ref, (html or "").encode(), None

    assert actual == sort_rows(make_expected_row(*row) for row in rows)
    stored_records = [
        r
        for path in archive_dir.glob("*.gz")
        for r in warc_format.parse_records(gzip.open(path))
    ]
    assert max(len(block) for _, block in stored_records) == 301


def test_segments_are_reassembled_across_files_and_corruption_is_reported(
    spark, tmp_path
):
    block = CHUNKED_HTTP_HEADER + b"4\r\n\xff\x00\xc3\xa9\r\n0\r\n\r\n"
    first = block[:-10]
    second = block[-10:-8]
    third = block[-8:]
    size = len(block)
    folded_header_record = (
        b"WARC/1.0\r\nWARC-Type:\r\n response\r\nWARC-Record-ID: plain\r\n"
    )
    folded_header_record += b"Content-Length: 2\r\n\r\nhi"
    files = {
        "a.warc": [
            segment("ok", 3, third, size),
            segment("gap", 3, third, size),
            folded_header_record,
        ],
        "b.warc.gz": [
            *(segment(name, 1, first) for name in ("ok", "gap", "open", "short")),
            *(segment(name, 2, second) for name in ("ok", "ok", "open")),
            segment("short", 2, second, size),
            segment("headless", 2, second, size),
            warc_format.format_record({"WARC-Type": "request"}, b"GET /"),
            warc_format.format_record(
                {"WARC-Type": "revisit", "WARC-Record-ID": "lost"}, b""
            ),
            warc_format.format_record(
                {"WARC-Type": "response", "WARC-Record-ID": "bad"}, first
            ),
            segment("cut", 1, first)[:-20],
        ],
    }
    for name, records in files.items():
        encode = gzip.compress if name.endswith(".gz") else bytes
        (tmp_path / name).write_bytes(b"".join(map(encode, records)))
    assert tuples(
        read_archives(spark, str(tmp_path)), "record_id", "payload", "problem"
    ) == [
        (None, None, "unreadable archive"),
        ("bad", None, "broken framing"),
        ("gap", None, "missing segment"),
        ("headless", None, "missing segment"),
        ("lost", None, None),
        ("ok", b"\xff\x00\xc3\xa9", None),
        ("open", None, "missing segment"),
        ("plain", b"hi", None),
        ("short", None, "wrong total length"),
    ]


def test_segments_without_ids_are_not_merged_and_revisits_inherit_errors(
    spark, tmp_path
):
    revisit = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": "again",
        "WARC-Refers-To": "open",
    }
    continuation = {
        "WARC-Type": "continuation",
        "WARC-Segment-Number": 2,
        "WARC-Segment-Total-Length": 2,
    }
    records = [
        warc_format.format_record(
            {"WARC-Type": "response", "WARC-Segment-Number": 1}, b"a"
        ),
        warc_format.format_record(continuation, b"b"),
        warc_format.format_record(revisit, b""),
        segment("open", 1, b"c"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    actual = tuples(
        read_archives(spark, str(tmp_path)), "record_id", "payload", "problem"
    )
    assert actual == [
        (record_id, None, "missing segment")
        for record_id in (None, None, "again", "open")
    ]


@pytest.mark.parametrize("limit", [0, 10**6])
def test_duplicate_segmented_records_keep_their_source_archive(spark, tmp_path, limit):
    for name in "ab":
        record = segment("hot", 1, b"h") + segment("hot", 2, b"i", 2)
        (tmp_path / f"{name}.warc").write_bytes(50 * record)
    with override_broadcast_limit(spark, limit):
        actual = tuples(
            read_archives(spark, str(tmp_path)), "right(archive, 6)", "payload"
        )
    assert actual == [("a.warc", b"hi")] * 50 + [("b.warc", b"hi")] * 50


def test_out_of_range_header_values_do_not_fail_the_job(spark, tmp_path):
    # Synthetic corruption: lengths too large to fit in memory and a segment number that overflows 64 bits.
    invalid_headers = [f"Content-Length: {10**15}", f"Content-Length: {10**30}"]
    invalid_headers.append(f"WARC-Segment-Number: {10**30}\r\nContent-Length: 2")
    valid_record = warc_format.format_record({"WARC-Type": "response"}, b"hi")
    for i, header in enumerate(invalid_headers):
        corrupt_record = (
            f"WARC/1.1\r\nWARC-Type: response\r\n{header}\r\n\r\nhi".encode()
        )
        (tmp_path / f"{i}.warc").write_bytes(valid_record + corrupt_record)
    actual = tuples(read_archives(spark, str(tmp_path)), "payload", "problem")
    assert actual == [(None, "unreadable archive")] * 3 + [(b"hi", None)] * 3


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).isEmpty()


def test_sample_pages_match_reference_sql(spark, tiny_dir):
    archived_df = queries.archived_pages(spark, tiny_dir)
    assert_matches_sql(archived_df, tiny_dir, queries.ARCHIVED_PAGES_SQL)
