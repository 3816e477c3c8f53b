"""Tests for text containing invalid UTF-8. The inputs are synthetic and deliberately corrupted."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, generate_text
from tests.support import tuples
from visadocket.llm import queries, warc
from visadocket.llm.exact_dedup import find_exact_duplicates
from visadocket.llm.jaccard_join import JaccardJoin

LATIN_1 = b"caf\xe9 " + generate_text(0, 60).encode()
INVALID_UTF8_ROWS = [
    (1, LATIN_1),
    (2, LATIN_1 + b" \xff"),
    (3, b"cut off \xe2\x82"),
    (4, b"\x80"),
]


def make_raw_documents_df(spark, rows):
    raw_df = spark.createDataFrame(rows, "doc_id long, text binary").coalesce(1)
    return raw_df.withColumn("text", F.col("text").cast("string"))


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return the paths of a corpus with invalid UTF-8 and a copy that uses replacement characters."""
    corrupt_dir, sanitized_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("damaged", "mended")
    )
    sanitized_rows = [
        (key, text.decode(errors="replace")) for key, text in INVALID_UTF8_ROWS
    ]
    labels_df = spark.createDataFrame(
        [(key, key % 2) for key, _ in INVALID_UTF8_ROWS], ["doc_id", "quality"]
    )
    make_raw_documents_df(spark, INVALID_UTF8_ROWS).write.parquet(
        f"{corrupt_dir}/documents.parquet"
    )
    make_documents_df(spark, sanitized_rows, 1).write.parquet(
        f"{sanitized_dir}/documents.parquet"
    )
    for corpus_dir in (corrupt_dir, sanitized_dir):
        labels_df.coalesce(1).write.parquet(f"{corpus_dir}/labels.parquet")
    return corrupt_dir, sanitized_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.near_copies,
        queries.piece_round_trip,
        queries.stored_token_ids,
        queries.quality_scores,
        queries.token_counts,
    ],
)
def test_invalid_bytes_are_treated_as_replacement_characters(spark, folders, query):
    actual, expected = (tuples(query(spark, corpus_dir)) for corpus_dir in folders)
    assert len(actual) == len(INVALID_UTF8_ROWS)
    assert actual == expected


def test_drop_near_duplicates_preserves_original_bytes(spark):
    deduped_df = JaccardJoin().drop_near_duplicates(
        make_raw_documents_df(spark, [INVALID_UTF8_ROWS[0], *INVALID_UTF8_ROWS])
    )
    assert tuples(deduped_df, "doc_id", "binary(text)") == [
        INVALID_UTF8_ROWS[0],
        *INVALID_UTF8_ROWS[2:],
    ]


def test_texts_with_different_invalid_bytes_are_not_exact_duplicates(spark):
    docs_df = make_raw_documents_df(
        spark, [(1, b"a\xfe"), (2, b"a\xff"), (3, b"a\xff")]
    )
    assert tuples(find_exact_duplicates(docs_df), "doc_id", "keep_id") == [
        (1, 1),
        (2, 3),
        (3, 3),
    ]


def test_warc_round_trip_preserves_payload_and_url_bytes(spark, tmp_path):
    pages_df = make_raw_documents_df(spark, [(1, b"/caf\xe9")]).selectExpr(
        "doc_id AS page_id", "text AS url", "text AS html"
    )
    warc.write_archives(pages_df, str(tmp_path))
    records_df = warc.read_archives(spark, str(tmp_path))
    assert tuples(records_df, "url", "payload") == [("/caf%E9", b"/caf\xe9")]
