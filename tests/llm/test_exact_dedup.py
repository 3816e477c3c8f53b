"""Tests for exact deduplication against a simple group-by-text reference."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import (
    assert_matches_sql,
    override_broadcast_limit,
    sort_rows,
    get_physical_plan,
    tuples,
)
from visadocket.llm import exact_dedup, queries

LONG_TEXT = "x" * 3_000_000
ROWS = [
    *enumerate(
        2 * EDGE_CASE_TEXTS
        + ["hot"] * 40
        + ["Hot", "hot ", LONG_TEXT + "a", LONG_TEXT + "b", LONG_TEXT + "a"]
    ),
    *[(None, "hot"), (None, "no id"), (100, "twice"), (100, "twice"), (100, "other")],
]


def get_duplicate_ids(text):
    return [doc_id for doc_id, other_text in ROWS if (other_text or "") == (text or "")]


def get_expected_keep_id(text):
    return max(
        (doc_id for doc_id in get_duplicate_ids(text) if doc_id is not None),
        default=None,
    )


@pytest.mark.parametrize(("limit", "filter_words"), [(10**6, 2**20), (0, 1)])
def test_assigns_every_row_to_its_duplicate_group(spark, limit, filter_words):
    with override_broadcast_limit(spark, limit):
        groups = exact_dedup.find_exact_duplicates(
            make_documents_df(spark, ROWS), filter_words=filter_words
        )
        assert tuples(groups) == sort_rows(
            (
                doc_id,
                get_expected_keep_id(text),
                len(get_duplicate_ids(text)),
                doc_id == get_expected_keep_id(text),
            )
            for doc_id, text in ROWS
        )


def test_keeps_one_row_per_text_with_all_columns(spark):
    docs = make_documents_df(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = {
        (doc_id, text, "digest")
        for doc_id, text in ROWS
        if doc_id == get_expected_keep_id(text)
    }
    assert tuples(deduped_df, "doc_id", "text", "digest") == sort_rows(expected)
    assert re.search("WindowGroupLimit .*Partial", get_physical_plan(deduped_df))


def test_only_candidate_duplicates_are_fully_hashed(spark):
    rows = enumerate(["alone", "ab1", "cd1", "ef1", "ef2"])
    hashed_df = exact_dedup._with_digests(
        make_documents_df(spark, rows), F.col("text"), 2, 2**20
    )
    assert tuples(hashed_df.where("digest IS NOT NULL"), "row") == [("ef1",), ("ef2",)]


def test_empty_input_returns_no_groups(spark):
    assert exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_dir):
    groups = queries.exact_copies(spark, sample_dir)
    assert_matches_sql(groups, sample_dir, queries.EXACT_COPIES_SQL)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(groups))
