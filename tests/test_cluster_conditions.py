"""Tests that results are correct after mid-task failures and with broadcast joins disabled."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    override_broadcast_limit,
    fail_first_task_attempt,
    tuples,
)
from visadocket.analytics.history import summarize_status_transitions
from visadocket.jobs.clean import clean_release_rows
from visadocket.operators.conform import cast_cells
from visadocket.plans.catalog import named_queries
from visadocket.plans.duckdb_sql import query_sql
from visadocket.schema import STORED_TYPES
from visadocket.session import JOB_SETTINGS, use_job_settings
from visadocket.sources.archive import unpack_files
from visadocket.sources.filesystem import FileSystem
from visadocket.sources.keyed_table import KeyedTable
from visadocket.sources.tables import read_table


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(
    spark, awkward_dir, tmp_path
):
    stored_df = read_table(spark, awkward_dir, "stored_filings")
    table = KeyedTable(spark, str(tmp_path), STORED_TYPES, ["case_number"])
    table.commit(
        0,
        fail_first_task_attempt(stored_df).withColumn(
            "merge_action", F.lit("inserted")
        ),
    )
    assert_matches_sql(table.read(), awkward_dir, "FROM stored_filings")
    assert tuples(table.history(), "inserted") == [(stored_df.count(),)]


def test_cleaning_and_range_partitioning_tolerate_task_retries(
    spark, awkward_dir, tmp_path
):
    raw_df = fail_first_task_attempt(read_table(spark, awkward_dir, "release_rows"))
    clean_result = clean_release_rows(
        raw_df, read_table(spark, awkward_dir, "releases"), str(tmp_path)
    )
    assert_matches_sql(clean_result.filings, awkward_dir, query_sql("clean_releases"))
    transitions_df = summarize_status_transitions(cast_cells(raw_df))
    assert_matches_sql(transitions_df, awkward_dir, query_sql("status_transitions"))


def test_unpack_files_is_idempotent_on_task_retry(spark, tmp_path):
    output_dir = tmp_path / "100% sure é"
    name_col = F.col("id").cast("string")
    unpack_files(
        fail_first_task_attempt(spark.range(5, numPartitions=2)),
        str(output_dir),
        name_col,
        name_col,
    )
    assert {file.name: file.read_text() for file in output_dir.iterdir()} == {
        n: n for n in "01234"
    }


@pytest.mark.parametrize(
    "name",
    [
        "employer_groups",
        "refiled_cases",
        "release_drift",
        "saved_selection_rankings",
        "similar_employer_names",
        "stream_selection_alerts",
        "top_worksite_locations",
        "upsert_releases",
        "wage_market_position",
        "wage_outliers",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(spark, awkward_dir, name):
    with override_broadcast_limit(spark, 0):
        assert_matches_sql(
            named_queries()[name](spark, awkward_dir), awkward_dir, query_sql(name)
        )


@pytest.mark.parametrize(
    "name",
    [
        "job_title_families",
        "occupation_from_job_title",
        "resolve_employer_identities",
        "wage_model",
    ],
)
def test_estimates_do_not_depend_on_broadcasts(spark, tiny_dir, name):
    query = named_queries()[name]
    expected = tuples(query(spark, tiny_dir))
    with override_broadcast_limit(spark, 0):
        assert_same_rows(tuples(query(spark, tiny_dir)), expected, rel=1e-6)


def test_job_restores_session_settings(spark, tiny_dir):
    named_queries()["dashboard_report"](spark, tiny_dir)
    assert not any(spark.conf.get(key, None) for key in JOB_SETTINGS)


def test_settings_persist_until_last_overlapping_job_ends(spark):
    with ExitStack() as second_job:
        with use_job_settings(spark):
            second_job.enter_context(use_job_settings(spark))
        assert {key: spark.conf.get(key) for key in JOB_SETTINGS} == JOB_SETTINGS
    assert not any(spark.conf.get(key, None) for key in JOB_SETTINGS)


def test_existing_directory_is_never_marked_for_deletion(spark, tmp_path):
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).make_temporary_folder(str(tmp_path))
