"""Tests that per-row write and shuffle volume stays bounded for tables too large to broadcast."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tests.support import override_broadcast_limit, make_df, release_rows, tuples
from visadocket.jobs.incremental import FilingStore
from visadocket.operators.cosine_neighbours import nearest_neighbours
from visadocket.operators.joins import split_by_keys
from visadocket.schema import ID, STORED_TYPES, TEXT
from visadocket.sources import keyed_table
from visadocket.streaming.cases import LatestFilings
from visadocket.streaming.replay import replay_release_rows


@contextmanager
def shuffled_rows(spark) -> Iterator[list[int]]:
    """Yield a list of shuffle write record counts per stage, populated when the block exits."""
    spark_context, counts = spark.sparkContext, []
    tracker = spark_context.statusTracker()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    yield counts
    spark_context._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - existing_job_ids
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    status_store = spark_context._jsc.sc().statusStore()
    # Spark evicts skipped stages from the status store first; they wrote no shuffle records.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        counts.append(status_store.lastStageAttempt(stage_id).shuffleWriteRecords())


def test_cosine_similarity_does_not_shuffle_dot_product_terms(spark):
    num_items, num_features = 30, 400
    counts_df = spark.range(num_items * num_features).selectExpr(
        f"id % {num_items} item",
        f"id div {num_items} feature",
        "1 + pmod(xxhash64(id), 50) count",
    )
    with override_broadcast_limit(spark, 0), shuffled_rows(spark) as shuffle_counts:
        assert nearest_neighbours(counts_df, 5).count() == 5 * num_items
    assert max(shuffle_counts) <= 2 * num_items * num_features


def make_case_rows(case_numbers):
    return [{"case_number": str(number)} for number in case_numbers]


def count_parquet_rows(spark, path):
    return spark.read.parquet(str(path), recursiveFileLookup=True).count()


def test_large_merge_writes_each_row_once_and_limits_shuffle_on_read(spark, tmp_path):
    store = FilingStore(spark, str(tmp_path))
    releases_df = make_df(spark, {"release_id": ID, "source_tag": TEXT}, [])
    with patch.object(keyed_table, "ROWS_PER_BUCKET", 100), override_broadcast_limit(
        spark, 2000
    ):
        store.start_from(
            make_df(spark, STORED_TYPES, [{}, *make_case_rows(range(1999))])
        )
        merged_df = store.merge(
            release_rows(spark, [{}, *make_case_rows(range(1900, 3899))]), releases_df
        )
        with shuffled_rows(spark) as shuffle_counts:
            action_counts = dict(tuples(merged_df.groupBy("merge_action").count()))
    assert action_counts == {"kept": 1900, "updated": 100, "inserted": 1900}
    assert count_parquet_rows(spark, tmp_path / "data") == 4000
    assert sum(shuffle_counts) < 600


@pytest.mark.parametrize("limit", [0, 10_000])
def test_split_by_keys_preserves_all_rows_with_saturated_filter(spark, limit):
    df = spark.range(1000).selectExpr("nullif(id % 500, 0) key")
    keys_df = df.filter("key IS NULL OR key < 50")
    with override_broadcast_limit(spark, limit):
        candidates_df, unmatched_df = split_by_keys(df, keys_df, key_bytes=8000)
    assert tuples(candidates_df.union(unmatched_df)) == tuples(df)
    assert not set(tuples(unmatched_df)) & set(tuples(keys_df))


def test_retraction_shuffle_scales_with_affected_cases(spark, tmp_path):
    stored_df = make_df(spark, STORED_TYPES, [{}, *make_case_rows(range(3000))])
    faulty_rows = [
        row | {"release_id": 2} for row in [{}, *make_case_rows(range(2950, 3050))]
    ]
    release_rows_df = release_rows(
        spark, [*make_case_rows(range(4000, 7000)), *faulty_rows]
    )
    releases_df = make_df(spark, {"release_id": ID, "source_tag": TEXT}, [])
    store = FilingStore(spark, str(tmp_path))
    store.start_from(stored_df)
    store.merge(release_rows_df, releases_df)
    with override_broadcast_limit(spark, 2000), shuffled_rows(spark) as shuffle_counts:
        changes_df = store.retract(2, stored_df, release_rows_df, releases_df)
    assert tuples(changes_df.groupBy("retract_action").count()) == [
        ("removed", 50),
        ("restored", 51),
    ]
    assert store.filings().count() == 6001
    assert max(shuffle_counts) < 600


def test_backfill_writes_each_incoming_case_once(spark, tmp_path):
    input_df = release_rows(spark, make_case_rows(range(1500)))
    job = LatestFilings(spark, str(tmp_path))
    with patch.object(keyed_table, "ROWS_PER_BUCKET", 100):
        latest_df = replay_release_rows(input_df, job)
    assert tuples(latest_df, "case_number", "row_id") == tuples(
        input_df, "case_number", "row_id"
    )
    assert count_parquet_rows(spark, tmp_path / "table/data") == 1500
    assert job.settings().items() >= keyed_table.COMMIT_SETTINGS.items()
