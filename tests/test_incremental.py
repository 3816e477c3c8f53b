"""Tests for keyed tables, merges and resumable loads, including crash recovery."""

from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import (
    assert_matches_sql,
    override_broadcast_limit,
    crash_before_publishing,
    make_df,
    get_physical_plan,
    tuples,
)
from visadocket.jobs.incremental import FilingStore, ReleaseLoader
from visadocket.operators.versions import latest_from_cells
from visadocket.plans.duckdb_sql import query_sql
from visadocket.schema import ID, TEXT
from visadocket.sources import keyed_table
from visadocket.sources.keyed_table import KeyedTable
from visadocket.sources.tables import read_table

TYPES = {"key": TEXT, "value": ID}


def changes(spark, values, action_expr="'updated'"):
    df = make_df(
        spark, TYPES, ({"key": key, "value": value} for key, value in values.items())
    )
    return df.selectExpr("*", f"{action_expr} AS merge_action")


def test_commits_upsert_and_delete_rows_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TYPES, ["key"], max_change_folders=2)
    assert table.read().isEmpty()
    expected = {}
    batches = [
        {"a": 1, None: 1},
        {"a": 2, "b": 2},
        {"a": 0, None: 3},
        {"b": 0},
        {"a": 5},
        {},
    ]
    for commit_id, batch in enumerate(batches):
        table.commit(
            commit_id, changes(spark, batch, "IF(value = 0, 'deleted', 'updated')")
        )
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert dict(tuples(table.read())) == expected
        assert table.read().count() == len(expected)
    assert table.unused_folders()


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_updated_keys_are_broadcast_only_within_limit(spark, tmp_path, limit, join):
    table = KeyedTable(spark, str(tmp_path), TYPES, ["key"])
    table.commit(0, changes(spark, {"a": 1, None: 1}, "'inserted'"))
    table.commit(1, changes(spark, {"b": 2}, "'inserted'"))
    assert "Join" not in get_physical_plan(table.read())

    table.commit(
        2, changes(spark, {"a": 0, None: 3}, "IF(value = 0, 'ignored', 'updated')")
    )
    with override_broadcast_limit(spark, limit):
        assert join in get_physical_plan(table.read())
        assert tuples(table.read()) == [(None, 3), ("a", 1), ("b", 2)]
    assert tuples(table.history(), "sum(inserted)", "sum(updated)", "sum(ignored)") == [
        (3, 1, 1)
    ]


def make_inserted_rows_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "string(id) key", "id value", "'inserted' merge_action"
    )


def test_small_commits_do_not_rewrite_base_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TYPES, ["key"])
    table.commit(0, make_inserted_rows_df(spark, 1000))
    base_folder = table.folders()[0]
    expected = {str(n): n for n in range(1000)}
    for commit_id in range(1, 41):
        key = str(commit_id // 3)
        action = ["updated", "deleted", "inserted"][commit_id % 3]
        table.commit(commit_id, changes(spark, {key: -commit_id}, f"'{action}'"))
        expected[key] = None if action == "deleted" else -commit_id
        assert table.folders()[0] == base_folder
        assert len(table.folders()) <= 17

    unused = table.unused_folders()
    assert (
        KeyedTable(spark, str(tmp_path), TYPES, ["key"]).remove_unused_folders()
        == unused
    )
    assert table.remove_unused_folders() == []
    assert len(unused) > 30 and not any(Path(folder).exists() for folder in unused)
    assert tuples(table.read()) == sorted(
        row for row in expected.items() if row[1] is not None
    )


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TYPES, ["key"])
    with patch.object(keyed_table, "ROWS_PER_BUCKET", 100):
        table.commit(0, make_inserted_rows_df(spark, 3000))
        table.commit(
            1, changes(spark, {None: 0} | {str(n): -n for n in range(0, 600, 2)})
        )
    assert [folder.buckets for folder in table.folders()] == [32, 4]
    pruned_df = table.read_near(changes(spark, {"7": 0, "8": 0, None: 0}).select("key"))
    assert tuples(pruned_df) == [(None, 0), ("7", 7), ("8", -8)]
    assert (
        len({Path(file).parent for file in pruned_df.inputFiles() if "bucket=" in file})
        <= 6
    )


def test_rejects_duplicate_or_out_of_order_commit_id(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TYPES, ["key"])
    table.commit(10, changes(spark, {"a": 1}))
    for commit_id in (10, 9):
        with pytest.raises(ValueError, match="already has commit"):
            table.commit(commit_id, changes(spark, {"a": 2}))


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    stored_df, release_rows_df, releases_df = (
        read_table(spark, awkward_dir, name)
        for name in ("stored_filings", "release_rows", "releases")
    )
    store = FilingStore(spark, str(tmp_path))
    store.start_from(stored_df)
    with crash_before_publishing("commits/1.json"):
        store.merge(release_rows_df, releases_df)
    assert_matches_sql(store.filings(), awkward_dir, "FROM stored_filings")

    expected_sql = (
        f"SELECT * EXCLUDE (merge_action) FROM ({query_sql('upsert_releases')})"
    )
    for _ in range(2):
        store.start_from(stored_df)
        store.merge(release_rows_df, releases_df)
        assert_matches_sql(store.filings(), awkward_dir, expected_sql)


def test_load_resumes_after_partially_applied_release(spark, awkward_dir, tmp_path):
    release_rows_df = read_table(spark, awkward_dir, "release_rows")
    with crash_before_publishing("commits/2.json"):
        ReleaseLoader(spark, str(tmp_path)).load(release_rows_df)

    loader = ReleaseLoader(spark, str(tmp_path))
    assert tuples(loader.ledger(), "release_id") == [(1,), (2,)]
    assert loader.table.read().filter("release_id > 2").isEmpty()
    assert loader.load(release_rows_df) == [3, 5, 9]
    assert loader.load(release_rows_df) == []
    assert_matches_sql(loader.ledger(), awkward_dir, query_sql("resume_release_load"))
    loaded_df = loader.table.read()
    assert tuples(loaded_df) == tuples(
        latest_from_cells(release_rows_df), *loaded_df.columns
    )


def test_late_arriving_release_produces_same_table(spark, awkward_dir, tmp_path):
    release_rows_df = read_table(spark, awkward_dir, "release_rows").filter(
        "release_id <= 3"
    )
    loader = ReleaseLoader(spark, str(tmp_path))
    assert loader.load(release_rows_df.filter("release_id != 2")) == [1, 3]
    assert loader.load(release_rows_df) == [2]
    loaded_df = loader.table.read()
    assert tuples(loaded_df) == tuples(
        latest_from_cells(release_rows_df), *loaded_df.columns
    )
    assert tuples(loader.ledger().filter("release_id = 2"), "table_rows") == [
        (loaded_df.count(),)
    ]
