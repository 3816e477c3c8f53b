"""Test the output of validation, star schema and retraction jobs, including interrupted runs."""

from unittest.mock import patch

import pytest

from tests.awkward_tables import write_table
from tests.support import (
    assert_matches_sql,
    crash_before_publishing,
    release_rows,
    tuples,
)
from visadocket.jobs import validate
from visadocket.jobs.incremental import FilingStore
from visadocket.jobs.star_schema import FOREIGN_KEYS, StarSchema
from visadocket.operators.enrich import enrich
from visadocket.plans import cleaning, dashboard, storage
from visadocket.plans.duckdb_sql import query_sql
from visadocket.sources.editions import resolve_current_edition
from visadocket.sources.tables import load_filings, read_table


def sources(spark, data_dir):
    table_names = ("stored_filings", "release_rows", "releases")
    return [read_table(spark, data_dir, name) for name in table_names]


def test_only_complete_edition_replaces_previous_edition(spark, awkward_dir, tmp_path):
    def publish(case_number):
        valid_row = {"case_number": case_number, "received_date": "2024-01-01"}
        invalid_row = {
            "case_number": case_number,
            "received_date": "2/1/2024",
            "wage_rate_of_pay_from": " 0",
        }
        release_rows_df = release_rows(spark, [valid_row, invalid_row])
        validate.validate_and_publish_rows(
            release_rows_df, sources(spark, awkward_dir)[2], str(tmp_path)
        )

    def read_published_rows():
        clean_df = load_filings(spark, str(tmp_path))
        edition_dir = resolve_current_edition(spark, str(tmp_path))
        quarantine_df = spark.read.parquet(f"{edition_dir}/quarantine.parquet")
        return (
            tuples(clean_df, "case_number", "received_month", "source_tag"),
            tuples(quarantine_df, "case_number", "wage_rate_of_pay_from", "faults"),
        )

    publish("A")
    with crash_before_publishing("published/2"):
        publish("B")
    empty_df = sources(spark, awkward_dir)[0].limit(0)
    with patch.object(validate, "tag_sources", return_value=empty_df):
        with pytest.raises(RuntimeError, match="2 rows arrived, but 1"):
            publish("B")
    assert read_published_rows() == (
        [("A", "2024-01", "R1")],
        [("A", " 0", ["wage_not_positive"])],
    )
    publish("C")
    assert read_published_rows() == (
        [("C", "2024-01", "R1")],
        [("C", " 0", ["wage_not_positive"])],
    )


@pytest.mark.parametrize(
    ("folder", "gains"), [("tiny_dir", True), ("awkward_dir", False)]
)
def test_star_schema_keys_are_stable_and_facts_match_merged_filings(
    spark, request, tmp_path, folder, gains
):
    data_dir = request.getfixturevalue(folder)
    stored_df, release_rows_df, _ = sources(spark, data_dir)
    star_schema = StarSchema(spark, str(tmp_path))

    def read_dimension_members():
        dimensions = star_schema.dimensions.items()
        return {
            (name, *row) for name, table in dimensions for row in tuples(table.read())
        }

    star_schema.start_from(stored_df)
    initial_members = read_dimension_members()
    facts_df = storage.publish_star_schema(spark, data_dir, str(tmp_path))
    merged_df = enrich(cleaning.upsert_releases(spark, data_dir))
    shared_columns = [
        f"string({name})" for name in facts_df.columns if name in merged_df.columns
    ]
    assert tuples(facts_df, *shared_columns) == tuples(merged_df, *shared_columns)
    all_members = read_dimension_members()
    fact_keys = tuples(facts_df, "case_number", *FOREIGN_KEYS)
    assert initial_members <= all_members
    assert (initial_members != all_members) == gains
    assert len({(name, *values) for name, _, *values in all_members}) == len(
        all_members
    )

    star_schema.merge(release_rows_df)
    assert read_dimension_members() == all_members
    assert tuples(star_schema.facts.read(), "case_number", *FOREIGN_KEYS) == fact_keys

    place_dim = star_schema.dimensions["place"]
    place_dim.commit(
        place_dim.next_commit(),
        place_dim.read().selectExpr("*", "'deleted' AS merge_action"),
    )
    with pytest.raises(RuntimeError, match="finds 0 members"):
        star_schema.check_keys()


def test_retraction_purges_release_from_all_data_files(spark, awkward_dir, tmp_path):
    stored_df, release_rows_df, releases_df = sources(spark, awkward_dir)
    store, expected_store = (
        FilingStore(spark, str(tmp_path / name)) for name in ("store", "never")
    )
    for target, incoming_df in (
        (store, release_rows_df),
        (expected_store, release_rows_df.filter("release_id != 3")),
    ):
        target.start_from(stored_df)
        target.merge(incoming_df, releases_df)
    with crash_before_publishing("commits/2.json"):
        store.retract(3, stored_df, release_rows_df, releases_df)
    merged_sql = (
        f"SELECT * EXCLUDE (merge_action) FROM ({query_sql('upsert_releases')})"
    )
    assert_matches_sql(store.filings(), awkward_dir, merged_sql)

    for is_rerun in (False, True):
        assert (
            store.retract(3, stored_df, release_rows_df, releases_df).isEmpty()
            == is_rerun
        )
        row_json_expr = "to_json(struct(*))"
        assert tuples(store.filings(), row_json_expr) == tuples(
            expected_store.filings(), row_json_expr
        )
        all_files_df = spark.read.parquet(
            str(tmp_path / "store/data"), recursiveFileLookup=True
        )
        assert all_files_df.filter("release_id = 3").isEmpty()


def test_dashboard_handles_csv_files_with_different_headers(spark, tmp_path):
    csv_texts = [
        "EMPLOYER_NAME,RECEIVED_DATE,WORKSITE_STATE\nAcme,2023-05-01,CA\nAcme,2022-05-01,TX\n",
        'RECEIVED_YEAR,END_DATE,EMPLOYER_NAME\r\n2023.0,2023-06-01,"A, B"\r\n,2023-06-01,Gap\r\n',
    ]
    write_table(
        tmp_path,
        "csv_files",
        [dict(file_id=n, file_text=text) for n, text in enumerate(csv_texts)],
    )
    panels_df = dashboard.csv_files_to_dashboard(spark, str(tmp_path))
    assert tuples(panels_df.drop("detail")) == [
        ("employer", "A, B", 1),
        ("employer", "Acme", 1),
        ("job_title", "", 2),
        ("kpi", "employers", 2),
        ("kpi", "filings", 2),
        ("kpi", "median_wage", None),
        ("month", "2022-05", 1),
        ("month", "2023-05", 1),
        ("month", "2023-06", 2),
        ("state", "CA", 1),
    ]


def test_dashboard_raises_without_csv_files(spark, empty_dir):
    with pytest.raises(ValueError, match="year"):
        dashboard.csv_files_to_dashboard(spark, empty_dir)
