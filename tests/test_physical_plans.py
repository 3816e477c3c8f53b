"""Test the physical plan properties that determine whether a query scales."""

import re
from types import SimpleNamespace

import pytest

from tests.support import get_physical_plan
from visadocket.operators.conform import cast_cells
from visadocket.operators.selection import Selection, select_filings
from visadocket.operators.versions import latest_from_cells
from visadocket.plans import cleaning, dashboard, storage
from visadocket.plans.catalog import named_queries
from visadocket.schema import CALENDAR, FISCAL
from visadocket.sources.tables import load_filings, read_table
from visadocket.workspace import generate_scratch_path


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_conform_avoids_shuffles_and_prunes_dropped_columns(spark, tiny_dir):
    plan = get_physical_plan(cleaning.conform_release_rows(spark, tiny_dir))
    assert count_shuffles(plan) == 0
    assert "case_notes" not in plan


def test_deduplication_applies_partial_group_limit_before_single_shuffle(
    spark, tiny_dir
):
    plan = get_physical_plan(
        latest_from_cells(read_table(spark, tiny_dir, "release_rows"))
    )
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_top_employers_prunes_columns_and_avoids_global_sort(spark, tiny_dir):
    plan = get_physical_plan(dashboard.top_employers(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan
    assert count_shuffles(plan) == 1
    assert "job_title" not in plan


@pytest.mark.parametrize("year_type", [CALENDAR, FISCAL])
def test_year_filter_prunes_partitions(spark, tiny_dir, tmp_path, year_type):
    storage.year_partitioned_store(spark, tiny_dir, str(tmp_path))
    selection = Selection(year_type, 2022)
    partitioned_df = load_filings(spark, str(tmp_path))
    for file in tmp_path.rglob("part-*.parquet"):
        if f"{selection.year_column}=2022" not in file.parts:
            # Corrupt the other years' files so the query fails if it reads them.
            file.write_bytes(b"damaged")
    expected_count = select_filings(load_filings(spark, tiny_dir), selection).count()
    assert len(select_filings(partitioned_df, selection).collect()) == expected_count


@pytest.mark.parametrize(
    "name",
    [
        "load_stored_filings",
        "load_csv_fallback",
        "selection_kpis",
        "filings_by_fiscal_quarter",
        "saved_selection_rankings",
        "state_monthly_growth",
        "monthly_trend_restatements",
        "refiled_cases",
        "similar_employer_names",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, tiny_dir, name):
    plan = get_physical_plan(named_queries()[name](spark, tiny_dir))
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
    )


def test_cast_cells_uses_whole_stage_codegen_only_when_columns_are_pruned(
    spark, tiny_dir
):
    typed_df = cast_cells(read_table(spark, tiny_dir, "release_rows"))
    assert get_physical_plan(typed_df).startswith("Project")
    assert get_physical_plan(
        typed_df.select("case_number", "received_date")
    ).startswith("*(1) Project")


def test_title_sketches_are_merged_in_two_stages(spark, tiny_dir):
    plan = get_physical_plan(
        named_queries()["approx_frequent_job_titles"](spark, tiny_dir)
    )
    assert re.search(
        r"partial_approx_top_k_combine(?s:.*)Exchange hashpartitioning", plan
    )


def test_refiled_cases_does_not_shuffle_closed_filings(spark, tiny_dir):
    assert (
        count_shuffles(
            get_physical_plan(named_queries()["refiled_cases"](spark, tiny_dir))
        )
        == 0
    )


def test_saved_selection_kpis_does_not_rescan_filings(spark, tiny_dir):
    kpis_df = named_queries()["saved_selection_kpis"](spark, tiny_dir)
    assert not any("stored_filings" in file for file in kpis_df.inputFiles())


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert generate_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        generate_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "x")
