"""Compute the data for a dashboard page and save it as small tables."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from visadocket.analytics import dashboard
from visadocket.functions import periods
from visadocket.functions.columns import select_existing_columns
from visadocket.jobs.clean import clean_release_rows
from visadocket.jobs.export import EXPORT_COLUMNS, export_filings
from visadocket.operators.enrich import add_annual_wage, add_normalized_names
from visadocket.operators.selection import Selection, latest_year, select_filings
from visadocket.session import use_job_settings
from visadocket.workspace import materialize, run_concurrently, save_named

# Columns of the selected filings required by the panels, preview and export.
_PAGE_COLUMNS = (
    *EXPORT_COLUMNS,
    "employer_name_norm",
    "job_title_norm",
    "soc_title_norm",
    "case_number",
    "received_date",
    "decision_date",
)


@dataclass(frozen=True)
class DashboardPage:
    """A dashboard page's saved tables, export path and selection with the year resolved."""

    selection: Selection
    export_path: str
    panels: DataFrame
    preview: DataFrame
    wages: DataFrame
    years: DataFrame
    coverage: DataFrame
    states: DataFrame
    titles: DataFrame


def publish_dashboard(
    filings: DataFrame, selection: Selection, output_dir: str
) -> DashboardPage:
    """Save all tables for a dashboard page and export the selected filings to CSV.

    Filters are applied once; all selection-dependent outputs reuse the column-pruned result.

    Raises:
        ValueError: If no filing has a year.
    """
    with use_job_settings(filings.sparkSession):
        monthly_df = materialize(
            dashboard.aggregate_monthly_date_ranges(filings), "months"
        )
        default_year = latest_year(monthly_df, selection.year_type)
        if selection.year is None:
            selection = replace(selection, year=default_year)
        selected, choices = run_concurrently(
            filings.sparkSession,
            partial(_materialize_selection, filings, selection),
            partial(materialize, dashboard.count_choices(filings), "choices"),
        )
        states = choices.filter("list_name = 'state'").withColumnRenamed(
            "choice", "worksite_state"
        )

        caption = periods.period_label("first_day", "last_day")
        tables = {
            "panels": dashboard.panels(monthly_df, selected, selection.year_type),
            "preview": dashboard.preview(selected),
            "wages": dashboard.compute_wage_histogram(selected),
            "years": dashboard.get_year_choices(monthly_df).withColumn(
                "caption", caption
            ),
            "coverage": dashboard.compute_coverage_by_year(monthly_df),
            "states": dashboard.get_state_choices(states),
            "titles": dashboard.get_title_choices(choices),
        }
        export_path, *saved_tables = run_concurrently(
            filings.sparkSession,
            partial(
                export_filings,
                selected,
                selection.year_type,
                selection.year,
                output_dir,
            ),
            *(
                partial(save_named, table, name, output_dir)
                for name, table in tables.items()
            ),
        )
    return DashboardPage(selection, export_path, **dict(zip(tables, saved_tables)))


def clean_and_report(
    release_rows: DataFrame, releases: DataFrame, selection: Selection, output_dir: str
) -> DataFrame:
    """Clean the releases into a Parquet table, then compute, save and return the dashboard panels."""
    clean_table = clean_release_rows(release_rows, releases, output_dir, csv_copy=False)
    filings = add_annual_wage(add_normalized_names(clean_table.filings))
    with use_job_settings(filings.sparkSession):
        selected = _materialize_selection(filings, selection)
        panels = dashboard.panels(
            dashboard.aggregate_monthly_date_ranges(filings),
            selected,
            selection.year_type,
        )
        return save_named(panels, "panels", output_dir)


def _materialize_selection(filings: DataFrame, selection: Selection) -> DataFrame:
    selected = select_existing_columns(
        select_filings(filings, selection), _PAGE_COLUMNS
    )
    return materialize(selected, "selection")
