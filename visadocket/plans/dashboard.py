"""Dashboard report and individual metrics. Pass ``selection`` to override the default filters."""

from pyspark.sql import DataFrame, SparkSession

from visadocket.analytics import dashboard
from visadocket.jobs.dashboard import clean_and_report, publish_dashboard
from visadocket.jobs.export import export_filings, select_export_columns
from visadocket.operators.selection import (
    Selection,
    add_period_labels,
    latest_year,
    select_filings,
)
from visadocket.schema import CALENDAR, FISCAL
from visadocket.sources.saved_csv import unpack_tables
from visadocket.sources.tables import STORED_FILINGS, load_filings, read_table
from visadocket.workspace import save_named, generate_scratch_path, create_temp_dir

DEFAULT_SELECTION = Selection(CALENDAR)
CURRENT_FISCAL_YEAR = Selection(FISCAL)
CALENDAR_2023 = Selection(CALENDAR, 2023)
FISCAL_2023 = Selection(FISCAL, 2023)
CALIFORNIA = Selection(FISCAL, 2023, state="CA")
COMPUTER_JOBS = Selection(FISCAL, 2023, soc_prefix="15-")
CONSULTANCIES = Selection(CALENDAR, 2023, employer_query="consulting", literal=True)
CPP_JOBS = Selection(FISCAL, 2023, job_query=" c++ ", literal=True)
DEVELOPERS_2025 = Selection(
    FISCAL, 2025, job_query="engineer|developer", soc_prefix="15-"
)
ENGINEERS_AT_SOFTWARE_FIRMS = Selection(
    CALENDAR, 2023, employer_query=" systems|soft.*inc ", job_query="engineer|^data"
)
CALIFORNIA_SOFTWARE_JOBS = Selection(
    FISCAL,
    2023,
    state="CA",
    soc_prefix="15-12",
    job_titles=("SOFTWARE ENGINEER", "SOFTWARE DEVELOPER", "DATA ENGINEER"),
    soc_titles=(
        "SOFTWARE PRACTITIONERS",
        "SOFTWARE CRAFT WORKERS",
        "DATA PRACTITIONERS",
    ),
)


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the dashboard with its filter options, preview and export, and return its panels."""
    output_path = output_dir or generate_scratch_path(spark, "dashboard")
    return publish_dashboard(
        load_filings(spark, data_dir), selection, output_path
    ).panels


def releases_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEVELOPERS_2025,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean the raw releases, write the cleaned table and return its dashboard panels."""
    return clean_and_report(
        read_table(spark, data_dir, "release_rows"),
        read_table(spark, data_dir, "releases"),
        selection,
        output_dir or generate_scratch_path(spark, "refresh"),
    )


def csv_files_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = CALENDAR_2023,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the dashboard from the CSV-only tables and return its panels."""
    csv_data_dir = create_temp_dir(spark, "csv-only")
    unpack_tables(
        read_table(spark, data_dir, "csv_files"), f"{csv_data_dir}/{STORED_FILINGS}.csv"
    )
    return dashboard_report(spark, csv_data_dir, selection, output_dir)


def export_selection(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = COMPUTER_JOBS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the selected filings to CSV and return the exported rows."""
    filings = load_filings(spark, data_dir)
    year = (
        latest_year(filings, selection.year_type)
        if selection.year is None
        else selection.year
    )
    selected = select_filings(filings, selection)
    output_path = output_dir or generate_scratch_path(spark, "export")
    export_filings(selected, selection.year_type, year, output_path)
    return select_export_columns(selected)


def search_employer_and_job(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = ENGINEERS_AT_SOFTWARE_FIRMS,
) -> DataFrame:
    """Return filings matching the employer and job title patterns, with fiscal period labels."""
    label_columns = ("primary_date_str", "fiscal_quarter", "fy_label")
    matches = add_period_labels(_load_selected_filings(spark, data_dir, selection))
    return matches.select("case_number", "employer_name", "job_title", *label_columns)


def search_job_titles_literal(
    spark: SparkSession, data_dir: str, selection: Selection = CPP_JOBS
) -> DataFrame:
    """Return filings whose job title contains a literal such as 'C++', with employer and wage."""
    return _load_selected_filings(spark, data_dir, selection).select(
        "case_number",
        "job_title",
        "job_title_norm",
        "employer_name",
        "wage_annual_from",
    )


def select_by_occupation(
    spark: SparkSession, data_dir: str, selection: Selection = CALIFORNIA_SOFTWARE_JOBS
) -> DataFrame:
    """Filter filings by state, occupation code and titles; keep all source and derived columns."""
    return add_period_labels(_load_selected_filings(spark, data_dir, selection))


def preview_selection(
    spark: SparkSession, data_dir: str, selection: Selection = FISCAL_2023
) -> DataFrame:
    """Return the first 50 selected filings in ascending order of decision date."""
    return dashboard.preview(_load_selected_filings(spark, data_dir, selection))


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available calendar and fiscal years with their date ranges."""
    return dashboard.get_year_choices(load_filings(spark, data_dir))


def available_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worksite states available as filter options."""
    return dashboard.get_state_choices(load_filings(spark, data_dir))


def popular_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 job titles and top 200 occupation titles as filter options."""
    counts = dashboard.count_choices(
        load_filings(spark, data_dir), list(dashboard.TITLE_LISTS)
    )
    return dashboard.get_title_choices(counts)


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date coverage of each year and the number of undated filings."""
    return dashboard.compute_coverage_by_year(
        dashboard.aggregate_monthly_date_ranges(load_filings(spark, data_dir))
    )


def selection_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = CALIFORNIA
) -> DataFrame:
    """Return a selection's filing count, distinct employers and median annual wage in one row."""
    return dashboard.compute_kpis(_load_selected_filings(spark, data_dir, selection))


def top_employers(
    spark: SparkSession, data_dir: str, selection: Selection = FISCAL_2023
) -> DataFrame:
    """Return a selection's top 25 employer names by filing count."""
    return dashboard.compute_ranking(
        _load_selected_filings(spark, data_dir, selection), "employer"
    )


def top_job_titles(
    spark: SparkSession, data_dir: str, selection: Selection = CONSULTANCIES
) -> DataFrame:
    """Return a selection's top 25 normalized job titles by filing count."""
    return dashboard.compute_ranking(
        _load_selected_filings(spark, data_dir, selection), "job_title"
    )


def top_occupations(
    spark: SparkSession, data_dir: str, selection: Selection = FISCAL_2023
) -> DataFrame:
    """Return a selection's top 25 (occupation code, title) pairs by filing count."""
    return dashboard.compute_ranking(
        _load_selected_filings(spark, data_dir, selection), "occupation"
    )


def filings_by_state(
    spark: SparkSession, data_dir: str, selection: Selection = CALENDAR_2023
) -> DataFrame:
    """Count the selected filings per worksite state, sorted by descending count."""
    return dashboard.count_by_state(_load_selected_filings(spark, data_dir, selection))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per calendar month across the full table."""
    return dashboard.count_by_month(load_filings(spark, data_dir))


def filings_by_fiscal_quarter(
    spark: SparkSession, data_dir: str, selection: Selection = CURRENT_FISCAL_YEAR
) -> DataFrame:
    """Count a fiscal year's filings by quarter, zero-filling future quarters."""
    return dashboard.count_by_quarter(
        _load_selected_filings(spark, data_dir, selection)
    )


def wage_histogram(
    spark: SparkSession, data_dir: str, selection: Selection = FISCAL_2023
) -> DataFrame:
    """Compute a histogram of a selection's annual wages with a bin width of 10,000."""
    return dashboard.compute_wage_histogram(
        _load_selected_filings(spark, data_dir, selection)
    )


def kpi_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute and save KPIs by year and state for dashboard lookups."""
    cube = dashboard.build_kpi_cube(load_filings(spark, data_dir))
    return save_named(cube, "kpi_cube", output_dir)


def _load_selected_filings(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    return select_filings(load_filings(spark, data_dir), selection)
