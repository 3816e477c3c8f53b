"""Labour market queries over the filings: geography, wages, occupations and case outcomes."""

from pyspark.sql import DataFrame, SparkSession

from visadocket.analytics import geography, outcomes, sketches, wages
from visadocket.analytics.job_families import assign_title_families
from visadocket.sources.tables import load_filings
from visadocket.workspace import save_named


def state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly placement flows from employer state to worksite state."""
    return geography.compute_state_flows(load_filings(spark, data_dir))


def industry_demand_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location quotients to find each state's over- and underrepresented industries."""
    return geography.compute_location_quotients(load_filings(spark, data_dir))


def top_worksite_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 cities per fiscal year, with their employers and median wage."""
    return geography.get_top_cities(load_filings(spark, data_dir))


def state_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly filing counts per state, with a rolling total and YoY growth."""
    return geography.compute_monthly_growth(load_filings(spark, data_dir))


def active_positions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active certified positions per state at the start of each month."""
    return geography.count_active_positions(load_filings(spark, data_dir))


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by PageRank over the city-to-city placement graph."""
    return geography.compute_city_pagerank(load_filings(spark, data_dir))


def biweekly_wage_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median wages per pay unit when bi-weekly pay is annualized by 26 instead of 52."""
    return wages.compare_biweekly_correction(load_filings(spark, data_dir))


def occupation_wage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five exact wage percentiles per occupation and fiscal year as benchmarks."""
    return wages.compute_percentiles_by_occupation(load_filings(spark, data_dir))


def wage_against_prevailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare offered wages with the prevailing wage, by fiscal year and wage level."""
    return wages.compare_offers_to_prevailing(load_filings(spark, data_dir))


def wage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings whose wage is an outlier for the occupation, e.g. due to a wrong pay unit."""
    return wages.find_wage_outliers(load_filings(spark, data_dir))


def pay_unit_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely pay unit for wage outliers that a different unit would explain."""
    return wages.infer_pay_units(load_filings(spark, data_dir))


def wage_market_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employer's wages with the market for the same occupation and year."""
    return wages.compute_employer_wage_percentiles(load_filings(spark, data_dir))


def occupation_wage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wage growth rate for each occupation."""
    return wages.estimate_growth_by_occupation(load_filings(spark, data_dir))


def case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize case outcomes and time to first decision, by fiscal year and visa class."""
    return outcomes.summarize_outcomes_by_visa_class(load_filings(spark, data_dir))


def employment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each year's positions by filing basis, such as new hire, extension or transfer."""
    return outcomes.sum_positions_by_filing_basis(load_filings(spark, data_dir))


def refiled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match denied and withdrawn filings to refilings, which raw counts treat as new demand."""
    return outcomes.find_refilings(load_filings(spark, data_dir))


def job_title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each job title to a job family so that title variants can be ranked together."""
    return assign_title_families(load_filings(spark, data_dir))


def approx_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate KPI cube over fiscal year, state and occupation."""
    return sketches.build_approx_kpi_cube(load_filings(spark, data_dir))


def approx_rolling_employers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save sketches per state and month, then estimate rolling 12-month employer counts."""
    monthly_sketches = sketches.build_monthly_sketches(load_filings(spark, data_dir))
    return sketches.estimate_rolling_employers(
        save_named(monthly_sketches, "monthly_summaries", output_dir)
    )


def approx_frequent_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job titles that account for at least 0.5% of all filings, with approximate counts."""
    return sketches.find_frequent_job_titles(load_filings(spark, data_dir))
