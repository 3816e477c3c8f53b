"""Employer queries: filing volume, rankings, entity resolution and competitors."""

from pyspark.sql import DataFrame, SparkSession

from visadocket.analytics import employer_links, employers
from visadocket.analytics.identities import EMPLOYER_FIELDS, employer_identities
from visadocket.operators.conform import cast_cells
from visadocket.operators.versions import latest_per_case
from visadocket.sources.tables import load_filings, read_table


def employer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employers whose filings are split across name variants when ranked by raw name."""
    return employers.find_name_variants(load_filings(spark, data_dir))


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's volume, active period, reach, top occupation and wages."""
    return employers.build_employer_profiles(load_filings(spark, data_dir))


def employer_rank_changes(
    spark: SparkSession, data_dir: str, before: int = 2022, after: int = 2023
) -> DataFrame:
    """Compare employer ranks between two fiscal years, including employers present in only one."""
    return employers.compute_rank_changes(load_filings(spark, data_dir), before, after)


def employer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each year's new employers that file again in later years."""
    return employers.compute_cohort_retention(load_filings(spark, data_dir))


def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute employer market concentration by occupation and fiscal year."""
    return employers.compute_market_concentration(load_filings(spark, data_dir))


def top_employers_per_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 employers for each fiscal year and worksite state."""
    return employers.get_top_employers_by_state_and_year(load_filings(spark, data_dir))


def employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employer names by shared tax ID (FEIN) so a renamed employer counts as one."""
    return employer_links.cluster_names_by_fein(load_filings(spark, data_dir))


def similar_employer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of employer names that differ only by a typo, punctuation or a legal suffix."""
    return employer_links.find_similar_names(load_filings(spark, data_dir))


def competing_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five competitors per sizeable employer, based on overlapping jobs and states."""
    return employer_links.find_competitors(load_filings(spark, data_dir))


def resolve_employer_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a stable employer ID to each case. IDs persist across runs in ``output_dir``."""
    versions = cast_cells(read_table(spark, data_dir, "release_rows")).unionByName(
        read_table(spark, data_dir, "stored_filings"), allowMissingColumns=True
    )
    cases = latest_per_case(versions).select("case_number", *EMPLOYER_FIELDS)
    return employer_identities(cases, evidence=versions, registry=output_dir)
