"""Employer reports. Unless stated otherwise, employers are keyed by non-empty normalized name.

Every report pre-aggregates by employer, so high-volume employers do not cause data skew in
downstream stages.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visadocket.analytics.dashboard import (
    RANKING_SIZE,
    aggregate_date_ranges,
    merge_date_ranges,
)
from visadocket.functions.columns import all_not_null
from visadocket.functions.measures import (
    filing_total,
    has_employer,
    most_frequent_by_filings,
)
from visadocket.functions.text import normalize_text
from visadocket.operators.joins import merge_summaries
from visadocket.operators.quantiles import exact_median
from visadocket.operators.ranking import (
    count_filings,
    filing_count_order,
    top_per_group,
)
from visadocket.workspace import materialize

EMPLOYER_COLUMN = "employer_name_norm"


def find_name_variants(filings: DataFrame) -> DataFrame:
    """Find employers with multiple raw spellings and pick the most frequent for display."""
    return (
        count_filings(filings, "employer_name")
        .groupBy(normalize_text("employer_name").alias(EMPLOYER_COLUMN))
        .agg(
            F.count("*").alias("spellings"),
            filing_total(),
            most_frequent_by_filings("employer_name").alias("main_spelling"),
            F.max("filings").alias("main_filings"),
        )
        .filter(has_employer() & (F.col("spellings") > 1))
    )


def build_employer_profiles(filings: DataFrame) -> DataFrame:
    """Summarize each employer's volume, date range, state count, top occupation and median wage."""
    filings = filings.filter(has_employer())
    activity = (
        aggregate_date_ranges(filings, EMPLOYER_COLUMN, "worksite_state")
        .groupBy(EMPLOYER_COLUMN)
        .agg(*merge_date_ranges(), F.count("worksite_state").alias("states"))
    )
    top_occupations = (
        count_filings(filings, EMPLOYER_COLUMN, "soc_code")
        .groupBy(EMPLOYER_COLUMN)
        .agg(most_frequent_by_filings("soc_code").alias("main_soc_code"))
    )
    median_wages = exact_median(
        filings, [EMPLOYER_COLUMN], "wage_annual_from", "median_wage"
    )
    return merge_summaries([EMPLOYER_COLUMN], activity, top_occupations, median_wages)


def compute_rank_changes(
    filings: DataFrame, year_before: int, year_after: int
) -> DataFrame:
    """Compare each employer's filings and national rank in two fiscal years. Ties share a rank.

    Ranking distinct counts avoids sorting employers. With n filings there are at most sqrt(2n)
    distinct counts, so the rank lookup table is small enough to broadcast.
    """
    year = F.col("fiscal_year")
    employer_counts = materialize(
        filings.filter(year.isin(year_before, year_after) & has_employer())
        .groupBy(EMPLOYER_COLUMN)
        .agg(
            F.count_if(year == year_before).alias("filings_before"),
            F.count_if(year == year_after).alias("filings_after"),
        ),
        "employer-counts",
    )

    def build_rank_lookup(count_column: str, rank_column: str) -> DataFrame:
        histogram = (
            employer_counts.filter(F.col(count_column) > 0)
            .groupBy(count_column)
            .count()
        )
        num_ranked_higher = F.sum("count").over(
            Window.orderBy(F.desc(count_column))
        ) - F.col("count")
        return F.broadcast(
            histogram.select(count_column, (num_ranked_higher + 1).alias(rank_column))
        )

    return (
        employer_counts.join(
            build_rank_lookup("filings_before", "rank_before"), "filings_before", "left"
        )
        .join(build_rank_lookup("filings_after", "rank_after"), "filings_after", "left")
        .select(*employer_counts.columns, "rank_before", "rank_after")
        .withColumn("rank_gain", F.col("rank_before") - F.col("rank_after"))
    )


def compute_cohort_retention(filings: DataFrame) -> DataFrame:
    """Compute yearly employer counts and retention, with cohorts based on first fiscal year."""
    cohort_size = F.max("employers").over(Window.partitionBy("cohort_year"))
    return (
        filings.filter(has_employer())
        .select(EMPLOYER_COLUMN, "fiscal_year")
        .distinct()
        .withColumn(
            "cohort_year",
            F.min("fiscal_year").over(Window.partitionBy(EMPLOYER_COLUMN)),
        )
        .filter(all_not_null("fiscal_year"))
        .groupBy("cohort_year", "fiscal_year")
        .agg(F.count("*").alias("employers"))
        .withColumn("retention", F.col("employers") / cohort_size)
    )


def compute_market_concentration(filings: DataFrame) -> DataFrame:
    """Compute the Herfindahl index (HHI) and top-four share per fiscal year and occupation.

    Both derive from a histogram of employer filing counts, so only that histogram is sorted.
    """
    market_keys = ["fiscal_year", "soc_code"]
    size = F.col("size")
    num_employers = F.col("count")
    num_ranked_higher = (
        F.sum(num_employers).over(Window.partitionBy(*market_keys).orderBy(size.desc()))
        - num_employers
    )
    total_filings = F.sum(size * num_employers)
    return (
        count_filings(filings.filter(has_employer()), *market_keys, EMPLOYER_COLUMN)
        .groupBy(*market_keys, F.col("filings").alias("size"))
        .count()
        .withColumn(
            "in_top4",
            F.least(num_employers, F.greatest(4 - num_ranked_higher, F.lit(0))),
        )
        .groupBy(*market_keys)
        .agg(
            total_filings.alias("filings"),
            F.sum(num_employers).alias("employers"),
            (F.sum(size**2 * num_employers) / total_filings**2).alias("hhi"),
            (F.sum(size * F.col("in_top4")) / total_filings).alias("top4_share"),
        )
    )


def get_top_employers_by_state_and_year(
    filings: DataFrame, k: int = RANKING_SIZE
) -> DataFrame:
    """Return the top ``k`` raw employer names per fiscal year and worksite state, with shares."""
    market_keys = ["fiscal_year", "worksite_state"]
    counts = count_filings(filings, *market_keys, "employer_name")
    totals = counts.groupBy(*market_keys).agg(F.sum("filings").alias("total"))
    share = (F.col("filings") / F.col("total")).alias("filing_share")
    return (
        top_per_group(counts, market_keys, filing_count_order("employer_name"), k)
        .join(totals, market_keys)
        .select(*market_keys, "list_rank", "employer_name", "filings", share)
    )
