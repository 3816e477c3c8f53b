"""Approximate metrics using mergeable sketches whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visadocket.functions import periods
from visadocket.functions.columns import all_not_null
from visadocket.functions.measures import filing_count, filing_total

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_EMPLOYER_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error of about 0.3%.
_WAGE_SKETCH_SIZE = 1000

# Two-stage aggregation merges sketches from a million scan tasks with a fan-in of about 1,000.
_MERGE_GROUPS = 1024


def build_approx_kpi_cube(filings: DataFrame) -> DataFrame:
    """Build a cube of approximate KPIs over fiscal year, state and occupation.

    A null dimension means all values. Sketches are built once at the finest grain and then
    merged for the subtotals.
    """
    dimensions = ["fiscal_year", "worksite_state", "soc_code"]
    merged_wage_sketch = F.kll_merge_agg_double("wage_sketch", _WAGE_SKETCH_SIZE)
    median = F.when(
        F.sum("wages") > 0,
        F.kll_sketch_get_quantile_double(merged_wage_sketch, F.lit(0.5)),
    )
    employer_count = F.hll_sketch_estimate(F.hll_union_agg("employer_sketch"))
    return (
        filings.filter(all_not_null(*dimensions))
        .groupBy(*dimensions)
        .agg(
            filing_count(),
            _build_employer_sketch(),
            F.count("wage_annual_from").alias("wages"),
            F.kll_sketch_agg_double("wage_annual_from", _WAGE_SKETCH_SIZE).alias(
                "wage_sketch"
            ),
        )
        .cube(*dimensions)
        .agg(
            filing_total(),
            employer_count.alias("employers"),
            median.alias("median_wage"),
        )
    )


def build_monthly_sketches(filings: DataFrame) -> DataFrame:
    """Pre-aggregate a filing count and an employer sketch per state and month for storage."""
    return (
        filings.filter(all_not_null("worksite_state", "primary_date"))
        .groupBy("worksite_state", periods.month_index("primary_date").alias("month"))
        .agg(filing_count(), _build_employer_sketch())
    )


def estimate_rolling_employers(monthly_sketches: DataFrame) -> DataFrame:
    """Compute rolling 12-month filing counts and distinct employer estimates from monthly sketches."""
    rolling_window = (
        Window.partitionBy("worksite_state").orderBy("month").rangeBetween(-11, 0)
    )
    employer_count = F.hll_sketch_estimate(
        F.hll_union_agg("employer_sketch").over(rolling_window)
    )
    return monthly_sketches.select(
        "worksite_state",
        periods.month_label(periods.month_start_from_index("month")).alias(
            "received_month"
        ),
        F.sum("filings").over(rolling_window).alias("filings_12m"),
        employer_count.alias("employers_12m"),
    )


def find_frequent_job_titles(
    filings: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find titles with at least ``min_share`` of all filings, without shuffling individual titles.

    There are no false negatives, and no title with a share below ``min_share - error`` is returned.
    Counts are accurate to within ``error`` times the total. A frequent-items sketch with m counters
    has an error bound of 3.5 / m.
    """
    if not 0 < error <= min_share:
        raise ValueError("error must be positive and at most min_share")
    threshold = min_share - error / 2
    k = F.lit(int(2 / threshold))
    max_items_tracked = F.lit(int(10 / error))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", "job_title_norm", max_items_tracked
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_k = F.call_function("approx_top_k_estimate", "sketch", k)
    return (
        filings.groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(F.count("*").alias("total"), partial_sketch.alias("sketch"))
        .groupBy(F.lit(True))
        .agg(F.sum("total").alias("total"), merged_sketch.alias("sketch"))
        .withColumn("top", top_k)
        .select("total", F.inline("top").alias("job_title_norm", "filings"))
        .filter(F.col("filings") >= threshold * F.col("total"))
        .drop("total")
    )


def _build_employer_sketch() -> Column:
    """Build an HLL sketch of employer names, hashed first because the sketch skips empty strings."""
    sketch = F.hll_sketch_agg(F.xxhash64("employer_name_norm"), _EMPLOYER_SKETCH_BITS)
    return sketch.alias("employer_sketch")
