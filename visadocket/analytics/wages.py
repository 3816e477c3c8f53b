"""Compare offered wages against the prevailing wage and across employers."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visadocket.functions.columns import all_not_null, stack_rows
from visadocket.functions.measures import filing_count, has_employer
from visadocket.functions.numbers import finite_or_null, round_half_up
from visadocket.functions.wages import annual_wage, has_plausible_wage, periods_per_year
from visadocket.operators.joins import Lookup, merge_summaries
from visadocket.operators.quantiles import exact_median, exact_quantiles, value_ranks

# Minimum sample size for an occupation's wage statistics to be used.
MIN_WAGE_SAMPLES = 20

# Offers below this fraction of the prevailing wage are underpaid; the margin allows for rounding.
UNDERPAID_RATIO = 0.99

# Pay units available on the application form.
PAY_UNITS = ("Hour", "Week", "Bi-Weekly", "Month", "Year")

_MARKET_KEYS = ["fiscal_year", "soc_code"]


def compare_biweekly_correction(filings: DataFrame) -> DataFrame:
    """Return each pay unit's annualization factor and median wage, with and without the bi-weekly fix."""
    unit_column = "wage_unit_of_pay"
    is_corrected = F.col("corrected")
    median = F.col("median")
    wage_variants = stack_rows(
        *((F.lit(fix), annual_wage(fix_biweekly=fix)) for fix in (False, True))
    )
    wages = filings.select(unit_column, wage_variants.alias("corrected", "wage"))
    medians = exact_median(wages, [unit_column, "corrected"], "wage", "median").select(
        unit_column,
        F.when(~is_corrected, median).alias("median_wage"),
        F.when(is_corrected, median).alias("corrected_median_wage"),
    )
    unit_summary = filings.groupBy(unit_column).agg(
        filing_count(),
        periods_per_year(unit_column).alias("factor"),
        periods_per_year(unit_column, fix_biweekly=True).alias("corrected_factor"),
    )
    return merge_summaries([unit_column], unit_summary, medians)


def compute_percentiles_by_occupation(filings: DataFrame) -> DataFrame:
    """Compute exact annual wage percentiles per fiscal year and occupation code."""
    probabilities = {f"p{percent}": percent / 100 for percent in (10, 25, 50, 75, 90)}
    offers = filings.filter(all_not_null(*_MARKET_KEYS))
    percentiles = exact_quantiles(
        offers, _MARKET_KEYS, "wage_annual_from", **probabilities
    )
    return percentiles.withColumnRenamed("observations", "filings")


def compare_offers_to_prevailing(filings: DataFrame) -> DataFrame:
    """Return the median offered/prevailing ratio and underpaid count per fiscal year and wage level."""
    group_keys = ["fiscal_year", "pw_wage_level"]
    offered = F.col("wage_annual_from")
    prevailing = annual_wage("prevailing_wage", "pw_unit_of_pay")
    valid_filings = filings.filter(
        all_not_null("fiscal_year") & (offered > 0) & (prevailing > 0)
    )
    ratios = valid_filings.select(
        *group_keys, finite_or_null(offered / prevailing).alias("ratio")
    )
    underpaid_count = F.count_if(F.col("ratio") < UNDERPAID_RATIO).alias("underpaid")
    counts = ratios.groupBy(*group_keys).agg(filing_count(), underpaid_count)
    return merge_summaries(
        group_keys, counts, exact_median(ratios, group_keys, "ratio", "median_ratio")
    )


def find_wage_outliers(
    filings: DataFrame, max_ratio: float = 4, keep: Sequence[str] = ()
) -> DataFrame:
    """Find wages above or below the occupation median by more than a factor of ``max_ratio``."""
    wage = F.col("wage_annual_from")
    median = F.col("median_wage")
    occupation_medians = (
        exact_quantiles(filings, ["soc_code"], "wage_annual_from", median_wage=0.5)
        .filter((F.col("observations") >= MIN_WAGE_SAMPLES) & (median > 0))
        .drop("observations")
    )
    direction = F.when(wage > median * max_ratio, "high").when(
        wage < median / max_ratio, "low"
    )
    return (
        Lookup(occupation_medians)
        .join(filings, ["soc_code"])
        .select(
            "case_number", "soc_code", wage, *keep, median, direction.alias("direction")
        )
        .filter(all_not_null("direction"))
    )


def infer_pay_units(filings: DataFrame, tolerance: float = 2) -> DataFrame:
    """Suggest the pay unit that brings each wage outlier closest to its occupation median.

    A filing is returned only if the suggested wage is within a factor of ``tolerance`` of the median.
    """

    def score_pay_unit(unit: str) -> Column:
        wage = annual_wage(unit=F.lit(unit), fix_biweekly=True)
        return F.struct(
            F.abs(F.ln(wage / F.col("median_wage"))).alias("gap"),
            F.lit(unit).alias("suggested_unit"),
            wage.alias("suggested_wage"),
        )

    wage_columns = ["wage_rate_of_pay_from", "wage_unit_of_pay"]
    return (
        find_wage_outliers(filings, keep=wage_columns)
        .withColumn("best", F.least(*map(score_pay_unit, PAY_UNITS)))
        .filter(F.col("best.gap") <= math.log(tolerance))
        .select(
            "case_number",
            *wage_columns,
            "median_wage",
            "best.suggested_unit",
            "best.suggested_wage",
        )
    )


def compute_employer_wage_percentiles(filings: DataFrame) -> DataFrame:
    """Compute each employer's mean wage percentile, ranked within occupation and fiscal year."""
    join_keys = [*_MARKET_KEYS, "wage"]
    offers = filings.withColumn("wage", round_half_up("wage_annual_from"))
    percentile = (F.col("below") + F.col("copies") / 2) / F.col("observations")
    ranks = value_ranks(
        offers.filter(all_not_null(*_MARKET_KEYS)), _MARKET_KEYS, "wage"
    )
    return (
        Lookup(ranks.select(*join_keys, percentile.alias("percentile")))
        .join(offers.filter(has_employer()), join_keys)
        .groupBy("employer_name_norm")
        .agg(filing_count(), F.avg("percentile").alias("mean_percentile"))
    )


def estimate_growth_by_occupation(filings: DataFrame) -> DataFrame:
    """Estimate each occupation's annual wage growth factor using log-linear least squares."""
    return (
        filings.filter(all_not_null(*_MARKET_KEYS) & has_plausible_wage())
        .groupBy("soc_code")
        .agg(
            filing_count(),
            F.exp(F.regr_slope(F.ln("wage_annual_from"), "fiscal_year")).alias(
                "yearly_factor"
            ),
            (F.min("fiscal_year") < F.max("fiscal_year")).alias("spans_years"),
        )
        .filter((F.col("filings") >= MIN_WAGE_SAMPLES) & F.col("spans_years"))
        .drop("spans_years")
    )
