"""Geographic reports on worksite locations, employer-to-worksite flows and trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visadocket.analytics.dashboard import RANKING_SIZE, compute_kpis
from visadocket.functions import periods
from visadocket.functions.columns import all_not_null
from visadocket.functions.measures import filing_count, filing_total, total_positions
from visadocket.functions.names import extract_naics_sector
from visadocket.functions.text import normalize_text, place
from visadocket.operators.joins import Lookup
from visadocket.operators.pagerank import pagerank
from visadocket.operators.ranking import (
    count_filings,
    filing_count_order,
    top_per_group,
)
from visadocket.operators.sequences import fill_gaps
from visadocket.workspace import materialize


def compute_state_flows(filings: DataFrame) -> DataFrame:
    """Compute yearly filing counts, shares and net flows from employer state to worksite state."""
    from_state = F.col("from_state")
    to_state = F.col("to_state")
    count = F.col("filings")
    origin_window = Window.partitionBy("fiscal_year", from_state)
    state_pair_window = Window.partitionBy(
        "fiscal_year", F.sort_array(F.array(from_state, to_state))
    )
    reverse_count = F.sum(count).over(state_pair_window) - count
    return (
        count_filings(filings, "fiscal_year", "employer_state", "worksite_state")
        .groupBy(
            "fiscal_year",
            normalize_text("employer_state").alias("from_state"),
            normalize_text("worksite_state").alias("to_state"),
        )
        .agg(filing_total())
        .filter((from_state != "") & (to_state != ""))
        .withColumn("filing_share", count / F.sum(count).over(origin_window))
        .withColumn(
            "net_filings",
            F.when(from_state == to_state, 0).otherwise(count - reverse_count),
        )
    )


def compute_location_quotients(filings: DataFrame) -> DataFrame:
    """Compute each two-digit NAICS sector's share per state relative to its overall share."""
    counts = (
        filings.groupBy(
            "worksite_state", extract_naics_sector("naics_code").alias("sector")
        )
        .agg(filing_count(), total_positions())
        .filter(all_not_null("worksite_state", "sector"))
    )
    count = F.col("filings")
    # Safe to broadcast: two-digit codes allow at most 100 sectors.
    overall_shares = (
        counts.groupBy("sector")
        .agg(filing_total())
        .select(
            "sector",
            (count / F.sum(count).over(Window.partitionBy())).alias("overall_share"),
        )
    )
    state_share = count / F.sum(count).over(Window.partitionBy("worksite_state"))
    quotient = (state_share / F.col("overall_share")).alias("location_quotient")
    return counts.join(F.broadcast(overall_shares), "sector").select(
        *counts.columns, quotient
    )


def get_top_cities(filings: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return the top ``k`` worksite cities by filing count per fiscal year, with their KPIs.

    Cities are ranked first so that the expensive exact employer counts and median wages are
    computed only for the top ``k``. Place names are normalized per spelling, not per filing.
    """
    raw_keys = ["fiscal_year", "worksite_city", "worksite_state"]
    place_keys = ["fiscal_year", "place"]
    counts = count_filings(filings, *raw_keys)
    place_variants = materialize(
        counts.withColumn("place", place(*raw_keys[1:])), "places"
    )
    totals = (
        place_variants.filter(all_not_null("place"))
        .groupBy(*place_keys)
        .agg(filing_total())
    )
    top_cities = top_per_group(totals, ["fiscal_year"], filing_count_order("place"), k)
    top_city_filings = Lookup(
        place_variants.join(top_cities, place_keys).drop("filings")
    ).join(filings, raw_keys)
    return compute_kpis(top_city_filings, ["fiscal_year", "list_rank", "place"])


def compute_monthly_growth(filings: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series per state with rolling 12-month totals and YoY growth."""
    with_month = filings.withColumn("month", periods.month_index("primary_date"))
    counts = count_filings(with_month, "worksite_state", "month")
    all_months = counts.agg(F.sequence(F.min("month"), F.max("month"))).scalar()
    state_window = Window.partitionBy("worksite_state").orderBy("month")
    return fill_gaps(counts, "worksite_state", "month", "filings", all_months).select(
        "worksite_state",
        periods.month_label(periods.month_start_from_index("month")).alias(
            "received_month"
        ),
        "filings",
        F.sum("filings").over(state_window.rowsBetween(-11, 0)).alias("filings_12m"),
        (F.try_divide("filings", F.lag("filings", 12).over(state_window)) - 1).alias(
            "growth"
        ),
    )


def count_active_positions(filings: DataFrame) -> DataFrame:
    """Count certified filings and positions active on the first day of each month, per state.

    Filings are pre-aggregated by first and last month of employment before exploding into months.
    """
    first_month = periods.month_index(F.date_sub("begin_date", 1)) + 1
    last_month = periods.month_index("end_date")
    return (
        filings.filter(
            all_not_null("worksite_state")
            & (normalize_text("case_status") == "CERTIFIED")
        )
        .groupBy("worksite_state", first_month.alias("first"), last_month.alias("last"))
        .agg(filing_count(), total_positions())
        .filter(F.col("first") <= F.col("last"))
        .withColumn("month", F.explode(F.sequence("first", "last")))
        .groupBy(
            "worksite_state",
            periods.month_start_from_index("month").alias("month_start"),
        )
        .agg(filing_total(), F.sum("positions").alias("positions"))
    )


def compute_city_pagerank(filings: DataFrame) -> DataFrame:
    """Compute PageRank over edges from employer city to worksite city, weighted by filings."""
    source_columns = ("employer_city", "employer_state")
    target_columns = ("worksite_city", "worksite_state")
    edges = (
        count_filings(filings, *source_columns, *target_columns)
        .groupBy(
            place(*source_columns).alias("source"),
            place(*target_columns).alias("target"),
        )
        .agg(F.sum("filings").alias("weight"))
        .filter(F.col("source") != F.col("target"))
    )
    return pagerank(edges).withColumnRenamed("node", "place")
