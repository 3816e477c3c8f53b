"""Dashboard metrics computed from enriched filings, either the full table or a filtered subset."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visadocket.functions import periods
from visadocket.functions.columns import (
    all_not_null,
    select_existing_columns,
    stack_rows,
)
from visadocket.functions.measures import filing_count, filing_total
from visadocket.operators.joins import merge_summaries
from visadocket.operators.quantiles import exact_median
from visadocket.operators.ranking import (
    count_filings,
    filing_count_order,
    add_list_rank,
    top_counts,
    top_per_group,
    top_rows,
)
from visadocket.operators.selection import add_period_labels, explode_year_types
from visadocket.schema import FISCAL, TEXT, YEAR_COLUMNS

RANKING_SIZE = 25
PICK_LIST_SIZE = 200
PREVIEW_SIZE = 50

# Preview columns, in display order.
PREVIEW_COLUMNS = (
    "primary_date_str",
    "fy_label",
    "fiscal_quarter",
    "employer_name",
    "job_title",
    "soc_code",
    "soc_title",
    "worksite_state",
    "wage_annual_from",
)

# Source column for each pick list.
TITLE_LISTS = {"job_title": "job_title_norm", "soc_title": "soc_title_norm"}
PICK_LISTS = {**TITLE_LISTS, "state": "worksite_state"}

# Grouping keys for each ranking: a label column and, for occupations, a detail column.
RANKING_KEYS = {
    "employer": ("employer_name",),
    "job_title": ("job_title_norm",),
    "occupation": ("soc_code", "soc_title_norm"),
}


def get_year_choices(filings: DataFrame) -> DataFrame:
    """Return the calendar and fiscal years with filings and their bounds; default to the latest."""
    years = filings.agg(
        *(F.collect_set(name).alias(name) for name in YEAR_COLUMNS.values())
    )
    return (
        explode_year_types(years)
        .select("year_type", F.sort_array("year_no").alias("years"))
        .withColumn("year_no", F.explode("years"))
        .select(
            "year_type",
            "year_no",
            periods.year_first_day("year_type", "year_no").alias("first_day"),
            periods.year_last_day("year_type", "year_no").alias("last_day"),
            (F.col("year_no") == F.array_max("years")).alias("is_default"),
        )
    )


def get_state_choices(filings: DataFrame) -> DataFrame:
    """Return distinct raw worksite states, ascending. Deduplicate first to keep the sort small."""
    states = (
        filings.select("worksite_state")
        .filter(all_not_null("worksite_state"))
        .distinct()
    )
    return add_list_rank(states, ["worksite_state"])


def count_choices(
    filings: DataFrame, list_names: Sequence[str] = tuple(PICK_LISTS)
) -> DataFrame:
    """Count filings per ``list_name`` and ``choice`` in a single scan."""

    def build_entry(list_name: str) -> tuple[Column, Column]:
        column = PICK_LISTS[list_name]
        return F.lit(list_name), (
            F.col(column) if column in filings.columns else F.lit(None).cast(TEXT)
        )

    entries = stack_rows(*map(build_entry, list_names)).alias("list_name", "choice")
    return count_filings(filings.select(entries), "list_name", "choice")


def get_title_choices(counts: DataFrame, k: int = PICK_LIST_SIZE) -> DataFrame:
    """Return the ``k`` most frequent job and occupation titles from :func:`count_choices`."""
    is_title = F.col("list_name").isin(*TITLE_LISTS)
    titles = counts.filter(is_title).withColumnRenamed("choice", "title")
    return top_per_group(titles, ["list_name"], filing_count_order("title"), k).drop(
        "filings"
    )


def aggregate_date_ranges(filings: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``filings`` count, ``first_date`` and ``last_date`` for each group."""
    return filings.groupBy(*keys).agg(
        filing_count(),
        F.min("primary_date").alias("first_date"),
        F.max("primary_date").alias("last_date"),
    )


def merge_date_ranges() -> list[Column]:
    """Return aggregate expressions that roll up :func:`aggregate_date_ranges` to a coarser grain."""
    first_date = F.min("first_date").alias("first_date")
    last_date = F.max("last_date").alias("last_date")
    return [filing_total(), first_date, last_date]


def aggregate_monthly_date_ranges(filings: DataFrame) -> DataFrame:
    """Aggregate date ranges by month and both year types to serve all of a page's date metrics."""
    return aggregate_date_ranges(
        filings, "received_year", "fiscal_year", "received_month"
    )


def compute_coverage_by_year(monthly_ranges: DataFrame) -> DataFrame:
    """Compute the filing count, date range and number of months with data for each year.

    Takes the output of :func:`aggregate_monthly_date_ranges`. Undated filings have a null year.
    """
    months_covered = F.size(F.collect_set("received_month")).alias("months_covered")
    return (
        explode_year_types(monthly_ranges)
        .groupBy("year_type", "year_no")
        .agg(*merge_date_ranges(), months_covered)
    )


def compute_kpis(filings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute exact ``filings``, ``employers`` and ``median_wage`` per group (one row if no keys).

    Employers are identified by normalized name, so all missing names count as one employer.
    """
    counts = (
        filings.groupBy(*keys, "employer_name_norm")
        .count()
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum("count")).alias("filings"),
            F.count("*").alias("employers"),
        )
    )
    medians = exact_median(filings, keys, "wage_annual_from", "median_wage")
    return merge_summaries(keys, counts, medians)


def build_kpi_cube(filings: DataFrame) -> DataFrame:
    """Compute KPIs for each calendar and fiscal year, per state and across all states."""
    state_groupings = stack_rows(
        (F.lit(True), F.lit(None)), (F.lit(False), "worksite_state")
    )
    exploded = (
        explode_year_types(filings)
        .select(
            "year_type",
            "year_no",
            "employer_name_norm",
            "wage_annual_from",
            state_groupings.alias("all_states", "worksite_state"),
        )
        .filter(
            all_not_null("year_no")
            & (F.col("all_states") | all_not_null("worksite_state"))
        )
    )
    return compute_kpis(
        exploded, ["year_type", "year_no", "all_states", "worksite_state"]
    )


def compute_ranking(filings: DataFrame, panel: str, k: int = RANKING_SIZE) -> DataFrame:
    """Compute one ranking from ``RANKING_KEYS``. Employers are grouped by raw name."""
    return top_counts(filings, RANKING_KEYS[panel], k)


def compute_all_rankings(
    filings: DataFrame, keys: Sequence[str] = (), k: int = RANKING_SIZE
) -> DataFrame:
    """Compute every ranking whose columns exist, per group, in a single scan and aggregation."""
    entries = [
        (F.lit(panel), label, detail[0] if detail else F.lit(""))
        for panel, (label, *detail) in RANKING_KEYS.items()
        if {label, *detail} <= set(filings.columns)
    ]
    stacked = filings.select(
        *keys, stack_rows(*entries).alias("panel", "label", "detail")
    )
    counts = count_filings(stacked, *keys, "panel", "label", "detail")
    ranked = top_per_group(
        counts, [*keys, "panel"], filing_count_order("label", "detail"), k
    )
    return ranked.select(*keys, "panel", "list_rank", "label", "detail", "filings")


def count_by_state(filings: DataFrame) -> DataFrame:
    """Count filings per worksite state, ranked by descending count."""
    return add_list_rank(
        count_filings(filings, "worksite_state"), filing_count_order("worksite_state")
    )


def count_by_month(filings: DataFrame) -> DataFrame:
    """Count filings per month in chronological order, omitting empty months."""
    month_start = periods.month_start("received_month").alias("month_start")
    counts = count_filings(filings, "received_month")
    return counts.select("received_month", month_start, "filings").orderBy(
        "month_start"
    )


def count_by_quarter(filings: DataFrame) -> DataFrame:
    """Count filings per fiscal quarter. Always return four rows, with zero for empty quarters."""
    quarter = periods.fiscal_quarter("primary_date")
    counts = (
        (F.lit(quarter_no), F.count_if(quarter == quarter_no))
        for quarter_no in (1, 2, 3, 4)
    )
    return filings.agg(stack_rows(*counts).alias("fiscal_quarter", "filings"))


def compute_wage_histogram(filings: DataFrame, bin_width: float = 10_000) -> DataFrame:
    """Count filings per half-open annual wage bin, omitting empty bins. Wages are not clipped."""
    if bin_width <= 0:
        raise ValueError(f"The bin width must be positive: {bin_width}")
    wage = F.col("wage_annual_from")
    binned = filings.select((wage - F.pmod(wage, bin_width)).alias("bin_start"))
    return (
        count_filings(binned, "bin_start")
        .select(
            "bin_start", (F.col("bin_start") + bin_width).alias("bin_end"), "filings"
        )
        .orderBy("bin_start")
    )


def preview(filings: DataFrame, limit: int = PREVIEW_SIZE) -> DataFrame:
    """Return the first ``limit`` filings by version date, then case number, with a ``row_no``."""
    date_columns = [
        name for name in ("decision_date", "received_date") if name in filings.columns
    ]
    order_by = [F.coalesce(*date_columns or ["primary_date"]).asc_nulls_last()]
    if "case_number" in filings.columns:
        order_by.append(F.asc_nulls_last("case_number"))
    preview_rows = top_rows(filings, order_by, limit).withColumnRenamed(
        "list_rank", "row_no"
    )
    return select_existing_columns(
        add_period_labels(preview_rows), ["row_no", *PREVIEW_COLUMNS]
    )


def panels(
    monthly_ranges: DataFrame, selected_filings: DataFrame, year_type: str
) -> DataFrame:
    """Return all metrics for a dashboard page as ``panel``, ``label``, ``detail`` and ``amount``.

    The monthly trend uses :func:`aggregate_monthly_date_ranges` over the full table; all other
    panels use ``selected_filings``. Quarters are included for fiscal years only.
    """

    def to_panel_rows(
        df: DataFrame, panel: str, label_column: str, amount_column: str = "filings"
    ) -> DataFrame:
        return df.select(
            F.lit(panel), F.col(label_column).cast(TEXT), F.lit(""), amount_column
        )

    trend = (
        monthly_ranges.filter(all_not_null("received_month"))
        .groupBy("received_month")
        .agg(filing_total())
    )
    kpis = compute_kpis(selected_filings).unpivot([], None, "figure", "amount")
    panel_dfs = [
        compute_all_rankings(selected_filings).drop("list_rank"),
        to_panel_rows(kpis, "kpi", "figure", "amount"),
        to_panel_rows(
            count_filings(selected_filings, "worksite_state"), "state", "worksite_state"
        ),
        to_panel_rows(trend, "month", "received_month"),
    ]
    if year_type == FISCAL:
        panel_dfs.append(
            to_panel_rows(
                count_by_quarter(selected_filings), "quarter", "fiscal_quarter"
            )
        )
    return reduce(DataFrame.union, panel_dfs).toDF("panel", "label", "detail", "amount")
