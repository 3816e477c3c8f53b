"""Metrics for requested positions, case outcomes and refilings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visadocket.functions.cells import number_cell
from visadocket.functions.columns import all_not_null, stack_rows
from visadocket.functions.measures import filing_count, has_employer
from visadocket.functions.numbers import finite_or_null
from visadocket.functions.periods import truncate_to_day, days_between
from visadocket.functions.text import normalize_text
from visadocket.operators.joins import Lookup
from visadocket.operators.ranking import top_per_group
from visadocket.schema import NUMBER_COLUMNS

# Maps each output column to the normalized status it counts.
STATUSES = {
    "certified": "CERTIFIED",
    "denied": "DENIED",
    "withdrawn": "WITHDRAWN",
    "certified_withdrawn": "CERTIFIED - WITHDRAWN",
}

# Columns that break down a filing's requested positions by filing basis.
FILING_BASIS_COLUMNS = (
    "new_employment",
    "continued_employment",
    "change_previous_employment",
    "new_concurrent_employment",
    "change_employer",
    "amended_petition",
)

REFILING_WINDOW_DAYS = 90


def summarize_outcomes_by_visa_class(filings: DataFrame) -> DataFrame:
    """Summarize case outcomes per fiscal year and visa class.

    Reports status counts, the denial rate and the median days to first decision. The median's
    aggregation buffer holds one counter per distinct day count.
    """
    status, days = F.col("status"), F.col("days")
    days_to_decision = days_between(
        "received_date", F.coalesce("original_cert_date", "decision_date")
    )
    return (
        filings.filter(all_not_null("fiscal_year"))
        .withColumns(
            {"status": normalize_text("case_status"), "days": days_to_decision}
        )
        .groupBy("fiscal_year", "visa_class")
        .agg(
            filing_count(),
            *(
                F.count_if(status == value).alias(name)
                for name, value in STATUSES.items()
            ),
            F.count_if(~status.isin(*STATUSES.values())).alias("other_status"),
            (F.count_if(status == STATUSES["denied"]) / F.count("*")).alias(
                "denial_rate"
            ),
            F.median(F.when(days >= 0, days)).alias("median_days"),
        )
    )


def sum_positions_by_filing_basis(filings: DataFrame) -> DataFrame:
    """Sum requested positions by fiscal year and filing basis, with their share of the year's total."""

    def sum_positions(basis: str) -> Column:
        value = finite_or_null(basis) if basis in NUMBER_COLUMNS else number_cell(basis)
        return F.sum(F.greatest(value, F.lit(0))).alias(basis)

    return (
        filings.filter(all_not_null("fiscal_year"))
        .groupBy("fiscal_year")
        .agg(*map(sum_positions, FILING_BASIS_COLUMNS))
        .withColumn("total", sum(map(F.col, FILING_BASIS_COLUMNS)))
        .unpivot(["fiscal_year", "total"], FILING_BASIS_COLUMNS, "ground", "positions")
        .withColumn("position_share", F.try_divide("positions", "total"))
        .drop("total")
    )


def find_refilings(
    filings: DataFrame, within_days: int = REFILING_WINDOW_DAYS
) -> DataFrame:
    """Match each denied or withdrawn filing to the next with the same employer, title and state.

    This is an as-of join where the number of calendar days bounds the rows per key. The match is
    always the first candidate, or the second if the first is the closed filing itself. Both are
    computed once per job and decision day, then joined back to all filings with that key.
    """
    job_keys = ["employer_name_norm", "job_title_norm", "worksite_state"]
    has_job_keys = (
        all_not_null("worksite_state")
        & has_employer()
        & (F.col("job_title_norm") != "")
    )
    cases = filings.select(
        *job_keys,
        "case_number",
        normalize_text("case_status").alias("status"),
        F.unix_date(truncate_to_day("received_date")).alias("received_day"),
        F.unix_date(truncate_to_day("decision_date")).alias("decision_day"),
    ).filter(all_not_null("case_number"))
    is_closed = F.col("status").isin(STATUSES["denied"], STATUSES["withdrawn"])
    closed_cases = cases.filter(is_closed & all_not_null("decision_day") & has_job_keys)
    decisions = closed_cases.select(*job_keys, "decision_day").distinct()
    other_cases = F.filter(
        "first_two",
        lambda candidate: candidate.refiled_case_number != F.col("case_number"),
    )
    return (
        Lookup(_find_next_two_cases(decisions, cases, job_keys, within_days))
        .join(closed_cases, decisions.columns, "left")
        .withColumn("next", F.get(other_cases, 0))
        .select(
            "case_number",
            "next.refiled_case_number",
            "next.refiled_status",
            "next.gap_days",
        )
    )


def _find_next_two_cases(
    decisions: DataFrame, cases: DataFrame, job_keys: list[str], within_days: int
) -> DataFrame:
    """Return each job's ``first_two`` cases received up to ``within_days`` after ``decision_day``.

    The range join uses bins of ``within_days`` days, so each decision only needs to check two bins.
    For a given job, a bin holds at most one decision and two candidates per day.
    """
    decision_bin = F.floor(F.col("decision_day") / within_days)
    received_cases = cases.drop("decision_day")
    candidates = top_per_group(
        received_cases, ["received_day", *job_keys], ["case_number"], 2
    )
    candidates = candidates.withColumn(
        "block", F.floor(F.col("received_day") / within_days)
    )
    gap_days = F.col("received_day") - F.col("decision_day")
    refiling = F.struct(
        gap_days.alias("gap_days"),
        F.col("case_number").alias("refiled_case_number"),
        F.col("status").alias("refiled_status"),
    )
    return (
        decisions.withColumn("block", stack_rows([decision_bin], [decision_bin + 1]))
        .join(candidates.hint("merge"), [*job_keys, "block"])
        .filter(gap_days.between(1, within_days))
        .groupBy(*job_keys, "decision_day")
        .agg(F.slice(F.sort_array(F.collect_list(refiling)), 1, 2).alias("first_two"))
    )
