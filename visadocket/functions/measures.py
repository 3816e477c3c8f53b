"""Aggregate expressions and predicates shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from visadocket.functions.numbers import finite_or_null


def filing_count() -> Column:
    """Count rows as ``filings``. Each filing counts once, regardless of its number of positions."""
    return F.count("*").alias("filings")


def filing_total() -> Column:
    """Sum pre-aggregated ``filings`` counts."""
    return F.sum("filings").alias("filings")


def total_positions() -> Column:
    """Sum requested worker positions as ``positions``, treating missing values as zero."""
    return F.coalesce(
        F.sum(finite_or_null("total_worker_positions")), F.lit(0.0)
    ).alias("positions")


def most_frequent_by_filings(column: str) -> Column:
    """Return the value with the highest ``filings`` count, breaking ties by the smallest value."""
    return F.min_by(column, F.struct(-F.col("filings"), column))


def has_employer() -> Column:
    """Check whether a filing has a non-empty employer name."""
    return F.col("employer_name_norm") != ""
