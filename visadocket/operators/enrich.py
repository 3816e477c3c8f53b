"""Enrich a loaded table with the derived columns that reports need, preserving existing ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visadocket.functions.columns import all_not_null
from visadocket.functions.derived import derived_column, derived_columns
from visadocket.functions.periods import filing_date
from visadocket.functions.wages import annual_wage
from visadocket.schema import NUMBER

NAME_COLUMNS = ("employer_name", "job_title", "soc_title")


def enrich(filings: DataFrame) -> DataFrame:
    """Add the filing date, its periods, normalized names and the annual wage if missing."""
    return add_annual_wage(add_normalized_names(add_periods(filings)))


def add_periods(filings: DataFrame) -> DataFrame:
    """Add ``primary_date``, ``received_year``, ``received_month`` and ``fiscal_year``.

    Existing columns are kept as is, including nulls, to preserve partition pruning on tables
    partitioned by year. An all-null year column is treated as missing, and the month is recomputed
    along with the calendar year. The all-null check short-circuits on the first non-null value.
    """
    existing = set(filings.columns)

    def is_missing(year_col: str) -> bool:
        return (
            year_col not in existing or filings.filter(all_not_null(year_col)).isEmpty()
        )

    missing = []
    if is_missing("received_year"):
        missing.append("received_year")
    if "received_year" in missing or "received_month" not in existing:
        missing.append("received_month")
    if is_missing("fiscal_year"):
        missing.append("fiscal_year")
    if "primary_date" not in existing:
        filings = filings.withColumn("primary_date", filing_date(existing))
    return filings.withColumns(derived_columns(missing))


def add_normalized_names(filings: DataFrame) -> DataFrame:
    """Add a ``_norm`` column for each existing name column that does not have one."""
    existing = set(filings.columns)
    norm_cols = [f"{name}_norm" for name in NAME_COLUMNS if name in existing]
    return filings.withColumns(
        derived_columns(name for name in norm_cols if name not in existing)
    )


def add_annual_wage(filings: DataFrame) -> DataFrame:
    """Add ``wage_annual_from`` if missing. It is all null unless both pay columns exist."""
    existing = set(filings.columns)
    if "wage_annual_from" in existing:
        return filings
    has_pay_cols = {"wage_rate_of_pay_from", "wage_unit_of_pay"} <= existing
    wage = (
        derived_column("wage_annual_from") if has_pay_cols else F.lit(None).cast(NUMBER)
    )
    return filings.withColumn("wage_annual_from", wage)


def correct_biweekly_wages(filings: DataFrame) -> DataFrame:
    """Recompute the annual wage using 26 pay periods per year for bi-weekly pay."""
    return filings.withColumn("wage_annual_from", annual_wage(fix_biweekly=True))
