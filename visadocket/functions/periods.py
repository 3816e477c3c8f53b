"""Timezone-independent expressions for filing dates and calendar and fiscal periods."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from visadocket.functions.columns import ColumnOrName, as_column
from visadocket.schema import DATE, FISCAL

# Candidate columns for the filing date, in priority order.
FILING_DATE_SOURCES = (
    "received_date",
    "decision_date",
    "begin_date",
    "original_cert_date",
    "end_date",
)

# The U.S. federal fiscal year starts on October 1, this many days before its calendar year.
_FISCAL_OFFSET_DAYS = 92


def filing_date(columns: Collection[str] = FILING_DATE_SOURCES) -> Column:
    """Return the first non-null filing date among the candidates present in ``columns``."""
    date_columns = [name for name in FILING_DATE_SOURCES if name in columns]
    return F.coalesce(*date_columns) if date_columns else F.lit(None).cast(DATE)


def version_date() -> Column:
    """Return the date used to order the versions of a case."""
    return F.coalesce("decision_date", "received_date")


def fiscal_year(date: ColumnOrName) -> Column:
    """Return the fiscal year; October through December belong to the following year."""
    return F.year(F.date_add(date, _FISCAL_OFFSET_DAYS))


def fiscal_quarter(date: ColumnOrName) -> Column:
    """Return the fiscal quarter, from 1 (October to December) to 4 (July to September)."""
    return F.quarter(date) % 4 + 1


def fiscal_label(year: ColumnOrName) -> Column:
    """Format a fiscal year as a label such as 'FY2024'."""
    return F.concat(F.lit("FY"), as_column(year).cast("string"))


def truncate_to_day(date: ColumnOrName) -> Column:
    """Cast to a date, dropping the time component."""
    return as_column(date).cast("date")


def days_between(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count calendar days from ``start_date`` to ``end_date``, ignoring the time of day."""
    return F.datediff(truncate_to_day(end_date), truncate_to_day(start_date))


def date_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return truncate_to_day(date).cast("string")


def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.concat(
        F.lpad(F.year(date), 4, "0"), F.lit("-"), F.lpad(F.month(date), 2, "0")
    )


def month_start(year_month: ColumnOrName) -> Column:
    """Return the first day of a ``yyyy-MM`` month."""
    return F.concat(year_month, F.lit("-01")).try_cast("date")


def month_index(date: ColumnOrName) -> Column:
    """Return the number of months since year 0, for monthly ranges and window frames."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start_from_index(index: ColumnOrName) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return F.add_months(_calendar_year_start(F.lit(0)), index)


def year_first_day(year_type: ColumnOrName, year: ColumnOrName) -> Column:
    """Return January 1 for a calendar year, or the preceding October 1 for a fiscal year."""
    offset_days = F.when(as_column(year_type) == FISCAL, _FISCAL_OFFSET_DAYS).otherwise(
        0
    )
    return F.date_sub(_calendar_year_start(year), offset_days)


def year_last_day(year_type: ColumnOrName, year: ColumnOrName) -> Column:
    """Return December 31 for a calendar year, or September 30 for a fiscal year."""
    return F.date_sub(year_first_day(year_type, as_column(year) + 1), 1)


def period_label(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """A caption such as 'Oct 01, 2023 — Sep 30, 2024'."""
    start_label, end_label = (
        F.date_format(day, "MMM dd, yyyy") for day in (start_date, end_date)
    )
    return F.concat(start_label, F.lit(" — "), end_label)


def _calendar_year_start(year: ColumnOrName) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1))
