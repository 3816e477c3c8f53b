"""Canonical definitions of the derived filing columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from visadocket.functions import periods
from visadocket.functions.columns import built_once
from visadocket.functions.text import format_location, normalize_text
from visadocket.functions.wages import annual_wage

_DEFINITIONS = {
    "primary_date": periods.filing_date,
    "received_year": lambda: F.year("primary_date"),
    "received_month": lambda: periods.month_label("primary_date"),
    "fiscal_year": lambda: periods.fiscal_year("primary_date"),
    "worksite_location": lambda: format_location("worksite_city", "worksite_state"),
    "employer_location": lambda: format_location("employer_city", "employer_state"),
    "employer_name_norm": lambda: normalize_text("employer_name"),
    "job_title_norm": lambda: normalize_text("job_title"),
    "soc_title_norm": lambda: normalize_text("soc_title"),
    "wage_annual_from": annual_wage,
    "primary_date_str": lambda: periods.date_label("primary_date"),
    "fiscal_quarter": lambda: periods.fiscal_quarter("primary_date"),
    "fy_label": lambda: periods.fiscal_label("fiscal_year"),
}


@built_once
def derived_column(name: str) -> Column:
    """Build the named column, which may depend on filing columns and earlier derived columns."""
    return _DEFINITIONS[name]()


def derived_columns(names: Iterable[str]) -> dict[str, Column]:
    """Map derived column names to their expressions, for use with ``withColumns``."""
    return {name: derived_column(name) for name in names}
