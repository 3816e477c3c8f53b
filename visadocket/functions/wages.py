"""Expressions for annualizing pay rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from visadocket.functions.columns import ColumnOrName, as_column
from visadocket.functions.numbers import finite_or_null

# Pay periods per year by pay unit keyword. The first matching keyword takes precedence.
PERIODS_PER_YEAR = {"hour": 2080, "week": 52, "bi": 26, "month": 12, "year": 1}

# Annual wages outside this range almost always indicate an incorrect pay unit.
PLAUSIBLE_WAGE_RANGE = (10_000, 1_000_000)


def periods_per_year(unit: ColumnOrName, fix_biweekly: bool = False) -> Column:
    """Return the number of pay periods per year, or null for an unknown unit.

    'Bi-Weekly' matches 'week' and yields 52 periods instead of the correct 26. This is the default
    because published figures depend on it; set ``fix_biweekly`` to match 'bi' first.
    """
    keywords = list(PERIODS_PER_YEAR)
    if fix_biweekly:
        keywords.sort(key=lambda keyword: keyword != "bi")
    unit = F.lower(unit)
    return F.coalesce(
        *(
            F.when(unit.contains(keyword), PERIODS_PER_YEAR[keyword])
            for keyword in keywords
        )
    )


def annual_wage(
    rate: ColumnOrName = "wage_rate_of_pay_from",
    unit: ColumnOrName = "wage_unit_of_pay",
    fix_biweekly: bool = False,
) -> Column:
    """Return the unrounded annual wage, or null unless the rate is finite and the unit is known."""
    return finite_or_null(as_column(rate) * periods_per_year(unit, fix_biweekly))


def has_plausible_wage() -> Column:
    """Check whether a filing's annual wage is within the plausible range used for estimates."""
    return F.col("wage_annual_from").between(*PLAUSIBLE_WAGE_RANGE)
