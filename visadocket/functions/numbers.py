"""Helpers for sanitizing, rounding and casting doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from visadocket.functions.columns import ColumnOrName, as_column


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null.

    Modulo infinity preserves finite values and turns all others into NaN, so the input expression
    is evaluated only once.
    """
    return F.nanvl(as_column(number) % math.inf, F.lit(None))


def round_half_up(number: ColumnOrName) -> Column:
    """Round to the nearest whole number, ties away from zero. Only ties use the slower ``round``."""
    number = as_column(number)
    return F.when(F.abs(number - F.rint(number)) == 0.5, F.round(number)).otherwise(
        F.rint(number)
    )


def integer_or_null(number: ColumnOrName) -> Column:
    """Cast a double to an integer, returning null if it is fractional or out of range."""
    number = as_column(number)
    return F.when(number == F.rint(number), number.try_cast("int"))
