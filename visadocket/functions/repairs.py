"""Repair rules that rewrite malformed cells into formats the cleaning job can parse.

Rules cover only unambiguous formats and never match cells that already parse. Ambiguous values,
such as '12d' or 'see note', are left unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from visadocket.functions.columns import ColumnOrName
from visadocket.schema import DATE_COLUMNS, NUMBER_COLUMNS

_NUMBER_WORDS = [
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
]


@dataclass(frozen=True)
class RepairRule:
    """A rule that applies ``rewrite`` to cells in ``columns`` that fully match ``pattern``."""

    name: str
    columns: Sequence[str]
    pattern: str
    rewrite: Callable[[Column], Column]

    def apply(self, cell: ColumnOrName) -> Column:
        """Return the repaired string, or null if the cell does not match this rule."""
        text = F.trim(cell)
        return F.when(
            text.rlike(rf"\A(?:{self.pattern})\z"), self.rewrite(text).cast("string")
        )


REPAIR_RULES = (
    # An Excel serial date between 1982 and 2064 that lost its date formatting.
    RepairRule(
        "serial_day",
        DATE_COLUMNS,
        r"[345]\d{4}",
        lambda text: F.date_add(F.lit("1899-12-30"), text.try_cast("int")),
    ),
    RepairRule(
        "day_first",
        DATE_COLUMNS,
        r"\d\d?\.\d\d?\.\d{4}",
        lambda text: F.regexp_replace(text, r"(\d+)\.(\d+)\.", "$2/$1/"),
    ),
    RepairRule(
        "money",
        NUMBER_COLUMNS,
        r"(?=.*[$,U])\$?(?:\d{1,3}(?:,\d{3})++|\d+)(?:\.\d+)?(?: USD)?",
        lambda text: F.regexp_replace(text, "[^0-9.]", ""),
    ),
    RepairRule(
        "number_word",
        NUMBER_COLUMNS,
        "(?i)" + "|".join(_NUMBER_WORDS),
        lambda text: F.array_position(F.lit(_NUMBER_WORDS), F.lower(text)),
    ),
    # When a wage year is given as a validity period, use the period's start year.
    RepairRule(
        "wage_period",
        ["pw_oes_year"],
        r"\d\d?/\d\d?/\d{4} - \d\d?/\d\d?/\d{4}",
        lambda text: F.regexp_extract(text, r"\d{4}", 0),
    ),
)
