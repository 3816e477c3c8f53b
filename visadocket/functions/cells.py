"""Parse string cells into typed values. Unparseable cells become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from visadocket.functions.columns import ColumnOrName, as_column
from visadocket.functions.numbers import finite_or_null, integer_or_null
from visadocket.schema import DATE, NUMBER, TEXT, YEAR

# Null markers used by spreadsheets and CSV exports, matched against the entire cell.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Validate the format first, since Spark's casts also accept strings like '2023', '12d' and 'NaN'.
_ISO_DATE_PATTERN = r"\A *+(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?+ *+\z"
_US_DATE_PATTERN = r"\A *+\d\d?+/\d\d?+/(?!0000)\d\d\d\d *+\z"
_NUMBER_CHARACTERS = ".0123456789 +-eE"


def is_missing(cell: ColumnOrName) -> Column:
    """Check whether the cell is null, empty or an exact match for a missing-value marker."""
    cell = as_column(cell)
    return cell.isNull() | cell.isin(*MISSING_MARKERS)


def text_cell(cell: ColumnOrName) -> Column:
    """Return the raw string, preserving padding and leading zeros, or null if it is missing."""
    cell = as_column(cell)
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def date_cell(cell: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` (with optional time) or ``M/d/yyyy`` as a timezone-naive timestamp."""
    cell = as_column(cell)
    year = F.substring(F.rtrim(cell), -4, 4)
    month_and_day = F.replace(
        F.ltrim(F.substring_index(cell, "/", 2)), F.lit("/"), F.lit("-")
    )
    us_date_as_iso = F.when(
        cell.rlike(_US_DATE_PATTERN), F.concat_ws("-", year, month_and_day)
    )
    iso_date = F.when(cell.contains("/"), us_date_as_iso).when(
        cell.rlike(_ISO_DATE_PATTERN), cell
    )
    return iso_date.try_cast(DATE)


def number_cell(cell: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a finite double; values like '$1,000' become null."""
    cell = as_column(cell)
    has_only_numeric_chars = F.ltrim(cell, F.lit(_NUMBER_CHARACTERS)) == ""
    return finite_or_null(F.when(has_only_numeric_chars, cell).try_cast(NUMBER))


def year_cell(cell: ColumnOrName) -> Column:
    """Parse a year such as '2023' or '2023.0' as an integer."""
    return integer_or_null(number_cell(cell))


def parse_cell(cell: ColumnOrName, data_type: str) -> Column:
    """Parse the cell as the given schema type."""
    parsers = {TEXT: text_cell, DATE: date_cell, NUMBER: number_cell, YEAR: year_cell}
    return parsers[data_type](cell)
