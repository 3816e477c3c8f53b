"""String normalization and location formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from visadocket.functions.columns import ColumnOrName, as_column

# Unicode whitespace, plus the separator control characters U+001C to U+001F.
_WHITESPACE_PATTERN = r"[\s\x1c-\x1f]"
# Printable ASCII words separated by single spaces, with an optional trailing space.
_ASCII_WORDS_PATTERN = r"\A(?:[!-~]++ ?+)*+\z"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return F.regexp_replace(
        text, rf"(?U)\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Trim, collapse whitespace and convert to uppercase. Null becomes an empty string.

    Most values are single-spaced ASCII words and skip the expensive regex replacement.
    """
    text = as_column(text)
    collapsed = F.regexp_replace(text, rf"(?U){_WHITESPACE_PATTERN}+", " ")
    return null_to_empty(
        F.upper(
            F.trim(F.when(text.rlike(_ASCII_WORDS_PATTERN), text).otherwise(collapsed))
        )
    )


def format_location(city: ColumnOrName, state: ColumnOrName) -> Column:
    """Format the raw values as 'city, state', keeping the separator even if either is null."""
    return F.concat_ws(", ", null_to_empty(city), null_to_empty(state))


def place(city: ColumnOrName, state: ColumnOrName) -> Column:
    """Return a normalized 'CITY, STATE' grouping key, or null if either part is null or blank."""
    return F.concat(
        empty_to_null(normalize_text(city)),
        F.lit(", "),
        empty_to_null(normalize_text(state)),
    )
