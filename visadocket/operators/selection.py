"""Apply a single set of dashboard filters to enriched filings."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visadocket.functions.columns import all_of, stack_rows
from visadocket.functions.derived import derived_columns
from visadocket.schema import CALENDAR, YEAR_COLUMNS

ALL_STATES = "All"


@dataclass(frozen=True)
class Selection:
    """A year and optional filters, combined with AND. Blank or empty filters are ignored.

    Attributes:
        year_type: ``CALENDAR`` or ``FISCAL``.
        year: The calendar or fiscal year; ``None`` selects the latest one in the table.
        state: The exact worksite state; ``None`` or 'All' for every state.
        employer_query: A regular expression to search for in the normalized employer name. It is
            trimmed and upper-cased first, so write ``[0-9]`` rather than a lower-case escape.
        job_query: Like ``employer_query``, for the normalized job title.
        job_titles: Normalized job titles to include.
        soc_prefix: A literal prefix of the occupation code.
        soc_titles: Normalized occupation titles to include.
        literal: Treat both queries as plain text instead of regular expressions.
    """

    year_type: str = CALENDAR
    year: int | None = None
    state: str | None = None
    employer_query: str = ""
    job_query: str = ""
    job_titles: Sequence[str] = ()
    soc_prefix: str = ""
    soc_titles: Sequence[str] = ()
    literal: bool = False

    def __post_init__(self) -> None:
        if self.year_type not in YEAR_COLUMNS:
            raise ValueError(
                f"year_type must be one of {list(YEAR_COLUMNS)}: {self.year_type!r}"
            )

    @property
    def year_column(self) -> str:
        """The name of the year column for ``year_type``."""
        return YEAR_COLUMNS[self.year_type]

    def conditions(self, columns: Collection[str]) -> Iterator[Column]:
        """Yield a predicate for each active filter other than the year.

        ``soc_prefix`` and ``job_query`` are skipped if their column is not in ``columns``.
        """
        if self.state not in (None, ALL_STATES):
            yield F.col("worksite_state") == self.state
        if self.soc_prefix.strip() and "soc_code" in columns:
            yield F.startswith("soc_code", F.lit(self.soc_prefix.strip()))
        if self.soc_titles:
            yield F.col("soc_title_norm").isin(*self.soc_titles)
        if self.job_titles:
            yield F.col("job_title_norm").isin(*self.job_titles)
        if self.employer_query.strip():
            yield self._search("employer_name_norm", self.employer_query)
        if self.job_query.strip() and "job_title_norm" in columns:
            yield self._search("job_title_norm", self.job_query)

    def _search(self, column: str, query: str) -> Column:
        match_fn = F.contains if self.literal else F.regexp_like
        return match_fn(column, F.lit(query.strip().upper()))


def latest_year(filings: DataFrame, year_type: str) -> int:
    """Return the latest year of the given type, which is the default for a selection."""
    year = filings.agg(F.max(YEAR_COLUMNS[year_type])).first()[0]
    if year is None:
        raise ValueError("No filing has a date, so there is no year to report on")
    return year


def select_filings(filings: DataFrame, selection: Selection) -> DataFrame:
    """Filter enriched filings by ``selection``. Undated filings have no year and never match."""
    year = selection.year
    if year is None:
        year = filings.agg(F.max(selection.year_column)).scalar()
    in_year = F.col(selection.year_column) == year
    return filings.filter(all_of([in_year, *selection.conditions(filings.columns)]))


def explode_year_types(df: DataFrame) -> DataFrame:
    """Explode each row into two, with its calendar year and its fiscal year as ``year_no``."""
    years = stack_rows(
        *((F.lit(year_type), column) for year_type, column in YEAR_COLUMNS.items())
    )
    return df.select("*", years.alias("year_type", "year_no"))


def add_period_labels(filings: DataFrame) -> DataFrame:
    """Add the filing date as a string, its fiscal quarter and a label such as 'FY2024'."""
    return filings.withColumns(
        derived_columns(["primary_date_str", "fiscal_quarter", "fy_label"])
    )
