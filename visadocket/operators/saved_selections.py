"""Match filings against a whole table of saved selections in one pass.

Each filing is exploded on its join keys: calendar and fiscal year, and its own state and 'All'. It
therefore joins only to the selections for its year and state, and the remaining filters run as the
residual condition of that equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visadocket.functions.columns import all_of, stack_rows
from visadocket.functions.text import empty_to_null, null_to_empty, trim_whitespace
from visadocket.operators.joins import Lookup
from visadocket.operators.selection import ALL_STATES, explode_year_types
from visadocket.schema import CALENDAR, FISCAL

# Maps each query field of a selection to the filing column it searches.
_QUERY_COLUMNS = {"employer_query": "employer_name_norm", "job_query": "job_title_norm"}


class SavedSelections:
    """A table of saved selections, validated and normalized once for matching.

    Args:
        selections: The saved selections.
        years_from: Enriched filings whose latest year is the default for selections without one.
            If omitted, matching ignores years.
    """

    def __init__(
        self, selections: DataFrame, years_from: DataFrame | None = None
    ) -> None:
        self._year_keys = [] if years_from is None else ["year_type", "year_no"]
        if years_from is not None:
            selections = _resolve_years(selections, years_from)
        self._criteria = Lookup(_criteria(selections, self._year_keys))

    def years(self) -> DataFrame:
        """Return each ``selection_id`` with its ``year_type`` and ``year_no``."""
        return self._criteria.table.select("selection_id", *self._year_keys)

    def invalid(self) -> DataFrame:
        """Return the selections whose employer or job query is not a valid regular expression."""
        return self._criteria.table.filter(~F.col("is_valid")).select(
            "selection_id", *_QUERY_COLUMNS
        )

    def match(self, filings: DataFrame) -> DataFrame:
        """Return one row per enriched filing and valid selection it matches. Supports streaming."""
        all_states = F.lit(ALL_STATES)
        states = stack_rows([all_states], [F.nullif("worksite_state", all_states)])
        exploded_df = filings.withColumn("state_choice", states)
        if self._year_keys:
            exploded_df = explode_year_types(exploded_df)
        candidates = self._criteria.join(
            exploded_df, ["state_choice", *self._year_keys]
        )
        criteria_cols = set(self._criteria.table.columns) - {"selection_id"}
        return candidates.filter(_matches_remaining_filters()).drop(*criteria_cols)


def _resolve_years(selections: DataFrame, filings: DataFrame) -> DataFrame:
    max_cy, max_fy = filings.agg(F.max("received_year"), F.max("fiscal_year")).first()
    is_fiscal = F.col("year_type") == FISCAL
    return selections.withColumns(
        {
            "year_type": F.when(is_fiscal, FISCAL).otherwise(CALENDAR),
            "year_no": F.coalesce(
                "pick_year", F.when(is_fiscal, max_fy).otherwise(max_cy)
            ),
        }
    )


def _criteria(selections: DataFrame, year_keys: list[str]) -> DataFrame:
    """Normalize the filters; null means no filter. Invalid selections get a null join key."""

    def is_valid_regex(query_col: str) -> Column:
        method = (F.lit("java.util.regex.Pattern"), F.lit("compile"))
        return F.try_reflect(*method, null_to_empty(query_col)).isNotNull()

    array_cols = ("job_titles", "soc_titles")
    is_plain = {
        f"{name}_is_plain": F.col(name).rlike(r"\A[\p{L}\p{N} ]*\z")
        for name in _QUERY_COLUMNS
    }
    return (
        selections.select(
            "selection_id",
            *year_keys,
            F.coalesce("worksite_state", F.lit(ALL_STATES)).alias("state_choice"),
            *(
                empty_to_null(F.upper(trim_whitespace(name))).alias(name)
                for name in _QUERY_COLUMNS
            ),
            empty_to_null(trim_whitespace("soc_prefix")).alias("soc_prefix"),
            *(F.when(F.size(name) > 0, F.col(name)).alias(name) for name in array_cols),
        )
        .withColumns(
            {"is_valid": all_of(map(is_valid_regex, _QUERY_COLUMNS)), **is_plain}
        )
        .withColumn("state_choice", F.when(F.col("is_valid"), F.col("state_choice")))
    )


def _matches_remaining_filters() -> Column:
    """Build the predicate for all filters other than year and state, cheapest first.

    Queries without special characters use a substring match, because a non-constant regex is
    recompiled for every row.
    """
    predicates = {
        "soc_prefix": F.startswith("soc_code", "soc_prefix"),
        "soc_titles": F.array_contains("soc_titles", F.col("soc_title_norm")),
        "job_titles": F.array_contains("job_titles", F.col("job_title_norm")),
    }
    for query_col, text_col in _QUERY_COLUMNS.items():
        substring_match = F.when(
            F.col(f"{query_col}_is_plain"), F.contains(text_col, query_col)
        )
        predicates[query_col] = substring_match.otherwise(
            F.regexp_like(text_col, query_col)
        )
    return all_of(
        F.isnull(criterion) | predicate for criterion, predicate in predicates.items()
    )
