"""Deduplicate filings to the latest version of each case.

Versions are ordered by decision date, falling back to received date when there is no decision.
Undated rows sort as the latest, and all rows with a null case number are treated as one case.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visadocket.functions.periods import version_date
from visadocket.operators.conform import cast_cells
from visadocket.operators.ranking import first_per_group, top_per_group
from visadocket.schema import FILING_TYPES

# Tie-breakers for versions with the same date: prefer the later release, then the later row.
RELEASE_ORDER = ("release_id", "row_id")

# Columns that must be cast before versions can be compared.
KEY_TYPES = {
    name: FILING_TYPES[name]
    for name in ("case_number", "received_date", "decision_date")
}
_NON_KEY_TYPES = {
    name: dtype for name, dtype in FILING_TYPES.items() if name not in KEY_TYPES
}


def version_rank(
    tie_breakers: Sequence[str] = RELEASE_ORDER, undated_wins: bool = True
) -> Column:
    """Build a struct sort key that is greater for later versions."""
    date = version_date()
    preferred = date.isNull() if undated_wins else date.isNotNull()
    return F.struct(
        preferred.alias("preferred"), date.alias("version_date"), *tie_breakers
    )


def latest_per_case(
    versions: DataFrame,
    tie_breakers: Sequence[str] = RELEASE_ORDER,
    undated_wins: bool = True,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the latest version of each case, with all its columns, in a single shuffle.

    Args:
        versions: Typed rows.
        tie_breakers: Columns that break ties on the version date, in descending order.
        undated_wins: If false, an undated row is kept only when the case has no dated one.
        within: Additional grouping columns, for example to keep one version per release.
    """
    sort_desc = F.desc_nulls_first if undated_wins else F.desc_nulls_last
    latest_first = [sort_desc(version_date()), *map(F.desc, tie_breakers)]
    return first_per_group(versions, ["case_number", *within], latest_first)


def latest_from_cells(
    raw_df: DataFrame, tie_breakers: Sequence[str] = RELEASE_ORDER
) -> DataFrame:
    """Deduplicate and cast raw rows. Only the dates are parsed for superseded versions."""
    return cast_cells(
        latest_per_case(cast_cells(raw_df, KEY_TYPES), tie_breakers), _NON_KEY_TYPES
    )


def compare_with_stored(
    versions: DataFrame, stored: DataFrame, stored_cols: Sequence[str] = ()
) -> DataFrame:
    """Classify each case's latest incoming version as 'inserted', 'updated' or 'ignored'.

    Deduplication and comparison share one shuffle: a case's stored row is ranked first and its
    latest incoming version second. Only the version columns and ``stored_cols`` are read from the
    stored table.

    Args:
        versions: Incoming rows, already cast to ``KEY_TYPES``. A ``merge_action`` column is added.
        stored: Existing rows, one per case. On a tie, the incoming version replaces the stored row.
            Release and row IDs are compared only if this table has those columns.
        stored_cols: Columns of the stored row to return as ``stored_<name>``.
    """
    rank = version_rank([name for name in RELEASE_ORDER if name in stored.columns])
    existing = stored.select(
        "case_number", F.struct(rank.alias("rank"), *stored_cols).alias("stored")
    )
    incoming = versions.select(
        "case_number", version_rank().alias("rank"), F.struct("*").alias("row")
    )
    candidates = incoming.unionByName(existing, allowMissingColumns=True)

    order = F.desc_nulls_first("rank")
    is_matched = F.isnotnull("rival")
    action = F.when(~is_matched, "inserted").when(
        rank >= F.col("rival.rank"), "updated"
    )
    return (
        top_per_group(candidates, ["case_number"], [order], 2)
        .withColumn(
            "rival",
            F.lag("stored").over(Window.partitionBy("case_number").orderBy(order)),
        )
        .filter(F.isnotnull("row") & ((F.col("list_rank") == 1) | is_matched))
        .select("row.*", "rival")
        .withColumn("merge_action", action.otherwise("ignored"))
        .withColumns({f"stored_{name}": F.col(f"rival.{name}") for name in stored_cols})
        .drop("rival")
    )


def changes_from_cells(raw_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate and cast raw rows, adding each case's ``merge_action`` against ``stored``."""
    return cast_cells(
        compare_with_stored(cast_cells(raw_df, KEY_TYPES), stored), _NON_KEY_TYPES
    )
