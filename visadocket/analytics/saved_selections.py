"""Dashboard metrics computed in batch for all saved selections."""

from pyspark.sql import DataFrame

from visadocket.analytics.dashboard import compute_all_rankings, compute_kpis
from visadocket.operators.joins import merge_summaries
from visadocket.operators.saved_selections import SavedSelections
from visadocket.workspace import materialize


def compute_kpis_per_selection(
    filings: DataFrame, selections: SavedSelections
) -> DataFrame:
    """Return each selection's year and KPIs, with zero counts and a null wage if nothing matches."""
    columns = ("selection_id", "employer_name_norm", "wage_annual_from")
    matches = selections.match(filings).select(*columns)
    kpis = compute_kpis(materialize(matches, "matches"), ["selection_id"])
    merged = merge_summaries(
        ["selection_id"], selections.years().drop("year_type"), kpis
    )
    return merged.fillna({"filings": 0, "employers": 0})


def compute_rankings_per_selection(
    filings: DataFrame, selections: SavedSelections
) -> DataFrame:
    """Rank employers, job titles and occupations for each selection with matching filings."""
    return compute_all_rankings(selections.match(filings), ["selection_id"])
