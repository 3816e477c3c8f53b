"""Batch metrics and exports for all saved selections."""

import logging

from pyspark.sql import DataFrame, SparkSession

from visadocket.analytics.saved_selections import (
    compute_kpis_per_selection,
    compute_rankings_per_selection,
)
from visadocket.jobs.export import export_saved_selections
from visadocket.operators.saved_selections import SavedSelections
from visadocket.sources.tables import load_filings, read_table
from visadocket.workspace import generate_scratch_path

log = logging.getLogger(__name__)


def saved_selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per saved selection. Invalid patterns are logged without failing the job."""
    filings, selections = _load(spark, data_dir)
    for invalid_row in selections.invalid().toLocalIterator():
        log.warning(
            "Selection %d has an invalid pattern: employer %r, job %r", *invalid_row
        )
    return compute_kpis_per_selection(filings, selections)


def saved_selection_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 employers, job titles and occupations for each saved selection."""
    return compute_rankings_per_selection(*_load(spark, data_dir))


def saved_selection_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one CSV export per saved selection and return the export manifest."""
    output_path = output_dir or generate_scratch_path(spark, "saved-selections")
    return export_saved_selections(*_load(spark, data_dir), output_path)


def _load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, SavedSelections]:
    filings = load_filings(spark, data_dir)
    return filings, SavedSelections(
        read_table(spark, data_dir, "selections"), years_from=filings
    )
