"""Export selected filings to CSV. Executors write the files; no rows are collected to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visadocket.functions.columns import all_not_null, select_existing_columns
from visadocket.operators.joins import Lookup
from visadocket.operators.saved_selections import SavedSelections
from visadocket.schema import CALENDAR, DATE, FISCAL, ID, TEXT, to_ddl
from visadocket.sources.archive import unpack_files
from visadocket.sources.csv_table import read_csv_cells, write_csv
from visadocket.workspace import save_named

# Exported columns, in output order.
EXPORT_COLUMNS = (
    "primary_date",
    "fiscal_year",
    "received_year",
    "worksite_state",
    "employer_name",
    "job_title",
    "soc_code",
    "soc_title",
    "wage_annual_from",
    "wage_unit_of_pay",
)

# Example export name: 'filings_selection_2023_FY.csv'.
_NAME_PREFIX = "filings_"
_NAME_SUFFIX = "selection_%d_%s.csv"
_YEAR_TAGS = {CALENDAR: "CY", FISCAL: "FY"}


def select_export_columns(selected: DataFrame) -> DataFrame:
    """Select the export columns, skipping any that are missing from the input."""
    return select_existing_columns(selected, EXPORT_COLUMNS)


def export_filings(
    selected: DataFrame, year_type: str, year: int, output_dir: str
) -> str:
    """Write a selection as CSV part files in a directory named by year, and return its path."""
    path = f"{output_dir}/{_NAME_PREFIX}{_NAME_SUFFIX % (year, _YEAR_TAGS[year_type])}"
    _write(select_export_columns(selected), path)
    return path


def export_saved_selections(
    filings: DataFrame, selections: SavedSelections, output_dir: str
) -> DataFrame:
    """Export all saved selections in one pass, overwriting previous exports, and return a manifest.

    Each selection is written to the partition ``exports/selection_id=<id>/export=<name>``, with a
    header-only file if no rows match. The manifest is computed from the written files to keep it
    consistent with them, and is saved alongside them as ``export_manifest.parquet``.
    """
    export_dir = f"{output_dir}/exports"
    name_lookup = Lookup(_build_export_names(selections.years()))
    matched_df = name_lookup.join(selections.match(filings), ["selection_id"])
    export_df = select_existing_columns(
        matched_df, ["selection_id", "export", *EXPORT_COLUMNS]
    )
    # Rebalance so each small selection produces one file and large ones are split across tasks.
    _write(
        export_df.hint("rebalance", "selection_id"),
        export_dir,
        "selection_id",
        "export",
    )

    header = select_export_columns(filings).columns
    schema = to_ddl({**dict.fromkeys(header, TEXT), "selection_id": ID, "export": TEXT})
    export_stats = _count_records(
        read_csv_cells(filings.sparkSession, export_dir, schema)
    )
    manifest_entries = name_lookup.table.join(
        export_stats, "selection_id", "left"
    ).fillna({"row_count": 0})
    manifest = save_named(manifest_entries, "export_manifest", output_dir)
    unpack_files(
        manifest.filter(F.col("row_count") == 0),
        export_dir,
        name=F.format_string(
            "selection_id=%d/export=%s/part-00000.csv", "selection_id", "export"
        ),
        content=F.lit(",".join(header) + "\n"),
    )
    return manifest.drop("export")


def _build_export_names(selection_years: DataFrame) -> DataFrame:
    year_tag = F.when(F.col("year_type") == FISCAL, _YEAR_TAGS[FISCAL]).otherwise(
        _YEAR_TAGS[CALENDAR]
    )
    suffix = F.when(
        all_not_null("year_no"), F.format_string(_NAME_SUFFIX, "year_no", year_tag)
    )
    name = F.concat(F.lit(_NAME_PREFIX), suffix.otherwise("selection.csv"))
    return selection_years.select(
        "selection_id", suffix.alias("name_suffix"), name.alias("export")
    )


def _count_records(df: DataFrame) -> DataFrame:
    filing_date = F.col("primary_date").try_cast(DATE)
    return df.groupBy("selection_id").agg(
        F.count("*").alias("row_count"),
        F.min(filing_date).alias("first_date"),
        F.max(filing_date).alias("last_date"),
    )


def _write(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write CSV, casting ``primary_date`` to a string to preserve any fractional seconds."""
    write_csv(
        df.withColumn("primary_date", F.col("primary_date").cast(TEXT)),
        path,
        partition_by,
    )
