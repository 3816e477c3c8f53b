"""Conform spreadsheet rows with varying layouts to the typed filing schema."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visadocket.functions.cells import parse_cell
from visadocket.functions.columns import built_once, quoted, without_codegen
from visadocket.functions.derived import derived_columns
from visadocket.functions.repairs import REPAIR_RULES
from visadocket.schema import (
    DATE_COLUMNS,
    FILING_TYPES,
    HELPER_TYPES,
    NUMBER_COLUMNS,
    TEXT,
    column_for_header,
)

# No report reads this column, so it is pruned from any plan that does not keep full rows.
_FULL_ROW_ONLY_COLUMN = "employer_country"


def align_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep``, then the 38 filing columns as strings, regardless of the input layout.

    Header matching ignores case and padding. Missing columns are null and extra columns are
    dropped. Multiple headers for one filing column are ambiguous and raise an error.
    """
    header_counts = Counter(map(column_for_header, df.columns))
    if duplicates := [name for name in FILING_TYPES if header_counts[name] > 1]:
        raise ValueError(f"More than one header names {', '.join(duplicates)}")
    source_cols = {
        column_for_header(header): F.col(quoted(header)) for header in df.columns
    }
    return df.select(
        *keep,
        *(
            source_cols.get(name, F.lit(None)).cast(TEXT).alias(name)
            for name in FILING_TYPES
        ),
    )


def union_releases(releases: Mapping[str, DataFrame]) -> DataFrame:
    """Union releases with different schemas, keyed by source tag and ordered oldest first.

    Each gets its position as ``release_id``. A missing ``row_id`` column is derived from a hash of
    the row, so that ties between versions are broken deterministically.
    """

    def tag_release(release_id: int, tag: str, df: DataFrame) -> DataFrame:
        if "row_id" not in df.columns:
            df = df.withColumn("row_id", F.xxhash64(F.to_json(F.struct("*"))))
        return align_columns(df, keep=["row_id"]).withColumns(
            {"release_id": F.lit(release_id).cast("bigint"), "source_tag": F.lit(tag)}
        )

    dfs = [
        tag_release(position, *release)
        for position, release in enumerate(releases.items())
    ]
    return reduce(DataFrame.unionByName, dfs)


def repair_cells(df: DataFrame) -> DataFrame:
    """Normalize values such as '$1,000' and '31.12.2024' that would otherwise cast to null."""

    def repair_column(name: str) -> Column:
        return F.coalesce(
            *(rule.apply(name) for rule in REPAIR_RULES if name in rule.columns), name
        )

    return df.withColumns(
        {name: repair_column(name) for name in (*DATE_COLUMNS, *NUMBER_COLUMNS)}
    )


def cast_cells(df: DataFrame, types: Mapping[str, str] = FILING_TYPES) -> DataFrame:
    """Cast the string columns listed in ``types``; other columns pass through unchanged."""
    columns_to_cast = [name for name in df.columns if name in types]
    return df.withColumns(
        {name: _typed_column(name, types[name]) for name in columns_to_cast}
    )


def add_helper_columns(filings: DataFrame) -> DataFrame:
    """Append the filing date, its calendar year, month and fiscal year, and both locations."""
    date_col, *other_cols = HELPER_TYPES
    return filings.withColumns(derived_columns([date_col])).withColumns(
        derived_columns(other_cols)
    )


def tag_sources(df: DataFrame, releases: DataFrame) -> DataFrame:
    """Append the ``source_tag`` of each row's release, or null for an unknown release.

    With only four releases a year, Spark auto-broadcasts ``releases`` based on its file size.
    """
    return df.join(releases.select("release_id", "source_tag"), "release_id", "left")


def conform(df: DataFrame) -> DataFrame:
    """Cast the filing columns and append the helper columns. No rows are dropped."""
    return add_helper_columns(cast_cells(df))


@built_once
def _typed_column(name: str, data_type: str) -> Column:
    parsed = parse_cell(name, data_type)
    return without_codegen(parsed) if name == _FULL_ROW_ONLY_COLUMN else parsed
