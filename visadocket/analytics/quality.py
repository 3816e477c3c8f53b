"""Data quality checks on raw release rows to detect source errors and values lost in cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visadocket.functions.cells import date_cell, is_missing, number_cell, text_cell
from visadocket.functions.columns import any_of, all_not_null, stack_rows
from visadocket.functions.periods import truncate_to_day, version_date
from visadocket.functions.repairs import REPAIR_RULES
from visadocket.functions.text import normalize_text, null_to_empty
from visadocket.operators.conform import cast_cells
from visadocket.operators.joins import Lookup
from visadocket.schema import DATE_COLUMNS, FILING_TYPES, NUMBER_COLUMNS

# Low-cardinality columns whose distributions are expected to be stable between releases.
CATEGORICAL_COLUMNS = (
    "case_status",
    "visa_class",
    "full_time_position",
    "employer_state",
    "worksite_state",
    "wage_unit_of_pay",
    "pw_unit_of_pay",
    "pw_wage_level",
)


def find_unparseable_cells(release_rows: DataFrame) -> DataFrame:
    """Return non-missing date and numeric cells that become null when cast."""
    expected_type = (
        F.when(_is_date_column(), "date").otherwise("number").alias("expected")
    )
    return (
        _unpivot_cells(release_rows, [*DATE_COLUMNS, *NUMBER_COLUMNS])
        .filter(~_is_parseable("raw_value") & ~is_missing("raw_value"))
        .select("row_id", "column_name", "release_id", expected_type, "raw_value")
        .distinct()
    )


def suggest_repairs(unparseable_cells: DataFrame) -> DataFrame:
    """Return the cells that a repair rule makes parseable, with ``rule`` and ``repaired_value``."""
    column_name = F.col("column_name")
    repair_exprs = (
        (
            F.lit(rule.name),
            F.when(column_name.isin(*rule.columns), rule.apply("raw_value")),
        )
        for rule in REPAIR_RULES
    )
    candidates = unparseable_cells.select(
        "*", stack_rows(*repair_exprs).alias("rule", "repaired_value")
    )
    return candidates.filter(_is_parseable("repaired_value")).drop("expected")


def find_case_number_variants(versions: DataFrame) -> DataFrame:
    """Find case numbers that differ only in whitespace or letter case.

    Deduplication uses exact string matching, so each variant counts as a separate filing.
    Variants are counted in ``spellings`` and listed in ``case_numbers``.
    """
    return (
        versions.groupBy("case_number")
        .count()
        .groupBy(normalize_text("case_number").alias("case_number_norm"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            F.sort_array(F.collect_list("case_number")).alias("case_numbers"),
        )
        .filter((F.col("spellings") > 1) & (F.col("case_number_norm") != ""))
    )


def measure_drift(release_rows: DataFrame) -> DataFrame:
    """Measure distribution drift in each categorical column between consecutive releases.

    ``drift`` is the total variation distance: the share of rows that would have to change to
    restore the previous distribution. ``rising_value`` is the value whose share increased most,
    and ``gain`` is that increase. Missing values are treated as empty strings.
    """
    value = null_to_empty(text_cell("raw_value")).alias("value")
    value_counts = (
        _unpivot_cells(release_rows, CATEGORICAL_COLUMNS)
        .groupBy("release_id", "column_name", value)
        .count()
    )
    # An unpartitioned window is safe here: there is only one row per quarterly release.
    release_window = Window.orderBy("release_id")
    releases = (
        release_rows.groupBy("release_id")
        .agg(F.count("*").alias("size"))
        .withColumn(
            "unless_first",
            F.when(F.row_number().over(release_window) > 1, F.col("release_id")),
        )
        .withColumn("next", F.lead("release_id").over(release_window))
    )
    share = F.col("count") / F.col("size")
    signed_shares = stack_rows(("unless_first", share), ("next", -share)).alias(
        "release_id", "share"
    )
    share_deltas = (
        Lookup(releases)
        .join(value_counts, ["release_id"])
        .select("column_name", "value", signed_shares)
        .filter(all_not_null("release_id"))
        .groupBy("release_id", "column_name", "value")
        .agg(F.sum("share").alias("shift"))
    )
    return share_deltas.groupBy("release_id", "column_name").agg(
        (F.sum(F.abs("shift")) / 2).alias("drift"),
        F.min_by("value", F.struct(-F.col("shift"), "value")).alias("rising_value"),
        F.max("shift").alias("gain"),
    )


def profile_columns(release_rows: DataFrame) -> DataFrame:
    """Return missing, unparseable and distinct counts and the max length per release and column.

    Raw values are aggregated before casting, so each distinct string is parsed only once.
    """
    group_keys = ["release_id", "column_name"]
    is_date = _is_date_column()
    is_number = F.col("column_name").isin(*NUMBER_COLUMNS)
    value_counts = (
        _unpivot_cells(release_rows, list(FILING_TYPES))
        .groupBy(*group_keys, "raw_value")
        .count()
        .groupBy(
            *group_keys,
            is_missing("raw_value").alias("missing"),
            F.when(~is_date & ~is_number, text_cell("raw_value")).alias("text"),
            F.when(is_date, date_cell("raw_value")).alias("date"),
            F.when(is_number, number_cell("raw_value")).alias("number"),
        )
        .agg(
            F.sum("count").alias("cells"), F.max(F.length("raw_value")).alias("length")
        )
    )
    is_missing_value = F.col("missing")
    cell_count = F.col("cells")
    is_parsed = any_of(map(F.isnotnull, ("text", "date", "number")))
    return value_counts.groupBy(*group_keys).agg(
        F.sum(cell_count).alias("row_count"),
        F.sum(F.when(is_missing_value, cell_count).otherwise(0)).alias("missing_cells"),
        F.sum(F.when(is_missing_value | is_parsed, 0).otherwise(cell_count)).alias(
            "unreadable_cells"
        ),
        F.count_if(is_parsed).alias("distinct_values"),
        F.max(F.when(~is_missing_value, F.col("length"))).alias("max_length"),
    )


def measure_release_timeliness(
    release_rows: DataFrame, releases: DataFrame
) -> DataFrame:
    """Count the distinct rows dated within, before and after each release's reporting quarter.

    The median's aggregation buffer holds one counter per distinct calendar day, so it stays small.
    """
    daily_counts = (
        cast_cells(
            release_rows.select(
                "release_id", "row_id", "received_date", "decision_date"
            )
        )
        .select("release_id", "row_id", truncate_to_day(version_date()).alias("day"))
        .distinct()
        .groupBy("release_id", "day")
        .count()
    )
    day, row_count = F.col("day"), F.col("count")
    timeliness = (
        F.when(day.isNull(), "undated")
        .when(day < F.col("period_start"), "late")
        .when(day > F.col("period_end"), "early")
        .otherwise("on_time")
    )
    count_exprs = (
        F.sum(F.when(timeliness == category, row_count).otherwise(0)).alias(
            f"{category}_rows"
        )
        for category in ("on_time", "late", "early", "undated")
    )
    days_late = F.when(timeliness == "late", F.datediff("period_start", day))
    return (
        daily_counts.join(releases, "release_id")
        .groupBy("release_id", "source_tag")
        .agg(
            *count_exprs,
            F.percentile(days_late, 0.5, row_count).alias("median_days_late"),
        )
    )


def _unpivot_cells(release_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to long format, with one row per cell."""
    return release_rows.unpivot(
        ["row_id", "release_id"], columns, "column_name", "raw_value"
    )


def _is_date_column() -> Column:
    return F.col("column_name").isin(*DATE_COLUMNS)


def _is_parseable(value_column: str) -> Column:
    """Check whether a value parses as its source column's expected date or numeric type."""
    date_check = F.when(_is_date_column(), date_cell(value_column).isNotNull())
    return date_check.otherwise(number_cell(value_column).isNotNull())
