"""Validate release rows, quarantine the invalid ones and reconcile row counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visadocket.functions.periods import truncate_to_day, version_date
from visadocket.functions.text import normalize_text
from visadocket.jobs.clean import save_clean_table
from visadocket.operators.conform import tag_sources, cast_cells
from visadocket.operators.ranking import first_per_group
from visadocket.operators.versions import latest_per_case
from visadocket.schema import FILING_TYPES, ORIGIN_TYPES
from visadocket.session import use_job_settings
from visadocket.sources.editions import new_edition
from visadocket.workspace import materialize, save_named


def validate_and_publish_rows(
    release_rows: DataFrame, releases: DataFrame, output_dir: str
) -> DataFrame:
    """Publish each case's latest valid version, and return the ``outcome`` of every row.

    An invalid row is 'quarantined' with its raw cells and ``faults``, and never supersedes a valid
    one. Valid rows are 'published' or 'superseded'. The clean, quarantine and outcomes tables form
    one edition, which replaces the previous one only after the row counts reconcile.
    """
    spark = release_rows.sparkSession
    deduplicated = first_per_group(release_rows, ["row_id"], ["release_id"])
    checked = (
        cast_cells(deduplicated.withColumn("raw", F.struct(*FILING_TYPES)))
        .withColumn("faults", faults())
        .withColumn("is_sound", F.size("faults") == 0)
        .withColumn("raw", F.when(~F.col("is_sound"), F.col("raw")))
    )
    with use_job_settings(spark), new_edition(spark, output_dir) as edition_dir:
        checked = materialize(checked, "checked-rows")
        latest = materialize(
            latest_per_case(checked.filter("is_sound").drop("raw")), "latest"
        )
        clean_table = save_clean_table(
            tag_sources(latest, releases), edition_dir, csv_copy=False
        )
        invalid_rows = checked.filter("NOT is_sound").select(
            *ORIGIN_TYPES, "raw.*", "faults"
        )
        quarantine = save_named(invalid_rows, "quarantine", edition_dir)
        outcomes = save_named(
            _classify_row_outcomes(checked, latest), "outcomes", edition_dir
        )

        superseded_count = outcomes.filter(F.col("outcome") == "superseded").count()
        output_count = clean_table.row_count + quarantine.count() + superseded_count
        if output_count != (
            input_count := release_rows.select("row_id").distinct().count()
        ):
            raise RuntimeError(
                f"{input_count} rows arrived, but {output_count} are accounted for"
            )
    return outcomes


def faults() -> Column:
    """Return the names of the validation checks that a typed row fails, in alphabetical order.

    Comparisons ignore the time of day and are skipped for null values.
    """
    checks = {
        "decided_before_received": truncate_to_day("decision_date")
        < truncate_to_day("received_date"),
        "ends_before_begin": truncate_to_day("end_date")
        < truncate_to_day("begin_date"),
        "no_case_number": normalize_text("case_number") == "",
        "no_version_date": version_date().isNull(),
        "wage_not_positive": F.col("wage_rate_of_pay_from") <= 0,
        "wage_range_reversed": F.col("wage_rate_of_pay_to")
        < F.col("wage_rate_of_pay_from"),
    }
    return F.array_compact(
        F.array([F.when(failed, name) for name, failed in checks.items()])
    )


def _classify_row_outcomes(checked: DataFrame, latest: DataFrame) -> DataFrame:
    published = latest.select("row_id", F.lit("published").alias("won"))
    outcome = F.when(F.col("is_sound"), F.coalesce("won", F.lit("superseded")))
    return checked.join(published, "row_id", "left").select(
        *ORIGIN_TYPES,
        "case_number",
        outcome.otherwise("quarantined").alias("outcome"),
        "faults",
    )
