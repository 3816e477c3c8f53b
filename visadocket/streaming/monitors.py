"""Streaming aggregations over release rows, deduplicated by row ID. All versions are counted."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visadocket.functions.columns import all_not_null
from visadocket.functions.measures import has_employer, total_positions
from visadocket.functions.periods import truncate_to_day
from visadocket.operators.conform import cast_cells
from visadocket.operators.enrich import NAME_COLUMNS, add_normalized_names
from visadocket.operators.saved_selections import SavedSelections
from visadocket.schema import ID, NUMBER, TEXT
from visadocket.streaming.job import UpsertJob
from visadocket.workspace import computed_once

WINDOW_WEEKS = 4
BURST_GAP_DAYS = 3
BURST_MIN_ROWS = 5


class SelectionAlerts(UpsertJob):
    """Count the rows in each release that match each saved selection, regardless of year.

    ``read_selections`` is called for every micro-batch, so a selection applies only to batches
    processed after it is saved.
    """

    READS = ("row_id", "release_id", "worksite_state", "soc_code", *NAME_COLUMNS)
    TYPES = {
        "selection_id": ID,
        "release_id": ID,
        "matched_rows": ID,
        "last_row_id": ID,
    }
    KEYS = ("selection_id", "release_id")

    def __init__(
        self, spark: SparkSession, folder: str, read_selections: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, folder)
        self._read_selections = read_selections

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return add_normalized_names(cast_cells(stream_df.dropDuplicates(["row_id"])))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Force evaluation even with no selections, or the deduplication state is not saved.
        with computed_once(batch_df):
            batch_df.count()
            matches_df = SavedSelections(self._read_selections()).match(batch_df)
            merge_action = F.when(F.bool_or("is_new"), "updated").otherwise("ignored")
            totals_df = (
                self.table.read()
                .withColumn("is_new", F.lit(False))
                .union(matches_df.select(*self.KEYS, F.lit(1), "row_id", F.lit(True)))
                .groupBy(*self.KEYS)
                .agg(
                    F.sum("matched_rows").alias("matched_rows"),
                    F.max("last_row_id").alias("last_row_id"),
                    merge_action.alias("merge_action"),
                )
            )
            self.table.commit(batch_id, totals_df)


class StateWindows(UpsertJob):
    """Count rows and requested positions per state in four-week sliding windows starting Mondays."""

    READS = ("row_id", "received_date", "worksite_state", "total_worker_positions")
    TYPES = {
        "worksite_state": TEXT,
        "window_start": "date",
        "window_end": "date",
        "row_count": ID,
        "positions": NUMBER,
    }
    KEYS = ("worksite_state", "window_start")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        week_start = F.trunc(truncate_to_day("received_date"), "week")
        window_starts = F.array(
            *(F.date_sub("monday", 7 * week) for week in range(WINDOW_WEEKS))
        )
        return (
            cast_cells(stream_df)
            .select(
                "row_id",
                "worksite_state",
                "total_worker_positions",
                week_start.alias("monday"),
            )
            .filter(all_not_null("worksite_state", "monday"))
            .dropDuplicates(["row_id"])
            .withColumn("window_start", F.explode(window_starts))
            .groupBy(*self.KEYS)
            .agg(F.count("*").alias("row_count"), total_positions())
            .withColumn("window_end", F.date_add("window_start", 7 * WINDOW_WEEKS))
        )


class EmployerBursts(UpsertJob):
    """Sessionize each employer's filings into bursts with a maximum gap of three days.

    Bursts below the row threshold are also stored, since late-arriving rows may extend or merge
    them. Rows are pre-aggregated by day, so each batch adds at most one row per employer and
    calendar day to the window that merges them.
    """

    READS = ("row_id", "received_date", "employer_name")
    TYPES = {
        "employer_name_norm": TEXT,
        "first_day": "date",
        "last_day": "date",
        "row_count": ID,
    }
    KEYS = ("employer_name_norm", "first_day")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            add_normalized_names(cast_cells(stream_df))
            .select(
                "row_id",
                "employer_name_norm",
                truncate_to_day("received_date").alias("first_day"),
            )
            .filter(has_employer() & all_not_null("first_day"))
            .dropDuplicates(["row_id"])
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        by_day = batch_df.groupBy(*self.KEYS, F.col("first_day").alias("last_day"))
        with computed_once(
            by_day.agg(F.count("*").alias("row_count"))
        ) as daily_counts_df:
            stored_df = self.table.read_near(
                daily_counts_df.select("employer_name_norm")
            )
            affected_df = stored_df.join(
                daily_counts_df, "employer_name_norm", "left_semi"
            )
            intervals_df = daily_counts_df.withColumn(
                "is_stored", F.lit(False)
            ).unionByName(affected_df.withColumn("is_stored", F.lit(True)))
            self.table.commit(batch_id, _build_burst_merge_changes(intervals_df))

    def result(self) -> DataFrame:
        return self.table.read().filter(F.col("row_count") >= BURST_MIN_ROWS)


def _build_burst_merge_changes(intervals_df: DataFrame) -> DataFrame:
    """Build the change set that merges new daily counts into the stored bursts.

    For each burst with new rows, the first interval is upserted to span the whole burst and the
    remaining stored intervals are deleted.
    """
    employer_window = Window.partitionBy("employer_name_norm").orderBy(
        "first_day", F.desc("is_stored")
    )
    prev_max_day = F.max("last_day").over(
        employer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = F.coalesce(
        F.datediff("first_day", prev_max_day) > BURST_GAP_DAYS, F.lit(True)
    )
    burst_window = Window.partitionBy("employer_name_norm", "burst_no")
    is_stored = F.col("is_stored")
    merge_action = (
        F.when(F.bool_and(is_stored).over(burst_window), "ignored")
        .when(F.col("opens"), F.when(is_stored, "updated").otherwise("inserted"))
        .otherwise(F.when(is_stored, "deleted").otherwise("ignored"))
    )
    return (
        intervals_df.withColumn("opens", is_burst_start)
        .withColumn("burst_no", F.count_if("opens").over(employer_window))
        .select(
            "employer_name_norm",
            "first_day",
            F.max("last_day").over(burst_window).alias("last_day"),
            F.sum("row_count").over(burst_window).alias("row_count"),
            merge_action.alias("merge_action"),
        )
    )
