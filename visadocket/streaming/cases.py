"""Streaming jobs that maintain the latest version of each case and the counts derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visadocket.functions import periods
from visadocket.functions.columns import all_not_null, stack_rows
from visadocket.functions.measures import filing_total
from visadocket.jobs.incremental import find_merge_candidates
from visadocket.operators.conform import add_helper_columns, cast_cells
from visadocket.operators.versions import (
    KEY_TYPES,
    changes_from_cells,
    compare_with_stored,
)
from visadocket.schema import FILING_TYPES, HELPER_TYPES, ID, ORIGIN_TYPES, TEXT
from visadocket.sources.keyed_table import KeyedTable
from visadocket.streaming.job import UpsertJob


class LatestFilings(UpsertJob):
    """Upserts cases into the clean table, replacing a row only with a later version."""

    TYPES = {**FILING_TYPES, **HELPER_TYPES, **ORIGIN_TYPES}
    KEYS = ("case_number",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = changes_from_cells(
            batch_df, find_merge_candidates(self.table, batch_df)
        )
        self.table.commit(batch_id, add_helper_columns(changes_df))


class MonthlyTrend(UpsertJob):
    """Maintains monthly case counts based on the latest version of each case.

    A narrow state table tracks each case's version and month. Each batch is committed there first,
    along with the previous month of each changed case; the counts are then updated from that commit.
    """

    READS = (*ORIGIN_TYPES, "case_number", *periods.FILING_DATE_SOURCES)
    TYPES = {"received_month": TEXT, "filings": ID}
    KEYS = ("received_month",)
    _VERSION_TYPES = {**KEY_TYPES, **ORIGIN_TYPES}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        types = {**self._VERSION_TYPES, "month": TEXT, "stored_month": TEXT}
        self._cases = KeyedTable(spark, f"{folder}/cases", types, ["case_number"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        with_date_df = cast_cells(stream_df).withColumn("filed", periods.filing_date())
        return with_date_df.select(
            *self._VERSION_TYPES, periods.month_label("filed").alias("month")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._cases.has_commit(batch_id):
            changes_df = compare_with_stored(
                batch_df, find_merge_candidates(self._cases, batch_df), ["month"]
            )
            self._cases.commit(batch_id, changes_df)
        count_deltas = stack_rows(("month", F.lit(1)), ("stored_month", F.lit(-1)))
        action = F.when(F.col("filings") == 0, "deleted").otherwise("updated")
        counts_df = (
            self.table.read()
            .union(self._cases.changes(batch_id).select(count_deltas))
            .filter(all_not_null("received_month"))
            .groupBy("received_month")
            .agg(filing_total())
        )
        self.table.commit(batch_id, counts_df.withColumn("merge_action", action))
