"""Update the clean table incrementally, without a full rebuild."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visadocket.functions.cells import text_cell
from visadocket.operators.conform import tag_sources, cast_cells
from visadocket.operators.joins import Lookup
from visadocket.operators.versions import changes_from_cells, latest_per_case
from visadocket.schema import FILING_TYPES, ORIGIN_TYPES, STORED_TYPES
from visadocket.session import use_job_settings
from visadocket.sources.keyed_table import KeyedTable
from visadocket.workspace import materialize

log = logging.getLogger(__name__)


def find_merge_candidates(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Return the existing rows that may match a batch of release rows on case number."""
    return table.read_near(batch.select(text_cell("case_number").alias("case_number")))


class FilingStore:
    """A table of filings that supports upserting and retracting releases.

    Each row records its lineage: the source release and sheet row.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, {**STORED_TYPES, **ORIGIN_TYPES}, ["case_number"]
        )

    def filings(self) -> DataFrame:
        """Return the current filings."""
        return self.table.read().select(*STORED_TYPES)

    def start_from(self, stored_filings: DataFrame) -> None:
        """Initialize the store from a table with one row per case, unless it has commits."""
        if not self.table.commits():
            rows = _with_unknown_origin(stored_filings).withColumn(
                "merge_action", F.lit("inserted")
            )
            self.table.commit(0, rows)

    def merge(self, release_rows: DataFrame, releases: DataFrame) -> DataFrame:
        """Upsert cases, updating existing ones only if the incoming version is at least as recent.

        Only changed rows are written. Returns the full table after the merge, with each row's
        ``merge_action``: 'inserted', 'updated' or 'kept'.
        """
        changes = changes_from_cells(
            release_rows, find_merge_candidates(self.table, release_rows)
        )
        commit_id = self.table.next_commit()
        self.table.commit(commit_id, tag_sources(changes, releases))
        return self.table.read_with_actions(commit_id).drop(*ORIGIN_TYPES)

    def retract(
        self,
        release_id: int,
        stored_filings: DataFrame,
        release_rows: DataFrame,
        releases: DataFrame,
    ) -> DataFrame:
        """Roll back a release as if it had never been merged, and return the changed rows.

        Each case whose current row came from the release is 'restored' to its latest version in
        the given sources, or 'removed' if it has none. The table is rewritten so that no current
        file contains a retracted row. Superseded directories are deleted if this instance wrote
        them; those from earlier runs are logged for their owner to clean up.
        """
        is_retracted = F.col("release_id") == release_id
        # Wrap the join key in a struct to make the join null-safe.
        case_key = F.struct("case_number").alias("case")
        retracted = self.table.read().filter(is_retracted)
        affected = Lookup(
            retracted.select(case_key, F.col("row_id").alias("retracted_row_id"))
        )
        remaining = tag_sources(
            cast_cells(release_rows.filter(~is_retracted)), releases
        )
        versions = (
            _with_unknown_origin(stored_filings)
            .unionByName(remaining)
            .select("*", case_key)
        )
        candidates = affected.join(affected.candidates(versions, ["case"]), ["case"])
        latest = latest_per_case(candidates.drop("retracted_row_id"))
        changes = materialize(
            latest.withColumn("retract_action", F.lit("restored"))
            .join(affected.table, "case", "right")
            .withColumn("case_number", F.col("case.case_number"))
            .fillna({"retract_action": "removed"}),
            "retraction",
        )
        action = F.when(F.col("retract_action") == "removed", "deleted").otherwise(
            "updated"
        )
        commit_id = self.table.next_commit()
        self.table.commit(
            commit_id, changes.withColumn("merge_action", action), rewrite=True
        )
        for folder in self.table.remove_unused_folders():
            log.warning("%s is no longer in use, and may hold retracted rows", folder)
        return changes.select(*STORED_TYPES, "retract_action", "retracted_row_id")


def _with_unknown_origin(stored_filings: DataFrame) -> DataFrame:
    null_origin_cols = (
        F.lit(None).cast(dtype).alias(name) for name, dtype in ORIGIN_TYPES.items()
    )
    return stored_filings.select(*STORED_TYPES, *null_origin_cols)


class ReleaseLoader:
    """Loads releases one at a time, and can be safely interrupted and resumed.

    A release's rows and its ledger entry are committed atomically, so an interrupted release
    leaves no partial state and is reapplied on the next run. A late-arriving release is loaded
    like any other and never overwrites newer versions of a case.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.table = KeyedTable(
            spark, path, {**FILING_TYPES, **ORIGIN_TYPES}, ["case_number"]
        )

    def load(self, release_rows: DataFrame, stop_after: int | None = None) -> list[int]:
        """Apply pending releases, oldest first, and return the ids of those applied.

        ``stop_after`` ends the run after that many releases, to fit a maintenance window. Each
        release's filter is pushed down to the scan, which skips the row groups of other releases.
        """
        # Safe to collect: both results have only one row per quarterly release.
        row_counts = dict(release_rows.groupBy("release_id").count().collect())
        loaded_ids = {
            entry.release_id for entry in self.table.history("release_id").collect()
        }
        pending_ids = sorted(row_counts.keys() - loaded_ids)[:stop_after]
        # In a table sorted by release, each release is contiguous. Split the scan finely enough
        # that a single release still uses all cores.
        num_splits = self._spark.sparkContext.defaultParallelism * max(
            len(row_counts) // 2, 1
        )
        with use_job_settings(
            self._spark, {"spark.sql.files.minPartitionNum": str(num_splits)}
        ):
            for release_id in pending_ids:
                self._apply(release_rows, release_id, row_counts[release_id])
        return pending_ids

    def ledger(self) -> DataFrame:
        """Return the merge counts and resulting table row count for each loaded release."""
        actions = ("inserted", "updated", "ignored")
        return self.table.history("load_no", "release_id", "rows_read").select(
            "release_id",
            "rows_read",
            *(F.col(action).alias(f"cases_{action}") for action in actions),
            F.sum("inserted").over(Window.orderBy("load_no")).alias("table_rows"),
        )

    def _apply(self, release_rows: DataFrame, release_id: int, rows_read: int) -> None:
        batch = release_rows.filter(F.col("release_id") == release_id)
        changes = changes_from_cells(batch, find_merge_candidates(self.table, batch))
        commit_id = self.table.next_commit()
        metadata = {
            "load_no": commit_id,
            "release_id": release_id,
            "rows_read": rows_read,
        }
        self.table.commit(commit_id, changes, **metadata)
        log.info("Applied release %d", release_id)
