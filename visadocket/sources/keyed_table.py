"""A Parquet table with one row per key, updated through numbered, atomic commits.

Plain Parquet does not support MERGE, so a commit writes only its changed rows to a new folder and
then publishes a small JSON manifest listing the folders that make up the table. Readers use the
latest manifest. A job that fails mid-commit leaves the previous snapshot readable, and on restart
the manifests show which commits completed. Concurrent writers are not supported.

Commit cost scales with the batch size rather than the table size. A batch of at least a quarter of
the table justifies a full key scan and is simply written once. When a smaller batch arrives, each
large folder is bucketed once by a hash of the first key column, so later batches read only the
buckets they need. Folders are compacted when there are too many, but a folder is only rewritten
once the later folders total a quarter of its rows; until then, small folders are compacted together.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visadocket.functions.columns import null_safe_join_condition
from visadocket.operators.joins import (
    Lookup,
    can_broadcast,
    estimate_row_bytes,
    split_by_keys,
)
from visadocket.schema import ID, TEXT, to_ddl
from visadocket.session import use_job_settings
from visadocket.sources.filesystem import FileSystem
from visadocket.workspace import observe_metrics

# Valid merge actions. 'inserted' requires a new key; 'updated' is an upsert and is always safe.
ACTIONS = ("inserted", "updated", "deleted", "ignored")

MAX_CHANGE_FOLDERS = 16
ROWS_PER_BUCKET = 1_000_000

# Full rows expand to about twenty times their Parquet size in memory. With Spark's default split
# size, a task that sorts them to select the changes would spill to disk.
COMMIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": str(16 * 2**20)}

_COMPACTION_THRESHOLD = 0.25
_SUPERSEDING_ACTIONS = ["updated", "deleted"]


class DataFolder(NamedTuple):
    """Metadata for one data folder. ``key_bytes`` is the size of its updated and deleted keys."""

    name: str
    rows: int
    key_bytes: int
    buckets: int = 1


class KeyedTable:
    """A merge-on-read table at ``path``, which need not exist yet. Key matching is null-safe."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        keys: Sequence[str],
        max_change_folders: int = MAX_CHANGE_FOLDERS,
    ) -> None:
        self._spark = spark
        self._path = path
        self._types = types
        self._keys = keys
        self._max_change_folders = max_change_folders
        self._files = FileSystem(spark, path)

    def commits(self) -> list[int]:
        """Return the numbers of all completed commits in ascending order."""
        names = self._files.names(f"{self._path}/commits")
        return sorted(int(name.removesuffix(".json")) for name in names)

    def next_commit(self) -> int:
        """Return the lowest valid number for a new commit."""
        return max(self.commits(), default=-1) + 1

    def has_commit(self, number: int) -> bool:
        """Return whether the given commit has completed."""
        return self._files.exists(self._manifest_path(number))

    def folders(self, number: int | None = None) -> list[DataFolder]:
        """Return the data folders as of a commit (the latest by default), oldest first."""
        number = self.next_commit() - 1 if number is None else number
        entries = self._manifest(number)["folders"] if number >= 0 else []
        return [DataFolder(*fields) for fields in entries]

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._live(self._resolve(self.folders()))

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the current rows whose first key is in the single-column ``keys_df``.

        Only the matching buckets are scanned. An unbucketed table is returned in full.
        """
        folders = self.folders()
        max_buckets = max((folder.buckets for folder in folders), default=1)
        if max_buckets == 1:
            return self._live(self._resolve(folders))
        hashes_df = keys_df.select(
            F.xxhash64(*keys_df.columns).alias("key_hash")
        ).distinct()
        key_filter = Lookup(
            hashes_df, buckets=F.collect_set(F.pmod("key_hash", max_buckets))
        )
        return self._live(self._resolve(folders, key_filter))

    def read_with_actions(self, number: int) -> DataFrame:
        """Read the snapshot at a commit, with each row's ``merge_action`` ('kept' if unchanged)."""
        action = F.when(F.col("commit_no") == number, F.col("merge_action")).otherwise(
            "kept"
        )
        return self._live(
            self._resolve(self.folders(number)), action.alias("merge_action")
        )

    def changes(self, number: int) -> DataFrame:
        """Return the rows written by one commit, with their ``merge_action``."""
        return self._scan([DataFolder(*self._manifest(number)["changes"])]).drop(
            "commit_no"
        )

    def history(self, *metric_names: str) -> DataFrame:
        """Return one row per commit, with row counts for all ``ACTIONS`` and the named metrics."""
        types = dict.fromkeys([*ACTIONS, *metric_names], ID)
        if not self.commits():
            return self._no_rows(types)
        manifests_df = self._spark.read.json(
            f"{self._path}/commits", f"figures struct<{to_ddl(types)}>"
        )
        return manifests_df.select("figures.*")

    def commit(
        self, number: int, changes: DataFrame, rewrite: bool = False, **metrics: int
    ) -> None:
        """Atomically insert, update or delete rows.

        Args:
            number: Commit number, which must be greater than all previous ones.
            changes: At most one row per key, with one of the ``ACTIONS`` as ``merge_action``.
            rewrite: Compact the whole table so that no active folder contains superseded rows.
            metrics: Additional metrics to record in the commit's manifest.
        """
        if number < self.next_commit():
            raise ValueError(f"{self._path} already has commit {number} or a later one")
        change_folder, counts = self._write(
            changes.withColumn("commit_no", F.lit(number).cast(ID))
        )
        folders = [*self.folders(), change_folder]
        prior_row_count = sum(folder.rows for folder in folders[:-1])
        is_small_batch = (
            not rewrite
            and 0 < sum(counts.values()) < _COMPACTION_THRESHOLD * prior_row_count
        )
        start = 0 if rewrite else self._first_to_rewrite(folders)
        if start < len(folders):
            df = self._resolve(folders[start:])
            if start == 0:
                df = df.filter(F.col("merge_action") != "deleted")
            row_count = sum(folder.rows for folder in folders[start:])
            folders[start:] = [
                self._write(
                    df, _compute_bucket_count(row_count) if is_small_batch else 1
                )[0]
            ]
        if is_small_batch:
            folders = [self._divided(folder) for folder in folders]
        manifest = {
            "folders": folders,
            "changes": change_folder,
            "figures": counts | metrics,
        }
        self._files.publish_text(self._manifest_path(number), json.dumps(manifest))

    def unused_folders(self) -> list[str]:
        """List folders left by aborted or compacted commits. Only older snapshots need them."""
        referenced = {folder.name for folder in self.folders()}
        if referenced:
            referenced.add(
                DataFolder(*self._manifest(self.commits()[-1])["changes"]).name
            )
        data_dir = f"{self._path}/data"
        return [
            f"{data_dir}/{name}"
            for name in self._files.names(data_dir)
            if name not in referenced
        ]

    def remove_unused_folders(self) -> list[str]:
        """Delete unused folders this instance wrote; return the rest for their owner to clean up."""
        self._files.remove_own(self.unused_folders())
        return self.unused_folders()

    def _first_to_rewrite(self, folders: Sequence[DataFolder]) -> int:
        """Return the index of the first folder to compact, or ``len(folders)`` if there is none."""
        if len(folders) > self._max_change_folders + 1:
            for index, folder in enumerate(folders[:-1]):
                later_row_count = sum(later.rows for later in folders[index + 1 :])
                if later_row_count >= _COMPACTION_THRESHOLD * folder.rows:
                    return index
        return len(folders)

    def _divided(self, folder: DataFolder) -> DataFolder:
        """Write and return a bucketed copy of a large, unbucketed folder; return others as is."""
        if folder.buckets > 1 or folder.rows < ROWS_PER_BUCKET:
            return folder
        return self._write(self._scan([folder]), _compute_bucket_count(folder.rows))[0]

    def _manifest_path(self, number: int) -> str:
        return f"{self._path}/commits/{number}.json"

    def _manifest(self, number: int) -> dict:
        return json.loads(self._files.read_text(self._manifest_path(number)))

    def _live(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        return df.filter(F.col("merge_action") != "deleted").select(
            *self._types, *extra_columns
        )

    def _resolve(
        self, folders: Sequence[DataFolder], key_filter: Lookup | None = None
    ) -> DataFrame:
        """Return the rows not superseded by a later commit.

        Superseding keys are broadcast if small enough; otherwise only possible matches are shuffled.
        """
        if not (key_bytes := sum(folder.key_bytes for folder in folders[1:])):
            return self._scan(folders, key_filter)
        changes_df = self._scan(folders[1:], key_filter).filter(
            F.col("merge_action").isin(_SUPERSEDING_ACTIONS)
        )
        if can_broadcast(self._spark, key_bytes):
            return self._not_replaced(
                self._scan(folders, key_filter), F.broadcast(changes_df)
            )
        earlier_df = self._scan(folders[:-1], key_filter)
        latest_df = self._scan(folders[-1:], key_filter)
        candidate_df, unmatched_df = split_by_keys(
            earlier_df, changes_df.select(*self._keys), key_bytes
        )
        return (
            self._not_replaced(candidate_df, changes_df)
            .union(unmatched_df)
            .union(latest_df)
        )

    def _not_replaced(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        is_older = F.col("earlier.commit_no") < F.col("later.commit_no")
        is_superseded = (
            null_safe_join_condition("earlier", "later", self._keys) & is_older
        )
        return df.alias("earlier").join(
            changes_df.alias("later"), is_superseded, "left_anti"
        )

    def _scan(
        self, folders: Sequence[DataFolder], key_filter: Lookup | None = None
    ) -> DataFrame:
        types = {**self._types, "merge_action": TEXT, "commit_no": ID}
        if not (
            paths := [
                path for folder in folders for path in self._paths(folder, key_filter)
            ]
        ):
            return self._no_rows(types)
        df = self._spark.read.schema(to_ddl(types)).parquet(
            *paths, recursiveFileLookup=True
        )
        if key_filter is None:
            return df
        return df.join(
            key_filter.hinted(), F.xxhash64(self._keys[0]) == F.col("key_hash"), "semi"
        )

    def _paths(self, folder: DataFolder, key_filter: Lookup | None) -> list[str]:
        """List paths to scan. Bucket counts are powers of two, so buckets map across by modulo."""
        path = f"{self._path}/data/{folder.name}"
        if key_filter is None or folder.buckets == 1:
            return [path]
        bucket_dirs = {
            f"bucket={bucket % folder.buckets}"
            for bucket in key_filter.figures["buckets"]
        }
        return [
            f"{path}/{name}" for name in self._files.names(path) if name in bucket_dirs
        ]

    def _write(
        self, df: DataFrame, buckets: int = 1
    ) -> tuple[DataFolder, dict[str, int]]:
        """Write the non-ignored rows to a new folder and return it with row counts per action."""
        name = uuid.uuid4().hex
        action = F.col("merge_action")
        df = df.select(*self._types, action, "commit_no")
        partition_columns = ["bucket"] if buckets > 1 else []
        if partition_columns:
            bucket = F.pmod(F.xxhash64(self._keys[0]), buckets)
            df = df.withColumn("bucket", bucket).hint("rebalance", "bucket")
        df, observation = observe_metrics(
            df,
            **{
                action_name: F.count_if(action == action_name)
                for action_name in ACTIONS
            },
            key_bytes=F.sum(
                F.when(
                    action.isin(_SUPERSEDING_ACTIONS), estimate_row_bytes(self._keys)
                )
            ),
        )
        path = f"{self._path}/data/{name}"
        self._files.make_own_folder(path)
        with use_job_settings(df.sparkSession, COMMIT_SETTINGS):
            df.filter(action != "ignored").write.parquet(
                path, "append", partition_columns, "snappy"
            )
        metrics = observation.get
        key_bytes = metrics.pop("key_bytes") or 0
        return (
            DataFolder(
                name, sum(metrics.values()) - metrics["ignored"], key_bytes, buckets
            ),
            metrics,
        )

    def _no_rows(self, types: Mapping[str, str]) -> DataFrame:
        row = F.lit(None).cast(f"struct<{to_ddl(types)}>").alias("row")
        return self._spark.range(0).limit(0).select(row).select("row.*")


def _compute_bucket_count(row_count: int) -> int:
    return 1 << (row_count // ROWS_PER_BUCKET).bit_length()
