"""Base classes for streaming jobs with checkpointing, persisted results and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visadocket.session import is_local, use_job_settings
from visadocket.sources.keyed_table import COMMIT_SETTINGS, KeyedTable

# State never expires, so use RocksDB to keep it off the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The partition count cannot change once checkpointed, so leave room for the cluster to scale out.
_MIN_STATE_PARTITIONS = 200


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes on restart."""

    # Source columns required by the job.
    READS: ClassVar[Sequence[str]] = ("*",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start the query. The default ``availableNow`` trigger stops it once it has caught up."""
        writer = self.writer(stream_df.select(*self.READS))
        writer = writer.trigger(**(trigger_options or {"availableNow": True}))
        # The query copies the session config at startup.
        with use_job_settings(self.spark, self.settings()):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        # Unlike the query, the source reads the caller's session config on every micro-batch.
        with use_job_settings(self.spark, self.settings()):
            self.start(stream_df).awaitTermination()

    def settings(self) -> dict[str, str]:
        """Return the job's Spark config defaults, used for keys the session has not set."""
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = (
            num_cores if is_local(self.spark) else max(num_cores, _MIN_STATE_PARTITIONS)
        )
        return {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(num_partitions),
            # Avoid one listing task per file when the backlog has many small files.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                num_partitions
            ),
        }

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the persisted result as of the last completed micro-batch."""


class UpsertJob(StreamJob):
    """A job that upserts each micro-batch into a keyed table, committing it under its batch ID."""

    TYPES: ClassVar[Mapping[str, str]]
    KEYS: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", self.TYPES, self.KEYS)

    def settings(self) -> dict[str, str]:
        # Input splits are planned before the commit starts, so apply the commit settings up front.
        return super().settings() | COMMIT_SETTINGS

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return the transformed stream whose micro-batches are passed to :meth:`apply`."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch. By default, upsert its rows by key."""
        self.table.commit(
            batch_id, batch_df.withColumn("merge_action", F.lit("updated"))
        )

    def apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, skipping it if it was committed before a crash."""
        if self.table.has_commit(batch_id):
            # Stateful operators save their state only if the batch is evaluated.
            batch_df.write.save(format="noop", mode="append")
        else:
            self.apply(batch_df, batch_id)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_once)
        )

    def result(self) -> DataFrame:
        return self.table.read()
