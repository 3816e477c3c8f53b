"""Replay stored tables through a streaming job to backfill its tables before it goes live.

Rows are replayed unchanged in several batches, each mixing rows from all releases. The job stops
after the first batch and resumes from its checkpoint for the rest, as a scheduled job would.
Batches are staged once in the job's directory, so a rerun only resumes the original replay.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visadocket.session import use_job_settings
from visadocket.sources.filesystem import FileSystem
from visadocket.sources.workbooks import unpack_downloads
from visadocket.streaming.job import StreamJob
from visadocket.streaming.sources import (
    MAX_BATCH_BYTES,
    release_row_stream,
    workbook_stream,
)

NUM_REPLAY_BATCHES = 3


def replay_release_rows(release_rows_df: DataFrame, job: StreamJob) -> DataFrame:
    """Run ``job`` over all of ``release_rows_df`` and return its result.

    Only the columns that the job reads are staged.
    """

    def stage_batches(staging_dir: str) -> None:
        batched_df = release_rows_df.select(
            *job.READS, _round_robin_batch_id().alias("delivery")
        )
        # Concurrent output writers avoid a per-task sort on the partition column.
        with use_job_settings(
            job.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(NUM_REPLAY_BATCHES + 1)},
        ):
            batched_df.write.parquet(staging_dir, partitionBy="delivery")

    return _replay(job, stage_batches, release_row_stream)


def replay_workbooks(archive_df: DataFrame, job: StreamJob) -> DataFrame:
    """Run ``job`` over all files in a workbook archive and return its result."""

    def stage_batches(staging_dir: str) -> None:
        unpack_downloads(archive_df, staging_dir, _round_robin_batch_id())

    return _replay(job, stage_batches, workbook_stream)


def _round_robin_batch_id() -> Column:
    """Assign batch IDs round-robin to keep batches balanced regardless of data skew."""
    return F.monotonically_increasing_id() % NUM_REPLAY_BATCHES


def _replay(
    job: StreamJob,
    stage_batches: Callable[[str], None],
    read_stream: Callable[[SparkSession, str, int], DataFrame],
) -> DataFrame:
    replay_dir = f"{job.folder}/replay"
    pending_dir = f"{replay_dir}/pending"
    source_dir = f"{replay_dir}/arrived"
    fs = FileSystem(job.spark, replay_dir)
    fs.make_folder(source_dir)
    if not fs.exists(pending_dir):
        staging_dir = f"{replay_dir}/draft-{uuid.uuid4().hex}"
        stage_batches(staging_dir)
        fs.rename(staging_dir, pending_dir)

    # Each replay batch is one micro-batch, unless it is large enough for MAX_BATCH_BYTES to split it.
    batch_dirs = fs.names(pending_dir)
    max_files_per_trigger = 0
    if batch_dirs and fs.total_bytes(pending_dir) <= len(batch_dirs) * MAX_BATCH_BYTES:
        max_files_per_trigger = max(
            fs.file_count(f"{pending_dir}/{name}") for name in batch_dirs
        )

    stream_df = read_stream(job.spark, source_dir, max_files_per_trigger)
    for run_batch_dirs in (batch_dirs[:1], batch_dirs[1:]):
        for name in run_batch_dirs:
            fs.rename(
                f"{pending_dir}/{name}",
                f"{source_dir}/{name.removeprefix('delivery=')}",
            )
        job.catch_up(stream_df)
    return job.result()
