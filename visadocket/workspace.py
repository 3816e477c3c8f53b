"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from visadocket.session import is_local
from visadocket.sources.filesystem import FileSystem

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def generate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path below ``spark.checkpoint.dir``.

    Only a local session may leave that setting out, because only there do all tasks see the same
    temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/visadocket/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, data_dir: str
) -> str:
    """Return the output directory for rewriting a table in ``data_dir``, by default a scratch path.

    Raises:
        ValueError: If it resolves to ``data_dir``, as Spark would delete the input before reading it.
    """
    target_dir = output_dir or generate_scratch_path(spark, "rewritten")
    if len({FileSystem(spark, path).uri(path) for path in (target_dir, data_dir)}) == 1:
        raise ValueError(f"The output would replace its own input in {data_dir}")
    return target_dir


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory for intermediate data that is deleted on application exit."""
    temp_dir = generate_scratch_path(spark, purpose)
    FileSystem(spark, temp_dir).make_temporary_folder(temp_dir)
    return temp_dir


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Snappy Parquet, overwriting existing output, and return the written table."""
    rows.write.parquet(path, mode="overwrite", compression="snappy")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_named(rows: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Save ``rows`` as ``<name>.parquet`` in ``output_dir``, by default a new scratch directory."""
    target_dir = output_dir or generate_scratch_path(rows.sparkSession, name)
    return save_table(rows, f"{target_dir}/{name}.parquet")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write and reload ``rows`` to truncate lineage and give the optimizer accurate size stats."""
    return save_table(rows, create_temp_dir(rows.sparkSession, purpose))


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows, purpose), observation.get


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``rows`` and return both. Metrics are available after the write."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return rows.observe(observation, *metric_exprs), observation


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to disk for reuse within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
