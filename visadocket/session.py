"""Spark session configuration tuned for the jobs.

These settings only affect performance; every job returns the same result in any session.
"""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Whole-stage codegen over all filing columns generates methods too large for the JVM to
    # compile well. Wide plans run about twice as fast without it; narrow plans are unaffected.
    "spark.sql.codegen.maxFields": "30",
    # Downloads and year-partitioned tables mix a few large files with many small ones. The default
    # open cost overweights the small files, so the large ones get packed into a single task.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Loads and streams rerun the same plans, whose generated classes exceed the default cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of running jobs using each default set by this library, keyed by (session ID, config key).
_setting_ref_counts: Counter[tuple[int, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, defer to ``spark-submit``."""
    builder = SparkSession.builder.appName("visadocket")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_APPLICATION_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def use_job_settings(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> AbstractContextManager:
    """Return a :func:`session_defaults` context for ``JOB_SETTINGS`` merged with ``overrides``."""
    return session_defaults(spark, {**JOB_SETTINGS, **(overrides or {})})


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any settings not already set on the session for the duration of a ``with`` block.

    Jobs may run in concurrent threads, so each setting is reference-counted and unset only when
    the last job using it finishes.
    """
    with _setting_ref_counts_lock:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                _setting_ref_counts.setdefault((id(spark), key), 0)
        ref_keys = [
            (id(spark), key)
            for key in settings
            if (id(spark), key) in _setting_ref_counts
        ]
        _setting_ref_counts.update(ref_keys)
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            _setting_ref_counts.subtract(ref_keys)
            for session_id, key in ref_keys:
                if not _setting_ref_counts[session_id, key]:
                    del _setting_ref_counts[session_id, key]
                    spark.conf.unset(key)
