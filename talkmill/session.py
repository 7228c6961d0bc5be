"""Spark session configuration for the library's jobs.

The jobs run on any session: none of them depends on the session time zone or on ANSI mode.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Broadcast the user table up to this size, so gold is built without a shuffle.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Parsing is expensive per byte, so use one task per row group even for small files.
    "spark.sql.files.openCostInBytes": "1m",
    # Split skewed join partitions even if that adds a shuffle to a later stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("talkmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not explicitly configured on the session.

    A value that matches ``DEFAULT_SETTINGS`` does not count as explicitly configured.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    keys_to_set = [
        key for key in settings if previous[key] in (None, DEFAULT_SETTINGS.get(key))
    ]
    for key in keys_to_set:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in keys_to_set:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])


def use_balanced_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily balance scan partitions by size, for jobs that parse many small files.

    Spark packs the largest files first and adds an open cost of several megabytes to each. Small
    files are therefore effectively packed by count, which causes skew: the first task gets most
    of the bytes, and hundreds of others get almost none.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "32k",
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.files.minPartitionNum": str(
            3 * spark.sparkContext.defaultParallelism
        ),
    }
    return use_default_settings(spark, settings)


def run_concurrently[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently and return their results.

    If a job fails, its exception is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
