"""SparkSession helpers and the two size limits that the library reads from the session config."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.doorstep.taskRows"
BROADCAST_BYTES_KEY = "spark.doorstep.broadcastBytes"

# Applied to sessions that we create. These save time and storage and never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "doorstep") -> SparkSession:
    """Return the active session or create one. Master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return (
        SparkSession.getActiveSession()
        or builder.config(map=RECOMMENDED_SETTINGS).getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that one task sorts before the group is split across tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, "500000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, at which a computed table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that short jobs do not leave cores idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
