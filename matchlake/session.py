"""Helpers for creating Spark sessions, overriding settings and running concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Spark's default file open cost of 4 MB limits each task to 32 single-match JSON files.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

# Results do not depend on these, as the library also runs in externally configured sessions.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per session and config key: the original value, followed by the active overrides.
_REQUESTED_SETTINGS: WeakKeyDictionary[SparkSession, dict[str, list]] = (
    WeakKeyDictionary()
)
_SETTINGS_LOCK = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, resources and catalog are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently to avoid idle executors."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings and restore the previous values on exit.

    Contexts may overlap across threads: an override remains until the last context using it exits.
    """
    with _SETTINGS_LOCK:
        values_by_key = _REQUESTED_SETTINGS.setdefault(spark, {})
        for key, value in settings.items():
            values_by_key.setdefault(key, [spark.conf.get(key, None)]).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key, value in settings.items():
                values = values_by_key[key]
                del values[-1 - values[::-1].index(value)]
                if len(values) == 1:
                    del values_by_key[key]
                if values[-1] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, values[-1])
