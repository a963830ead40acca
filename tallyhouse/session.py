"""Spark session setup, package distribution to executors and concurrent job execution."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallyhouse.sources import files
from tallyhouse.sources.scratch import scratch_folder

T = TypeVar("T")

# Python exceptions raised by a failed Spark job.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

MAX_CONCURRENT_JOBS = 8

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build generates several hundred classes, many of which are reused for each currency.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JVM lowercasing matches ICU and avoids the seconds spent loading ICU's tables.
    "spark.sql.icu.caseMappings.enabled": "false",
}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resource sizing are left to `spark-submit`."""
    conf = {**_DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("tallyhouse").config(map=conf).getOrCreate()


def side_by_side(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


class DriverBudget:
    """A weighted semaphore that limits the driver capacity used by concurrent jobs."""

    def __init__(self, size: int) -> None:
        self._size = size
        self._taken = 0
        self._freed = threading.Condition()

    @contextmanager
    def taking(self, size: int) -> Iterator[None]:
        """Reserve `size` units, blocking until available. A job exceeding the budget runs alone."""
        with self._freed:
            self._freed.wait_for(
                lambda: not self._taken or self._taken + size <= self._size
            )
            self._taken += size
        try:
            yield
        finally:
            with self._freed:
                self._taken -= size
                self._freed.notify_all()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        path = f"{scratch_folder(spark, 'code')}/{__package__}-{uuid.uuid4().hex}.zip"
        files.create(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
