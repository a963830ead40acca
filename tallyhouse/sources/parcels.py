"""Transfer large arrays between the driver and executors through scratch storage.

Spark keeps multiple full copies of a broadcast or task result in the driver's JVM heap.
A file broadcast is memory-mapped where needed, and only the file reference goes through Spark.
"""

import copy
import logging
import pickle
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyarrow import ArrowException, RecordBatch, Table, fs, record_batch
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.session import SPARK_ERRORS, ship_package
from tallyhouse.sources import files
from tallyhouse.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

_ALIGNMENT = 64

# Arrow would start an extra JVM in every Python process to access these filesystems.
_HADOOP_SCHEMES = ("hdfs:", "viewfs:")


@dataclass(frozen=True)
class FileBroadcast:
    """A file-backed broadcast variable, written by `SharedFileStore.put`.

    `extents` holds the (offset, length) of the pickle payload, then of each out-of-band buffer.
    """

    store: fs.FileSystem
    path: str
    extents: list[tuple[int, int]]

    def read(self) -> Any:
        """Deserialise the value from its file. Its arrays are read-only."""
        with self.store.open_input_file(self.path) as file:
            content = file.read_buffer()
        payload, *buffers = (content.slice(*extent) for extent in self.extents)
        return pickle.loads(payload, buffers=buffers)

    @cached_property
    def value(self) -> Any:
        """The cached value, read once per task."""
        return self.read()

    def destroy(self) -> None:
        """Delete the backing file."""
        self.store.delete_file(self.path)


BroadcastLike = FileBroadcast | Broadcast


@dataclass(frozen=True)
class SharedFileStore:
    """A directory that Python processes on every node can read and write."""

    store: fs.FileSystem
    folder: str

    def put(self, value: Any) -> FileBroadcast:
        """Write `value` to a new file, without copying its arrays in memory."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        buffers = []
        extents = []
        payload = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
        with self.store.open_output_stream(path) as file:
            for segment in (payload, *(buffer.raw() for buffer in buffers)):
                extents.append((file.tell(), len(segment)))
                file.write(segment)
                file.write(bytes(-len(segment) % _ALIGNMENT))
        return FileBroadcast(self.store, path, extents)

    def fetch(self, df: DataFrame) -> Iterator[RecordBatch]:
        """Compute `df` once and read it on the driver one record batch at a time."""
        handle_rows = df.mapInArrow(self._put_batches, "parcel BINARY").collect()
        return consume_broadcasts(pickle.loads(row.parcel) for row in handle_rows)

    def _put_batches(self, batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        for batch in batches:
            yield record_batch({"parcel": [pickle.dumps(self.put(batch))]})


def open_shared_store(
    spark: SparkSession, folder: str | None = None
) -> SharedFileStore | None:
    """Open a shared store, by default in scratch storage. Return None if Arrow can't use it."""
    folder = files.full_uri(spark, folder or scratch_folder(spark, "parcels"))
    if folder.startswith(_HADOOP_SCHEMES):
        return None
    ship_package(spark)
    try:
        filesystem, path = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(path)
        if isinstance(filesystem, fs.LocalFileSystem):
            return SharedFileStore(fs.LocalFileSystem(use_mmap=True), path)
        # Test a write from an executor, which may lack the driver's libraries or credentials.
        shared_store = SharedFileStore(filesystem, path)
        spark.sparkContext.parallelize([None], 1).map(
            shared_store.put
        ).first().destroy()
    except (ArrowException, OSError, *SPARK_ERRORS) as error:
        log.info("Data goes through the JVM, as Arrow can't use %s: %s", folder, error)
        return None
    return shared_store


def share(
    sc: SparkContext, shared_store: SharedFileStore | None, value: Any
) -> BroadcastLike:
    """Broadcast `value` through `shared_store`, falling back to a Spark broadcast without one."""
    return shared_store.put(value) if shared_store else sc.broadcast(value)


def consume_broadcasts(broadcasts: Iterable[FileBroadcast]) -> Iterator[Any]:
    """Yield each broadcast's value, deleting its file once the value has been consumed."""
    for broadcast in broadcasts:
        yield broadcast.read()
        broadcast.destroy()


def collect_as_arrow(df: DataFrame) -> Table:
    """Collect `df` as an Arrow table, through a shared store if one is available."""
    if not (shared_store := open_shared_store(df.sparkSession)):
        return df.toArrow()
    # Copy each batch, since the original must not outlive its backing file.
    batches = [copy.deepcopy(batch) for batch in shared_store.fetch(df)]
    return Table.from_batches(batches, None if batches else to_arrow_schema(df.schema))
