"""Write a daily table from intervals (`stretches`): day ranges where a key's totals are constant.

Spark's Parquet writer encodes one value at a time, which for a daily table costs several times as
much as computing the values. Instead, tasks expand the intervals to daily rows and encode them
with vectorised Arrow operations. The output is plain Parquet, with one row per key and day.
"""

import itertools
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from tallyhouse.functions.frames import union_all

# Approximate number of intervals and daily rows that a task holds in memory at a time.
_STRETCHES_AT_ONCE = 200_000
_GROUP_ROWS = 125_000

# Readers ignore files with this prefix.
_STAGING_PREFIX = "_"

# The Parquet footer key from which Spark reads the schema, including column comments.
_SPARK_SCHEMA_METADATA_KEY = "org.apache.spark.sql.parquet.row.metadata"

# Takes a batch of intervals, plus the interval index and day index of each daily row.
DailyColumns = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], Mapping[str, pa.Array]
]


@dataclass(frozen=True)
class DailyIntervals:
    """Run-length encoded daily rows: each row of `rows` covers the days [`_start`, `_stop`).

    The bounds are zero-based indices into `calendar`, whose columns depend only on the day.
    `daily_columns` computes the columns that depend on both the interval and the day.
    """

    rows: DataFrame
    calendar: DataFrame
    daily_columns: DailyColumns | None = None


@dataclass(frozen=True)
class DailyFileWriter:
    """Writes the Parquet files of a daily table to a new directory.

    `partitions` maps each partition column to its SQL expression over the calendar, and `schema`
    holds the other columns. Min/max statistics are written only for columns in `searched_by`.
    """

    store: FileSystem
    folder: str
    schema: StructType
    partitions: Mapping[str, str]
    searched_by: Sequence[str]
    max_rows: int
    compression: str

    def write(self, interval_sets: Sequence[DailyIntervals]) -> None:
        """Expand all intervals to daily rows and write them.

        Files are staged until all are written, and only those from task attempts accepted by Spark
        are then committed. A task that runs twice therefore produces no duplicate rows.
        """
        for (staging_path,) in union_all(map(self._drafts, interval_sets)).collect():
            folder, _, name = staging_path.rpartition("/")
            self.store.move(
                staging_path, f"{folder}/{name.removeprefix(_STAGING_PREFIX)}"
            )

    def _drafts(self, intervals: DailyIntervals) -> DataFrame:
        subdirs = (
            F.expr(f"'{name}=' || string({sql})")
            for name, sql in self.partitions.items()
        )
        folder = F.concat_ws("/", F.lit(self.folder), *subdirs)
        calendar = intervals.calendar.withColumn("_folder", folder).toArrow()
        folders = calendar["_folder"].to_pylist()
        spans = [(name, len(list(days))) for name, days in itertools.groupby(folders)]
        task = partial(
            self._write_task, calendar.drop("_folder"), spans, intervals.daily_columns
        )
        return intervals.rows.mapInArrow(task, "draft STRING")

    def _write_task(
        self,
        calendar: pa.Table,
        spans: Sequence[tuple[str, int]],
        daily_columns: DailyColumns | None,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Stage files and yield their paths. `spans` holds each partition's path and day count."""
        expand_to_daily = partial(self._daily_rows, calendar, daily_columns)
        for intervals in _coalesce_batches(batches):
            stop = 0
            for folder, n_days in spans:
                start, stop = stop, stop + n_days
                for row_groups in _split_into_files(
                    intervals, start, stop, self.max_rows
                ):
                    path = self._write_file(
                        folder, itertools.starmap(expand_to_daily, row_groups)
                    )
                    yield pa.record_batch({"draft": [path]})

    def _daily_rows(
        self,
        calendar: pa.Table,
        daily_columns: DailyColumns | None,
        stretches: pa.RecordBatch,
        interval_idx: np.ndarray,
        days: np.ndarray,
    ) -> pa.Table:
        columns = (
            dict(daily_columns(stretches, interval_idx, days)) if daily_columns else {}
        )
        for column in (column for column in self.schema if column.name not in columns):
            if column.name in calendar.column_names:
                columns[column.name] = calendar[column.name].take(days)
            elif column.dataType == StringType():
                columns[column.name] = (
                    stretches[column.name].dictionary_encode().take(interval_idx)
                )
            else:
                columns[column.name] = stretches[column.name].take(interval_idx)
        return pa.table(columns).select(self.schema.names)

    def _write_file(self, folder: str, row_groups: Iterator[pa.Table]) -> str:
        path = f"{folder}/{_STAGING_PREFIX}part-{uuid.uuid4().hex}.{self.compression}.parquet"
        first_group = next(row_groups)
        self.store.create_dir(folder)
        with pq.ParquetWriter(
            path,
            first_group.schema,
            self.store,
            compression=self.compression,
            use_dictionary=[x.name for x in self.schema if x.dataType != DoubleType()],
            write_statistics=list(self.searched_by),
            store_schema=False,
        ) as writer:
            writer.add_key_value_metadata(
                {_SPARK_SCHEMA_METADATA_KEY: self.schema.json()}
            )
            for row_group in itertools.chain([first_group], row_groups):
                writer.write_table(row_group)
        return path


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine Spark's small record batches to avoid writing many small files."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        if (row_count := row_count + len(batch)) >= _STRETCHES_AT_ONCE:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, row_count = [], 0
    if row_count:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _split_into_files(
    stretches: pa.RecordBatch, start: int, stop: int, max_rows: int
) -> Iterator[Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]]:
    """Split the daily rows for days [`start`, `stop`) into files, and each file into row groups.

    Each row group is a tuple of `DailyColumns` arguments. An interval may span row groups.
    """
    starts, stops = (
        stretches[name].to_numpy().clip(start, stop) for name in ("_start", "_stop")
    )
    overlapping = np.flatnonzero(starts < stops)
    stretches, starts = stretches.take(overlapping), starts[overlapping]
    offsets = np.concatenate(
        [[0], np.cumsum(stops[overlapping] - starts, dtype=np.int64)]
    )

    def build_row_group(
        bounds: tuple[int, int],
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        first = offsets.searchsorted(bounds[0], "right") - 1
        end = offsets.searchsorted(bounds[1])
        lengths = np.diff(offsets[first : end + 1].clip(*bounds))
        days = np.arange(*bounds) + (starts[first:end] - offsets[first:end]).repeat(
            lengths
        )
        return stretches[first:end], np.arange(end - first).repeat(lengths), days

    for file_bounds in _chunk_ranges(0, offsets[-1], max_rows):
        yield map(build_row_group, _chunk_ranges(*file_bounds, _GROUP_ROWS))


def _chunk_ranges(start: int, stop: int, size: int) -> Iterator[tuple[int, int]]:
    return itertools.pairwise([*range(start, stop, size), stop])
