"""Helpers for processing size-bounded Arrow batches in Python tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import ship_package

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, first shipping this package in case executors lack it."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_rows(batches: Iterable[pa.RecordBatch], max_rows: int) -> Batches:
    """Split batches into slices of at most `max_rows` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches so `column` fits in `max_bytes` per slice, excluding each slice's last row."""
    for batch in batches:
        sizes = byte_lengths(batch[column])
        for start, stop in find_key_runs((np.cumsum(sizes) - sizes) // max_bytes):
            yield batch.slice(start, stop - start)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each string, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def find_key_runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, stop) indices of each run of consecutive equal keys."""
    boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    return pairwise([0, *boundaries.tolist(), len(keys[0])] if len(keys[0]) else [])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def stream_past(
    rows: DataFrame,
    visit: Callable[[pa.RecordBatch, Batches], Batches],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call `visit(buffered, streamed)` for each integer `block` of `rows` that has buffered rows.

    Rows with `is_guest` false are buffered in memory, so the caller must bound their size. The
    others are streamed in batches from Spark's external sort, so their number is unlimited.
    """
    partitioned = rows.repartition("block").sortWithinPartitions(
        "block", F.col("is_guest"), *order
    )
    return map_batches(partitioned, partial(_process_blocks, visit), schema)


def map_blocks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Call `func` with all rows of each integer `block`. The caller must bound the block size."""
    buffered = rows.withColumn("is_guest", F.lit(False))
    return stream_past(buffered, lambda block, _: func(block), schema)


def _process_blocks(
    visit: Callable[[pa.RecordBatch, Batches], Batches], batches: Batches
) -> Batches:
    for _, block_batches in groupby(
        _split_batches_by_block(batches), lambda batch: batch["block"][0].as_py()
    ):
        buffered, streamed = [], iter(())
        for batch in block_batches:
            if batch["is_guest"][0].as_py():
                streamed = chain([batch], block_batches)
                break
            buffered.append(batch)
        if buffered:
            yield from visit(pa.concat_batches(buffered), streamed)


def _split_batches_by_block(batches: Batches) -> Batches:
    for batch in batches:
        keys = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("block", "is_guest")
        )
        for start, stop in find_key_runs(*keys):
            yield batch.slice(start, stop - start)
