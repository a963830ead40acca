"""Skew-aware window aggregates over the preceding rows of ordered groups.

A window sorts each group in a single task, so group sizes are counted first. Groups too large for
one task are range-partitioned into consecutive slices. Each slice gets its own window, and the
aggregate of the preceding slices is carried forward through a table with one row per slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.frames import join_null_safe
from tallyhouse.settings import max_group_rows, shuffle_partitions
from tallyhouse.sources.scratch import materialise_to_scratch


@dataclass(frozen=True)
class LastBefore:
    """The last non-null `value` among the preceding rows; null if there is none."""

    value: ColumnOrName

    def in_order(self, values: ColumnOrName) -> Column:
        """Return the window aggregate for ordered rows or slices."""
        return F.last(values, ignorenulls=True)

    def of_slice(self, sort_key: Column) -> Column:
        """Return the partial aggregate of an unordered slice, given each row's sort key."""
        return F.max_by(self.value, F.when(F.isnotnull(self.value), sort_key))

    def joined(self, preceding: Column, current: Column) -> Column:
        """Merge the aggregate of the preceding slices with a row's result in the current slice."""
        return F.coalesce(current, preceding)


@dataclass(frozen=True)
class SumBefore:
    """The sum of `value` over the preceding rows; null if there are no non-null values."""

    value: ColumnOrName

    def in_order(self, values: ColumnOrName) -> Column:
        """Return the window aggregate for ordered rows or slices."""
        return F.sum(values)

    def of_slice(self, _sort_key: Column) -> Column:
        """Return the partial aggregate of an unordered slice."""
        return F.sum(self.value)

    def joined(self, preceding: Column, current: Column) -> Column:
        """Merge the aggregate of the preceding slices with a row's result in the current slice."""
        return F.coalesce(preceding + current, preceding, current)


LookBack = LastBefore | SumBefore


def with_lookback_columns(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **columns: LookBack
) -> DataFrame:
    """Add `columns`, each aggregated over the preceding rows in the same group.

    `order` is ascending with nulls first and must be unique within a group. A column may reference
    those defined before it. Null keys are grouped like any other value. Group sizes are counted
    eagerly, so `rows` should be cheap to read twice.
    """
    hot_keys = _find_skewed_keys(rows, keys)
    if hot_keys is None:
        return _lookback_within_partitions(rows, keys, order, columns)
    if not keys:
        return _lookback_across_partitions(rows, keys, order, columns)
    unskewed = _lookback_within_partitions(
        join_null_safe(rows, hot_keys, keys, "left_anti"), keys, order, columns
    )
    skewed = _lookback_across_partitions(
        join_null_safe(rows, hot_keys, keys, "left_semi"), keys, order, columns
    )
    return unskewed.unionByName(skewed)


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys of groups too large for one task, or None if there are none.

    With P shuffle partitions, only the P largest groups can exceed 1/P of the rows. So at most
    P keys are collected and broadcast, and the other groups can safely use a regular window.
    """
    spark = rows.sparkSession
    largest = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_group_rows"))
        .filter(F.col("_group_rows") > max_group_rows(spark))
        .orderBy(F.desc("_group_rows"))
        .limit(shuffle_partitions(spark))
    )
    table = largest.toArrow()
    return (
        F.broadcast(spark.createDataFrame(table, largest.schema))
        if table.num_rows
        else None
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _lookback_within_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, LookBack],
) -> DataFrame:
    window = _preceding_rows_window(keys, order)
    for name, lookback in columns.items():
        rows = rows.withColumn(name, lookback.in_order(lookback.value).over(window))
    return rows


def _lookback_across_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, LookBack],
) -> DataFrame:
    """Compute lookback columns for skewed groups by range-partitioning them into slices.

    P range partitions split P groups into fewer than 2P slices, so their table can be broadcast.
    """
    # Range boundaries are sampled, so materialise the slices to keep them stable across reads.
    partitioned = rows.repartitionByRange(
        shuffle_partitions(rows.sparkSession), *keys, *order
    )
    rows = materialise_to_scratch(
        partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
    )
    slice_keys = [*keys, "_slice"]
    slice_window = _preceding_rows_window(keys, ["_slice"])
    for name, lookback in columns.items():
        prefix_aggregates = (
            rows.groupBy(*slice_keys)
            .agg(lookback.of_slice(F.struct(*order)).alias("_summary"))
            .select(
                *slice_keys,
                lookback.in_order("_summary").over(slice_window).alias("_earlier"),
            )
        )
        rows = (
            join_null_safe(rows, F.broadcast(prefix_aggregates), slice_keys, "inner")
            .transform(_lookback_within_partitions, slice_keys, order, {name: lookback})
            .withColumn(name, lookback.joined(F.col("_earlier"), F.col(name)))
            .drop("_earlier")
        )
    return rows.drop("_slice")
