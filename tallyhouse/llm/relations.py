"""DataFrame helpers for literals, sampling and prefix sums that tolerate key skew.

All helpers use only built-in DataFrame operations.
"""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.frames import join_null_safe
from tallyhouse.settings import max_lookup_rows
from tallyhouse.sources.scratch import materialise_to_scratch


def nested_literal(value: object, data_type: DataType | str) -> Column:
    """Pass a nested value, such as a weight table, to Spark as a single JSON literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_constant_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without using Arrow or a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(records, ArrayType(struct_type)))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df.count()` is within the lookup limit. Assumes narrow rows."""
    return F.broadcast(df) if df.count() <= max_lookup_rows(df.sparkSession) else df


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return duplicated non-null values of `key` (broadcast if few), or None if there are none."""
    counts_df = df.select(key).filter(F.isnotnull(key)).groupBy(key).count()
    duplicates_df = materialise_to_scratch(
        counts_df.filter(F.col("count") > 1).select(key), "repeated"
    )
    return None if duplicates_df.isEmpty() else broadcast_if_small(duplicates_df)


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample roughly, and at most, `max_rows` rows. Keep all rows if `df` is within the limit.

    The sample is deterministic because rows are selected by the hash of `keys`.
    """
    key_hash = F.xxhash64(F.lit("sample"), *keys)
    sampled_df = df.filter(F.pmod(key_hash, F.lit(max(1, df.count()))) < max_rows)
    return sampled_df.orderBy(key_hash, *keys).limit(max_rows)


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **values: ColumnOrName,
) -> DataFrame:
    """Add an exclusive prefix sum per group for each of `values`, starting at 0.

    Rows are range-partitioned into P partitions, each windowed separately. Only groups that span a
    partition boundary need an offset, so the broadcast offset table has fewer than P rows. Sampling
    the range boundaries scans `df` an extra time, so it should be cheap to read.
    """
    ranged_df = df.repartitionByRange(*keys, *order_by)
    partitioned_df = materialise_to_scratch(
        ranged_df.withColumn("_slice", F.spark_partition_id()), "slices"
    )
    partition_keys = [*keys, "_slice"]
    offset_window = _preceding_rows_window(keys, ["_slice"])
    row_window = _preceding_rows_window(partition_keys, order_by)
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *partition_keys,
            F.count("*").over(offset_window).alias("_slices_before"),
            F.struct(
                *(F.sum(name).over(offset_window).alias(name) for name in values)
            ).alias("_earlier"),
        )
        .filter(F.col("_slices_before") > 0)
    )
    prefix_sums = {
        name: F.zeroifnull(F.col("_earlier")[name])
        + F.zeroifnull(F.sum(value).over(row_window))
        for name, value in values.items()
    }
    joined_df = join_null_safe(
        partitioned_df, F.broadcast(offsets_df), partition_keys, "left"
    )
    return joined_df.withColumns(prefix_sums).drop(
        "_slice", "_slices_before", "_earlier"
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
