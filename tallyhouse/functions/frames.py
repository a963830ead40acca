"""Small helpers for extending and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import alias_columns, all_of
from tallyhouse.settings import max_lookup_rows, shuffle_partitions
from tallyhouse.sources.scratch import materialise_to_scratch

_MAX_LOOKUP_BYTES = 64 * 2**20


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns that are evaluated once per row, regardless of downstream filters.

    Catalyst pushes a filter through a projection by inlining the expressions, which would parse
    every cell twice. Wrapping them in a generator blocks this predicate pushdown.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(columns)))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the row count and estimated byte size are within the broadcast limits."""
    size = F.sum(F.octet_length(F.struct("*").cast("string")))
    n_rows, n_bytes = df.agg(F.count("*"), F.zeroifnull(size)).first()
    return n_rows <= max_lookup_rows(df.sparkSession) and n_bytes <= _MAX_LOOKUP_BYTES


def materialise_lookup_table(df: DataFrame) -> DataFrame:
    """Materialise an aggregation result for joining to a large table.

    A small result is broadcast to avoid shuffling the large side; a larger one uses a shuffle
    join. Either way it is computed once and is cheap to reread.
    """
    lookup_df = materialise_to_scratch(df, "lookup")
    return F.broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table with unique keys, salting to handle key skew in `df`.

    The salt is derived from the hash of `salt_by`. Each lookup row is replicated only for the salts
    that occur with its key, so a rare key costs one row and no hot-key detection is needed.
    """
    n_salts = F.lit(4 * shuffle_partitions(df.sparkSession))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), n_salts))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")
