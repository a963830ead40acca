"""Helpers to prepare vector columns for comparison and convert Arrow batches to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


def finite_vector_or_null(vector: ColumnOrName) -> Column:
    """Cast the vector to doubles, or return null if any component is null, NaN or infinite."""
    doubles = as_column(vector).cast("array<double>")
    return F.when(F.forall(doubles, lambda x: F.abs(x) < float("inf")), doubles)


def deduplicate_vectors(df: DataFrame, vector: Column) -> DataFrame:
    """Return one (`node`, `vector`) row per non-null `vec_id`, keeping the minimum vector."""
    vectors_df = df.select(
        F.col("vec_id").cast("long").alias("node"), vector.alias("vector")
    )
    return (
        vectors_df.dropna(subset="node")
        .groupBy("node")
        .agg(F.min("vector").alias("vector"))
    )


def get_max_dimension(vectors_df: DataFrame) -> int:
    """Return the largest dimension in the `vector` column, with a minimum of 1."""
    return vectors_df.agg(F.max(F.array_size("vector"))).first()[0] or 1


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to `dimension`. Null vectors become zero rows."""
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), dimension), values.dtype)
    matrix[np.arange(dimension) < lengths[:, None]] = values
    return matrix


def squared_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row in double precision."""
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)
