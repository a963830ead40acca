"""Exact near-duplicate detection for embeddings, using a tiled similarity join on principal axes.

Unit vectors are rotated onto the principal axes of the whole table, so the leading dimensions
dominate each dot product. They are sorted along those axes and partitioned into equal-sized tiles.
Two tiles are compared only if their bounding boxes are close enough to allow a match. Dot products
are accumulated starting from the leading dimensions. The remaining dimensions add at most the
product of the two suffix norms, so a pair is pruned once its upper bound falls below the threshold.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.batches import Batches, rebatch_by_rows, map_batches, stream_past
from tallyhouse.llm.components import (
    LINK_COUNT_SCHEMA,
    assign_component_ids,
    count_links,
    with_representatives,
)
from tallyhouse.llm.relations import with_prefix_sums
from tallyhouse.llm.vectors import (
    as_matrix,
    get_max_dimension,
    finite_vector_or_null,
    deduplicate_vectors,
    squared_lengths,
)
from tallyhouse.sources.scratch import materialise_to_scratch

# Coordinates on the leading principal axes, used to assign tiles and compute their bounding boxes.
_LEADING_AXES = ("axis_0", "axis_1", "axis_2")
_MIN_STRIP_WIDTH = 1 / 64

_TILE_VALUES = 2**21
_MAX_TILE_ROWS = 8192
_PROBE_TILES_PER_BLOCK = 8
_PROBE_BATCH_SIZE = 256

# Relax bounds by far more than the rotation's rounding error, so pruning never drops a true match.
_TOLERANCE = 1e-9


def cluster_by_cosine(
    embeddings: DataFrame, threshold: float = 0.95, tile_rows: int | None = None
) -> DataFrame:
    """Cluster `embedding` vectors by linking all pairs with cosine similarity >= `threshold`.

    Returns one row per `vec_id` with `n_links`, its number of direct neighbours; `component_id`,
    the minimum id in its connected component; and `kept`, whether it has that minimum id.

    Similarity is computed in double precision. Null, empty and zero vectors, and those with null or
    non-finite elements, have no links. Shorter vectors are zero-padded. Identical vectors always
    link. Rows that share an id are deduplicated to the minimum vector. Rows with a null id are
    ignored, as are all other columns. `tile_rows` only affects how the work is partitioned.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    vectors = materialise_to_scratch(
        deduplicate_vectors(embeddings, finite_vector_or_null("embedding")), "vectors"
    )
    width = get_max_dimension(vectors)
    axes = vectors.sparkSession.sparkContext.broadcast(
        _compute_principal_axes(vectors, width)
    )

    schema = ", ".join(
        ["node BIGINT, fingerprint BINARY", *(f"{x} DOUBLE" for x in _LEADING_AXES)]
    )
    projected = materialise_to_scratch(
        map_batches(vectors, partial(_project_vectors, axes), schema), "located"
    )
    members = materialise_to_scratch(with_representatives(projected), "members")
    representatives = members.filter(
        F.col("fingerprint").isNotNull() & (F.col("node") == F.col("representative"))
    )

    reach = math.sqrt(2 * (1 - threshold + _TOLERANCE))
    tile_rows = tile_rows or max(1, min(_MAX_TILE_ROWS, _TILE_VALUES // width))
    tile_assignments = materialise_to_scratch(
        _assign_tiles(representatives, reach, tile_rows), "tiles"
    )
    tiled_vectors = vectors.join(
        tile_assignments.select("node", "copies", "tile"), "node"
    )
    block_vectors = tiled_vectors.join(
        _assign_pairs_to_blocks(_find_candidate_tile_pairs(tile_assignments, reach)),
        "tile",
    ).drop("tile")
    link_counts = stream_past(
        block_vectors, partial(_compare_tiles, axes, threshold), LINK_COUNT_SCHEMA
    )
    components = assign_component_ids(members, link_counts)
    axes.destroy()
    return components.select(
        F.col("node").alias("vec_id"),
        "n_links",
        "component_id",
        (F.col("node") == F.col("component_id")).alias("kept"),
    )


def _rescale_vectors(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    matrix = as_matrix(vectors, width)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt(squared_lengths(matrix))


def _to_unit_vectors(matrix: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def _compute_principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the unit vectors' principal axes as orthonormal columns, by descending variance."""
    schema = "cell BIGINT, total DOUBLE"
    partial_sums = map_batches(
        vectors.select("vector"), partial(_compute_moments, width), schema
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    sums = moments[-1, :-1]
    count = max(1, moments[-1, -1])
    scatter = moments[:-1, :-1] - np.outer(sums, sums) / count
    return np.ascontiguousarray(np.linalg.eigh(scatter)[1][:, ::-1])


def _compute_moments(width: int, batches: Batches) -> Batches:
    """Sum the outer products of a partition's unit vectors, each augmented with a trailing 1."""
    moments = np.zeros((width + 1, width + 1))
    for batch in batches:
        matrix, norms = _rescale_vectors(batch["vector"], width)
        augmented = np.column_stack([_to_unit_vectors(matrix, norms), norms > 0])
        moments += augmented.T @ augmented
    nonzero_indices = np.flatnonzero(moments)
    yield pa.record_batch(
        {"cell": nonzero_indices, "total": moments.flat[nonzero_indices]}
    )


def _project_vectors(axes: Broadcast, batches: Batches) -> Batches:
    width = len(axes.value)
    projection = np.pad(axes.value, ((0, 0), (0, len(_LEADING_AXES))))[
        :, : len(_LEADING_AXES)
    ]
    for batch in batches:
        matrix, norms = _rescale_vectors(batch["vector"], width)
        digests = [xxh3_128_digest(row) if row.any() else None for row in matrix]
        coordinates = dict(
            zip(
                _LEADING_AXES,
                (_to_unit_vectors(matrix, norms) @ projection).T,
                strict=True,
            )
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "fingerprint": pa.array(digests, pa.binary()),
                **coordinates,
            }
        )


def _assign_tiles(points: DataFrame, reach: float, tile_rows: int) -> DataFrame:
    """Bin the first two axes into strips, sort by those and the third axis, and split into tiles."""
    strip, row = (
        F.floor((F.col(x) + 2) / max(reach, _MIN_STRIP_WIDTH))
        for x in _LEADING_AXES[:2]
    )
    points = points.select(
        "node", "copies", *_LEADING_AXES, strip.alias("strip"), row.alias("row")
    )
    ranked = with_prefix_sums(
        points, [], ["strip", "row", _LEADING_AXES[2], "node"], rank=F.lit(1)
    )
    return ranked.withColumn("tile", F.floor(F.col("rank") / tile_rows))


def _find_candidate_tile_pairs(tile_assignments: DataFrame, reach: float) -> DataFrame:
    """Pair each `tile` with itself and later tiles (`host`) within bounding-box distance `reach`.

    Linked vectors fall in the same or adjacent strips, so the search stops at the last tile that
    starts in the next strip. There are at most 130 strips.
    """
    bounding_boxes = tile_assignments.groupBy("tile").agg(
        F.min("strip").alias("first_strip"),
        F.max("strip").alias("last_strip"),
        F.array(*map(F.min, _LEADING_AXES)).alias("low"),
        F.array(*map(F.max, _LEADING_AXES)).alias("high"),
    )
    max_tile_by_strip = dict(
        bounding_boxes.groupBy("first_strip").agg(F.max("tile")).collect()
    )
    strips = range(int(3 / _MIN_STRIP_WIDTH) + 3)
    running_max_tile = F.lit(
        np.array(list(accumulate((max_tile_by_strip.get(s, 0) for s in strips), max)))
    )
    last_tile = F.greatest(
        "tile", F.get(running_max_tile, (F.col("last_strip") + 1).cast("int"))
    )
    pairs = bounding_boxes.withColumn(
        "host", F.explode(F.sequence("tile", last_tile))
    ).join(
        bounding_boxes.select("tile", "low", "high").toDF(
            "host", "other_low", "other_high"
        ),
        "host",
    )
    gaps = (
        F.greatest(
            F.col("low")[axis] - F.col("other_high")[axis],
            F.col("other_low")[axis] - F.col("high")[axis],
            F.lit(0.0),
        )
        for axis in range(len(_LEADING_AXES))
    )
    return pairs.filter(sum(gap * gap for gap in gaps) <= reach**2).select(
        "tile", "host"
    )


def _assign_pairs_to_blocks(tile_pairs: DataFrame) -> DataFrame:
    """Group tile pairs into blocks of one build tile and a few probe tiles to bound task size.

    A build tile (`host`) is self-joined only in the one block where `at_home` is true.
    """
    probe_tile = F.col("tile")
    build_tile = F.col("host")
    tile_pairs = tile_pairs.withColumn(
        "block", F.xxhash64(build_tile, F.floor(probe_tile / _PROBE_TILES_PER_BLOCK))
    )
    probe_side = tile_pairs.filter(probe_tile != build_tile).selectExpr(
        "block", "tile", "false AS at_home"
    )
    build_side = tile_pairs.groupBy("block", build_tile.alias("tile")).agg(
        F.bool_or(probe_tile == build_tile)
    )
    return probe_side.withColumn("is_guest", F.lit(True)).union(
        build_side.select("*", F.lit(False))
    )


@dataclass(frozen=True)
class Tile:
    """A batch of vectors and their unit-length versions rotated onto the principal axes.

    `suffix_norms[:, d]` is the norm of each rotated vector from dimension d onwards.
    """

    matrix: np.ndarray
    norms: np.ndarray
    rotated: np.ndarray
    suffix_norms: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array, axes: np.ndarray) -> "Tile":
        """Build a tile by rotating vectors, which must be non-zero, onto the columns of `axes`."""
        matrix, norms = _rescale_vectors(vectors, len(axes))
        rotated = _to_unit_vectors(matrix, norms) @ axes
        squared_suffix_norms = np.cumsum(rotated[:, ::-1] ** 2, axis=1)[:, ::-1]
        return cls(
            matrix,
            norms,
            rotated,
            np.sqrt(np.pad(squared_suffix_norms, ((0, 0), (0, 1)))),
        )

    def links(self, other: "Tile", threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return row index pairs into this tile and `other` with cosine similarity >= `threshold`."""
        width = self.rotated.shape[1]
        prefix_lengths = sorted(
            {min(width, 16 << step) for step in range(width.bit_length())}
        )
        left, right = (
            np.column_stack(
                [
                    tile.rotated[:, : prefix_lengths[0]],
                    tile.suffix_norms[:, prefix_lengths[0]],
                ]
            )
            for tile in (self, other)
        )
        upper_bounds = (left @ right.T).reshape(-1)
        candidates = np.flatnonzero(upper_bounds >= threshold - _TOLERANCE)
        (rows, columns), upper_bounds = (
            np.divmod(candidates, len(right)),
            upper_bounds[candidates],
        )
        for start, stop in pairwise(prefix_lengths):
            dims = slice(start, stop)
            upper_bounds -= (
                self.suffix_norms[rows, start] * other.suffix_norms[columns, start]
            )
            upper_bounds += _pairwise_dot_products(
                self.rotated[:, dims], other.rotated[:, dims], rows, columns
            )
            upper_bounds += (
                self.suffix_norms[rows, stop] * other.suffix_norms[columns, stop]
            )
            candidates = upper_bounds >= threshold - _TOLERANCE
            rows = rows[candidates]
            columns = columns[candidates]
            upper_bounds = upper_bounds[candidates]
        dot_products = _pairwise_dot_products(self.matrix, other.matrix, rows, columns)
        is_match = dot_products / (self.norms[rows] * other.norms[columns]) >= threshold
        return rows[is_match], columns[is_match]


def _pairwise_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the selected pairs' dot products, using a full matrix product if there are many."""
    if len(rows) * left.shape[1] > len(left) * len(right):
        return (left @ right.T)[rows, columns]
    return np.einsum("ij,ij->i", left[rows], right[columns])


def _compare_tiles(
    axes: Broadcast, threshold: float, residents: pa.RecordBatch, guests: Batches
) -> Batches:
    build_tile = Tile.of(residents["vector"], axes.value)
    build_nodes = residents["node"].to_numpy()
    for probe_batch in rebatch_by_rows(
        chain([residents.filter(residents["at_home"])], guests), _PROBE_BATCH_SIZE
    ):
        rows, columns = build_tile.links(
            Tile.of(probe_batch["vector"], axes.value), threshold
        )
        if not probe_batch["is_guest"][0].as_py():
            is_canonical_pair = (
                build_nodes[rows] < probe_batch["node"].to_numpy()[columns]
            )
            rows = rows[is_canonical_pair]
            columns = columns[is_canonical_pair]
        yield from count_links(residents, probe_batch, (rows, columns))
