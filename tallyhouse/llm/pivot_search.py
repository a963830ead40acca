"""Exact top-k inner product search using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to it (Jagadish et al., "iDistance",
2005). A key range is an annulus around a pivot, and consecutive annuli are packed into evenly sized
shards. A query starts in the shard for its own key and widens its shard range in each round. The
triangle inequality gives an upper bound on the scores in an annulus. Shards, and annuli within a
shard, are pruned when their upper bound is below the query's current k-th best score.

Queries and vectors both stay distributed. Only the pivots and one row per annulus are broadcast.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.frames import union_all
from tallyhouse.llm.batches import (
    Batches,
    rebatch_by_rows,
    map_batches,
    find_key_runs,
    stream_past,
)
from tallyhouse.llm.relations import bounded_sample, create_constant_df
from tallyhouse.llm.vectors import (
    as_matrix,
    get_max_dimension,
    finite_vector_or_null,
    deduplicate_vectors,
    squared_lengths,
)
from tallyhouse.sources.scratch import materialise_to_scratch

_HIT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"
_NO_SCORE = np.iinfo(np.int64).min + 1
_NO_ID = np.iinfo(np.int64).max

_RINGS = 8
_CLUSTERING_PASSES = 8
_SAMPLE_ROWS_PER_PIVOT = 64
_SCAN_BATCH_SIZE = 1024
_QUERY_BATCH_SIZE = 1024
_QUERIES_PER_TASK = 65_536
_WAVE_GROWTH = 8


def quantise(vector: ColumnOrName, scale: int) -> Column:
    """Quantise each component x to the integer floor(`scale` * x), for use with `PivotIndex`.

    Returns null if any component is null or non-finite, or if a score could overflow 64 bits.
    """
    scaled = F.transform(finite_vector_or_null(vector), lambda x: x * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return F.when(squared_norm_bound < 9e18, F.transform(scaled, lambda x: F.floor(x)))


@dataclass(frozen=True)
class Annuli:
    """Distance ranges around pivots, each with the maximum squared norm of its vectors."""

    pivots: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus.

        By the triangle inequality, a vector x in the annulus is at least `gap` from query q, and
        2 q·x = |q|² + |x|² - |q - x|². The outer radius around the pivot gives a second bound.
        """
        sq_norms = squared_lengths(queries)[:, None]
        distances = _pivot_distances(queries, self.pivots)[:, self.pivot]
        gap = np.maximum(np.maximum(distances - self.outer, self.inner - distances), 0)
        gap_bound = (sq_norms + self.longest - gap**2) / 2
        radius_bound = (queries @ self.pivots.T)[:, self.pivot] + np.sqrt(
            sq_norms
        ) * self.outer
        tolerance = 1e-5 * (
            sq_norms + self.longest + squared_lengths(self.pivots)[self.pivot]
        )
        return np.minimum(gap_bound, radius_bound) + tolerance


@dataclass(frozen=True)
class _Keys:
    """The pivots and the distance boundaries between each pivot's annuli."""

    pivots: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_pivots: int) -> "_Keys":
        """Fit pivots with k-means and set the annulus edges at each pivot's distance quantiles."""
        sample = (
            sample.astype(np.float64) if len(sample) else np.zeros((1, sample.shape[1]))
        )
        pivots = sample[
            : max(1, min(max_pivots, len(sample) // _SAMPLE_ROWS_PER_PIVOT))
        ].copy()
        for _ in range(_CLUSTERING_PASSES):
            nearest = _pivot_distances(sample, pivots).argmin(axis=1)
            for pivot in np.unique(nearest):
                pivots[pivot] = sample[nearest == pivot].mean(axis=0)
        distances = _pivot_distances(sample, pivots)
        nearest, quantiles = distances.argmin(axis=1), np.arange(1, _RINGS) / _RINGS
        used = np.unique(nearest)
        edges = [
            np.quantile(distances[nearest == pivot, pivot], quantiles) for pivot in used
        ]
        return cls(pivots[used], np.array(edges))

    def locate(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's annulus id, numbered in key order, and its distance to the pivot."""
        distances = _pivot_distances(matrix, self.pivots)
        pivot = distances.argmin(axis=1)
        distance = distances.min(axis=1)
        return (
            pivot * _RINGS + (distance[:, None] > self.edges[pivot]).sum(axis=1),
            distance,
        )


@dataclass(frozen=True)
class _ShardDirectory:
    """The non-empty annuli, in key order, and the range of shards that each one spans."""

    keys: _Keys
    numbers: np.ndarray
    annuli: Annuli
    first_shard: np.ndarray
    last_shard: np.ndarray

    @property
    def shards(self) -> int:
        """The number of shards."""
        return int(self.last_shard.max(initial=0)) + 1


@dataclass(frozen=True)
class PivotIndex:
    """A table's vectors with their index keys, and the shard directory used to route queries."""

    entries: DataFrame
    directory: _ShardDirectory

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_pivots: int = 128,
        sample_rows: int = 16_384,
        shard_rows: int = 8192,
    ) -> "PivotIndex":
        """Build an index from rows of `vec_id` and integer `vector`, as produced by `quantise`.

        Pivots are fitted on at most `sample_rows` rows and affect only performance, not results.
        Rows with a null id or vector are ignored, as are all other columns. Rows are deduplicated
        by id, keeping the smallest vector. Shorter vectors are zero-padded.
        """
        vectors = materialise_to_scratch(_get_valid_vectors(vectors), "vectors")
        dimension = get_max_dimension(vectors)
        sample = bounded_sample(vectors, ["node"], sample_rows).toArrow()
        keys = _Keys.fit(as_matrix(sample["vector"], dimension), max_pivots)

        schema = "node BIGINT, vector ARRAY<BIGINT>, annulus BIGINT, distance DOUBLE, length DOUBLE"
        keyed = materialise_to_scratch(
            map_batches(vectors, partial(_assign_index_keys, keys), schema), "index"
        )
        annulus_stats = keyed.groupBy("annulus").agg(
            F.count("*"), F.min("distance"), F.max("distance"), F.max("length")
        )
        annulus_stats = annulus_stats.toArrow().sort_by("annulus")
        annulus_ids, counts, *bounds = (
            column.to_numpy() for column in annulus_stats.columns
        )
        starts = np.cumsum(counts) - counts
        annuli = Annuli(keys.pivots, annulus_ids // _RINGS, *bounds)
        shard_ranges = starts // shard_rows, (starts + counts - 1) // shard_rows

        # Position vectors within an annulus by id hash, so even duplicates spread across shards.
        offsets = zip(
            annulus_ids.tolist(), starts.tolist(), counts.tolist(), strict=True
        )
        offsets = create_constant_df(
            keyed.sparkSession, offsets, "annulus LONG, start LONG, count LONG"
        )
        position = F.col("start") + F.pmod(F.xxhash64("node"), "count")
        entries = keyed.join(F.broadcast(offsets), "annulus").select(
            F.floor(position / shard_rows).alias("shard"),
            "node",
            "vector",
            "annulus",
            "distance",
        )
        return cls(entries, _ShardDirectory(keys, annulus_ids, annuli, *shard_ranges))

    def search(
        self, queries: DataFrame, k: int, skip_own_id: bool = False
    ) -> DataFrame:
        """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

        Ties go to the smaller id. Fewer rows are returned if the index has fewer than `k` vectors.
        Queries follow the same input rules as `build`. With `skip_own_id`, each query excludes the
        vector with the same id.
        """
        if k < 1:
            raise ValueError("At least one result must be asked for.")
        dimension = self.directory.keys.pivots.shape[1]
        queries = _get_valid_vectors(queries).withColumn(
            "vector", F.slice("vector", 1, dimension)
        )
        queries = materialise_to_scratch(queries, "queries")

        # Salt the queries and replicate each shard per salt to bound the queries per task.
        num_salts = max(1, math.ceil(queries.count() / _QUERIES_PER_TASK))
        salted_entries = self.entries.withColumns(
            {
                "shift": F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))),
                "is_guest": F.lit(False),
            }
        )
        salt = F.coalesce("shift", F.pmod(F.xxhash64("node"), F.lit(num_salts)))
        block = F.col("shard") * num_salts + salt
        scan = partial(_scan_shard, self.directory.keys.pivots, k, skip_own_id)
        window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

        top_k = create_constant_df(queries.sparkSession, [], f"{_HIT_SCHEMA}, rank INT")
        searched_radius, radius = -1, 0
        while searched_radius < self.directory.shards - 1:
            routed = self._visits(
                queries, top_k.filter(F.col("rank") == k), searched_radius, radius
            )
            combined = union_all([salted_entries, routed]).withColumn("block", block)
            hits = stream_past(
                combined, scan, _HIT_SCHEMA, order=["annulus", "distance"]
            )
            ranked = (
                top_k.drop("rank")
                .union(hits)
                .withColumn("rank", F.row_number().over(window))
            )
            top_k = materialise_to_scratch(ranked.filter(F.col("rank") <= k), "best")
            searched_radius = radius
            radius = max(1, radius) * _WAVE_GROWTH
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _visits(
        self, queries: DataFrame, last: DataFrame, covered: int, reach: int
    ) -> DataFrame:
        """Return one row per query and shard to scan this round, with the query's k-th best hit."""
        thresholds = last.select("query_id", "score", "vec_id").toDF(
            "node", "floor", "floor_id"
        )
        pending = queries.join(thresholds, "node", "left")
        schema = "node BIGINT, vector ARRAY<BIGINT>, floor BIGINT, floor_id BIGINT, shard BIGINT"
        routed = map_batches(
            pending, partial(_route_queries, self.directory, covered, reach), schema
        )
        return routed.withColumn("is_guest", F.lit(True))


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("vector").cast("array<bigint>")
    return deduplicate_vectors(
        df, F.when(F.forall(vector, F.isnotnull), vector)
    ).dropna()


def _pivot_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_dists = (
        squared_lengths(matrix)[:, None]
        - 2 * (matrix @ pivots.T)
        + squared_lengths(pivots)
    )
    return np.sqrt(np.maximum(sq_dists, 0))


def _assign_index_keys(keys: _Keys, batches: Batches) -> Batches:
    for batch in batches:
        matrix = as_matrix(batch["vector"], keys.pivots.shape[1])
        index_columns = [*keys.locate(matrix), squared_lengths(matrix)]
        names = [*batch.schema.names, "annulus", "distance", "length"]
        yield pa.record_batch([*batch.columns, *index_columns], names)


def _route_queries(
    directory: _ShardDirectory, covered: int, reach: int, batches: Batches
) -> Batches:
    """Route queries to candidate shards at a distance in (`covered`, `reach`] of the home shard."""
    for batch in rebatch_by_rows(batches, _QUERY_BATCH_SIZE):
        if not len(directory.numbers):
            continue
        matrix = as_matrix(batch["vector"], directory.keys.pivots.shape[1])
        annulus_indices = np.searchsorted(
            directory.numbers[:-1], directory.keys.locate(matrix)[0]
        )
        first = directory.first_shard[annulus_indices]
        last = directory.last_shard[annulus_indices]
        home = first + batch["node"].to_numpy() % 1_000_003 % (last - first + 1)
        thresholds = batch["floor"].fill_null(_NO_SCORE).to_numpy()
        is_candidate = directory.annuli.ceilings(matrix) >= thresholds[:, None]
        for shard in range(directory.shards)[
            max(0, home.min() - reach) : home.max() + reach + 1
        ]:
            start = np.searchsorted(directory.last_shard, shard)
            stop = np.searchsorted(directory.first_shard, shard, side="right")
            distance = np.abs(home - shard)
            mask = (
                (covered < distance)
                & (distance <= reach)
                & is_candidate[:, start:stop].any(axis=1)
            )
            if num_rows := mask.sum():
                yield batch.filter(mask).append_column(
                    "shard", pa.array(np.full(num_rows, shard))
                )


def _scan_shard(
    pivots: np.ndarray,
    k: int,
    skip_own_id: bool,
    shard: pa.RecordBatch,
    guests: Batches,
) -> Batches:
    """Scan a shard's annuli by descending mean upper bound until no query's top k can improve."""
    matrix = as_matrix(shard["vector"], pivots.shape[1])
    ids = shard["node"].to_numpy()
    pivot = shard["annulus"].to_numpy() // _RINGS
    distances = shard["distance"].to_numpy()
    starts = np.concatenate(
        [
            np.arange(start, stop, _SCAN_BATCH_SIZE)
            for start, stop in find_key_runs(pivot)
        ]
    )
    stops = np.append(starts[1:], len(ids))
    max_sq_norms = np.maximum.reduceat(squared_lengths(matrix), starts)
    annuli = Annuli(
        pivots, pivot[starts], distances[starts], distances[stops - 1], max_sq_norms
    )

    for batch in rebatch_by_rows(guests, _QUERY_BATCH_SIZE):
        queries = as_matrix(batch["vector"], pivots.shape[1])
        query_ids = batch["node"].to_numpy()
        top_k = _TopKHits(batch, k)
        upper_bounds = annuli.ceilings(queries)
        order = np.argsort(-upper_bounds.mean(axis=0))
        remaining_bounds = np.maximum.accumulate(upper_bounds[:, order[::-1]], axis=1)[
            :, ::-1
        ]
        for annulus, remaining_bound in zip(order, remaining_bounds.T, strict=True):
            if (remaining_bound < top_k.floors).all():
                break
            active = np.flatnonzero(upper_bounds[:, annulus] >= top_k.floors)
            annulus_rows = slice(starts[annulus], stops[annulus])
            scores = _exact_dot_products(queries[active], matrix[annulus_rows])
            if skip_own_id:
                scores[query_ids[active, None] == ids[annulus_rows]] = _NO_SCORE
            top_k.offer(active, ids[annulus_rows], scores)
        yield top_k.hits()


def _exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute integer dot products, using the much faster floating-point path when it is exact."""
    if squared_lengths(left).max(initial=0) * squared_lengths(right).max() < 2.0**104:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


class _TopKHits:
    """Running top-k hits per query. Every slot is initialised to the previous k-th best hit."""

    def __init__(self, queries: pa.RecordBatch, k: int) -> None:
        self._query_ids = queries["node"].to_numpy()
        self._known = queries["floor_id"].fill_null(_NO_ID).to_numpy()[:, None]
        self._ids = np.repeat(self._known, k, axis=1)
        self._known_scores = queries["floor"].fill_null(_NO_SCORE).to_numpy()[:, None]
        self._scores = np.repeat(self._known_scores, k, axis=1)

    @property
    def floors(self) -> np.ndarray:
        """The current k-th best score for each query."""
        return self._scores[:, -1]

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top k of the given queries with their scores against the vectors in `ids`."""
        k = self._ids.shape[1]
        is_candidate = scores >= np.maximum(
            self.floors[query_indices, None], _NO_SCORE + 1
        )
        if np.count_nonzero(is_candidate) > 2 * k * len(query_indices):
            is_candidate &= scores >= np.partition(scores, -k, axis=1)[:, [-k]]
        rows, columns = np.nonzero(is_candidate)
        changed = query_indices[np.unique(rows)]
        hit_queries = np.concatenate([np.repeat(changed, k), query_indices[rows]])
        ids = np.concatenate([self._ids[changed].ravel(), ids[columns]])
        scores = np.concatenate([self._scores[changed].ravel(), scores[rows, columns]])
        order = np.lexsort((ids, -scores, hit_queries))
        top_indices = order[
            np.searchsorted(hit_queries[order], changed)[:, None] + np.arange(k)
        ]
        self._ids[changed], self._scores[changed] = (
            ids[top_indices],
            scores[top_indices],
        )

    def hits(self) -> pa.RecordBatch:
        """Return the hits found in this scan, excluding the initial placeholders."""
        is_new = (self._ids != self._known) | (self._scores != self._known_scores)
        return pa.record_batch(
            {
                "query_id": self._query_ids[np.nonzero(is_new)[0]],
                "vec_id": self._ids[is_new],
                "score": self._scores[is_new],
            }
        )
