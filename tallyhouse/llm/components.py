"""Connected components for similarity joins with too many matching pairs to materialise.

Exact duplicates are first collapsed into a representative. Each task that finds edges between
representatives then emits one row per node: a partial link count and one node it is connected to.
A cluster of n similar items therefore produces about n rows rather than n squared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import salted_join
from tallyhouse.llm.batches import Batches, map_batches
from tallyhouse.settings import max_group_rows
from tallyhouse.sources.scratch import materialise_to_scratch

LINK_COUNT_SCHEMA = "node BIGINT, links BIGINT, other BIGINT"


def with_representatives(df: DataFrame) -> DataFrame:
    """Add each `fingerprint`'s minimum `node` as `representative` and its row count as `copies`.

    A row with a null fingerprint is its own representative. `df` should be cheap to re-read.
    """
    fingerprinted = df.filter(F.col("fingerprint").isNotNull())
    groups = fingerprinted.groupBy("fingerprint").agg(
        F.min("node").alias("representative"), F.count("*").alias("copies")
    )
    joined = salted_join(
        df, groups.filter(F.col("copies") > 1), "fingerprint", "node", "left"
    )
    return joined.withColumns(
        {
            "representative": F.coalesce("representative", "node"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def count_links(
    left: pa.RecordBatch, right: pa.RecordBatch, pairs: tuple[np.ndarray, ...]
) -> Batches:
    """Count links per `node`, weighted by `copies`, from row index `pairs` into two batches."""
    if not len(pairs[0]):
        return
    nodes, copies = (
        np.concatenate([left[name].to_numpy(), right[name].to_numpy()])
        for name in ("node", "copies")
    )
    left_idx = pairs[0]
    right_idx = pairs[1] + left.num_rows
    nodes, inverse = np.unique(nodes, return_inverse=True)
    link_counts = np.bincount(inverse[left_idx], copies[right_idx], len(nodes))
    link_counts += np.bincount(inverse[right_idx], copies[left_idx], len(nodes))
    roots = nodes[
        _min_component_labels(len(nodes), inverse[left_idx], inverse[right_idx])
    ]
    has_links = link_counts > 0
    yield pa.record_batch(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links].astype(np.int64),
            "other": roots[has_links],
        }
    )


def assign_component_ids(members: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id` to the result of `with_representatives`.

    `link_counts` must count every link between two representatives exactly once.
    """
    link_counts = materialise_to_scratch(link_counts, "tallies")
    degrees = link_counts.groupBy("node").agg(F.sum("links").alias("n_links"))
    components = degrees.join(connected_components(link_counts), "node")
    components = components.withColumnRenamed("node", "representative")
    return salted_join(
        members, components, "representative", "node", "left"
    ).withColumns(
        {
            "n_links": F.zeroifnull("n_links") + F.col("copies") - 1,
            "component_id": F.coalesce("component_id", "representative"),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint (`node` or `other`) with the minimum node id in its component.

    Self-loops are ignored. Each iteration merges every node into its lowest-hash neighbour, which
    shrinks any graph by a constant factor in expectation (Łącki et al., "Connected Components at
    Scale via Local Contractions", 2018). Iteration stops once the remaining edges fit in one task.
    """
    edges, merge_maps = _deduplicate_links(edges), []
    while edges.count() > max_group_rows(edges.sparkSession):
        merge_maps.append(
            materialise_to_scratch(
                _find_merge_targets(edges, seed=len(merge_maps)), "merges"
            )
        )
        edges = _deduplicate_links(
            _relabel_and_swap_endpoints(
                _relabel_and_swap_endpoints(edges, merge_maps[-1]), merge_maps[-1]
            )
        )
    labels = map_batches(
        edges.coalesce(1), _label_components_locally, "node BIGINT, component_id BIGINT"
    )
    if not merge_maps:
        return labels
    for merge_map in reversed(merge_maps):
        labels = labels.withColumnRenamed("node", "target")
        joined = salted_join(merge_map, labels, "target", "node", "left")
        label = F.coalesce("component_id", "target").alias("component_id")
        labels = materialise_to_scratch(joined.select("node", label), "labels")
    min_nodes = labels.groupBy("component_id").agg(F.min("node").alias("smallest"))
    labels_with_min = salted_join(labels, min_nodes, "component_id", "node")
    return labels_with_min.select("node", F.col("smallest").alias("component_id"))


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return materialise_to_scratch(
        edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct(),
        "links",
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the `target` with the lowest hash among itself and its neighbours."""

    def node_hash(col_name: str) -> Column:
        return F.xxhash64(F.lit(seed), col_name)

    min_hash_node = F.when(
        node_hash("node") < node_hash("other"), F.col("node")
    ).otherwise(F.col("other"))
    candidates = edges.select(
        min_hash_node.alias("target"), F.explode(F.array("node", "other")).alias("node")
    )
    return candidates.groupBy("node").agg(
        F.min_by("target", node_hash("target")).alias("target")
    )


def _relabel_and_swap_endpoints(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Replace each edge's `node` with its merge target, then swap the endpoints."""
    joined = salted_join(edges, merge_map, "node", "other")
    return joined.select(F.col("other").alias("node"), F.col("target").alias("other"))


def _label_components_locally(batches: Batches) -> Batches:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        nodes, inverse = np.unique(np.hstack(edge_arrays), return_inverse=True)
        labels = _min_component_labels(len(nodes), *inverse.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component_id": nodes[labels]})


def _min_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the minimum node index in their component."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return labels
