"""Tests for prefix sums, sampling, block streaming, connected components and random fields."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.llm.batches import stream_past
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.random_field import Forest, RandomField
from tallyhouse.llm.relations import bounded_sample, with_prefix_sums
from tallyhouse.settings import GROUP_ROWS_SETTING
from tests.builders import values
from tests.llm.builders import reference_connected_components


def test_prefix_sums_span_partitions_of_a_hot_key(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(number, None if number % 2 else number % 7) for number in range(300)]
    result_df = with_prefix_sums(
        create_literal_df(spark, rows, "n BIGINT, key INT"), ["key"], ["n"], total="n"
    )
    expected = [
        (n, sum(m for m, other_key in rows[:n] if other_key == key)) for n, key in rows
    ]
    assert values(result_df, "n", "total") == expected


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        values(bounded_sample(spark.range(0, 900, 1, n), ["id"], 50)) for n in (1, 7)
    )
    assert first == second
    assert 30 < len(first) <= 50
    assert bounded_sample(spark.range(20), ["id"], 50).count() == 20


def test_probe_rows_see_all_build_rows_across_batch_boundaries(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    df = spark.range(50).selectExpr(
        "id", "id % 5 AS block", "id >= 20 OR id % 5 = 4 AS is_guest"
    )

    def count_rows(build_side, probe_batches):
        yield pa.record_batch(
            {"n": [build_side.num_rows], "m": [sum(map(len, probe_batches))]}
        )

    assert values(stream_past(df, count_rows, "n BIGINT, m BIGINT")) == [(4, 6)] * 4


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_of_path_star_and_random_graphs(
    spark, configure, links_per_task
):
    rng = random.Random(1)
    edges = [*itertools.pairwise(range(-100, 0)), *((150, leaf) for leaf in range(200))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    configure(GROUP_ROWS_SETTING, links_per_task)
    result_df = connected_components(
        create_literal_df(spark, edges, "node BIGINT, other BIGINT")
    )
    nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    assert values(result_df) == sorted(
        reference_connected_components(nodes, edges).items()
    )


def enumerate_labellings(field, forest):
    """Return all labellings of a small forest and their probabilities."""
    labels = np.array(list(itertools.product((0, 1), repeat=len(forest.parents))))
    children = np.flatnonzero(forest.parents >= 0)
    deltas = labels[:, children] - labels[:, forest.parents[children]]
    scores = labels @ forest.features @ field.weights
    potentials = np.exp(
        scores + field.enter * (deltas > 0).sum(1) + field.leave * (deltas < 0).sum(1)
    )
    return labels, potentials / potentials.sum()


@pytest.mark.parametrize(
    "parents", [[-1, 0, 1, 2, 3, 4, 5], [-1, 0, 0, 1, 1, 4, -1, 6, -1]]
)
def test_marginals_match_brute_force_enumeration(parents):
    rng = np.random.default_rng(2)
    forest = Forest(np.array(parents), rng.normal(size=(len(parents), 3)))
    field = RandomField(rng.normal(size=3), enter=-1.5, leave=0.4)
    labels, probabilities = enumerate_labellings(field, forest)
    np.testing.assert_allclose(field.marginals(forest), probabilities @ labels)


def test_fit_recovers_true_parameters_from_sampled_labels():
    rng = np.random.default_rng(3)
    true_field = RandomField(np.array([1.0, -2.0]), -1.5, -0.5)
    trees = [
        Forest(np.array([-1, 0, 0, 2]), rng.normal(size=(4, 2))) for _ in range(3000)
    ]
    labels = [
        rng.choice(x, p=p)
        for x, p in (enumerate_labellings(true_field, tree) for tree in trees)
    ]
    fitted = RandomField.fit(
        Forest.side_by_side(trees), np.concatenate(labels), penalty=0.01
    )
    assert [*fitted.weights, fitted.enter, fitted.leave] == pytest.approx(
        [1, -2, -1.5, -0.5], abs=0.15
    )
