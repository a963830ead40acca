"""Test source targets against iterative reallocation, and training positions against schedules."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.llm import queries
from tallyhouse.llm.curriculum import (
    MixConfig,
    order_for_training,
    plan_curriculum,
    assign_schedules_round_robin,
)
from tests.builders import values
from tests.llm.builders import make_documents


def make_schedules(spark, **by_source):
    return create_literal_df(
        spark, by_source.items(), "source STRING, schedule ARRAY<DOUBLE>"
    )


def expected_source_targets(sizes):
    """Compute source targets using round-robin weights of 5, 2 and 1, capped at three epochs."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, itertools.cycle((5, 2, 1))))
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_plan_meets_targets(plan_rows):
    rows_by_source = {}
    for row in plan_rows:
        rows_by_source.setdefault(row.source, []).append(row)
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in expected_source_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[source], target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def test_handles_epoch_caps_source_skew_and_edge_case_rows(spark, configure):
    rng = random.Random(1)
    doc_counts = {
        "B": 2,
        "a": 300,
        "b": 40,
        "é": 25,
        "\N{FULLWIDTH TILDE}": 90,
        "🎁": 3,
        None: 60,
        "": 8,
    }
    texts = [
        ("w " * rng.randint(1, 40), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    texts += [
        (None, "blank"),
        (" \t\x0b", "blank"),
        ("", "a"),
        ("one\xa0word", "a"),
        ("w\n" * 9000, "a"),
    ]
    rows = [
        *((n, *text) for n, text in enumerate(texts)),
        (0, *texts[0]),
        (None, "no id", "B"),
    ]
    docs_df = make_documents(spark, rows)
    plan_df = plan_curriculum(docs_df, assign_schedules_round_robin(docs_df))
    plan_rows = plan_df.collect()
    assert sorted(row.size for row in plan_rows) == sorted(
        len((x or "").encode().split()) for _, x, _ in rows
    )
    assert_plan_meets_targets(plan_rows)

    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ordered_df = order_for_training(
        docs_df.repartition(3), assign_schedules_round_robin(docs_df)
    )
    assert ordered_df.columns == docs_df.columns
    positions = sorted(
        ((pos, row.doc_id) for row in plan_rows for pos in row.positions),
        key=lambda x: x[0],
    )
    assert [row.doc_id for row in ordered_df.collect()] == [
        doc_id for _, doc_id in positions
    ]


def test_duplicate_rows_are_spread_across_partitions_and_keep_their_columns(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = spark.range(900, numPartitions=8).selectExpr(
        "if(id % 3 = 0, null, id div 3) AS doc_id",
        "'some words' AS text",
        "'web' AS source",
        "map('twin', id % 3) AS tags",
    )
    ordered_df = order_for_training(docs_df, make_schedules(spark, web=[1.0]))
    output_rows = ordered_df.selectExpr(
        "doc_id", "tags.twin", "spark_partition_id()"
    ).collect()
    input_rows = docs_df.selectExpr("doc_id", "tags.twin").collect()
    assert Counter(row[:2] for row in output_rows) == Counter(map(tuple, input_rows))
    assert max(Counter(row[2] for row in output_rows).values()) < 200


def test_source_mix_matches_schedule_in_each_quarter_of_training(spark):
    schedules = {
        "falls": [4.0, 0.0],
        "peaks": [0.0, 0.0, 3.0, None, -1.0],
        "steady": [1.0],
        "off": [],
    }
    sources = [*schedules, "unscheduled"]
    docs_df = make_documents(spark, [(n, "word", sources[n % 5]) for n in range(3000)])
    plan_rows = plan_curriculum(
        docs_df, make_schedules(spark, **schedules), MixConfig(share=0.5, max_epochs=2)
    ).collect()
    histograms = {
        source: np.histogram(
            [pos for row in plan_rows if row.source == source for pos in row.positions],
            4,
            (0, 1),
        )[0]
        for source in sources
    }
    assert {source: counts.tolist() for source, counts in histograms.items()} == {
        "falls": [350, 250, 150, 50],
        "peaks": [0, 150, 150, 0],
        "steady": [100] * 4,
        "off": [0] * 4,
        "unscheduled": [0] * 4,
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    docs_df = make_documents(spark, rows)
    plan_df = plan_curriculum(docs_df, assign_schedules_round_robin(docs_df))
    assert values(plan_df) == [(1, "web", 0, 0, 0, 0, [])] * len(rows)


def test_source_mix_meets_targets_on_sample_data(spark, medium_data):
    assert_plan_meets_targets(queries.source_mix(spark, medium_data).collect())
