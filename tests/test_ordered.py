"""Tests that lookback columns are the same whether or not large groups are split."""

import random

import pytest

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.operators.ordered import LastBefore, SumBefore, with_lookback_columns
from tallyhouse.queries import definitions, investments, quality
from tallyhouse.settings import GROUP_ROWS_SETTING
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("limit", [20, 10_000])
def test_lookback_columns_match_reference_loop(spark, configure, keys, limit):
    rng = random.Random(2)
    groups = [None, None, None, "large", "large", *map(str, range(12))]
    rows = [
        (rng.choice(groups), position, rng.choice([None] * 30 + [1, 2, 3]))
        for position in range(600)
    ]
    expected, last_values, totals = {}, {}, {}
    for key, position, value in rows:
        group = key if keys else None
        expected[position] = (last_values.get(group), totals.get(group))
        if value is not None:
            last_values[group], totals[group] = value, totals.get(group, 0) + value

    configure(GROUP_ROWS_SETTING, limit)
    rng.shuffle(rows)
    df = create_literal_df(spark, rows, "key STRING, place INT, value INT")
    result_df = with_lookback_columns(
        df, keys, ["place"], last=LastBefore("value"), total=SumBefore("value")
    )
    actual = [(row.place, (row.last, row.total)) for row in result_df.collect()]
    assert sorted(actual) == list(expected.items())


@pytest.mark.parametrize(
    "job", [investments.sgd_position_movements, quality.reconcile_stated_balances]
)
def test_jobs_are_unaffected_by_group_splitting(spark, configure, small_data, job):
    configure(GROUP_ROWS_SETTING, 5)
    assert_same_rows(
        job(spark, small_data), run_sql(small_data, definitions.statement(job.__name__))
    )
