"""Tests for query plan properties that affect performance on a large cluster."""

import contextlib
import io
import re

import pytest

from tallyhouse.functions.frames import materialise_lookup_table
from tallyhouse.operators.timeline import StartDates
from tallyhouse.queries import investments, rates, spending
from tallyhouse.queries.context import warehouse_from_statements
from tallyhouse.settings import LOOKUP_ROWS_SETTING
from tallyhouse.sources.scratch import materialise_to_scratch
from tests.builders import values

# The JVM doesn't JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


def get_explain_output(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_ledger_plan_has_one_scan_and_no_shuffle(spark, small_data):
    ledger_df = warehouse_from_statements(spark, small_data)["ledger"]
    plan = get_explain_output(ledger_df)
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_explain_output(ledger_df, "codegen")
    )
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


def test_lookups_are_broadcast_and_unused_columns_are_pruned(spark, small_data):
    plan = get_explain_output(spending.monthly_spending(spark, small_data), "formatted")
    assert "SortMergeJoin" not in plan
    assert "description" not in plan


@pytest.mark.parametrize(
    ("size", "join"), [(3, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, configure, size, join):
    configure(LOOKUP_ROWS_SETTING, 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = spark.range(9).join(materialise_lookup_table(spark.range(size)), "id")
    assert join in get_explain_output(joined_df)
    assert joined_df.count() == size


@pytest.mark.parametrize(("room", "shuffled_from"), [(99, None), (8, "02"), (0, "01")])
def test_incremental_refresh_does_not_shuffle_historical_rows(
    spark, configure, room, shuffled_from
):
    configure(LOOKUP_ROWS_SETTING, room)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    date_expr = "DATE '2024-01-01' + int({}) AS {}".format
    starts_df = spark.range(4).selectExpr(
        "nullif(id, 0) AS key", date_expr("id DIV 2", "since")
    )
    daily_df = spark.range(20).selectExpr(
        "id", "nullif(id DIV 4, 0) AS key", date_expr("nullif(id % 4, 3)", "local_date")
    )
    start_dates = StartDates(starts_df, ["key"])
    stored_df = materialise_to_scratch(daily_df, "test")
    stale_df, retained_df = (
        start_dates.join(stored_df, how) for how in ("left_semi", "left_anti")
    )
    stale_ids = [0, 1, 2, 4, 5, 6, 9, 10, 13, 14]
    assert values(stale_df, "id") == [(n,) for n in stale_ids]
    assert values(retained_df, "id") == [(n,) for n in range(20) if n not in stale_ids]
    plan = get_explain_output(retained_df)
    assert ("SortMergeJoin" in plan) == bool(shuffled_from)
    assert not shuffled_from or f">= 2024-01-{shuffled_from}" in plan


@pytest.mark.parametrize(
    "job",
    [
        investments.money_weighted_returns,
        investments.portfolio_value_vs_cost,
        rates.rate_gaps,
        spending.spending_in_every_currency,
        spending.spending_trend,
    ],
)
def test_reports_avoid_python_udfs_cartesian_joins_and_single_partitions(
    spark, small_data, job
):
    plan = get_explain_output(job(spark, small_data))
    assert not re.findall(
        "EvalPython|CartesianProduct|NestedLoop|SinglePartition", plan
    )
