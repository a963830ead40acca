"""Tests for snapshot valuation, realised gains, cost allocation and rates of return."""

from collections import defaultdict
from datetime import date

import pytest

from tallyhouse.queries import definitions
from tallyhouse.queries.investments import money_weighted_returns
from tallyhouse.reports import investments
from tallyhouse.settings import Period
from tests.builders import january, quotes, values, make_warehouse
from tests.compare import run_sql


def make_fund_snapshot(
    snapshot_date, market_value, cost, is_redeemed=None, name="Fund"
):
    cells = {"market_sgd": market_value, "base_sgd": cost, "is_redeemed": is_redeemed}
    return {"snapshot_date": snapshot_date, "investment": name, **cells}


def test_gain_is_split_into_price_and_fx_components(spark, tmp_path):
    snapshot = {
        "snapshot_date": "3/1/2024",
        "market_usd": "110",
        "base_usd": "100",
        "base_sgd": "125",
    }
    snapshot_without_rate = snapshot | {"snapshot_date": "14/1/2024"}
    warehouse = make_warehouse(
        spark,
        tmp_path,
        usd_holdings=[snapshot, snapshot_without_rate],
        eur_quotes=quotes(january(3), USD=1, SGD=2),
    )
    columns = ("local_date", "sgd_market", "sgd_invm_gain_loss", "sgd_fx_gain_loss")
    assert values(warehouse["valued_positions"], *columns) == [
        (january(3), 220, 20, 75),
        (january(14), None, 0, -125),
    ]


def test_realised_gain_carries_forward_after_redemption_and_reopening(spark, tmp_path):
    snapshots = [
        make_fund_snapshot("2/1/2024", "105", "100", name=None),
        make_fund_snapshot("02/01/2024", "120", "100", name=None),
        make_fund_snapshot("4/1/2024", "0", "100", "TRUE", name=None),
        make_fund_snapshot("5/1/2024", "53", "50", "yes", name=None),
    ]
    period = Period(as_of=january(6), start=january(1))
    warehouse = make_warehouse(spark, tmp_path, period, sgd_holdings=snapshots)
    columns = ("local_date", "sgd_market", "cumulative_sgd_invm_gain_loss")
    actual = [row[1:] for row in values(warehouse["sgd_investment_balances"], *columns)]
    assert actual == [(None, None), (120, 20), (120, 20), (0, 20), (53, 23)]
    realised_df = investments.realised_gains(warehouse["valued_positions"])
    assert values(
        realised_df, "redeemed_on", "last_open_date", "sgd_invm_gain_loss"
    ) == [(january(4), january(2), 20)]


def test_pooled_cost_is_allocated_pro_rata_by_leg_cost(spark, tmp_path):
    pooled_snapshot = {
        "snapshot_date": "2/1/2024",
        "base_hkd": "1000",
        "base_usd": "400",
        "base_sgd": "1000",
    }
    snapshots = [
        pooled_snapshot | {"snapshot_id": 1},
        pooled_snapshot | {"snapshot_id": 2, "base_hkd": "n/a"},
        pooled_snapshot | {"snapshot_id": 3, "snapshot_date": "3/1/2024"},
        pooled_snapshot | {"snapshot_id": 4, "snapshot_date": "11/3/2021"},
    ]
    rate_sheet = [
        {"cells": [None] * 23 + ["2/1/2024", "0.2", usd_rate]}
        for usd_rate in ("1", "2")
    ]
    warehouse = make_warehouse(
        spark, tmp_path, dual_holdings=snapshots, sgd_rate_sheet=rate_sheet
    )
    legs_df = warehouse["dual_positions"]
    assert values(legs_df, "snapshot_id", "local_currency_market", "sgd_base") == [
        (1, "HKD", 250),
        (1, "USD", 750),
        (2, "HKD", 0),
        (2, "USD", 1000),
        (3, "HKD", None),
        (3, "USD", None),
    ]


def test_snapshots_are_filtered_before_validation(spark, tmp_path):
    snapshots = [
        {"snapshot_id": 1, "snapshot_date": "9/1/2020", "principal_sgd": "n/a"},
        {"snapshot_id": 2, "snapshot_date": "10/1/2020", "principal_sgd": "n/a"},
        {"snapshot_id": 3, "snapshot_date": "2020-01-10"},
        {"snapshot_id": 4, "snapshot_date": "10/1/2020", "acc_balance_sgd": "n/a"},
    ]
    warehouse = make_warehouse(spark, tmp_path, lending_holdings=snapshots)
    assert values(warehouse["lending_positions"], "snapshot_id", "local_market") == [
        (4, 0)
    ]
    rejected = values(
        warehouse["rejected_snapshots"], "snapshot_id", "reason", "cells.snapshot_date"
    )
    assert rejected == [
        (2, "unreadable_amount", "10/1/2020"),
        (3, "unreadable_date", "2020-01-10"),
    ]


def test_money_weighted_returns_handle_simple_gain_and_edge_cases(spark, tmp_path):
    snapshots = [
        make_fund_snapshot("1/1/2021", "100", "100", name="a tenth"),
        make_fund_snapshot("1/1/2022", "110", "100", name="a tenth"),
        make_fund_snapshot("1/1/2023", None, "100", name="a tenth"),
        make_fund_snapshot("1/1/2021", "100", "100", name="all lost"),
        make_fund_snapshot("1/1/2022", "0", "100", name="all lost"),
        make_fund_snapshot("1/1/2021", "100", "100", name="one day"),
        make_fund_snapshot("1/1/2021", "101", "100", name="one day"),
        make_fund_snapshot("1/1/2021", "100", "100", name="redeemed"),
        make_fund_snapshot("1/1/2022", "110", "100", name="redeemed"),
        make_fund_snapshot("1/1/2023", None, None, "true", name="redeemed"),
    ]
    warehouse = make_warehouse(spark, tmp_path, sgd_holdings=snapshots)
    returns_df = investments.money_weighted_returns(
        warehouse["valued_positions"], warehouse.period
    )
    assert values(returns_df, "investment_source", "n_snapshots", "annual_return") == [
        ("a tenth", 2, pytest.approx(0.1, abs=1e-7)),
        ("all lost", 2, None),
    ]


def future_value_residual(snapshots, rate):
    """Return the sum of snapshot cash flows compounded at `rate`, minus the final market value."""
    last_snapshot = snapshots[-1]
    previous_cost = 0
    future_value = 0
    for snapshot in snapshots:
        years = (last_snapshot["local_date"] - snapshot["local_date"]).days / 365
        future_value += (snapshot["sgd_base"] - previous_cost) * (1 + rate) ** years
        previous_cost = snapshot["sgd_base"]
    return future_value - last_snapshot["sgd_market"]


def test_money_weighted_returns_are_roots_of_future_value_residual(spark, medium_data):
    ordered_query = f"{definitions.statement('valued_positions')} ORDER BY local_date, sheet, snapshot_id"
    positions = defaultdict(list)
    for row in run_sql(medium_data, ordered_query).to_pylist():
        if row["local_date"] and row["local_date"] <= date(2022, 6, 30):
            position_key = (
                row["household_id"],
                row["investment_source"],
                row["local_currency_market"],
            )
            positions[position_key].append(row)
    expected = {}
    for position_key, rows in positions.items():
        valid_rows = [
            row for row in rows if None not in (row["sgd_base"], row["sgd_market"])
        ]
        is_open = not any(row["is_redeemed"] for row in rows)
        if is_open and len({row["local_date"] for row in valid_rows}) > 1:
            expected[position_key] = valid_rows

    actual = {
        row[:3]: row for row in money_weighted_returns(spark, medium_data).collect()
    }
    assert actual.keys() == expected.keys()
    for position_key, rows in expected.items():
        *_, first_date, last_date, n_snapshots, rate = actual[position_key]
        assert (first_date, last_date) == (
            rows[0]["local_date"],
            rows[-1]["local_date"],
        )
        assert n_snapshots == len(rows)
        if (
            future_value_residual(rows, -0.9) < -0.01
            and future_value_residual(rows, 10) > 0.01
        ):
            assert (
                future_value_residual(rows, rate - 1e-7)
                < 0
                < future_value_residual(rows, rate + 1e-7)
            )
        else:
            assert rate is None
