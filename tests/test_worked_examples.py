"""Tests comparing reports and audits for one small household with hand-calculated results.

Exchange rates are constant at 1 EUR = 2 SGD = 1 USD. No other currency is quoted.
"""

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.queries.catalogue import BUILTIN_JOBS
from tallyhouse.queries.context import working_in
from tallyhouse.settings import Period
from tests.builders import (
    make_entry,
    january,
    quotes,
    statement,
    values,
    make_warehouse,
)

FEBRUARY = date(2024, 2, 1)


def category(name, group, category_type, cost_type):
    return {
        "category": name,
        "category2": group,
        "category3": category_type,
        "fixed_vs_variable": cost_type,
    }


def make_snapshot(day, investment, market_value, cost_basis, is_redeemed="false"):
    fields = {
        "market_sgd": market_value,
        "base_sgd": cost_basis,
        "is_redeemed": is_redeemed,
    }
    return {"snapshot_date": f"{day}/1/2024", "investment": investment, **fields}


def make_rate_line(line_no, day, usd, eur):
    return {
        "line_no": line_no,
        "cells": [*[None] * 23, f"{day}/1/2024", None, usd, eur],
    }


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    tea_fields = {"category": "Food", "description": "Tea"}
    warehouse = make_warehouse(
        spark,
        tmp_path_factory.mktemp("household"),
        Period(date(2024, 2, 3), january(1)),
        eur_quotes=[
            x
            for n in range(33)
            for x in quotes(january(1) + timedelta(n), SGD=2, USD=1)
        ],
        sgd_rate_sheet=[make_rate_line(3, 2, usd="2.5", eur="2")],
        categories=[
            category("Food", "Meals", "Expense", "Variable"),
            category("Rent", "Home", "Expense", "Fixed"),
            category("Pay", "Work", "Income", "Fixed"),
        ],
        ledger_entries=[
            make_entry(january(2), -10, entry_id=1, **tea_fields),
            make_entry(
                january(2),
                -10,
                entry_id=2,
                **tea_fields,
                loaded_at=datetime(2024, 1, 9),
            ),
            make_entry(january(2), -30, "EUR", category="Rent", description=" TEA"),
            make_entry(january(9), 100, "USD", category="Pay"),
            make_entry(FEBRUARY, -50, category="Rent", description="Flat"),
            make_entry(FEBRUARY, -7, "GBP"),
        ],
        sgd_holdings=[
            make_snapshot(2, "Fund", "100", "100"),
            make_snapshot(21, "Fund", "130", "100"),
            make_snapshot(3, "Bond", "55", "50"),
            make_snapshot(9, "Bond", "0", "0", "true"),
        ],
        usd_holdings=[
            make_snapshot(30, "Index", None, "15")
            | {"market_usd": "12", "base_usd": "10"}
        ],
        statement_rows=[
            statement("b22", 1, deposit="100", available_balance="100"),
            statement("b22", 2, withdrawal="1,200.00"),
            statement("b22", 3, withdrawal="5", available_balance="-1105"),
            statement("b22", 4, deposit="5", available_balance="-1100"),
            statement("b22", 5, deposit="1e30", available_balance="0"),
        ],
    )
    warehouse["ledger"] = warehouse["ledger_entries"]
    return warehouse


@pytest.fixture
def job(spark, warehouse):
    with working_in(warehouse):
        yield lambda name: BUILTIN_JOBS[name](spark, warehouse.inputs.folder).drop(
            "household_id"
        )


EXPECTED = {
    "monthly_spending": [
        ("2024-01", "Home", -60),
        ("2024-01", "Meals", -20),
        ("2024-02", "Home", -50),
    ],
    "spending_hierarchy": [
        (0, None, None, None, 6, 70),
        (1, None, None, None, 1, None),
        (1, "Expense", None, None, 4, -130),
        (1, "Income", None, None, 1, 200),
        (2, None, None, None, 1, None),
        (2, "Expense", "Home", None, 2, -110),
        (2, "Expense", "Meals", None, 2, -20),
        (2, "Income", "Work", None, 1, 200),
        (3, None, None, None, 1, None),
        (3, "Expense", "Home", "Rent", 2, -110),
        (3, "Expense", "Meals", "Food", 2, -20),
        (3, "Income", "Work", "Pay", 1, 200),
    ],
    "fixed_vs_variable_trend": [
        ("month", january(1), "Fixed", 1, -60, 0.75),
        ("month", january(1), "Variable", 2, -20, 0.25),
        ("month", FEBRUARY, "Fixed", 1, -50, 1),
        ("quarter", january(1), "Fixed", 2, -110, 11 / 13),
        ("quarter", january(1), "Variable", 2, -20, 2 / 13),
    ],
    "currency_breakdown": [
        ("EUR", 1, -30, -60, -30, 0, 0),
        ("GBP", 1, -7, None, None, 1, 1),
        ("SGD", 3, -70, -70, -35, 0, 0),
        ("USD", 1, 100, 200, 100, 0, 0),
    ],
    "spending_trend": [
        ("2024-01", -80, None, None, None),
        ("2024-02", -50, 30, None, None),
    ],
    "monthly_cash_flow": [
        ("2024-01", "EUR", 100, -40, 0, 0, 0, 0, 60, 0.6),
        ("2024-01", "SGD", 200, -80, 0, 0, 0, 0, 120, 0.6),
        ("2024-02", "EUR", 0, -25, 0, 0, 0, 0, -25, None),
        ("2024-02", "SGD", 0, -50, 0, 0, 0, 0, -50, None),
    ],
    "spending_in_every_currency": [
        (2024, "CHF", 4, 4, None),
        (2024, "EUR", 4, 0, -65),
        *((2024, currency, 4, 4, None) for currency in ("GBP", "HKD", "HUF", "MYR")),
        (2024, "SGD", 4, 0, -130),
        (2024, "USD", 4, 0, -65),
    ],
    "investment_summary": [
        ("Bond", 0, 5, 0),
        ("Fund", 130, 30, 0),
        ("Index", 24, 4, 5),
    ],
    "gains_by_currency": [
        ("SGD", False, 1, 130, 100, 30, 0),
        ("SGD", True, 1, 0, 0, 5, 0),
        ("USD", False, 1, 24, 15, 4, 5),
    ],
    "portfolio_value_vs_cost": [(january(31), 2, 154, 115, 154 / 115, 10)],
    "duplicate_transactions": [(1, "main", january(2), "SGD", -10, "tea", 2, 2, -10)],
    "silent_zero_amounts": [(2, "withdrawal", "umbrin", None, "1,200.00", 0)],
    "conflicting_labels": [("tea", 3, 2, "Food", 2, 2 / 3)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected(job, name):
    assert values(job(name)) == EXPECTED[name]


def test_spending_calendar(job):
    daily_rows = values(job("spending_calendar"))
    assert len(daily_rows) == 33
    assert daily_rows[:2] == [
        (january(1), 1, 1, 1, 1, 0, 0, 0),
        (january(2), 2, 2, 2, 1, 3, 1, -80),
    ]
    assert daily_rows[-2] == (FEBRUARY, 4, 1, 32, 5, 1, 1, -50)


def test_rate_feed_differences(job):
    comparison_df = job("rate_feed_differences").filter(
        "currency IN ('EUR', 'GBP', 'USD')"
    )
    actual = values(comparison_df, "local_date", "currency", "ratio", "status")
    assert actual[2:6] == [
        (january(1), "USD", None, "no_sheet"),
        (january(2), "EUR", 1, "agrees"),
        (january(2), "GBP", None, "no_feed"),
        (january(2), "USD", 0.8, "differs"),
    ]


def test_reconciliation_flags_misparsed_and_extreme_amounts(job):
    actual = values(
        job("reconcile_stated_balances"), "row_id", "previous_row_id", "difference"
    )
    assert actual == [(3, 1, -1200), (5, 4, pytest.approx(-1e30))]
