"""Tests for parsing raw statement rows into ledger entries. All test rows are synthetic."""

from datetime import date

import pytest

from tallyhouse.operators import statements
from tallyhouse.sources.banks import LAYOUTS, get_layouts
from tallyhouse.sources.layouts import AmountRule, Layout
from tests.builders import REPAYMENT, make_input_df, statement, values

EXAMPLES = [
    (
        statement("b02", betrag="12,50"),
        {"local_amount": -12.5, "bank_source": "arvel_coral-cc"},
    ),
    (statement("b02", betrag="1.234,56"), {"local_amount": None, "outcome": "booked"}),
    (
        statement("b03", amount="-1.234,56", processed_on="x"),
        {"local_amount": -1234.56},
    ),
    (statement("b03", authorised_on="nonsense"), {"outcome": "filtered"}),
    (statement("b04", voucher_date="3/4/2024"), {"local_date": date(2024, 3, 4)}),
    (
        statement("b04", reason_for_payment="\tshop "),
        {"description": "shop", "outcome": "filtered"},
    ),
    (
        statement("b05", payment_reference="rent", account_number="X1"),
        {"description": "rent  X1"},
    ),
    (statement("b05"), {"description": "", "local_date": None, "outcome": "booked"}),
    (statement("b05", date="31/02/2024"), {"outcome": "unreadable_date"}),
    (statement("b06", currency="eur"), {"outcome": "booked", "local_currency": "EUR"}),
    (statement("b06", currency=" EUR"), {"outcome": "filtered"}),
    (statement("b06"), {"outcome": "filtered"}),
    (statement("b07", debit="-1 234,56"), {"local_amount": -1234.56}),
    (statement("b07", credit="n/a"), {"outcome": "unreadable_amount"}),
    (statement("b07", credit="n/a", operation="n/a"), {"outcome": "unreadable_date"}),
    (
        statement("b09", target_amount_after_fees="40", direction="Out"),
        {"local_amount": -40},
    ),
    (
        statement("b09", target_amount_after_fees="40", direction="NEUTRAL"),
        {"local_amount": None},
    ),
    (
        statement("b11", paid_out_eur="3", paid_in_eur="5", category2="A"),
        {"local_amount": 2, "category": "A"},
    ),
    (statement("b13", currency="usd"), {"local_currency": "usd", "outcome": "booked"}),
    (statement("b13"), {"local_currency": None, "outcome": "booked"}),
    (statement("b14", yyyymm="2024-02"), {"local_date": date(2024, 2, 29)}),
    (
        statement("b16", transaction_ref3="REBATE"),
        {"description": "  REBATE", "local_amount": 0},
    ),
    (statement("b21", sgd_amount="SGD 1,200.50 DR"), {"local_amount": -1200.5}),
    (statement("b21", sgd_amount="8.00 CR"), {"local_amount": 8}),
    (
        statement("b21", sgd_amount="8.00 cr"),
        {"local_amount": None, "outcome": "booked"},
    ),
    (statement("b21", sgd_amount="1.2.3 DR"), {"outcome": "unreadable_amount"}),
    (statement("b22", withdrawal="1,200.00"), {"local_amount": 0, "outcome": "booked"}),
    (statement("b23", transaction_amount_local="9"), {"local_amount": -9}),
    (
        statement("b25", source_currency="USD", target_currency="HKD"),
        {"outcome": "booked"},
    ),
    (statement("b17") | {"cells": []}, {"outcome": "booked", "description": None}),
    (statement("b17") | {"layout": "b99"}, {"outcome": "unknown_layout"}),
]


@pytest.fixture(scope="module")
def normalised(spark):
    raw_df = make_input_df(spark, "statement_rows", [row for row, _ in EXAMPLES])
    return {
        row.row_id: row for row in statements.normalise_statements(raw_df).collect()
    }


@pytest.mark.parametrize(
    ("row", "expected"), EXAMPLES, ids=[row["layout"] for row, _ in EXAMPLES]
)
def test_row_is_parsed_according_to_layout(normalised, row, expected):
    assert {name: normalised[row["row_id"]][name] for name in expected} == expected


def test_repayment_is_mirrored_only_when_all_conditions_match(spark):
    rows = [
        statement("b05", 1, **REPAYMENT),
        statement("b05", 2, **REPAYMENT | {"account_number": None}),
        statement("b05", 3, **REPAYMENT | {"category": "transfer"}),
        statement("b05", 4, **REPAYMENT | {"date": "never"}),
    ]
    parsed_df = statements.normalise_statements(
        make_input_df(spark, "statement_rows", rows)
    )
    assert values(
        statements.ledger_entries(parsed_df), "row_id", "bank_source", "local_amount"
    ) == [
        (1, "nubrik", -300),
        (1, "sky&rail-plus-cc", 300),
        (2, "nubrik", -300),
        (3, "nubrik", -300),
    ]
    assert values(statements.rejected_rows(parsed_df), "row_id", "reason") == [
        (4, "unreadable_date")
    ]


def test_new_bank_requires_only_a_layout(spark):
    layout = Layout(
        name="o'neil",
        bank_source="savings",
        currency="CHF",
        cells=("when", "sum", "description", "category"),
        date_cell="when",
        date_pattern="yyyy/M/d",
        amount=AmountRule("sum", group_mark="'"),
    )
    row = {"layout": "o'neil", "cells": ["2024/1/2", "-1'000.5", "Skis", "Sport"]}
    parsed_df = statements.normalise_statements(
        make_input_df(spark, "statement_rows", [row]), [*LAYOUTS, layout]
    )
    assert values(statements.ledger_entries(parsed_df, ids=[])) == [
        ("savings", date(2024, 1, 2), "CHF", -1000.5, "Sport", "Skis")
    ]


def test_unknown_layout_name_raises():
    with pytest.raises(ValueError, match="b99"):
        get_layouts(["b01", "b99"])
