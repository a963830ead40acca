"""Tests for transfer matching against a brute-force reference that sorts every candidate pair."""

import random
from datetime import timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.operators.pairing import Tolerance, match_block
from tallyhouse.operators.transfers import match_transfers
from tallyhouse.queries import definitions, spending
from tallyhouse.settings import GROUP_ROWS_SETTING
from tests.builders import january, values
from tests.compare import run_sql

TRANSACTIONS_SCHEMA = (
    "entry_id BIGINT, household_id BIGINT, bank_source STRING, local_date DATE, "
    "sgd_amount DOUBLE, category3 STRING"
)
PAIR_COLUMNS = ("out_entry_id", "in_entry_id", "days_apart", "gap_cents")


def greedy_pairs(legs):
    """Greedily match (id, household, account, day number, signed cents) legs, one row per outflow."""
    candidates = sorted(
        (abs(out_cents + in_cents), in_day - out_day, out_id, in_id)
        for out_id, out_household, out_account, out_day, out_cents in legs
        for in_id, in_household, in_account, in_day, in_cents in legs
        if out_cents < 0 < in_cents
        and out_household == in_household
        and out_account != in_account
        if 0 <= in_day - out_day <= 3 and abs(out_cents + in_cents) * 50 <= -out_cents
    )
    results = {leg[0]: (leg[0], None, None, None) for leg in legs if leg[-1] < 0}
    matched_ids = set()
    for gap_cents, days_apart, out_id, in_id in candidates:
        if not matched_ids & {out_id, in_id}:
            matched_ids |= {out_id, in_id}
            results[out_id] = (out_id, in_id, days_apart, gap_cents)
    return sorted(results.values())


def run_match_transfers(spark, legs):
    rows = [
        (
            entry_id,
            household_id,
            account,
            january(1) + timedelta(days=day),
            cents / 100,
            "Transfer",
        )
        for entry_id, household_id, account, day, cents in legs
    ]
    return values(
        match_transfers(create_literal_df(spark, rows, TRANSACTIONS_SCHEMA)),
        *PAIR_COLUMNS,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("abc"),
            st.integers(0, 5),
            st.integers(96, 104),
            st.booleans(),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_block_pairs_match_reference(raw_legs):
    columns = ("account", "day", "cents", "is_outflow", "entry_id")
    block = pa.Table.from_pylist(
        [dict(zip(columns, (*leg, n), strict=True)) for n, leg in enumerate(raw_legs)]
    )
    legs = [
        (n, 1, account, day, -c if out else c)
        for n, (account, day, c, out) in enumerate(raw_legs)
    ]
    actual = sorted(
        tuple(row.values()) for row in match_block(block, Tolerance()).to_pylist()
    )
    assert actual == [pair for pair in greedy_pairs(legs) if pair[1] is not None]


def test_only_dated_transfers_of_at_least_one_cent_are_eligible(spark):
    rows = [
        (1, 1, "a", january(1), -100.004, "Transfer"),
        (2, 1, "b", None, 100.0, "Transfer"),
        (3, 1, "b", january(1), 100.0, "Income"),
        (4, 2, "b", january(1), 100.0, "Transfer"),
        (5, 1, "a", january(1), -0.004, "Transfer"),
        (6, 1, "a", january(1), None, "Transfer"),
    ]
    assert values(
        match_transfers(create_literal_df(spark, rows, TRANSACTIONS_SCHEMA))
    ) == [(1, 1, january(1), -100.0, None, None, None)]


@pytest.mark.parametrize(("seed", "limit"), [(1, 40), (2, 120)])
def test_skewed_household_pairs_match_reference(spark, configure, seed, limit):
    rng = random.Random(seed)
    amounts = [*range(990, 1030, 5), 5000, 5000, 5100, 20_000]
    raw_legs = [
        (
            rng.choice([1] * 9 + [2]),
            rng.choice("abc"),
            rng.choice([*range(8), 30]),
            rng.choice([-1, 1]) * rng.choice(amounts),
        )
        for _ in range(400)
    ]
    raw_legs += [(1, "a", 2, -1000)] * 150 + [(1, "b", 3, 1000)] * 130
    rng.shuffle(raw_legs)
    legs = [(index - 50, *leg) for index, leg in enumerate(raw_legs)]
    configure(GROUP_ROWS_SETTING, limit)
    assert run_match_transfers(spark, legs) == greedy_pairs(legs)


def test_sample_ledger_pairs_match_reference(spark, medium_data):
    transactions = run_sql(
        medium_data, definitions.statement("sgd_transactions")
    ).to_pylist()
    legs = [
        (
            row["entry_id"],
            row["household_id"],
            row["bank_source"],
            row["local_date"].toordinal(),
            round(row["sgd_amount"] * 100),
        )
        for row in transactions
        if row["category3"] == "Transfer" and row["local_date"] and row["sgd_amount"]
    ]
    assert values(
        spending.match_transfers(spark, medium_data), *PAIR_COLUMNS
    ) == greedy_pairs(legs)
