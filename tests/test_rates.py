"""Tests for filling, rebasing and auditing exchange rates."""

import pytest

from tallyhouse.operators import rate_sheet
from tallyhouse.operators.rates import daily_rates, rates_by_reporting_currency
from tallyhouse.quality.rate_audits import find_rate_gaps
from tests.builders import (
    TWO_WEEK_PERIOD,
    make_entry,
    make_input_df,
    january,
    quotes,
    values,
)

TWO_DAYS_OF_QUOTES = quotes(january(1), USD=1.2, SGD=1.5) + quotes(
    january(12), USD=1.0, SGD=2.0
)


def collect_usd_rates(spark, quote_rows, currency):
    rates_df = daily_rates(
        make_input_df(spark, "eur_quotes", quote_rows), TWO_WEEK_PERIOD, currency
    )
    return [
        rate
        for _, rate in values(
            rates_df.filter("currency = 'USD'"), "local_date", "exchange_rate"
        )
    ]


def test_euro_rates_are_backward_filled_up_to_four_days(spark):
    assert collect_usd_rates(spark, TWO_DAYS_OF_QUOTES, "EUR") == [
        1.2,
        *[None] * 6,
        *[1.0] * 5,
        *[None] * 3,
    ]


def test_cross_rates_are_also_forward_filled_up_to_five_days(spark):
    expected = [*[pytest.approx(0.8)] * 6, None, *[0.5] * 8]
    assert collect_usd_rates(spark, TWO_DAYS_OF_QUOTES, "SGD") == expected


def test_duplicate_quotes_are_averaged_and_as_of_date_uses_previous_day(spark):
    duplicates = [
        quote
        for rate in (1.0, 1.0, 4.0, None)
        for quote in quotes(january(14), USD=rate)
    ]
    ignored = (
        quotes(january(15), USD=9.0)
        + quotes(january(14), usd=9.0)
        + quotes(None, USD=9.0)
    )
    assert collect_usd_rates(spark, duplicates + ignored, "EUR")[-2:] == [2.0, 2.0]


def test_empty_feed_yields_null_rate_for_every_day(spark):
    assert collect_usd_rates(spark, [], "SGD") == [None] * 15


def test_unsupported_reporting_currency_raises(spark):
    with pytest.raises(ValueError, match="JPY"):
        daily_rates(make_input_df(spark, "eur_quotes", []), TWO_WEEK_PERIOD, "JPY")


def test_rate_gaps_count_unconverted_entries(spark):
    rates_df = rates_by_reporting_currency(
        make_input_df(spark, "eur_quotes", TWO_DAYS_OF_QUOTES), TWO_WEEK_PERIOD, ["EUR"]
    )
    entries = [
        make_entry(january(2), 1, "USD"),
        make_entry(january(7), 1, "USD"),
        make_entry(january(7), None, "USD"),
    ]
    gaps_df = find_rate_gaps(
        rates_df, make_input_df(spark, "ledger_entries", entries)
    ).filter("currency = 'USD'")
    assert values(
        gaps_df, "first_date", "last_date", "n_days", "n_entries", "n_households"
    ) == [
        (january(2), january(7), 6, 2, 1),
        (january(13), january(15), 3, 0, 0),
    ]


def test_rate_sheet_line_with_unparseable_cell_is_rejected(spark):
    rate_cells = [
        ["Date"],
        ["Date", "HKD"],
        ["14/1/2024", "0.2", "0"],
        ["2/1/2024", "0.2", "n/a"],
        ["?"],
        [],
    ]
    sheet_rows = [
        {"line_no": n, "cells": [None] * 23 + cells}
        for n, cells in enumerate(rate_cells, start=1)
    ]
    parsed_df = rate_sheet.parse_rate_lines(
        make_input_df(spark, "sgd_rate_sheet", sheet_rows)
    )
    assert values(rate_sheet.unpivot_rates(parsed_df, TWO_WEEK_PERIOD)) == [
        (3, january(14), 1, 5.0, "HKD"),
        (3, january(15), 1, 5.0, "HKD"),
    ]
    rejected = values(rate_sheet.rejected_rate_lines(parsed_df), "line_no", "reason")
    assert rejected == [(4, "unreadable_amount"), (5, "unreadable_date")]
