"""Balances of bank accounts and investments on every reporting date, in a reporting currency."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import iso_weekday
from tallyhouse.functions.money import (
    money_sum,
    zero_if_null,
    round_array_to_cents,
    round_to_cents,
    rounded_sum,
)
from tallyhouse.operators.positions import POSITION_KEYS
from tallyhouse.operators.rates import with_rate
from tallyhouse.operators.timeline import (
    ReportingDates,
    running_totals,
    running_total_intervals,
)
from tallyhouse.sources.scratch import materialise_to_scratch
from tallyhouse.sources.stretches import DailyIntervals

ACCOUNT_KEY = ("household_id", "bank_source", "local_currency")

CASH, CREDIT_CARD, INVESTMENT = ACCOUNT_TYPES = ("cash", "credit-card", "investment")
CARD_SUFFIX = "cc"


def account_subtotals(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries into a count, unrounded sum and latest date per account."""
    return entries.groupBy(*ACCOUNT_KEY).agg(
        F.count("*").alias("n_entries"),
        money_sum("local_amount").alias("local_total"),
        F.max("local_date").alias("last_date"),
    )


def account_totals(subtotals: DataFrame) -> DataFrame:
    """Combine the `account_subtotals` of several loads and round the totals to cents."""
    return subtotals.groupBy(*ACCOUNT_KEY).agg(
        F.sum("n_entries").alias("n_entries"),
        rounded_sum("local_total").alias("local_total"),
        F.max("last_date").alias("last_date"),
    )


def running_balances(
    translated: DataFrame,
    currency: str,
    dates: ReportingDates,
    since: str | None = None,
) -> DataFrame:
    """Compute each account's unrounded `local_balance` and `historical_value` (at entry rates)."""
    return running_totals(
        translated, ACCOUNT_KEY, _account_amount_columns(currency), dates, since
    )


def rounded_values(
    balance_col: str, historical_col: str, currency: str
) -> dict[str, Column]:
    """Build a cash balance's three rounded amounts from its unrounded sums and the date's `_rate`.

    `<currency>_amount` is the value at that rate. Despite its name, `<currency>_spot_rate` is also
    an amount: the value at the entries' historical rates.
    """
    return {
        "local_balance": round_to_cents(balance_col),
        f"{currency.lower()}_amount": round_to_cents(
            F.try_divide(balance_col, "_rate")
        ),
        f"{currency.lower()}_spot_rate": round_to_cents(historical_col),
    }


def revalue_balances(balances: DataFrame, rates: DataFrame, currency: str) -> DataFrame:
    """Revalue running balances at each date's exchange rate, rounding only after conversion."""
    return (
        with_rate(balances, rates, currency)
        .withColumn("exchange_rate", F.try_divide(F.lit(1.0), "_rate"))
        .withColumns(rounded_values("local_balance", "historical_value", currency))
        .drop("historical_value", "_rate")
    )


def cash_fx_gains(revalued: DataFrame, currency: str) -> DataFrame:
    """Add `<currency>_fx_gain_loss`: the value at the date's rate minus the historical value.

    Nulls count as 0, so a foreign-currency account shows a total loss on a day without a rate.
    """
    code = currency.lower()
    gain = zero_if_null(f"{code}_amount") - zero_if_null(f"{code}_spot_rate")
    return revalued.withColumn(f"{code}_fx_gain_loss", round_to_cents(gain))


def cash_balances(
    translated: DataFrame,
    rates: DataFrame,
    currency: str,
    dates: ReportingDates,
    since: str | None = None,
) -> DataFrame:
    """Compute each bank account's balance, value and FX gain on every reporting date.

    `since` optionally names a column with the first date to output for the entry's account.
    """
    code = currency.lower()
    return (
        running_balances(translated, currency, dates, since)
        .transform(revalue_balances, rates, currency)
        .transform(cash_fx_gains, currency)
        .select(
            "household_id",
            "local_date",
            "bank_source",
            "local_currency",
            F.lit(currency).alias(f"{code}_currency"),
            "local_balance",
            "exchange_rate",
            f"{code}_amount",
            f"{code}_spot_rate",
            f"{code}_fx_gain_loss",
        )
    )


def closing_balances(
    translated: DataFrame, rates: DataFrame, currency: str, as_of_date: date
) -> DataFrame:
    """Compute each bank account's balance and entry statistics as of a date. Supports streaming."""
    code = currency.lower()
    is_included = F.col("local_date") <= as_of_date
    return (
        translated.groupBy(*ACCOUNT_KEY)
        .agg(
            F.count_if(is_included).alias("n_entries"),
            F.max(F.when(is_included, F.col("local_date"))).alias("last_date"),
            money_sum(F.when(is_included, F.col("local_amount"))).alias(
                "local_balance"
            ),
            money_sum(F.when(is_included, F.col(f"{code}_amount"))).alias(
                "historical_value"
            ),
        )
        .withColumn("local_date", F.lit(as_of_date))
        .transform(revalue_balances, rates, currency)
        .transform(cash_fx_gains, currency)
        .drop("local_date", "exchange_rate")
    )


def investment_balances(
    movements: DataFrame, currency: str, dates: ReportingDates, since: str | None = None
) -> DataFrame:
    """Compute each position's value and cumulative gains on every reporting date.

    These are summed from the movements rather than read from the latest snapshot, because a
    redeemed position retains the gains accrued while it was open.
    """
    amount_cols = _position_amount_columns(currency)
    return running_totals(movements, POSITION_KEYS, amount_cols, dates, since).select(
        "household_id",
        "local_date",
        "investment_source",
        "local_currency_market",
        *_position_values(currency),
    )


def consolidate_balances(
    cash: DataFrame, investments: DataFrame, currency: str, dates: ReportingDates
) -> DataFrame:
    """Union cash, card and investment balances into one table.

    Both inputs have a row on every reporting date, so the latest date is known without a scan.
    """
    code = currency.lower()
    accounts = _standardise_accounts(cash, currency).select(
        "household_id",
        "account_type",
        "local_date",
        "source_name",
        "local_currency",
        "local_balance",
        f"{code}_currency",
        f"{code}_balance",
        f"{code}_invm_gain_loss",
        f"{code}_fx_gain_loss",
    )
    positions = _standardise_positions(investments, currency)
    return _with_date_attributes(accounts.unionByName(positions), dates)


@dataclass(frozen=True)
class DailyValues:
    """Task-local, vectorised `revalue_balances` and `cash_fx_gains` for each day of cash intervals.

    `rates` has a column per day, a row for each of `currencies`, and a final fallback row for other
    currencies. Missing rates are stored as 0. The remaining fields are column names.
    """

    currencies: Sequence[str]
    rates: np.ndarray
    historical: str
    value: str
    gain: str

    @classmethod
    def at(cls, rates: DataFrame, currency: str, dates: ReportingDates) -> Self | None:
        """Build an instance from a currency's `daily_rates`; None if a day has duplicate rates."""
        currency_rows = rates.select("currency").dropna().distinct().collect()
        codes = sorted({currency, *(code for (code,) in currency_rows)})
        days = dates.calendar(rates.sparkSession)
        grid = days.select(
            "*", F.posexplode(F.lit(codes)).alias("row", "local_currency")
        )
        joined = (
            with_rate(grid, rates, currency)
            .select("row", "local_date", "_rate")
            .toArrow()
        )
        if len(joined) > len(codes) * dates.count:
            return None
        sorted_rates = joined.sort_by(
            [("row", "ascending"), ("local_date", "ascending")]
        )["_rate"]
        flat_rates = np.append(
            sorted_rates.fill_null(0).to_numpy(), np.zeros(dates.count)
        )
        names = (
            f"{currency.lower()}_{name}"
            for name in ("spot_rate", "amount", "fx_gain_loss")
        )
        return cls(codes, flat_rates.reshape(-1, dates.count), *names)

    def __call__(
        self, stretches: pa.RecordBatch, row_idx: np.ndarray, days: np.ndarray
    ) -> dict[str, pa.Array]:
        currency_idx = pc.index_in(
            stretches["local_currency"], pa.array(self.currencies)
        )
        rate = self.rates[
            currency_idx.fill_null(len(self.currencies)).to_numpy()[row_idx], days
        ]
        balance, historical = (
            stretches[x].fill_null(0).to_numpy()[row_idx]
            for x in ("_balance", self.historical)
        )
        no_rate = rate == 0
        no_value = (
            no_rate
            | stretches["_balance"].is_null().to_numpy(zero_copy_only=False)[row_idx]
        )
        with np.errstate(all="ignore"):
            value = np.where(no_value, 0.0, round_array_to_cents(balance / rate))
            return {
                "exchange_rate": pa.array(1.0 / rate, mask=no_rate),
                self.value: pa.array(value, mask=no_value),
                self.gain: pa.array(round_array_to_cents(value - historical)),
            }


def cash_stretches(
    translated: DataFrame, rates: DataFrame, currency: str, dates: ReportingDates
) -> list[DailyIntervals]:
    """Return `cash_balances` as date intervals within which only the valuation changes.

    Returns an empty list if a day has duplicate rates, since its balances are then duplicated too.
    """
    code = currency.lower()
    daily_values = DailyValues.at(rates, currency, dates)
    if not daily_values:
        return []
    totals = running_total_intervals(
        translated, ACCOUNT_KEY, _account_amount_columns(currency), dates
    )
    rows = materialise_to_scratch(totals, "stretches").select(
        *ACCOUNT_KEY,
        "_start",
        "_stop",
        F.lit(currency).alias(f"{code}_currency"),
        round_to_cents("local_balance").alias("local_balance"),
        round_to_cents("historical_value").alias(f"{code}_spot_rate"),
        F.col("local_balance").alias("_balance"),
    )
    return [DailyIntervals(rows, dates.calendar(rows.sparkSession), daily_values)]


def investment_stretches(
    movements: DataFrame, currency: str, dates: ReportingDates
) -> list[DailyIntervals]:
    """Return `investment_balances` as date intervals."""
    totals = running_total_intervals(
        movements, POSITION_KEYS, _position_amount_columns(currency), dates
    )
    values = _position_values(currency)
    rows = materialise_to_scratch(totals, "stretches").select(
        *POSITION_KEYS, "_start", "_stop", *values
    )
    return [DailyIntervals(rows, dates.calendar(rows.sparkSession))]


def consolidate_stretches(
    cash: Sequence[DailyIntervals],
    investments: Sequence[DailyIntervals],
    currency: str,
    dates: ReportingDates,
) -> list[DailyIntervals]:
    """Consolidate `cash_stretches` and `investment_stretches`, as in `consolidate_balances`."""
    if not (cash and investments):
        return []
    (accounts,), (positions,) = cash, investments
    calendar = _with_date_attributes(accounts.calendar, dates)
    daily_values = replace(accounts.daily_columns, value=f"{currency.lower()}_balance")
    return [
        DailyIntervals(
            _standardise_accounts(accounts.rows, currency), calendar, daily_values
        ),
        DailyIntervals(_standardise_positions(positions.rows, currency), calendar),
    ]


def _account_amount_columns(currency: str) -> dict[str, str]:
    return {
        "local_balance": "local_amount",
        "historical_value": f"{currency.lower()}_amount",
    }


def _position_amount_columns(currency: str) -> dict[str, str]:
    code = currency.lower()
    return {
        "local_market": "change_local_market",
        f"{code}_market": f"change_{code}_market",
        f"cumulative_{code}_invm_gain_loss": f"change_{code}_invm_gain_loss",
        f"cumulative_{code}_fx_gain_loss": f"change_{code}_fx_gain_loss",
    }


def _position_values(currency: str) -> list[Column]:
    return [
        F.lit(currency).alias(f"{currency.lower()}_currency_market"),
        *(
            round_to_cents(name).alias(name)
            for name in _position_amount_columns(currency)
        ),
    ]


def _standardise_accounts(cash: DataFrame, currency: str) -> DataFrame:
    code = currency.lower()
    is_card = F.col("bank_source").endswith(CARD_SUFFIX)
    return cash.withColumns(
        {
            "account_type": F.when(is_card, CREDIT_CARD).otherwise(CASH),
            f"{code}_invm_gain_loss": F.lit(0.0),
        }
    ).withColumnsRenamed(
        {"bank_source": "source_name", f"{code}_amount": f"{code}_balance"}
    )


def _standardise_positions(investments: DataFrame, currency: str) -> DataFrame:
    code = currency.lower()
    return investments.withColumn("account_type", F.lit(INVESTMENT)).withColumnsRenamed(
        {
            "investment_source": "source_name",
            "local_currency_market": "local_currency",
            "local_market": "local_balance",
            f"{code}_currency_market": f"{code}_currency",
            f"{code}_market": f"{code}_balance",
            f"cumulative_{code}_invm_gain_loss": f"{code}_invm_gain_loss",
            f"cumulative_{code}_fx_gain_loss": f"{code}_fx_gain_loss",
        }
    )


def _with_date_attributes(rows: DataFrame, dates: ReportingDates) -> DataFrame:
    return rows.withColumns(
        {
            "day_of_week_iso": iso_weekday("local_date"),
            "is_latest_date": F.col("local_date") == dates.last,
        }
    )
