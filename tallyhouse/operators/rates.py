"""Derive daily exchange rates in any reporting currency from a sparse feed of euro quotes.

`exchange_rate` is expressed in units of `currency` per unit of the reporting currency, so amounts
are divided by it. A rate table has one row per day of the period and currency, regardless of feed
size, so it is safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.frames import union_all
from tallyhouse.operators.dimensions import generate_date_range
from tallyhouse.settings import FEED_CURRENCY, QUOTED_CURRENCIES, Period

_EURO_QUOTES = ("per_euro", "reporting_per_euro")


def rate_series_window() -> WindowSpec:
    """Return a window partitioned by currency pair and ordered by date."""
    return Window.partitionBy("reporting_currency", "currency").orderBy("local_date")


def average_daily_quotes(
    quotes: DataFrame, period: Period, quoted_currencies: Sequence[str]
) -> DataFrame:
    """Return one row per day through the as-of date, with `quotes` mapping currency to mean quote.

    Quotes on the as-of date itself are excluded because that day is incomplete.
    """
    period_quotes = quotes.withColumnRenamed("quote_date", "local_date").filter(
        F.col("local_date").between(period.start, period.last_day)
    )
    date_spine = generate_date_range(quotes.sparkSession, period.start, period.as_of)
    target_currency = F.col("target_currency")
    amount = F.col("amount")
    mean_quotes = F.array(
        F.lit(1.0),
        *(F.avg(F.when(target_currency == code, amount)) for code in quoted_currencies),
    )
    quotes_by_currency = F.map_from_arrays(
        F.lit([FEED_CURRENCY, *quoted_currencies]), mean_quotes
    )
    return (
        union_all([period_quotes, date_spine])
        .groupBy("local_date")
        .agg(quotes_by_currency.alias("quotes"))
    )


def densify_rates(
    daily_quotes: DataFrame, reporting_currencies: Sequence[str]
) -> DataFrame:
    """Explode to one row per day, reporting currency and other currency, with both euro quotes."""
    return (
        daily_quotes.withColumn(
            "reporting_currency", F.explode(F.lit(list(reporting_currencies)))
        )
        .selectExpr(
            "reporting_currency",
            "local_date",
            "quotes[reporting_currency] AS reporting_per_euro",
            "explode(quotes) AS (currency, per_euro)",
        )
        .filter("currency != reporting_currency")
    )


def fill_rates_from_next(dense: DataFrame, days: int) -> DataFrame:
    """Backward-fill null quotes from up to `days` days ahead, e.g. weekends use Monday's quote."""
    lookahead_window = rate_series_window().rowsBetween(Window.currentRow, days)
    return dense.withColumns(
        {
            name: F.first(name, ignorenulls=True).over(lookahead_window)
            for name in _EURO_QUOTES
        }
    )


def roll_rates_to_as_of(dense: DataFrame, period: Period) -> DataFrame:
    """Carry the previous day's quotes forward to the as-of date, even if they are null."""
    is_as_of = F.col("local_date") == period.as_of
    window = rate_series_window()
    return dense.withColumns(
        {
            name: F.when(is_as_of, F.lag(name).over(window)).otherwise(F.col(name))
            for name in _EURO_QUOTES
        }
    )


def cross_rates(dense: DataFrame) -> DataFrame:
    """Rebase euro quotes to the reporting currency."""
    rate = F.try_divide("per_euro", "reporting_per_euro")
    return dense.select(
        "reporting_currency", "local_date", "currency", rate.alias("exchange_rate")
    )


def fill_rates_from_previous(rates: DataFrame, days: int) -> DataFrame:
    """Forward-fill null cross rates from up to `days` days back.

    Cross rates need two quotes, so they have more gaps. Rates against the euro are left unchanged.
    """
    rate = F.col("exchange_rate")
    lookback_window = rate_series_window().rowsBetween(-days, Window.currentRow)
    is_cross_rate = F.col("reporting_currency") != FEED_CURRENCY
    filled_rate = F.when(
        is_cross_rate, F.last(rate, ignorenulls=True).over(lookback_window)
    ).otherwise(rate)
    return rates.withColumn("exchange_rate", filled_rate)


def rates_by_reporting_currency(
    quotes: DataFrame,
    period: Period,
    reporting_currencies: Sequence[str],
    quoted_currencies: Sequence[str] = QUOTED_CURRENCIES,
    lookahead_days: int = 4,
    lookback_days: int = 5,
) -> DataFrame:
    """Build dense, gap-filled daily rates for multiple reporting currencies. Fills don't chain."""
    if unknown_currencies := set(reporting_currencies) - {
        FEED_CURRENCY,
        *quoted_currencies,
    }:
        raise ValueError(f"The feed has no quotes for {sorted(unknown_currencies)}.")
    return (
        average_daily_quotes(quotes, period, quoted_currencies)
        .transform(densify_rates, reporting_currencies)
        .transform(fill_rates_from_next, lookahead_days)
        .transform(roll_rates_to_as_of, period)
        .transform(cross_rates)
        .transform(fill_rates_from_previous, lookback_days)
    )


def daily_rates(quotes: DataFrame, period: Period, currency: str) -> DataFrame:
    """Build the rate table for one reporting currency. The column named after it is always 1."""
    unit = F.lit(1).cast("bigint").alias(currency.lower())
    rates = rates_by_reporting_currency(quotes, period, [currency])
    return rates.select("local_date", unit, "exchange_rate", "currency")


def with_rate(
    df: DataFrame, rates: DataFrame, currency: str, source: str = "local_currency"
) -> DataFrame:
    """Add `_rate`, the divisor from the currency in column `source` to `currency` on `local_date`.

    `rates` is the `daily_rates` table for `currency`. The divisor is 1 on any date when the
    currencies match. It may otherwise be null or zero, so use `try_divide`.
    """
    lookup = rates.selectExpr(
        "local_date", f"currency AS {source}", "exchange_rate AS _rate"
    )
    rate = F.when(F.col(source) == currency, 1.0).otherwise(F.col("_rate"))
    joined = df.join(F.broadcast(lookup), ["local_date", source], "left")
    return joined.select(*df.columns, rate.alias("_rate"))
