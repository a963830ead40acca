"""Investment performance reports in SGD, built from valued snapshots and their balances."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null, round_to_cents, rounded_sum
from tallyhouse.operators.ordered import LastBefore, with_lookback_columns
from tallyhouse.operators.positions import (
    POSITION_KEYS,
    SGD_AMOUNTS,
    SNAPSHOT_ORDER,
    with_changes,
)
from tallyhouse.operators.timeline import ReportingDates, latest_as_of_dates
from tallyhouse.settings import Period

# Annual rate bounds and tolerance for the money-weighted return search. At both bounds, the
# compounded payments must differ from the final value by more than a cent.
LOWEST_RETURN, HIGHEST_RETURN = -0.9, 10.0
RETURN_PRECISION = 1e-8
DAYS_PER_YEAR = 365


def investment_summary(closing_balances: DataFrame) -> DataFrame:
    """Return each investment's value and gains, taking the per-column maximum if it has two legs."""
    source_name = F.col("investment_source").alias("source_name")
    return closing_balances.groupBy("household_id", source_name).agg(
        F.max("sgd_market").alias("current_value_sgd"),
        F.max("cumulative_sgd_invm_gain_loss").alias("investment_gain_loss"),
        F.max("cumulative_sgd_fx_gain_loss").alias("fx_gain_loss"),
    )


def latest_positions(snapshots: DataFrame, period: Period) -> DataFrame:
    """Return each position's latest snapshot as of the period end, rounded to cents.

    Supports streaming input.
    """
    return (
        _filter_to_period_end(snapshots, period)
        .groupBy(*POSITION_KEYS)
        .agg(
            _latest_snapshot_struct(
                "sheet", "snapshot_id", "local_date", "is_redeemed", *SGD_AMOUNTS
            )
        )
        .select(*POSITION_KEYS, "latest.*")
        .withColumns({name: round_to_cents(name) for name in SGD_AMOUNTS})
    )


def gains_by_currency(snapshots: DataFrame, period: Period) -> DataFrame:
    """Aggregate closing value, cost, and investment and FX gains by currency and redemption status."""
    cumulative_cols = [name for name in SGD_AMOUNTS if name != "sgd_base"]
    positions = (
        _filter_to_period_end(with_changes(snapshots, "SGD"), period)
        .groupBy(*POSITION_KEYS)
        .agg(
            _latest_snapshot_struct("is_redeemed", "sgd_base"),
            *(rounded_sum(f"change_{name}").alias(name) for name in cumulative_cols),
        )
        .select("*", "latest.*")
    )
    return positions.groupBy(
        "household_id", "local_currency_market", "is_redeemed"
    ).agg(
        F.count("*").alias("n_positions"),
        *(rounded_sum(zero_if_null(name)).alias(name) for name in SGD_AMOUNTS),
    )


def realised_gains(snapshots: DataFrame) -> DataFrame:
    """Return each redemption with the value, cost and gains of the preceding open snapshot."""
    dated_snapshots = snapshots.filter("local_date IS NOT NULL")
    previous = LastBefore(F.struct("local_date", "is_redeemed", *SGD_AMOUNTS))
    with_previous = with_lookback_columns(
        dated_snapshots, POSITION_KEYS, SNAPSHOT_ORDER, previous=previous
    )
    return with_previous.filter("is_redeemed AND NOT previous.is_redeemed").select(
        "sheet",
        "snapshot_id",
        "local_currency_market",
        "household_id",
        "investment_source",
        F.col("local_date").alias("redeemed_on"),
        F.col("previous.local_date").alias("last_open_date"),
        *(round_to_cents(f"previous.{name}").alias(name) for name in SGD_AMOUNTS),
    )


def portfolio_value_vs_cost(snapshots: DataFrame, period: Period) -> DataFrame:
    """Compare the market value and cost of each household's open positions at every month end."""
    value_cols = ["local_date", "is_redeemed", "sgd_market", "sgd_base"]
    month_ends = ReportingDates.month_ends(period)
    value = rounded_sum(zero_if_null("sgd_market"))
    cost = rounded_sum(zero_if_null("sgd_base"))
    return (
        latest_as_of_dates(
            snapshots, POSITION_KEYS, SNAPSHOT_ORDER, value_cols, month_ends
        )
        .filter("NOT is_redeemed")
        .groupBy("household_id", F.col("reporting_date").alias("month_end"))
        .agg(
            F.count("*").alias("n_positions"),
            value.alias("sgd_market"),
            cost.alias("sgd_base"),
            F.try_divide(value, cost).alias("value_to_cost"),
            F.max(F.datediff("reporting_date", "local_date")).alias("max_age_days"),
        )
    )


def money_weighted_returns(snapshots: DataFrame, period: Period) -> DataFrame:
    """Compute the annual money-weighted return (IRR) of each open position.

    A payment is a change in cost. Same-day payments sum to the change between end-of-day
    snapshots, so each position is reduced to one snapshot per day before being collected into an
    array. The rate is then solved per row by bisection, and is null if no root is bracketed.
    """
    has_amounts = F.isnotnull("sgd_base") & F.isnotnull("sgd_market")
    snapshot = F.struct("local_date", "sgd_base", "sgd_market")
    daily_snapshots = (
        _filter_to_period_end(snapshots, period)
        .groupBy(*POSITION_KEYS, "local_date")
        .agg(
            F.bool_or("is_redeemed").alias("is_redeemed"),
            F.count_if(has_amounts).alias("n_snapshots"),
            F.max_by(snapshot, F.when(has_amounts, F.struct(*SNAPSHOT_ORDER))).alias(
                "day"
            ),
        )
    )
    positions = daily_snapshots.groupBy(*POSITION_KEYS).agg(
        F.bool_or("is_redeemed").alias("is_redeemed"),
        F.min("day.local_date").alias("first_date"),
        F.max("day.local_date").alias("last_date"),
        F.sum("n_snapshots").alias("n_snapshots"),
        F.sort_array(F.collect_list("day")).alias("days"),
    )
    rate = _rate_of_return(F.col("payments"), F.element_at("days", -1)["sgd_market"])
    return (
        positions.filter("NOT is_redeemed AND first_date < last_date")
        .withColumn("payments", _payments(F.col("days"), F.col("last_date")))
        .select(
            *POSITION_KEYS,
            "first_date",
            "last_date",
            "n_snapshots",
            rate.alias("annual_return"),
        )
    )


def _filter_to_period_end(snapshots: DataFrame, period: Period) -> DataFrame:
    return snapshots.filter(F.col("local_date") <= period.last_day)


def _latest_snapshot_struct(*columns: str) -> Column:
    return F.max_by(F.struct(*columns), F.struct(*SNAPSHOT_ORDER)).alias("latest")


def _payments(daily_snapshots: Column, last_date: Column) -> Column:
    """Build an array of daily cost changes, each with its holding period in `years`."""

    def to_payment(snapshot: Column, index: Column) -> Column:
        amount = snapshot["sgd_base"] - zero_if_null(
            F.get(daily_snapshots, index - 1)["sgd_base"]
        )
        years = F.datediff(last_date, snapshot["local_date"]) / DAYS_PER_YEAR
        return F.struct(amount.alias("amount"), years.alias("years"))

    return F.transform(daily_snapshots, to_payment)


def _rate_of_return(payments: Column, final_value: Column) -> Column:
    def compute_residual(rate: Column) -> Column:
        def add_future_value(acc: Column, payment: Column) -> Column:
            return acc + payment["amount"] * F.pow(1 + rate, payment["years"])

        return F.aggregate(payments, -final_value, add_future_value)

    def bisect(low: Column, step: Column) -> Column:
        return F.when(compute_residual(low + step) < 0, low + step).otherwise(low)

    lower_bound = F.lit(LOWEST_RETURN)
    width = HIGHEST_RETURN - LOWEST_RETURN
    n_iterations = math.ceil(math.log2(width / RETURN_PRECISION))
    steps = F.lit([width / 2**i for i in range(1, n_iterations + 1)])
    is_bracketed = (compute_residual(lower_bound) < -0.01) & (
        compute_residual(F.lit(HIGHEST_RETURN)) > 0.01
    )
    return F.when(is_bracketed, F.aggregate(steps, lower_bound, bisect))
