"""Household net worth and asset allocation reports in SGD, built from the balance marts.

Balances are already rounded, so they are summed as whole cents to keep totals exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.frames import union_all
from tallyhouse.functions.money import (
    from_cents,
    zero_if_null,
    to_cents,
    normalise_negative_zero,
)
from tallyhouse.operators.balances import ACCOUNT_TYPES

_HOUSEHOLD_DATE_KEYS = ("household_id", "local_date")
_BRIDGE_COMPONENTS = (
    "cash_flow",
    "cash_fx_gain",
    "net_invested",
    "price_gain",
    "investment_fx_gain",
)


def net_worth(consolidated: DataFrame) -> DataFrame:
    """Sum balances by household and date. The total is null if all balances are null."""
    total_balance = from_cents(F.sum(to_cents("sgd_balance")))
    return consolidated.groupBy(*_HOUSEHOLD_DATE_KEYS).agg(
        total_balance.alias("total_net_worth_sgd")
    )


def asset_allocation(consolidated: DataFrame) -> DataFrame:
    """Compute the balance and `share` of the total for each account type a household holds, by date.

    Conditional aggregation computes the per-type sums and the total together, avoiding a second
    shuffle.
    """
    cents = F.col("cents")
    account_type = F.col("account_type")
    type_subtotals = (
        F.struct(
            F.lit(type_name).alias("account_type"),
            F.bool_or(account_type == type_name).alias("is_held"),
            F.sum(F.when(account_type == type_name, cents)).alias("part"),
        )
        for type_name in ACCOUNT_TYPES
    )
    return (
        consolidated.withColumn("cents", to_cents("sgd_balance"))
        .groupBy(*_HOUSEHOLD_DATE_KEYS)
        .agg(F.sum(cents).alias("whole"), F.array(*type_subtotals).alias("parts"))
        .select("*", F.inline("parts"))
        .filter("is_held")
        .select(
            *_HOUSEHOLD_DATE_KEYS,
            "account_type",
            from_cents("part").alias("sgd_balance"),
            normalise_negative_zero(F.try_divide("part", "whole")).alias("share"),
        )
    )


def net_worth_bridge(
    cash_balances: DataFrame, investment_balances: DataFrame
) -> DataFrame:
    """Break down each month's change in net worth, given month-end cash and investment balances.

    The opening value and the five components add up to the closing value, to the cent.
    """
    cash_components = cash_balances.selectExpr(
        *_HOUSEHOLD_DATE_KEYS,
        "sgd_amount AS worth",
        "sgd_spot_rate AS cash_flow",
        "sgd_fx_gain_loss AS cash_fx_gain",
    )
    investment_components = investment_balances.selectExpr(
        *_HOUSEHOLD_DATE_KEYS,
        "sgd_market AS worth",
        "cumulative_sgd_invm_gain_loss AS price_gain",
        "cumulative_sgd_fx_gain_loss AS investment_fx_gain",
    ).selectExpr("*", "worth - price_gain - investment_fx_gain AS net_invested")
    month_end_totals = (
        union_all([cash_components, investment_components])
        .groupBy(*_HOUSEHOLD_DATE_KEYS)
        .agg(
            *(
                zero_if_null(F.sum(to_cents(name))).alias(name)
                for name in ("worth", *_BRIDGE_COMPONENTS)
            )
        )
    )
    month_window = Window.partitionBy("household_id").orderBy("local_date")
    changes = {
        name: F.col(name) - F.lag(name).over(month_window)
        for name in _BRIDGE_COMPONENTS
    }
    return month_end_totals.select(
        "household_id",
        F.col("local_date").alias("month_end"),
        from_cents(F.lag("worth").over(month_window)).alias("opening"),
        *(from_cents(change).alias(name) for name, change in changes.items()),
        from_cents("worth").alias("closing"),
    ).filter("opening IS NOT NULL")
