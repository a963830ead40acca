"""Value investment snapshots and attribute gains to price and FX movements."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import case_when
from tallyhouse.functions.money import zero_if_null, round_to_cents
from tallyhouse.operators.holdings import FOREIGN_CURRENCIES
from tallyhouse.operators.ordered import LastBefore, with_lookback_columns
from tallyhouse.operators.rates import with_rate

# A position is keyed by household, investment and currency. A null name is a valid key value.
POSITION_KEYS = ("household_id", "investment_source", "local_currency_market")
SNAPSHOT_ORDER = ("local_date", "sheet", "snapshot_id")

# Market value, cost basis, price gain and FX gain of a valued snapshot.
SGD_AMOUNTS = ("sgd_market", "sgd_base", "sgd_invm_gain_loss", "sgd_fx_gain_loss")

_SNAPSHOT_COLUMNS = (
    "sheet",
    "snapshot_id",
    "household_id",
    "investment_source",
    "local_date",
    "local_currency_market",
)
_GAIN_MEASURES = ("invm_gain_loss", "fx_gain_loss")
_FOREIGN_CURRENCY_CODES = tuple(currency.lower() for currency in FOREIGN_CURRENCIES)


def value_positions(snapshots: DataFrame, sgd_rates: DataFrame) -> DataFrame:
    """Convert market values and foreign-currency costs to SGD at the snapshot date's rates."""
    currency = F.col("currency")
    rate = F.col("exchange_rate")
    rates_by_day = sgd_rates.groupBy("local_date").agg(
        *(
            F.max(F.when(currency == code.upper(), rate)).alias(f"{code}_rate")
            for code in _FOREIGN_CURRENCY_CODES
        )
    )
    foreign_rates = {code: F.col(f"{code}_rate") for code in _FOREIGN_CURRENCY_CODES}
    position_rate = _select_by_currency({"sgd": F.lit(1.0), **foreign_rates})
    return snapshots.join(F.broadcast(rates_by_day), "local_date", "left").select(
        *_SNAPSHOT_COLUMNS,
        "local_market",
        F.lit("SGD").alias("sgd_currency_market"),
        *(f"{code}_base" for code in (*_FOREIGN_CURRENCY_CODES, "sgd")),
        F.try_divide("local_market", position_rate).alias("sgd_market"),
        *(
            F.try_divide(f"{code}_base", foreign_rates[code]).alias(
                f"{code}_base_in_sgd"
            )
            for code in _FOREIGN_CURRENCY_CODES
        ),
        F.coalesce("is_redeemed", F.lit(False)).alias("is_redeemed"),
    )


def attribute_gains(positions: DataFrame) -> DataFrame:
    """Split value minus cost into `sgd_invm_gain_loss` (price) and `sgd_fx_gain_loss` (FX).

    The split point is the cost in the position's currency, revalued at the snapshot date's rate.
    Null amounts are treated as 0, and redeemed snapshots have zero gains.
    """
    market_value = zero_if_null("sgd_market")
    cost = zero_if_null("sgd_base")
    revalued_cost = _select_by_currency(
        {
            "sgd": cost,
            **{
                code: zero_if_null(f"{code}_base_in_sgd")
                for code in _FOREIGN_CURRENCY_CODES
            },
        }
    )
    return positions.withColumns(
        {
            "sgd_invm_gain_loss": _zero_if_redeemed(market_value - revalued_cost),
            "sgd_fx_gain_loss": _zero_if_redeemed(revalued_cost - cost),
        }
    )


def valued_positions(snapshots: DataFrame, sgd_rates: DataFrame) -> DataFrame:
    """Return snapshots with their unrounded SGD market value, price gain and FX gain."""
    return attribute_gains(value_positions(snapshots, sgd_rates))


def restate_positions(
    positions: DataFrame, rates: DataFrame, currency: str
) -> DataFrame:
    """Add the value and gains in `currency` at the snapshot date's rate, rounded to cents.

    Gains are converted from SGD rather than recomputed, so an SGD holding has no FX gain in any
    reporting currency.
    """
    restated_columns = {
        f"{currency.lower()}_{measure}": round_to_cents(
            F.try_divide(f"sgd_{measure}", "_rate")
        )
        for measure in ("market", *_GAIN_MEASURES)
    }
    positions_with_rate = with_rate(
        positions, rates, currency, source="sgd_currency_market"
    )
    return positions_with_rate.withColumns(restated_columns).drop("_rate")


def with_changes(positions: DataFrame, currency: str) -> DataFrame:
    """Add `change_*` columns with the value and gain deltas since the position's previous snapshot.

    The first snapshot's delta is its full amount. Gain deltas are zero for a redeemed snapshot, so
    a position retains the cumulative gains from its last open snapshot.
    """
    changes = {}
    for measure in _measure_columns(currency):
        change = round_to_cents(
            zero_if_null(measure) - zero_if_null(f"_previous.{measure}")
        )
        changes[f"change_{measure}"] = (
            _zero_if_redeemed(change) if measure.endswith(_GAIN_MEASURES) else change
        )
    previous = LastBefore(F.struct(*_measure_columns(currency)))
    with_previous = with_lookback_columns(
        positions, POSITION_KEYS, SNAPSHOT_ORDER, _previous=previous
    )
    return with_previous.withColumns(changes).drop("_previous")


def position_movements(positions: DataFrame, currency: str) -> DataFrame:
    """Return one row of deltas per snapshot. For a non-SGD currency, restate `positions` first."""
    return with_changes(positions, currency).select(
        *_SNAPSHOT_COLUMNS,
        F.lit(currency).alias(f"{currency.lower()}_currency_market"),
        *(f"change_{measure}" for measure in _measure_columns(currency)),
    )


def _select_by_currency(values_by_currency: Mapping[str, Column]) -> Column:
    """Select the value for the position's currency, or null if that currency is not mapped."""
    position_currency = F.col("local_currency_market")
    return case_when(
        (position_currency == code.upper(), value)
        for code, value in values_by_currency.items()
    )


def _zero_if_redeemed(gain: Column) -> Column:
    return F.when(F.col("is_redeemed"), 0.0).otherwise(gain)


def _measure_columns(currency: str) -> list[str]:
    return [
        "local_market",
        *(f"{currency.lower()}_{measure}" for measure in ("market", *_GAIN_MEASURES)),
    ]
