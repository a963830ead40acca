"""Normalise the five manually maintained investment snapshot sheets to a common schema.

`local_market` is a snapshot's market value in `local_currency_market`. The `*_base` columns are
the investment's cost basis in the named currency.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.frames import union_all, with_columns_once
from tallyhouse.functions.money import zero_if_null, round_to_cents
from tallyhouse.functions.text import is_unreadable, parse_flag, parse_number
from tallyhouse.operators.outcomes import (
    BAD_AMOUNT,
    BAD_DATE,
    BOOKED,
    FILTERED,
    has_outcome,
    is_rejected,
)

DATE_PATTERN = "d/M/yyyy"

# Listed securities are prefixed with the name of the depository that holds them.
DEPOSITORY_PREFIX = "CDP - "

# The currencies other than SGD in which investments are held.
FOREIGN_CURRENCIES = ("HKD", "USD")


@dataclass(frozen=True)
class HoldingSheet:
    """Filter and validation rules for a snapshot sheet. An unparseable date always rejects a row.

    Attributes:
        name: The input table name.
        needs_date: Whether rows without a date are filtered out.
        since: If set, rows before this date are filtered out.
        strict_cells: Numeric columns in which an unparseable value rejects the row.
    """

    name: str
    needs_date: bool = True
    since: date | None = None
    strict_cells: tuple[str, ...] = ()


SGD_FUNDS = HoldingSheet("sgd_holdings")
USD_FUNDS = HoldingSheet("usd_holdings", needs_date=False)
SECURITIES = HoldingSheet("priced_holdings", needs_date=False)
LENDING = HoldingSheet(
    "lending_holdings", since=date(2020, 1, 10), strict_cells=("principal_sgd",)
)
DUAL_CURRENCY = HoldingSheet("dual_holdings", since=date(2021, 3, 12))
HOLDING_SHEETS = (SGD_FUNDS, USD_FUNDS, SECURITIES, LENDING, DUAL_CURRENCY)


def home_positions(raw: DataFrame, sheet: HoldingSheet = SGD_FUNDS) -> DataFrame:
    """Stage funds bought and valued in SGD."""
    return _get_accepted_rows(raw, sheet).select(
        *_identifier_columns(sheet),
        F.lit("SGD").alias("local_currency_market"),
        parse_number("market_sgd").alias("local_market"),
        parse_number("base_sgd").alias("sgd_base"),
        parse_flag("is_redeemed").alias("is_redeemed"),
    )


def foreign_positions(raw: DataFrame, sheet: HoldingSheet = USD_FUNDS) -> DataFrame:
    """Stage funds bought with SGD and valued in USD. Their sheet does not record redemptions."""
    return _get_accepted_rows(raw, sheet).select(
        *_identifier_columns(sheet),
        F.lit("USD").alias("local_currency_market"),
        parse_number("market_usd").alias("local_market"),
        parse_number("base_usd").alias("usd_base"),
        parse_number("base_sgd").alias("sgd_base"),
        F.lit(None).cast("boolean").alias("is_redeemed"),
    )


def priced_positions(raw: DataFrame, sheet: HoldingSheet = SECURITIES) -> DataFrame:
    """Stage listed securities, valued as unit price times quantity."""
    market_value = parse_number("market_unit_price_sgd") * parse_number("quantity")
    snapshots = _get_accepted_rows(raw, sheet).withColumn("_value", market_value)
    return snapshots.select(
        *_identifier_columns(sheet, name=F.concat(F.lit(DEPOSITORY_PREFIX), "counter")),
        F.lit("SGD").alias("local_currency_market"),
        round_to_cents("_value").alias("local_market"),
        parse_number("base_sgd").alias("sgd_base"),
        parse_flag("is_redeemed").alias("is_redeemed"),
    )


def lending_positions(raw: DataFrame, sheet: HoldingSheet = LENDING) -> DataFrame:
    """Stage lending accounts, valued as cash plus outstanding principal plus interest due."""
    cash, outstanding_principal, interest = (
        zero_if_null(parse_number(col_name))
        for col_name in (
            "acc_balance_sgd",
            "outstanding_principle_sgd",
            "expected_returns_sgd",
        )
    )
    return _get_accepted_rows(raw, sheet).select(
        *_identifier_columns(sheet),
        F.lit("SGD").alias("local_currency_market"),
        (cash + outstanding_principal + interest).alias("local_market"),
        parse_number("principal_sgd").alias("sgd_base"),
        parse_flag("is_redeemed").alias("is_redeemed"),
    )


def dual_currency_positions(
    raw: DataFrame, sheet_rates: DataFrame, sheet: HoldingSheet = DUAL_CURRENCY
) -> DataFrame:
    """Stage dual-currency funds, exploding each snapshot into one row per currency leg."""
    codes = [currency.lower() for currency in FOREIGN_CURRENCIES]
    amount_cols = [
        "base_sgd",
        *(f"{kind}_{code}" for kind in ("market", "base") for code in codes),
    ]
    return (
        _get_accepted_rows(raw, sheet)
        .withColumns({col_name: parse_number(col_name) for col_name in amount_cols})
        .transform(_allocate_cost, sheet_rates, codes)
        .select(
            *_identifier_columns(sheet),
            F.inline(F.array(*(_build_currency_leg(code, codes) for code in codes))),
            parse_flag("is_redeemed").alias("is_redeemed"),
        )
    )


def rejected_snapshots(raw_sheets: Mapping[HoldingSheet, DataFrame]) -> DataFrame:
    """Return the snapshots that failed to parse, with a map of their raw cells and the `reason`."""
    return union_all(
        _get_rejected_rows(raw, sheet) for sheet, raw in raw_sheets.items()
    )


def _allocate_cost(
    snapshots: DataFrame, sheet_rates: DataFrame, codes: list[str]
) -> DataFrame:
    """Add each leg's `share_<currency>` of the total SGD cost.

    Shares are proportional to each leg's cost at that day's `mean_sheet_rates`. They are computed
    before the row is exploded into legs, so no window or self-join is needed.
    """
    weights = {
        code: zero_if_null(f"base_{code}") * F.col(f"sgd_per_{code}") for code in codes
    }
    cost = F.col("base_sgd")
    total_weight = sum(weights.values())
    shares = {
        f"share_{code}": F.try_divide(cost * weights[code], total_weight)
        for code in codes
    }
    return snapshots.join(sheet_rates, "local_date", "left").withColumns(shares)


def _build_currency_leg(leg_code: str, codes: list[str]) -> Column:
    costs = {
        code: F.col(f"base_{code}") if code == leg_code else F.lit(0.0)
        for code in codes
    }
    return F.struct(
        F.lit(leg_code.upper()).alias("local_currency_market"),
        F.col(f"market_{leg_code}").alias("local_market"),
        *(cost.alias(f"{code}_base") for code, cost in costs.items()),
        F.col(f"share_{leg_code}").alias("sgd_base"),
    )


def _identifier_columns(
    sheet: HoldingSheet, name: ColumnOrName = "investment"
) -> list[ColumnOrName]:
    """Return the leading identifier columns shared by all staged snapshots."""
    return [
        F.lit(sheet.name).alias("sheet"),
        "snapshot_id",
        "household_id",
        as_column(name).alias("investment_source"),
        "local_date",
    ]


def _validate_snapshots(raw: DataFrame, sheet: HoldingSheet) -> DataFrame:
    outcome = F.when(is_unreadable("snapshot_date", "local_date"), BAD_DATE)
    if sheet.needs_date:
        outcome = outcome.when(F.isnull("local_date"), FILTERED)
    if sheet.since:
        outcome = outcome.when(F.col("local_date") < sheet.since, FILTERED)
    for col_name in sheet.strict_cells:
        outcome = outcome.when(
            is_unreadable(col_name, parse_number(col_name)), BAD_AMOUNT
        )
    parsed = with_columns_once(
        raw, {"local_date": parse_date("snapshot_date", DATE_PATTERN)}
    )
    return parsed.withColumn("outcome", outcome.otherwise(BOOKED))


def _get_accepted_rows(raw: DataFrame, sheet: HoldingSheet) -> DataFrame:
    return _validate_snapshots(raw, sheet).filter(has_outcome(BOOKED))


def _get_rejected_rows(raw: DataFrame, sheet: HoldingSheet) -> DataFrame:
    string_cols = [name for name, dtype in raw.dtypes if dtype == "string"]
    rejected = _validate_snapshots(raw, sheet).filter(is_rejected())
    return rejected.select(
        F.lit(sheet.name).alias("sheet"),
        "snapshot_id",
        "household_id",
        F.map_from_arrays(F.lit(string_cols), F.array(*string_cols)).alias("cells"),
        F.col("outcome").alias("reason"),
    )
