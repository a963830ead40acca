"""Model definitions and dependencies for the warehouse's tables and views."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.frames import union_all
from tallyhouse.operators import (
    balances,
    dimensions,
    exports,
    holdings,
    positions,
    rate_sheet,
    rates,
    statements,
    transactions,
)
from tallyhouse.operators.timeline import ReportingDates
from tallyhouse.plans.glossary import COLUMN_DESCRIPTIONS, RATE_COLUMN_DESCRIPTIONS
from tallyhouse.settings import HOME_CURRENCY, REPORTING_CURRENCIES, Period
from tallyhouse.sources.stretches import DailyIntervals


class Layer(StrEnum):
    """Warehouse layers. Staging models are views; all others are materialised as tables."""

    STAGING = "staging"
    QUARANTINE = "quarantine"
    DIMENSIONS = "dimensions"
    FACTS = "facts"
    MARTS = "marts"


@dataclass(frozen=True)
class Model:
    """A table or view definition. `build` takes a DataFrame per model or input table in `inputs`.

    `rereads` lists the inputs that `build` scans more than once. `partitions` and
    `searched_by` are passed to the model's `Table`.

    A daily model is written from the date intervals returned by `stretches`. That function takes
    the same inputs as `build`, except that daily inputs are passed as intervals.
    """

    name: str
    layer: Layer
    description: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    columns: Mapping[str, str] = field(default_factory=lambda: COLUMN_DESCRIPTIONS)
    rereads: tuple[str, ...] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)
    searched_by: tuple[str, ...] = ()
    stretches: Callable[..., Sequence[DailyIntervals]] | None = None


def _with_currency_prefixes(*names: str) -> list[str]:
    return [
        f"{currency.lower()}_{name}"
        for name in names
        for currency in REPORTING_CURRENCIES
    ]


# Tables in dependency order. Tables within a step don't depend on each other.
BUILD_ORDER = (
    (
        "date_dimension",
        "category_dimension",
        "ledger",
        "rejected_statement_rows",
        "rejected_snapshots",
        "rejected_rate_lines",
        *_with_currency_prefixes("daily_rates"),
    ),
    ("valued_positions", *_with_currency_prefixes("transactions", "cash_balances")),
    ("stacked_transactions", *_with_currency_prefixes("position_movements")),
    tuple(_with_currency_prefixes("investment_balances")),
    tuple(_with_currency_prefixes("consolidated_balances")),
)
TABLES = tuple(name for step in BUILD_ORDER for name in step)

# Each task writes a file to every partition, so monthly partitions would produce small files.
_YEAR_PARTITIONING = {"year": "year(local_date)"}

# Every mart file spans all kinds of accounts and amounts, so only these keys allow data skipping.
_HOUSEHOLD_DATE_KEYS = ("household_id", "local_date")


def all_models(spark: SparkSession, period: Period) -> dict[str, Model]:
    """Return all warehouse models, keyed by name."""
    models = [
        Model(
            "date_dimension",
            Layer.DIMENSIONS,
            "Every day from the calendar's start to the day before the as-of date.",
            (),
            partial(dimensions.calendar, spark, period),
        ),
        Model(
            "category_dimension",
            Layer.DIMENSIONS,
            "Every spending category with its group, class and cost type.",
            ("categories",),
            dimensions.category_dimension,
        ),
        *_bank_models(),
        *_rate_sheet_models(period),
        *_investment_models(),
    ]
    for currency in REPORTING_CURRENCIES:
        models += _currency_models(currency, period)
    return {model.name: model for model in models}


def _key_by_currency(dfs: Sequence[DataFrame]) -> dict[str, DataFrame]:
    return dict(zip(REPORTING_CURRENCIES, dfs, strict=True))


def _bank_models() -> list[Model]:
    return [
        Model(
            "export_files",
            Layer.STAGING,
            "The CSV exports, each with a digest of its content.",
            ("statement_files",),
            exports.file_digests,
        ),
        Model(
            "export_records",
            Layer.STAGING,
            "The records of the CSV exports, as lists of fields.",
            ("statement_files",),
            exports.data_records,
        ),
        Model(
            "normalised_statements",
            Layer.STAGING,
            "Raw statement rows read by their layouts, with what becomes of each.",
            ("statement_rows",),
            statements.normalise_statements,
        ),
        Model(
            "parsed_statements",
            Layer.STAGING,
            "The same without the cells that are no longer needed.",
            ("normalised_statements",),
            statements.without_spare_cells,
        ),
        Model(
            "rejected_statement_rows",
            Layer.QUARANTINE,
            "Statement rows that could not be booked.",
            ("parsed_statements",),
            statements.rejected_rows,
        ),
        Model(
            "ledger",
            Layer.FACTS,
            "Every transaction of every account, signed and in its own currency.",
            ("parsed_statements",),
            statements.ledger_entries,
        ),
        Model(
            "translated_entries",
            Layer.STAGING,
            "The ledger with each amount in all reporting currencies side by side.",
            (
                "ledger",
                *(
                    f"{currency.lower()}_daily_rates"
                    for currency in REPORTING_CURRENCIES
                ),
            ),
            lambda df, *rate_dfs: transactions.convert_to_currencies(
                df, _key_by_currency(rate_dfs)
            ),
        ),
        Model(
            "stacked_transactions",
            Layer.MARTS,
            "Every transaction once per reporting currency. Never sum across currencies.",
            tuple(
                f"{currency.lower()}_transactions" for currency in REPORTING_CURRENCIES
            ),
            lambda *mart_dfs: transactions.stack_reporting_currencies(
                _key_by_currency(mart_dfs)
            ),
            searched_by=_HOUSEHOLD_DATE_KEYS,
        ),
    ]


def _rate_sheet_models(period: Period) -> list[Model]:
    return [
        Model(
            "rate_sheet_lines",
            Layer.STAGING,
            "The lines of the hand-kept rate sheet, parsed.",
            ("sgd_rate_sheet",),
            rate_sheet.parse_rate_lines,
        ),
        Model(
            "rejected_rate_lines",
            Layer.QUARANTINE,
            "Lines of the rate sheet that could not be read.",
            ("rate_sheet_lines",),
            rate_sheet.rejected_rate_lines,
        ),
        Model(
            "sheet_rates",
            Layer.STAGING,
            "The hand-kept rates, one row per line and currency.",
            ("rate_sheet_lines",),
            partial(rate_sheet.unpivot_rates, period=period),
        ),
        Model(
            "allocation_rates",
            Layer.STAGING,
            "The hand-kept daily rates by which pooled costs are shared out.",
            ("rate_sheet_lines",),
            partial(
                rate_sheet.mean_sheet_rates, currencies=holdings.FOREIGN_CURRENCIES
            ),
        ),
    ]


def _investment_models() -> list[Model]:
    staging_specs = {
        "home_positions": (("sgd_holdings",), holdings.home_positions),
        "foreign_positions": (("usd_holdings",), holdings.foreign_positions),
        "priced_positions": (("priced_holdings",), holdings.priced_positions),
        "lending_positions": (("lending_holdings",), holdings.lending_positions),
        "dual_positions": (
            ("dual_holdings", "allocation_rates"),
            holdings.dual_currency_positions,
        ),
    }
    return [
        *(
            Model(
                name,
                Layer.STAGING,
                f"The snapshots of {inputs[0]}, typed.",
                inputs,
                build,
            )
            for name, (inputs, build) in staging_specs.items()
        ),
        Model(
            "snapshots",
            Layer.STAGING,
            "The snapshots of all investments. Costs that a sheet doesn't record are null.",
            tuple(staging_specs),
            lambda *sheet_dfs: union_all(sheet_dfs),
        ),
        Model(
            "rejected_snapshots",
            Layer.QUARANTINE,
            "Investment snapshots that could not be read.",
            tuple(sheet.name for sheet in holdings.HOLDING_SHEETS),
            lambda *raw_dfs: holdings.rejected_snapshots(
                dict(zip(holdings.HOLDING_SHEETS, raw_dfs, strict=True))
            ),
        ),
        Model(
            "valued_positions",
            Layer.FACTS,
            "Every investment snapshot in SGD, with its price gain and currency gain.",
            ("snapshots", "sgd_daily_rates"),
            positions.valued_positions,
        ),
    ]


def _currency_models(currency: str, period: Period) -> list[Model]:
    prefix = currency.lower()
    dates = ReportingDates.daily(period)

    def build_position_movements(
        positions_df: DataFrame, daily_rates_df: DataFrame
    ) -> DataFrame:
        if currency != HOME_CURRENCY:
            positions_df = positions.restate_positions(
                positions_df, daily_rates_df, currency
            )
        return positions.position_movements(positions_df, currency)

    return [
        Model(
            f"{prefix}_daily_rates",
            Layer.FACTS,
            f"The rate of every other currency against {currency} on every day.",
            ("eur_quotes",),
            partial(rates.daily_rates, period=period, currency=currency),
            RATE_COLUMN_DESCRIPTIONS,
        ),
        Model(
            f"{prefix}_position_movements",
            Layer.FACTS,
            f"The changes in value and gains from one snapshot to the next, in {currency}.",
            ("valued_positions", f"{prefix}_daily_rates"),
            build_position_movements,
            rereads=("valued_positions",),
        ),
        Model(
            f"{prefix}_entries",
            Layer.STAGING,
            f"The ledger with each amount in {currency}.",
            ("ledger", f"{prefix}_daily_rates"),
            partial(transactions.translate_transactions, currency=currency),
        ),
        Model(
            f"{prefix}_transactions",
            Layer.MARTS,
            f"Every transaction in {currency}, with its category hierarchy.",
            (f"{prefix}_entries", "category_dimension"),
            partial(transactions.transaction_mart, currency=currency),
            searched_by=_HOUSEHOLD_DATE_KEYS,
        ),
        Model(
            f"{prefix}_cash_balances",
            Layer.MARTS,
            f"Every bank account's balance and currency gain on every day, in {currency}.",
            (f"{prefix}_entries", f"{prefix}_daily_rates"),
            partial(balances.cash_balances, currency=currency, dates=dates),
            partitions=_YEAR_PARTITIONING,
            searched_by=_HOUSEHOLD_DATE_KEYS,
            stretches=partial(balances.cash_stretches, currency=currency, dates=dates),
        ),
        Model(
            f"{prefix}_investment_balances",
            Layer.MARTS,
            f"Every position's value and cumulative gains on every day, in {currency}.",
            (f"{prefix}_position_movements",),
            partial(balances.investment_balances, currency=currency, dates=dates),
            partitions=_YEAR_PARTITIONING,
            searched_by=_HOUSEHOLD_DATE_KEYS,
            stretches=partial(
                balances.investment_stretches, currency=currency, dates=dates
            ),
        ),
        Model(
            f"{prefix}_consolidated_balances",
            Layer.MARTS,
            f"Cash, card and investment balances on every day, in {currency}.",
            (f"{prefix}_cash_balances", f"{prefix}_investment_balances"),
            partial(balances.consolidate_balances, currency=currency, dates=dates),
            partitions={"is_latest_date": "is_latest_date", **_YEAR_PARTITIONING},
            searched_by=_HOUSEHOLD_DATE_KEYS,
            stretches=partial(
                balances.consolidate_stretches, currency=currency, dates=dates
            ),
        ),
    ]
