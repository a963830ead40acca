"""The main reports and their sort orders, computed from the marts of an existing warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.frames import union_all
from tallyhouse.operators.balances import INVESTMENT
from tallyhouse.reports import investments, spending, wealth


@dataclass(frozen=True)
class Report:
    """A report computed from a single mart.

    `order` lists the sort columns within a household; a leading `-` means descending.
    """

    mart: str
    answer: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]

    def sort_keys(self) -> list[Column]:
        """Return the sort expressions for a household's rows. Null sorts as the smallest value."""
        return [
            F.desc(name[1:]) if name.startswith("-") else F.asc(name)
            for name in self.order
        ]

    def lines(self, mart_df: DataFrame) -> DataFrame:
        """Compute the report and add `position`, a 1-based row number within each household."""
        window = Window.partitionBy("household_id").orderBy(*self.sort_keys())
        return self.answer(mart_df).withColumn(
            "position", F.row_number().over(window).cast("long")
        )


def _investment_summary(consolidated: DataFrame) -> DataFrame:
    closing_balances = consolidated.filter(
        F.col("is_latest_date") & (F.col("account_type") == INVESTMENT)
    )
    column_mapping = {
        "source_name": "investment_source",
        "sgd_balance": "sgd_market",
        "sgd_invm_gain_loss": "cumulative_sgd_invm_gain_loss",
        "sgd_fx_gain_loss": "cumulative_sgd_fx_gain_loss",
    }
    return investments.investment_summary(
        closing_balances.withColumnsRenamed(column_mapping)
    )


_TRANSACTIONS = "sgd_transactions"
_BALANCES = "sgd_consolidated_balances"

REPORTS = {
    "monthly_spending": Report(
        _TRANSACTIONS, spending.monthly_spending, ("-month", "-total_sgd", "category2")
    ),
    "spending_hierarchy": Report(
        _TRANSACTIONS,
        spending.spending_hierarchy,
        ("category3", "category2", "category", "depth"),
    ),
    "investment_summary": Report(_BALANCES, _investment_summary, ("source_name",)),
    "net_worth": Report(_BALANCES, wealth.net_worth, ("local_date",)),
    "asset_allocation": Report(
        _BALANCES, wealth.asset_allocation, ("local_date", "account_type")
    ),
}

# Projections that align three reports to a common schema for the union.
_OVERVIEW_PROJECTIONS = {
    "monthly_spending": (
        "month AS period",
        "category2 AS name",
        "total_sgd AS amount_sgd",
    ),
    "investment_summary": (
        "source_name AS name",
        "current_value_sgd AS amount_sgd",
        "investment_gain_loss",
        "fx_gain_loss",
    ),
    "net_worth": ("string(local_date) AS period", "total_net_worth_sgd AS amount_sgd"),
}


def build_overview(read_mart: Callable[[str], DataFrame]) -> DataFrame:
    """Union monthly spending, investments and net worth. `read_mart` loads a mart by name."""
    return union_all(
        REPORTS[name]
        .lines(read_mart(REPORTS[name].mart))
        .selectExpr(f"'{name}' AS report", "household_id", "position", *columns)
        for name, columns in _OVERVIEW_PROJECTIONS.items()
    )
