"""Spending reports built from currency-translated, categorised transactions.

Sums are signed, so spending is negative and refunds offset it. Every report aggregates before it
shuffles, and its windows run over months or cost types, so a large household causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_label
from tallyhouse.functions.money import money_sum, round_to_cents, rounded_sum, to_cents
from tallyhouse.settings import Period

CATEGORY_CLASSES = ("Income", "Expense", "Investment", "Capital", "Transfer")


def monthly_spending(transactions: DataFrame) -> DataFrame:
    """Count and sum expenses by household, month and category group. Supports streaming input."""
    return _monthly_totals(_filter_expenses(transactions), "category2")


def spending_by_origin(transactions: DataFrame) -> DataFrame:
    """Compute monthly totals by category `origin`, class and group."""
    return _monthly_totals(transactions, "origin", "category3", "category2")


def spending_hierarchy(transactions: DataFrame) -> DataFrame:
    """Roll up each household's cash flows at `depth` 0 (all), 1 (class), 2 (group) and 3 (category).

    The subtotals are rolled up from the category totals, so each transaction is summed only once.
    """
    levels = ["category3", "category2", "category"]
    keys = ["household_id", *levels]
    depth = sum(1 - F.grouping(level) for level in levels)
    return (
        _subtotals(transactions, *keys)
        .groupingSets([keys[: i + 1] for i in range(len(keys))], *keys)
        .agg(depth.alias("depth"), *_subtotal_rollup_exprs())
        .select("household_id", "depth", *levels, "n_transactions", "total_sgd")
    )


def fixed_vs_variable_trend(transactions: DataFrame) -> DataFrame:
    """Compute each household's monthly and quarterly expense total and `share` per cost type."""
    expenses = _filter_expenses(transactions).dropna(
        subset=["local_date", "sgd_amount"]
    )
    month = F.trunc("local_date", "month").alias("month")
    period_keys = ["household_id", "grain", "period_start"]
    cents = to_cents("total_sgd")
    return (
        _subtotals(expenses, "household_id", month, "fixed_vs_variable")
        .withColumn("quarter", F.trunc("month", "quarter"))
        .selectExpr(
            "*", "stack(2, 'month', month, 'quarter', quarter) AS (grain, period_start)"
        )
        .repartition(*period_keys)
        .groupBy(*period_keys, "fixed_vs_variable")
        .agg(*_subtotal_rollup_exprs())
        .withColumn(
            "share",
            F.try_divide(cents, F.sum(cents).over(Window.partitionBy(*period_keys))),
        )
    )


def currency_breakdown(entries: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Count and sum entries by original currency.

    `entries` must have an amount column for each of `currencies`.
    """
    codes = [currency.lower() for currency in currencies]
    return entries.groupBy("household_id", "local_currency").agg(
        F.count("*").alias("n_transactions"),
        *(
            rounded_sum(f"{code}_amount").alias(f"{code}_total")
            for code in ("local", *codes)
        ),
        *(
            F.count_if(F.isnull(f"{code}_amount")).alias(f"n_without_{code}")
            for code in codes
        ),
    )


def spending_calendar(transactions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate expenses across all households for every day in the date dimension."""
    expenses = _filter_expenses(transactions).filter("sgd_amount IS NOT NULL")
    daily_totals = (
        _subtotals(expenses, "local_date", "household_id")
        .groupBy("local_date")
        .agg(F.count("*").alias("n_households"), *_subtotal_rollup_exprs())
    )
    measures = ["n_transactions", "n_households", "total_sgd"]
    gap_filled = calendar.join(daily_totals, "local_date", "left").fillna(0, measures)
    return gap_filled.select(*calendar.columns, *measures)


def spending_trend(transactions: DataFrame, period: Period) -> DataFrame:
    """Compute monthly expenses, their monthly and yearly changes, and a 12-month rolling average.

    Each household has a row for every month from its first expense to the end of the period.
    """
    monthly_totals = (
        _filter_expenses(transactions)
        .filter(_is_in_period(period) & F.isnotnull("sgd_amount"))
        .groupBy("household_id", F.trunc("local_date", "month").alias("spent_in"))
        .agg(rounded_sum("sgd_amount").alias("spent"))
    )
    household_window = Window.partitionBy("household_id")
    fill_end = F.add_months(
        F.lead("spent_in").over(household_window.orderBy("spent_in")), -1
    )
    gap_filled = (
        monthly_totals.withColumn(
            "until", F.coalesce(fill_end, F.lit(period.last_day.replace(day=1)))
        )
        .withColumn(
            "first_day", F.expr("explode(sequence(spent_in, until, INTERVAL 1 MONTH))")
        )
        .withColumn("total_sgd", F.expr("if(first_day = spent_in, spent, 0)"))
    )
    total = F.col("total_sgd")
    month_window = household_window.orderBy("first_day")
    window_12m = month_window.rowsBetween(-11, Window.currentRow)
    return gap_filled.select(
        "household_id",
        month_label("first_day").alias("month"),
        total,
        round_to_cents(total - F.lag(total, 1).over(month_window)).alias(
            "change_on_month"
        ),
        round_to_cents(total - F.lag(total, 12).over(month_window)).alias(
            "change_on_year"
        ),
        F.when(
            F.count("*").over(window_12m) == 12, F.avg(total).over(window_12m)
        ).alias("average_12_months"),
    )


def monthly_cash_flow(entries: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Compute each household's monthly savings rate and cash flow by category class, per currency.

    `entries` must have `category3` and an amount column for each of `currencies`.
    """
    unpivoted = entries.filter("local_date IS NOT NULL").unpivot(
        ids=["household_id", _month(), "category3"],
        values=[
            F.col(f"{currency.lower()}_amount").alias(currency)
            for currency in currencies
        ],
        variableColumnName="translated_currency",
        valueColumnName="amount",
    )
    amount = F.col("amount")
    class_col = F.col("category3")
    flows = {
        name.lower(): F.when(class_col == name, amount).otherwise(0)
        for name in CATEGORY_CLASSES
    }
    flows |= {
        "unclassified": F.when(class_col.isin(*CATEGORY_CLASSES), 0).otherwise(amount),
        "net_flow": amount,
    }
    return (
        unpivoted.filter(amount.isNotNull())
        .groupBy("household_id", "month", "translated_currency")
        .agg(*(rounded_sum(flow).alias(name) for name, flow in flows.items()))
        .withColumn(
            "savings_rate", F.expr("if(income > 0, (income + expense) / income, NULL)")
        )
    )


def yearly_spending(
    entries: DataFrame, rates: DataFrame, period: Period, currencies: Sequence[str]
) -> DataFrame:
    """Compute each household's yearly expenses in each of `currencies`, scanning the entries once.

    `rates` is the output of `rates_by_reporting_currency` for those currencies. Its size is bounded
    by the calendar, so it is safe to broadcast.
    """
    rate_lookup = F.broadcast(rates.withColumnRenamed("currency", "local_currency"))
    rate = F.expr("if(local_currency = reporting_currency, 1, exchange_rate)")
    return (
        _filter_expenses(entries)
        .filter(_is_in_period(period))
        .withColumn("reporting_currency", F.explode(F.lit(list(currencies))))
        .join(
            rate_lookup, ["reporting_currency", "local_date", "local_currency"], "left"
        )
        .withColumn("amount", F.try_divide("local_amount", rate))
        .groupBy(
            "household_id", F.year("local_date").alias("year"), "reporting_currency"
        )
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if(F.isnull("amount")).alias("n_untranslated"),
            rounded_sum("amount").alias("total"),
        )
    )


def spending_quantiles(
    transactions: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate payment amount quantiles per expense category, with rank error 1 / `accuracy`.

    Quantile sketches are merged, so even the largest category needs no single-partition sort.
    """
    quantile_array = F.lit(list(quantiles))
    amount = round_to_cents(-F.col("sgd_amount"))
    return (
        _filter_expenses(transactions)
        .filter("sgd_amount < 0")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_payments"),
            F.percentile_approx(amount, quantile_array, accuracy).alias("sizes"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(quantile_array, "sizes")).alias(
                "quantile", "size_sgd"
            ),
        )
        .select("category", "quantile", "n_payments", "size_sgd")
    )


def _filter_expenses(transactions: DataFrame) -> DataFrame:
    return transactions.filter("category3 = 'Expense'")


def _is_in_period(period: Period) -> Column:
    return F.col("local_date").between(period.start, period.last_day)


def _month() -> Column:
    return month_label("local_date").alias("month")


def _monthly_totals(transactions: DataFrame, *keys: str) -> DataFrame:
    return transactions.groupBy("household_id", _month(), *keys).agg(
        F.count("*").alias("n_transactions"),
        rounded_sum("sgd_amount").alias("total_sgd"),
    )


def _subtotals(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Pre-aggregate counts and unrounded sums for `_subtotal_rollup_exprs` to roll up."""
    return transactions.groupBy(*keys).agg(
        F.count("*").alias("_count"), money_sum("sgd_amount").alias("_sum")
    )


def _subtotal_rollup_exprs() -> list[Column]:
    return [
        F.sum("_count").alias("n_transactions"),
        rounded_sum("_sum").alias("total_sgd"),
    ]
