"""Statement and ledger audits for nulls, duplicates, parse errors and balance mismatches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import union_all
from tallyhouse.functions.money import zero_if_null, round_to_cents
from tallyhouse.functions.text import normalise_text, is_unreadable, parse_number
from tallyhouse.operators.cells import (
    category_cell,
    cell,
    has_layout,
    get_layout_setting,
)
from tallyhouse.operators.ordered import LastBefore, SumBefore, with_lookback_columns
from tallyhouse.operators.outcomes import BOOKED, has_outcome
from tallyhouse.operators.statements import normalise_statements
from tallyhouse.quality.checks import check_not_null, check_unique
from tallyhouse.sources.banks import ACTIVE_SHEETS, LAYOUTS, get_layouts
from tallyhouse.sources.layouts import Layout, SignConvention
from tallyhouse.sources.scratch import materialise_to_scratch


def find_missing_values(
    raw_df: DataFrame, entries_df: DataFrame, valued_df: DataFrame
) -> DataFrame:
    """Return one row for each missing category, amount or converted amount in a record.

    `raw_df` holds raw statement rows, `entries_df` ledger entries with their SGD and EUR amounts,
    and `valued_df` valued snapshots.
    """

    def find_nulls(
        df: DataFrame, source: Column, id_column: str, *columns: str
    ) -> DataFrame:
        record_key = [source.alias("source"), F.col(id_column).alias("record_id")]
        return check_not_null(df, columns).select(
            *record_key, "column_name", "household_id"
        )

    layouts = get_layouts(ACTIVE_SHEETS)
    active_df = raw_df.filter(has_layout(layouts)).withColumn(
        "category", category_cell(layouts)
    )
    amount_columns = ("local_amount", "sgd_amount", "eur_amount")
    return union_all(
        [
            find_nulls(active_df, F.lit("statement_rows"), "row_id", "category"),
            find_nulls(
                entries_df, F.lit("ledger_entries"), "entry_id", *amount_columns
            ),
            find_nulls(
                valued_df, F.col("sheet"), "snapshot_id", "sgd_market"
            ).distinct(),
        ]
    )


def find_duplicate_keys(
    categories: DataFrame, quotes: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the duplicate keys in categories, quotes and investment snapshots."""
    snapshot_key = [
        "household_id",
        "local_date",
        "local_currency_market",
        "investment_source",
    ]
    unique_keys = {
        "category": (categories, ["category"]),
        "quote": (quotes, ["quote_date", "target_currency"]),
        "snapshot": (snapshots, snapshot_key),
    }
    return union_all(
        check_unique(df, key).select(
            F.lit(kind).alias("key_kind"),
            F.concat_ws("|", *key).alias("key_value"),
            "n_records",
        )
        for kind, (df, key) in unique_keys.items()
    )


def silent_zero_amounts(
    df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return unparseable debit and credit cells booked as zero, which null checks would miss."""

    def is_lenient(layout: Layout) -> bool:
        return (
            layout.amount.sign is SignConvention.BY_COLUMN and not layout.amount.strict
        )

    def get_amount_positions(layout: Layout) -> dict[str, int]:
        names = (layout.amount.debit_cell, layout.amount.cell)
        return {name: layout.position(name) for name in names}

    lenient_layouts = list(filter(is_lenient, layouts))
    amount_positions = get_layout_setting(
        lenient_layouts, get_amount_positions, "MAP<STRING, INT>"
    )
    return (
        _booked_rows(df, lenient_layouts)
        .select("*", F.explode(amount_positions).alias("cell_name", "position"))
        .withColumn("actual_value", F.get("cells", "position"))
        .filter(is_unreadable("actual_value", parse_number("actual_value")))
        .select(
            "row_id",
            "cell_name",
            "household_id",
            "bank_source",
            "local_date",
            "actual_value",
            F.col("local_amount").alias("booked_amount"),
        )
    )


def duplicate_transactions(entries_df: DataFrame) -> DataFrame:
    """Return groups of suspected duplicate entries and the excess they add to the balance."""
    transaction_key = [
        "household_id",
        "bank_source",
        "local_date",
        "local_currency",
        "local_amount",
    ]
    excess_amount = round_to_cents(F.col("local_amount") * (F.col("n_entries") - 1))
    return (
        entries_df.filter("local_date IS NOT NULL AND local_amount IS NOT NULL")
        .groupBy(*transaction_key, normalise_text("description").alias("description"))
        .agg(
            F.min("entry_id").alias("first_entry_id"),
            F.count("*").alias("n_entries"),
            F.count_distinct("loaded_at").alias("n_loads"),
        )
        .filter("n_entries > 1")
        .select(
            "first_entry_id", *transaction_key, "description", "n_entries", "n_loads"
        )
        .withColumn("excess_amount", excess_amount)
    )


def reconcile_stated_balances(
    df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return stated balances that differ from the previous one plus the net change since then.

    The net change is the difference between two running totals. These use decimals, so the
    difference is exact regardless of statement length. Amounts that overflow the decimal type are
    summed separately as doubles, so they are still included.
    """
    balance_layouts = [layout for layout in layouts if layout.balance_cell]
    statement_key = ["household_id", "layout", "local_currency"]
    amount = zero_if_null("local_amount").try_cast("decimal(27, 9)")
    lines_df = _booked_rows(df, balance_layouts).select(
        "row_id",
        *statement_key,
        parse_number(cell(balance_layouts, lambda x: x.balance_cell)).alias(
            "stated_balance"
        ),
        zero_if_null(amount).alias("amount"),
        F.when(amount.isNull(), F.col("local_amount")).otherwise(0.0).alias("huge"),
    )
    stated_balance = F.col("stated_balance")
    total = zero_if_null("earlier_total") + F.col("amount")
    overflow_total = zero_if_null("earlier_huge") + F.col("huge")
    totals = F.struct(
        "row_id", stated_balance, total.alias("total"), overflow_total.alias("huge")
    )
    totals_at_balance = F.when(stated_balance.isNotNull(), totals)
    lookback_df = with_lookback_columns(
        materialise_to_scratch(lines_df, "statement-lines"),
        statement_key,
        ["row_id"],
        earlier_total=SumBefore("amount"),
        earlier_huge=SumBefore("huge"),
        previous=LastBefore(totals_at_balance),
    )
    net_change = (total - F.col("previous.total")) + (
        overflow_total - F.col("previous.huge")
    )
    expected_balance = F.col("previous.stated_balance") + net_change
    return (
        lookback_df.filter("stated_balance IS NOT NULL AND previous IS NOT NULL")
        .select(
            "row_id",
            *statement_key,
            F.col("previous.row_id").alias("previous_row_id"),
            stated_balance,
            round_to_cents(expected_balance).alias("expected_balance"),
        )
        .withColumn(
            "difference", round_to_cents(stated_balance - F.col("expected_balance"))
        )
        .filter("difference != 0")
    )


def _booked_rows(df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    return normalise_statements(df.filter(has_layout(layouts)), layouts).filter(
        has_outcome(BOOKED)
    )
