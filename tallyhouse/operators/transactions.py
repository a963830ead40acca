"""Convert ledger entries to a reporting currency and enrich them with the category hierarchy."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import union_all
from tallyhouse.operators.dimensions import CATEGORY_HIERARCHY
from tallyhouse.operators.rates import with_rate

# A ledger has a subset of these ID columns, depending on the source of its entries.
_ID_COLUMNS = ("entry_id", "row_id", "file_id", "record_no", "household_id")
_BOOKING_COLUMNS = ("bank_source", "local_date", "local_currency", "local_amount")
_LABEL_COLUMNS = ("category", *CATEGORY_HIERARCHY, "description")


def translate_transactions(
    ledger: DataFrame, rates: DataFrame, currency: str
) -> DataFrame:
    """Add `<currency>_amount` and the `exchange_rate` per local unit on each entry's date.

    Both are unrounded, and null where there is no usable rate. No entries are dropped.
    """
    translated = {
        "exchange_rate": F.try_divide(F.lit(1.0), "_rate"),
        f"{currency.lower()}_amount": F.try_divide("local_amount", "_rate"),
    }
    return with_rate(ledger, rates, currency).withColumns(translated).drop("_rate")


def convert_to_currencies(
    ledger: DataFrame, rates: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `<currency>_amount` for each currency's rate table, in one pass over the ledger."""
    for currency, rate_table in rates.items():
        ledger = translate_transactions(ledger, rate_table, currency).drop(
            "exchange_rate"
        )
    return ledger


def enrich_categories(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category's group, class and cost type; they are null for an unknown category.

    The manually maintained category list is unbounded, so there is no broadcast hint. Spark
    chooses the join strategy from its measured size.
    """
    return entries.join(categories, "category", "left")


def transaction_mart(
    translated: DataFrame, categories: DataFrame, currency: str
) -> DataFrame:
    """Return translated entries with their category hierarchy, in the published column order."""
    code = currency.lower()
    return enrich_categories(translated, categories).select(
        *_ids(translated),
        *_BOOKING_COLUMNS,
        F.lit(currency).alias(f"{code}_currency"),
        *_LABEL_COLUMNS,
        "exchange_rate",
        f"{code}_amount",
    )


def stack_reporting_currencies(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the marts into one row per transaction and reporting currency.

    Always filter or group by `translated_currency` to avoid double counting.
    """
    return union_all(
        mart.select(
            *_ids(mart),
            *_BOOKING_COLUMNS,
            *_LABEL_COLUMNS,
            F.lit(currency).alias("translated_currency"),
            F.col(f"{currency.lower()}_amount").alias("translated_amount"),
        )
        for currency, mart in marts.items()
    )


def _ids(entries: DataFrame) -> list[str]:
    return [name for name in entries.columns if name in _ID_COLUMNS]
