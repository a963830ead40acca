"""Descriptions of published columns, stored with the tables as column comments."""

from tallyhouse.settings import REPORTING_CURRENCIES

_COMMON_DESCRIPTIONS = {
    "account_type": "One of cash, credit-card and investment.",
    "bank_source": "The bank account or card. Names of cards end in cc.",
    "category": "The spending category, as typed by hand or predicted.",
    "category2": "The group that the category belongs to.",
    "category3": "The category's class: Expense, Income, Investment, Capital or Transfer.",
    "cells": "The cells of the raw row, as they were delivered.",
    "currency": "The currency that the rate is for.",
    "day_of_month": "The day of the month, from 1.",
    "day_of_week_iso": "1 on Monday to 7 on Sunday.",
    "day_of_year": "The day of the year, from 1.",
    "description": "What the statement says about the transaction.",
    "entry_id": "The ledger entry.",
    "exchange_rate": "Units of the reporting currency per unit of the local currency.",
    "file_id": "The statement export that the row was read from.",
    "fixed_vs_variable": "The category's cost type.",
    "hkd_base": "What the investment cost in HKD.",
    "hkd_base_in_sgd": "The HKD cost at the rate of the snapshot's day.",
    "household_id": "The household that owns the account or investment.",
    "investment_source": "The name of the investment.",
    "is_latest_date": "Whether the row belongs to the table's latest date.",
    "is_predicted": "Whether the category was filled in by the classifier.",
    "is_redeemed": "Whether the investment had been sold or paid back.",
    "iso_week_of_year": "The ISO 8601 week.",
    "layout": "The statement layout that gives the cells their meaning.",
    "line_no": "The line of the sheet, from 1.",
    "local_amount": "The amount in the local currency. Debits are negative.",
    "local_balance": "The balance in the local currency at the end of the day.",
    "local_currency": "The currency that the account or position is held in.",
    "local_currency_market": "The currency that the position is valued in.",
    "local_date": "The calendar day.",
    "local_market": "The market value in the position's currency.",
    "change_local_market": "The change in local market value since the previous snapshot.",
    "n_fields": "How many fields the CSV record had.",
    "reason": "Why the row was set aside.",
    "record_no": "The record's place among the export's data records, from 1.",
    "row_id": "The raw statement row. A mirrored repayment shares that of its source.",
    "sgd_base": "What the investment cost in SGD.",
    "sheet": "The input table that the snapshot comes from.",
    "snapshot_id": "The snapshot within its sheet.",
    "source_name": "The name of the account or investment.",
    "translated_amount": "The amount in the translated currency at the day's rate.",
    "translated_currency": "The reporting currency of this copy of the transaction.",
    "usd_base": "What the investment cost in USD.",
    "usd_base_in_sgd": "The USD cost at the rate of the snapshot's day.",
}

# Columns that exist once per reporting currency. The placeholder is the currency code.
_CURRENCY_DESCRIPTION_TEMPLATES = {
    "{}": "Always 1: the amount of {} that the rate buys.",
    "{}_amount": "The local amount or balance in {} at the day's rate.",
    "{}_balance": "The balance in {}.",
    "{}_currency": "Always {}.",
    "{}_currency_market": "Always {}.",
    "{}_fx_gain_loss": "The gain in {} that is due to exchange rates.",
    "{}_invm_gain_loss": "The gain in {} that is due to prices.",
    "{}_market": "The market value in {} at the rate of the snapshot's day.",
    "{}_spot_rate": "An amount: the balance in {}, with each entry at the rate of its own day.",
    "change_{}_fx_gain_loss": "The change in currency gain, in {}, since the previous snapshot.",
    "change_{}_invm_gain_loss": "The change in price gain, in {}, since the previous snapshot.",
    "change_{}_market": "The change in market value, in {}, since the previous snapshot.",
    "cumulative_{}_fx_gain_loss": "The currency gain in {} so far. A redemption freezes it.",
    "cumulative_{}_invm_gain_loss": "The price gain in {} so far. A redemption freezes it.",
}

COLUMN_DESCRIPTIONS = _COMMON_DESCRIPTIONS | {
    name.format(currency.lower()): template.format(currency)
    for currency in REPORTING_CURRENCIES
    for name, template in _CURRENCY_DESCRIPTION_TEMPLATES.items()
}

# Rate tables quote the inverse of the exchange rate used in the marts.
RATE_COLUMN_DESCRIPTIONS = COLUMN_DESCRIPTIONS | {
    "exchange_rate": "Units of the currency per unit of the reporting currency; null in long gaps."
}
