"""Normalise raw statement rows of any layout into a single ledger of signed transactions.

The ledger uses only narrow transformations, so it is built in one scan without a shuffle, and the
same functions work for batch and streaming.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import amounts
from tallyhouse.functions.columns import all_of, case_when
from tallyhouse.functions.frames import with_columns_once
from tallyhouse.functions.money import normalise_negative_zero
from tallyhouse.functions.text import (
    ascii_upper,
    is_unreadable,
    parse_number,
    trim_whitespace,
)
from tallyhouse.operators.cells import normalise_dates, get_layout_setting
from tallyhouse.operators.outcomes import (
    BAD_AMOUNT,
    BAD_DATE,
    BOOKED,
    FILTERED,
    UNKNOWN_LAYOUT,
    has_outcome,
    is_rejected,
)
from tallyhouse.sources.banks import LAYOUTS
from tallyhouse.sources.layouts import Layout, SignConvention

ROW_IDS = ("row_id", "household_id")

_ENTRY_COLUMNS = (
    "bank_source",
    "local_date",
    "local_currency",
    "local_amount",
    "category",
    "description",
)

_RULE_TYPE = """STRUCT<
    bank_source: STRING, currency: STRING, currency_at: INT, required_at: INT, category_at: INT,
    description_at: ARRAY<INT>, trim_description: BOOLEAN, sign: STRING, amount_at: INT,
    debit_at: INT, direction_at: INT, charges_positive: BOOLEAN, debit_signed: BOOLEAN,
    decimal_mark: STRING, group_mark: STRING, strict: BOOLEAN
>"""


def normalise_statements(
    rows: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse raw rows (`layout`, `cells`) according to their layouts, without dropping any.

    Adds `bank_source`, `local_date`, `local_currency`, `local_amount`, `category`, `description`,
    `outcome` and `mirrored_to` (the card account that receives an offsetting entry, if any).
    """
    return (
        normalise_dates(rows, layouts)
        .withColumn("_rule", get_layout_setting(layouts, _layout_to_rule, _RULE_TYPE))
        .transform(_parse_amounts)
        .withColumns(
            {
                "category": _cell_for_role("category"),
                "description": _description(layouts),
            }
        )
        .select(
            *rows.columns,
            "_rule.bank_source",
            "local_date",
            F.coalesce("_rule.currency", _cell_for_role("currency")).alias(
                "local_currency"
            ),
            _signed_amount().alias("local_amount"),
            "category",
            "description",
            _outcome().alias("outcome"),
            _mirror_target_account(layouts).alias("mirrored_to"),
        )
    )


def booked_entries(normalised: DataFrame, ids: Sequence[str] = ROW_IDS) -> DataFrame:
    """Return booked statement rows as ledger entries, with the `ids` columns first."""
    return normalised.filter(has_outcome(BOOKED)).select(*ids, *_ENTRY_COLUMNS)


def mirror_transfers(normalised: DataFrame, ids: Sequence[str] = ROW_IDS) -> DataFrame:
    """Derive card repayments from transfers out of the cards' funding accounts."""
    return booked_entries(
        _apply_mirroring(normalised.filter("mirrored_to IS NOT NULL"), F.lit(True)), ids
    )


def ledger_entries(normalised: DataFrame, ids: Sequence[str] = ROW_IDS) -> DataFrame:
    """Return booked entries and mirrored repayments in a single pass over the rows."""
    mirror_flag = F.expr(
        "explode(if(mirrored_to IS NULL, array(false), array(false, true)))"
    )
    return booked_entries(
        _apply_mirroring(
            normalised.withColumn("_mirror", mirror_flag), F.col("_mirror")
        ),
        ids,
    )


def rejected_rows(normalised: DataFrame, ids: Sequence[str] = ROW_IDS) -> DataFrame:
    """Return rejected rows with their cells and rejection `reason`."""
    return normalised.filter(is_rejected()).selectExpr(
        *ids, "layout", "cells", "outcome AS reason"
    )


def without_spare_cells(normalised: DataFrame) -> DataFrame:
    """Null out `cells` to save storage, except on rejected rows, which still need them."""
    return normalised.withColumn("cells", F.when(is_rejected(), F.col("cells")))


def build_load_audit(normalised: DataFrame) -> DataFrame:
    """Count raw rows by outcome for each household and layout."""
    is_booked = has_outcome(BOOKED)
    return normalised.groupBy("household_id", "layout").agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_outcome(FILTERED)).alias("n_filtered"),
        F.count_if(has_outcome(BAD_DATE)).alias("n_bad_date"),
        F.count_if(has_outcome(BAD_AMOUNT)).alias("n_bad_amount"),
        F.count_if(is_booked).alias("n_booked"),
        F.count_if(is_booked & F.isnull("local_date")).alias("n_null_date"),
        F.count_if(is_booked & F.isnull("local_amount")).alias("n_null_amount"),
        F.count_if(is_booked & F.isnotnull("mirrored_to")).alias("n_mirrored"),
    )


def _layout_to_rule(layout: Layout) -> dict:
    """Convert a layout to the fields of the per-row `_rule` struct, resolving cells to indexes."""
    amount_spec = layout.amount
    return {
        "bank_source": layout.bank_source,
        "currency": layout.currency,
        "currency_at": layout.position(layout.currency_cell),
        "required_at": layout.position(layout.required_cell),
        "category_at": layout.position(layout.category_cell),
        "description_at": [layout.position(cell) for cell in layout.description_cells],
        "trim_description": layout.trim_description,
        "sign": amount_spec.sign,
        "amount_at": layout.position(amount_spec.cell),
        "debit_at": layout.position(amount_spec.debit_cell),
        "direction_at": layout.position(amount_spec.direction_cell),
        "charges_positive": amount_spec.charges_positive,
        "debit_signed": amount_spec.debit_signed,
        "decimal_mark": amount_spec.decimal_mark,
        "group_mark": amount_spec.group_mark,
        "strict": amount_spec.strict,
    }


def _cell_for_role(role: str) -> Column:
    """Return the cell mapped to `role` in the row's layout, or null if there is none."""
    return F.get("cells", f"_rule.{role}_at")


def _has_sign_convention(convention: SignConvention) -> Column:
    return F.col("_rule.sign") == convention.value


def _parse_amounts(rows: DataFrame) -> DataFrame:
    """Parse the amount cells into `_amount` and `_debit`, keeping their text and the `_sign`.

    The sign is 1 or -1, or null if a required debit/credit indicator is missing.
    """
    has_suffix = _has_sign_convention(SignConvention.BY_SUFFIX)
    sign = (
        F.when(has_suffix, amounts.suffix_sign(_cell_for_role("amount")))
        .when(
            _has_sign_convention(SignConvention.BY_DIRECTION),
            amounts.direction_sign(_cell_for_role("direction")),
        )
        .when(F.col("_rule.charges_positive"), -1.0)
        .otherwise(1.0)
    )
    separators = F.col("_rule.decimal_mark"), F.col("_rule.group_mark")
    amount_text = F.when(
        ~has_suffix,
        amounts.normalise_decimal_notation(_cell_for_role("amount"), *separators),
    ).when(F.isnotnull("_sign"), amounts.extract_numeric_text(_cell_for_role("amount")))
    debit_text = amounts.normalise_decimal_notation(
        _cell_for_role("debit"), *separators
    )
    with_amount_text = rows.withColumn("_sign", sign).withColumns(
        {"_amount_text": amount_text, "_debit_text": debit_text}
    )
    return with_columns_once(
        with_amount_text,
        {
            "_amount": parse_number("_amount_text"),
            "_debit": parse_number("_debit_text"),
        },
    )


def _signed_amount() -> Column:
    amount = F.col("_amount")
    net_amount = amounts.net_debit_credit(
        amount, F.col("_debit"), F.col("_rule.debit_signed")
    )
    base_amount = F.when(
        _has_sign_convention(SignConvention.BY_COLUMN), net_amount
    ).otherwise(amount)
    return normalise_negative_zero(F.col("_sign") * base_amount)


def _description(layouts: Sequence[Layout]) -> Column:
    """Use a single description cell as is, or join several with spaces, treating nulls as empty."""
    max_parts = max(len(layout.description_cells) for layout in layouts)
    parts = [
        F.get("cells", F.get("_rule.description_at", index))
        for index in range(max_parts)
    ]
    n_parts = F.size("_rule.description_at")
    joined = F.array_join(F.slice(F.array(*parts), 1, n_parts), " ", "")
    text = F.when(n_parts == 1, parts[0]).otherwise(joined)
    return F.when(F.col("_rule.trim_description"), trim_whitespace(text)).otherwise(
        text
    )


def _outcome() -> Column:
    """Determine the row's outcome. Filters run first, so filtered rows are never rejected."""
    is_unprocessed = F.isnotnull("_rule.required_at") & F.isnull(
        _cell_for_role("required")
    )
    currency = ascii_upper(F.coalesce(_cell_for_role("currency"), F.lit("")))
    is_other_currency = F.isnotnull("_rule.currency_at") & (
        F.col("_rule.currency") != currency
    )
    has_invalid_amount = is_unreadable("_amount_text", "_amount") | is_unreadable(
        "_debit_text", "_debit"
    )
    return (
        F.when(F.isnull("_rule"), UNKNOWN_LAYOUT)
        .when(is_unprocessed | is_other_currency, FILTERED)
        .when(is_unreadable("date_text", "local_date"), BAD_DATE)
        .when(F.col("_rule.strict") & has_invalid_amount, BAD_AMOUNT)
        .otherwise(BOOKED)
    )


def _mirror_target_account(layouts: Sequence[Layout]) -> Column:
    """Return the card account that receives the row's offsetting entry, or null."""
    cases = []
    for layout in layouts:
        if mirror := layout.mirror:
            conditions = [
                F.col("layout") == layout.name,
                F.col("category") == mirror.category,
                *(F.col("description").contains(text) for text in mirror.mentions),
            ]
            cases.append((all_of(conditions), mirror.bank_source))
    return case_when(cases) if cases else F.lit(None).cast("string")


def _apply_mirroring(normalised: DataFrame, is_mirror: Column) -> DataFrame:
    """Reassign rows matching `is_mirror` to their card account and negate their amount."""
    amount = F.col("local_amount")
    return normalised.withColumns(
        {
            "bank_source": F.when(is_mirror, F.col("mirrored_to")).otherwise(
                F.col("bank_source")
            ),
            "local_amount": F.when(
                is_mirror, normalise_negative_zero(-amount)
            ).otherwise(amount),
        }
    )
