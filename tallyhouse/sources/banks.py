"""Statement layouts for the supported accounts. To support a new one, add it to `LAYOUTS`."""

from collections.abc import Iterable
from dataclasses import replace

from tallyhouse.sources.layouts import AmountRule, Layout, MirrorRule, SignConvention


def _cells(names: str) -> tuple[str, ...]:
    return tuple(names.split())


_ARVEL_CARD = Layout(
    name="b01",
    bank_source="arvel_points-cc",
    currency="EUR",
    cells=_cells(
        "datum beschreibung betrag weitere_details erscheint_auf_ihrer_abrechnung_als "
        "adresse stadt plz land betreff category"
    ),
    date_cell="datum",
    date_pattern="d/M/yyyy",
    amount=AmountRule("betrag", charges_positive=True, decimal_mark=","),
    description_cells=("beschreibung",),
)

_FERNWA_WALLET = Layout(
    name="b06",
    bank_source="fernwa-eur",
    currency="EUR",
    cells=_cells(
        "id date amount currency description payment_reference running_balance exchange_from "
        "exchange_to exchange_rate total_fees payer_name payee_name payee_account_number merchant "
        "card_last_four_digits card_holder_full_name attachment note exchange_to_amount category"
    ),
    date_cell="date",
    date_pattern="d-M-yyyy",
    amount=AmountRule("amount"),
    currency_cell="currency",
    balance_cell="running_balance",
)

_FERNWA_TRANSFERS = Layout(
    name="b09",
    bank_source="fernwa-hkd",
    currency="HKD",
    cells=_cells(
        "id status direction created_on finished_on source_fee_amount source_fee_currency "
        "target_fee_amount target_fee_currency source_name source_amount_after_fees "
        "source_currency target_name target_amount_after_fees target_currency exchange_rate "
        "reference batch created_by category"
    ),
    date_cell="created_on",
    date_pattern="yyyy-M-d H:m:s",
    amount=AmountRule(
        "target_amount_after_fees",
        SignConvention.BY_DIRECTION,
        direction_cell="direction",
    ),
    description_cells=("target_name",),
    currency_cell="target_currency",
)

_ORBIQ_WALLET = Layout(
    name="b12",
    bank_source="orbiq-eur",
    currency="EUR",
    cells=_cells(
        "type product started_date completed_date description amount fee currency state balance "
        "category"
    ),
    date_cell="started_date",
    date_pattern="d/M/yyyy H:m",
    amount=AmountRule("amount"),
    balance_cell="balance",
)

LAYOUTS = (
    _ARVEL_CARD,
    replace(_ARVEL_CARD, name="b02", bank_source="arvel_coral-cc"),
    Layout(
        name="b03",
        bank_source="sky&rail-cc",
        currency="EUR",
        cells=_cells(
            "authorised_on processed_on amount currency description payment_type status "
            "amount_in_foreign_currency foreign_currency exchange_rate category"
        ),
        date_cell="authorised_on",
        date_pattern="d.M.yyyy",
        amount=AmountRule("amount", decimal_mark=",", group_mark="."),
        trim_description=True,
        required_cell="processed_on",
    ),
    Layout(
        name="b04",
        bank_source="sky&rail-plus-cc",
        currency="EUR",
        cells=_cells(
            "voucher_date date_of_receipt reason_for_payment foreign_currency "
            "foreign_currency_amount exchange_rate payment_currency_amount payment_currency "
            "category"
        ),
        date_cell="voucher_date",
        date_pattern="M/d/yyyy",
        amount=AmountRule("payment_currency_amount", decimal_mark=","),
        description_cells=("reason_for_payment",),
        trim_description=True,
        required_cell="voucher_date",
    ),
    Layout(
        name="b05",
        bank_source="nubrik",
        currency="EUR",
        cells=_cells(
            "date payee account_number transaction_type payment_reference amount_eur "
            "amount_foreign_currency type_foreign_currency exchange_rate category"
        ),
        date_cell="date",
        date_pattern="d/M/yyyy",
        amount=AmountRule("amount_eur"),
        description_cells=("payment_reference", "payee", "account_number"),
        trim_description=True,
        mirror=MirrorRule(
            bank_source="sky&rail-plus-cc",
            category="Transfer",
            mentions=("Velmora Kartenbank", "XX00VELM0417", "9900417755"),
        ),
    ),
    _FERNWA_WALLET,
    Layout(
        name="b07",
        bank_source="halvic-fr",
        currency="EUR",
        cells=_cells("operation valeur description debit credit category og_amt_sgd"),
        date_cell="operation",
        date_pattern="d/M/yyyy",
        amount=AmountRule(
            "credit",
            SignConvention.BY_COLUMN,
            debit_cell="debit",
            debit_signed=True,
            decimal_mark=",",
            group_mark=" ",
            strict=True,
        ),
    ),
    replace(_FERNWA_WALLET, name="b08", bank_source="fernwa-gbp", currency="GBP"),
    _FERNWA_TRANSFERS,
    Layout(
        name="b10",
        bank_source="lumsan",
        currency="HKD",
        cells=_cells("date_ddmmyyyy details debit credit account_balance category"),
        date_cell="date_ddmmyyyy",
        date_pattern="d/M/yyyy",
        amount=AmountRule("credit", SignConvention.BY_COLUMN, debit_cell="debit"),
        description_cells=("details",),
        balance_cell="account_balance",
    ),
    Layout(
        name="b11",
        bank_source="orbiq-eur",
        currency="EUR",
        cells=_cells("completed_date description paid_out_eur paid_in_eur category2"),
        date_cell="completed_date",
        date_pattern="MMM d, yyyy",
        amount=AmountRule(
            "paid_in_eur",
            SignConvention.BY_COLUMN,
            debit_cell="paid_out_eur",
            strict=True,
        ),
        category_cell="category2",
    ),
    _ORBIQ_WALLET,
    replace(
        _ORBIQ_WALLET,
        name="b13",
        bank_source="orbiq-other",
        currency=None,
        currency_cell="currency",
    ),
    Layout(
        name="b14",
        bank_source="manual-sgd",
        currency="SGD",
        cells=_cells("yyyymm amount category remarks"),
        date_cell="yyyymm",
        date_pattern="yyyy-M",
        amount=AmountRule("amount"),
        description_cells=("remarks",),
    ),
    Layout(
        name="b15",
        bank_source="corvin-cc",
        currency="SGD",
        cells=_cells("transaction_date description amount category"),
        date_cell="transaction_date",
        date_pattern="d/M/yyyy",
        amount=AmountRule("amount"),
    ),
    Layout(
        name="b16",
        bank_source="dunmar",
        currency="SGD",
        cells=_cells(
            "transaction_date reference debit_amount credit_amount "
            "transaction_ref1 transaction_ref2 transaction_ref3 category"
        ),
        date_cell="transaction_date",
        date_pattern="d-MMM-yy",
        amount=AmountRule(
            "credit_amount", SignConvention.BY_COLUMN, debit_cell="debit_amount"
        ),
        description_cells=("transaction_ref1", "transaction_ref2", "transaction_ref3"),
    ),
    Layout(
        name="b17",
        bank_source="halvic-cc",
        currency="SGD",
        cells=_cells("date description amount category"),
        date_cell="date",
        date_pattern="d/M/yyyy",
        amount=AmountRule("amount"),
    ),
    Layout(
        name="b18",
        bank_source="ostrec",
        currency="SGD",
        cells=_cells("transaction_date description sgd category"),
        date_cell="transaction_date",
        date_pattern="d/M/yyyy",
        amount=AmountRule("sgd"),
    ),
    Layout(
        name="b19",
        bank_source="orbiq-sgd",
        currency="SGD",
        cells=_cells("completed_date description paid_out_sgd paid_in_sgd category2"),
        date_cell="completed_date",
        date_pattern="MMM d, yyyy",
        amount=AmountRule(
            "paid_in_sgd", SignConvention.BY_COLUMN, debit_cell="paid_out_sgd"
        ),
        category_cell="category2",
    ),
    replace(_ORBIQ_WALLET, name="b20", bank_source="orbiq-sgd", currency="SGD"),
    Layout(
        name="b21",
        bank_source="selwic-cc",
        currency="SGD",
        cells=_cells("date description sgd_amount category"),
        date_cell="date",
        date_pattern="d/M/yyyy",
        amount=AmountRule("sgd_amount", SignConvention.BY_SUFFIX, strict=True),
    ),
    Layout(
        name="b22",
        bank_source="umbrin",
        currency="SGD",
        cells=_cells(
            "transaction_date transaction_description withdrawal deposit available_balance category"
        ),
        date_cell="transaction_date",
        date_pattern="d-MMM-yy",
        amount=AmountRule("deposit", SignConvention.BY_COLUMN, debit_cell="withdrawal"),
        description_cells=("transaction_description",),
        balance_cell="available_balance",
    ),
    Layout(
        name="b23",
        bank_source="umbrin-cc",
        currency="SGD",
        cells=_cells(
            "transaction_date posting_date description foreign_currency_type "
            "transaction_amount_foreign local_currency_type transaction_amount_local category"
        ),
        date_cell="transaction_date",
        date_pattern="d-MMM-yy",
        amount=AmountRule("transaction_amount_local", charges_positive=True),
    ),
    replace(
        _FERNWA_WALLET,
        name="b24",
        bank_source="fernwa-sgd",
        currency="SGD",
        cells=_cells(
            "id date date_time amount currency description payment_reference running_balance "
            "exchange_from exchange_to exchange_rate total_fees payer_name payee_name "
            "payee_account_number merchant card_last_four_digits card_holder_full_name attachment "
            "note traded_asset_id_type traded_asset_id_value traded_units trade_side "
            "asset_base_currency_unit_price_amount asset_base_currency_unit_price_currency "
            "settlement_currency_unit_price_amount settlement_currency_unit_price_currency "
            "effective_trade_rate exchange_to_amount category"
        ),
        date_pattern="d/M/yyyy",
    ),
    replace(
        _FERNWA_TRANSFERS,
        name="b25",
        bank_source="fernwa-usd",
        currency="USD",
        cells=tuple(cell for cell in _FERNWA_TRANSFERS.cells if cell != "created_by"),
        amount=AmountRule(
            "source_amount_after_fees",
            SignConvention.BY_DIRECTION,
            direction_cell="direction",
        ),
        currency_cell="source_currency",
    ),
)

# Sheets that still receive data. They are validated and their missing categories are predicted.
ACTIVE_SHEETS = ("b02", "b04", "b05", "b16", "b22", "b23")


def get_layouts(names: Iterable[str]) -> tuple[Layout, ...]:
    """Look up layouts by name, ignoring duplicates. Raise `ValueError` for unknown names."""
    layouts_by_name = {layout.name: layout for layout in LAYOUTS}
    unique_names = dict.fromkeys(names)
    if unknown := [name for name in unique_names if name not in layouts_by_name]:
        raise ValueError(
            f"Unknown layouts {unknown}; the known ones are {', '.join(layouts_by_name)}."
        )
    return tuple(layouts_by_name[name] for name in unique_names)
