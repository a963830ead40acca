"""Bank statement layouts: cell definitions and amount formats."""

from dataclasses import dataclass
from enum import StrEnum


class SignConvention(StrEnum):
    """How a statement distinguishes credits from debits."""

    IN_AMOUNT = "in_amount"
    BY_COLUMN = "by_column"
    BY_DIRECTION = "by_direction"
    BY_SUFFIX = "by_suffix"


@dataclass(frozen=True)
class AmountRule:
    """Rule for parsing a row's cells into a signed amount, with debits negative.

    Attributes:
        cell: The amount cell, or the credit cell if credits and debits have separate columns.
        sign: How the payment direction is encoded.
        debit_cell: The debit cell, for `SignConvention.BY_COLUMN`.
        direction_cell: The cell containing `in` or `out`, for `SignConvention.BY_DIRECTION`.
        charges_positive: Whether to flip the sign because a card lists charges as positive.
        debit_signed: Whether the debit column already includes a minus sign.
        decimal_mark: The decimal separator.
        group_mark: The thousands separator, if the bank uses one.
        strict: Whether an unparseable cell rejects the row instead of being treated as missing.
    """

    cell: str
    sign: SignConvention = SignConvention.IN_AMOUNT
    debit_cell: str | None = None
    direction_cell: str | None = None
    charges_positive: bool = False
    debit_signed: bool = False
    decimal_mark: str = "."
    group_mark: str = ""
    strict: bool = False


@dataclass(frozen=True)
class MirrorRule:
    """Rule for matching card repayments that appear only on the funding account's statement.

    Attributes:
        bank_source: The card that receives the offsetting entry.
        category: The category of a repayment in the funding account.
        mentions: Substrings that must all occur in the description of a repayment.
    """

    bank_source: str
    category: str
    mentions: tuple[str, ...]


@dataclass(frozen=True)
class Layout:
    """A statement format for a single account.

    Attributes:
        name: The value of the `layout` column in raw rows.
        bank_source: The account that the rows are posted to. Card names end in `cc`.
        currency: The account's currency, or None if it is specified per row.
        cells: The cell names, in sheet order.
        date_cell: The cell with the booking date.
        date_pattern: The date format. Dates without a day resolve to the last day of the month.
        amount: The rule for parsing the amount.
        description_cells: The cells concatenated with spaces to form the description.
        trim_description: Whether to strip leading and trailing whitespace from the description.
        category_cell: The cell with the manually entered category.
        currency_cell: The cell with the row's currency. If the account also has a currency,
            rows in other currencies belong to another wallet and are filtered out.
        required_cell: A cell that is empty until the bank has processed the row.
        balance_cell: The cell with the running balance reported by the bank.
        mirror: The rule for repayments that must also be posted to a card.
    """

    name: str
    bank_source: str
    currency: str | None
    cells: tuple[str, ...]
    date_cell: str
    date_pattern: str
    amount: AmountRule
    description_cells: tuple[str, ...] = ("description",)
    trim_description: bool = False
    category_cell: str = "category"
    currency_cell: str | None = None
    required_cell: str | None = None
    balance_cell: str | None = None
    mirror: MirrorRule | None = None

    def position(self, cell: str | None) -> int | None:
        """Return the zero-based index of `cell`, or None if `cell` is None."""
        if cell is None:
            return None
        if cell not in self.cells:
            raise ValueError(f"Layout {self.name} has no cell {cell!r}.")
        return self.cells.index(cell)
