"""Parse the manually maintained wide-format sheet of daily rates, in SGD per currency unit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.frames import with_columns_once
from tallyhouse.functions.text import is_unreadable, parse_number
from tallyhouse.operators.cells import pad_or_truncate
from tallyhouse.operators.outcomes import (
    BAD_AMOUNT,
    BAD_DATE,
    BOOKED,
    has_outcome,
    is_rejected,
)
from tallyhouse.settings import Period

# Data starts below two header lines, right of the calculation columns: the date, then these rates.
HEADER_LINES = 2
DATE_COLUMN = 24
SHEET_CURRENCIES = ("HKD", "USD", "EUR", "MYR", "HUF", "CHF", "GBP")
DATE_PATTERN = "d/M/yyyy"


def extract_sheet_range(
    sheet: DataFrame, header_lines: int, first_column: int, width: int
) -> DataFrame:
    """Extract `width` columns of a sheet (`line_no`, `cells`) from the 1-based `first_column`."""
    range_cells = pad_or_truncate(F.slice("cells", first_column, width), width)
    return sheet.filter(F.col("line_no") > header_lines).select(
        "line_no", range_cells.alias("cells")
    )


def parse_rate_lines(sheet: DataFrame) -> DataFrame:
    """Parse each line into `local_date`, `rates` (in sheet order) and `outcome`.

    A line is rejected if any of its cells fails to parse.
    """
    date_cell = F.get("cells", 0)
    rate_cells = F.slice("cells", 2, len(SHEET_CURRENCIES))
    parsed = with_columns_once(
        extract_sheet_range(
            sheet, HEADER_LINES, DATE_COLUMN, 1 + len(SHEET_CURRENCIES)
        ),
        {
            "local_date": parse_date(date_cell, DATE_PATTERN),
            "rates": F.transform(rate_cells, parse_number),
        },
    )
    outcome = (
        F.when(is_unreadable(date_cell, "local_date"), BAD_DATE)
        .when(
            F.array_contains(F.zip_with(rate_cells, "rates", is_unreadable), True),
            BAD_AMOUNT,
        )
        .otherwise(BOOKED)
    )
    return parsed.withColumn("outcome", outcome)


def rejected_rate_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their cells and rejection `reason`."""
    return lines.filter(is_rejected()).selectExpr(
        "line_no", "cells", "outcome AS reason"
    )


def unpivot_rates(lines: DataFrame, period: Period) -> DataFrame:
    """Unpivot to one row per line and currency, in units per SGD.

    Rates for the period's last day are also carried forward to the as-of date.
    """
    rates_by_currency = F.map_from_arrays(F.lit([*SHEET_CURRENCIES]), "rates")
    day = F.col("local_date")
    effective_dates = F.when(
        day == period.last_day, F.array(day, F.lit(period.as_of))
    ).otherwise(F.array(day))
    return (
        lines.filter(has_outcome(BOOKED))
        .select(
            "line_no",
            "local_date",
            F.explode(rates_by_currency).alias("currency", "sgd_per_unit"),
        )
        .filter("sgd_per_unit != 0")
        .select(
            "line_no",
            F.explode(effective_dates).alias("local_date"),
            F.lit(1).cast("bigint").alias("sgd"),
            F.try_divide(F.lit(1.0), "sgd_per_unit").alias("exchange_rate"),
            "currency",
        )
    )


def mean_sheet_rates(lines: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Average `sgd_per_<currency>` to one row per date to prevent join fan-out."""
    mean_rates = (
        F.avg(F.get("rates", SHEET_CURRENCIES.index(code))).alias(
            f"sgd_per_{code.lower()}"
        )
        for code in currencies
    )
    return lines.filter(has_outcome(BOOKED)).groupBy("local_date").agg(*mean_rates)
