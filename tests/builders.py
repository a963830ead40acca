"""Builders for small input tables. All test names, amounts and descriptions are synthetic."""

import itertools
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.settings import Period
from tallyhouse.sources.banks import get_layouts
from tallyhouse.sources.inputs import SCHEMAS, Inputs

# Cell values for a card repayment transfer.
REPAYMENT = {
    "payee": "Velmora Kartenbank",
    "account_number": "XX00VELM0417",
    "payment_reference": "9900417755",
    "amount_eur": "-300",
    "category": "Transfer",
}

_ids = itertools.count(1_000_000)


def january(day: int) -> date:
    return date(2024, 1, day)


TWO_WEEK_PERIOD = Period(as_of=january(15), start=january(1))


def _make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    defaults = {
        "household_id": 1,
        "loaded_at": datetime(2024, 1, 1),
        "edited_at": datetime(2024, 1, 1),
    }
    id_columns = [
        column for column in schema.names[:1] if column.endswith(("_id", "_no"))
    ]
    records = [defaults | dict.fromkeys(id_columns, next(_ids)) | row for row in rows]
    return pa.Table.from_pylist(records, schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build an input table DataFrame, with defaults for missing IDs, household and timestamps."""
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_input_rows(
    warehouse: Warehouse, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append `rows` to one of the warehouse's input tables as a new Parquet file."""
    folder = Path(warehouse.inputs.path(table_name))
    folder.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else _make_arrow_table(table_name, rows)
    # Write, then rename, so a running stream never sees a partial file.
    pq.write_table(table, folder / "_draft")
    (folder / "_draft").rename(folder / f"{uuid.uuid4().hex}.parquet")


def make_warehouse(
    spark: SparkSession,
    folder: Path,
    period: Period = TWO_WEEK_PERIOD,
    **tables: Iterable[Mapping],
) -> Warehouse:
    """Build a warehouse from the given input tables. All other input tables are empty."""
    warehouse = Warehouse(
        Inputs(spark, str(folder / "inputs")), period, str(folder / "warehouse")
    )
    for table_name in SCHEMAS:
        append_input_rows(warehouse, table_name, tables.get(table_name, []))
    return warehouse


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return a new warehouse instance over the same storage, simulating a later run."""
    return Warehouse(warehouse.inputs, warehouse.period, warehouse.folder)


def statement(layout: str, row_id: int | None = None, **cells: str | None) -> dict:
    """Build a raw statement row from named cell values."""
    (layout_spec,) = get_layouts([layout])
    assert set(cells) <= set(layout_spec.cells)
    ordered_cells = [cells.get(name) for name in layout_spec.cells]
    return {"row_id": row_id or next(_ids), "layout": layout, "cells": ordered_cells}


def make_entry(
    day: date | None, amount: float | None, currency: str | None = "SGD", **overrides
) -> dict:
    """Build a ledger entry."""
    fields = {"local_date": day, "local_amount": amount, "local_currency": currency}
    return {"bank_source": "main", **fields, **overrides}


def quotes(day: date, **eur_rates: float | None) -> list[dict]:
    """Build one day's FX quotes from rates in currency units per euro."""
    return [
        {"quote_date": day, "target_currency": c, "amount": r}
        for c, r in eur_rates.items()
    ]


def simulate_interruption(*_args: object, **_kwargs: object) -> None:
    """Raise `InterruptedError`. Patch this over a step to make a job fail at that point."""
    raise InterruptedError


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
