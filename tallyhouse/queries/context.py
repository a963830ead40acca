"""Warehouse setup helpers for the built-in jobs."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date, datetime, time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.balances import CARD_SUFFIX
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.settings import CALENDAR_START, Period
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import scratch_folder

AS_OF_SETTING = "spark.tallyhouse.asOf"
START_SETTING = "spark.tallyhouse.calendarStart"
WAREHOUSE_SETTING = "spark.tallyhouse.warehouse"

DEFAULT_AS_OF = "2022-07-01"

_active_warehouse: ContextVar[Warehouse | None] = ContextVar("warehouse", default=None)


@contextmanager
def working_in(warehouse: Warehouse) -> Iterator[None]:
    """Temporarily activate a warehouse, so built-in jobs use its directory, period and sources."""
    token = _active_warehouse.set(warehouse)
    try:
        yield
    finally:
        _active_warehouse.reset(token)


def warehouse_from_statements(spark: SparkSession, data_dir: str) -> Warehouse:
    """Return a warehouse whose ledger is built from the raw statement rows."""
    if active_warehouse := _active_warehouse.get():
        return active_warehouse.copy()
    period = Period(
        date.fromisoformat(spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF)),
        date.fromisoformat(spark.conf.get(START_SETTING, CALENDAR_START.isoformat())),
    )
    warehouse_dir = spark.conf.get(WAREHOUSE_SETTING, None) or scratch_folder(
        spark, "warehouse"
    )
    return Warehouse(Inputs(spark, data_dir), period, warehouse_dir)


def warehouse_from_ledger(spark: SparkSession, data_dir: str) -> Warehouse:
    """Return a warehouse that uses the `working_in` ledger if set, or else `ledger_entries`.

    If `entry_id` is absent, derive it from the statement's `row_id` for each entry and its mirror.
    """
    warehouse = warehouse_from_statements(spark, data_dir)
    ledger = warehouse["ledger" if _active_warehouse.get() else "ledger_entries"]
    if "entry_id" not in ledger.columns:
        is_card = F.col("bank_source").endswith(CARD_SUFFIX).cast("long")
        ledger = ledger.withColumn("entry_id", F.shiftleft("row_id", 1) + is_card)
    warehouse["ledger"] = ledger
    return warehouse


def create_replay_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create an empty warehouse under the main one, for a job that replays several runs."""
    warehouse = warehouse_from_statements(spark, data_dir)
    return warehouse.copy(folder=f"{warehouse.folder}/replays/{uuid.uuid4().hex}")


def warehouse_before_date(
    warehouse: Warehouse, cutoff_date: date, table_names: Sequence[str]
) -> Warehouse:
    """Copy the warehouse, filtering the given tables to rows that arrived before `cutoff_date`."""
    historical_warehouse = warehouse.copy()
    for name in table_names:
        timestamp_col = "edited_at" if name == "cell_edits" else "loaded_at"
        if timestamp_col not in warehouse[name].columns:
            raise ValueError(f"This {name} doesn't say when its rows arrived.")
        historical_warehouse[name] = warehouse[name].filter(
            F.col(timestamp_col) < timestamp_ntz_literal(cutoff_date)
        )
    return historical_warehouse


def as_of_timestamp(warehouse: Warehouse) -> datetime:
    """Return midnight at the start of the as-of date."""
    return datetime.combine(warehouse.period.as_of, time.min)
