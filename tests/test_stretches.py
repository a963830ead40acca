"""Tests that daily marts written from date intervals match the output of their query plans."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.operators.timeline import ReportingDates
from tallyhouse.plans.models import TABLES
from tallyhouse.settings import Period
from tallyhouse.sources import stretches, tables
from tallyhouse.sources.stretches import DailyFileWriter, DailyIntervals
from tests.builders import make_entry, january, quotes, values, make_warehouse

MARTS = [name for name in TABLES if name.endswith("_balances")]
YEAR_BOUNDARY_PERIOD = Period(as_of=january(25), start=date(2023, 12, 29))

LEDGER = [
    make_entry(date(2020, 2, 29), 1.005),
    make_entry(january(3), -2.01),
    make_entry(january(4), 1.004),
    make_entry(january(24), 7.0),
    make_entry(january(1), 10.555, "USD"),
    make_entry(january(2), None, "USD"),
    make_entry(january(12), -3.0, "USD"),
    make_entry(january(12), 8.0, "GBP"),
    make_entry(january(2), -0.001, "EUR", bank_source="maincc"),
    make_entry(january(2), 5.0, None),
    make_entry(january(2), 5.0, "XXX", bank_source=None),
    make_entry(None, 5.0, household_id=2),
    make_entry(january(30), 5.0, "USD", household_id=None),
    make_entry(january(2), math.inf, "USD", household_id=3),
    make_entry(january(2), 1e307, "USD", household_id=4),
]


def rows_as_text(df):
    """Return sorted row reprs, so that NaN equals itself and 0.0 differs from -0.0."""
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    warehouse = make_warehouse(
        spark,
        tmp_path_factory.mktemp("sources"),
        YEAR_BOUNDARY_PERIOD,
        ledger_entries=LEDGER,
        sgd_holdings=[
            {"snapshot_date": "31/12/2023", "market_sgd": "60.005", "base_sgd": "50"},
            {"snapshot_date": "3/1/2024", "market_sgd": "45", "base_sgd": "50"},
        ],
        eur_quotes=[
            *quotes(january(2), SGD=1.47, USD=1.09, GBP=0.86),
            *quotes(january(3), SGD=1.45, USD=0.0),
            *quotes(january(22), SGD=1.43, USD=1.11, GBP=0.87),
        ],
    )
    overrides = {"ledger": warehouse["ledger_entries"]}
    for name in TABLES:
        if name.endswith(("_daily_rates", "_movements")):
            overrides[name] = warehouse.stored(name)
    for name, df in overrides.items():
        warehouse[name] = df
    return warehouse


@pytest.fixture
def warehouse(sources, tmp_path):
    return sources.copy(folder=str(tmp_path / "our 100% own"))


def test_daily_marts_match_plans_and_bypass_dataframe_writer(warehouse, monkeypatch):
    expected = {name: rows_as_text(warehouse[name]) for name in MARTS}
    written_paths = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        written_paths.append(path)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    warehouse.publish(*MARTS)
    assert not [path for path in written_paths if path.startswith(warehouse.folder)]
    for name in MARTS:
        stored_df = warehouse.table(name).read()
        data_dir = warehouse.table(name).compact()
        assert rows_as_text(stored_df) == expected[name] != []
        parquet_df = warehouse.spark.read.schema(stored_df.schema).parquet(data_dir)
        assert rows_as_text(parquet_df.select(*stored_df.columns)) == expected[name]
        assert (
            warehouse.spark.read.parquet(data_dir)
            .schema["household_id"]
            .metadata["comment"]
        )


def test_files_respect_row_limit_and_task_retries_are_idempotent(
    spark, tmp_path, monkeypatch
):
    intervals = [("a", 0, 11), (None, 2, 3), ("b", 4, 4), ("c", 1, 12), ("d", 11, 12)]
    intervals_df = create_literal_df(
        spark, intervals, "key STRING, _start INT, _stop INT"
    )
    batches = intervals_df.toArrow().to_batches(1)

    def run_twice(task, schema):
        _, retry_output = (list(task(iter(batches))) for _ in range(2))
        return create_literal_df(
            spark, [x["draft"].to_pylist() for x in retry_output], schema
        )

    monkeypatch.setattr(intervals_df, "mapInArrow", run_twice)
    monkeypatch.setattr(stretches, "_STRETCHES_AT_ONCE", 4)
    monkeypatch.setattr(stretches, "_GROUP_ROWS", 3)
    calendar = ReportingDates(january(1), january(12)).calendar(spark)
    schema = StructType.fromDDL("key STRING, local_date DATE")
    partitions = {"week": "weekofyear(local_date)"}
    writer = DailyFileWriter(
        LocalFileSystem(), str(tmp_path), schema, partitions, [], 5, "zstd"
    )
    writer.write([DailyIntervals(intervals_df, calendar)])

    expected = [
        (key, january(n + 1), n // 7 + 1)
        for key, *span in intervals
        for n in range(*span)
    ]
    actual = values(spark.read.parquet(str(tmp_path)))
    assert actual == sorted(expected, key=lambda row: row[0] or "")
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.glob("*/part-*")) == 5
    )
