"""Tests that model arrays bypass the driver JVM and are cleaned up after use."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from tallyhouse.queries.context import warehouse_from_ledger, working_in
from tallyhouse.queries.streams import stream_category_predictions
from tallyhouse.sources import parcels


@pytest.fixture
def training(spark):
    """Build synthetic training data in which each shop has one of three categories."""
    return spark.range(120, numPartitions=2).selectExpr(
        "id AS entry_id",
        "'shop' || (id % 12) AS description",
        "double(id % 7) AS local_amount",
        "string(id % 3) AS category",
    )


@pytest.fixture
def parcel_files(tmp_path, monkeypatch):
    """Return a function that lists the files of all shared stores opened by the test."""
    store_dir = tmp_path / "dépôt 1"
    monkeypatch.setattr(parcels, "scratch_folder", lambda *_: str(store_dir))
    return lambda: list(store_dir.iterdir())


@pytest.fixture
def collected_columns(training, monkeypatch):
    """Record the column names of every non-empty Arrow table collected to the driver."""
    original_to_arrow = type(training).toArrow
    column_names = set()

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        column_names.update(table.column_names if table.num_rows else [])
        return table

    monkeypatch.setattr(type(training), "toArrow", spy_to_arrow)
    return column_names


def refuse(*_):
    pytest.fail("An array went through the submitting JVM.")


def test_file_broadcast_reaches_executors_unchanged(spark, parcel_files):
    table = pa.table({"term": ["é", None, ""]})
    matrix = np.arange(6.0).reshape(2, 3)
    broadcast = parcels.open_shared_store(spark).put(
        (table, table[:0], matrix, matrix[:0], matrix[:, 1])
    )
    actual = (
        spark.sparkContext.parallelize([broadcast], 1)
        .map(parcels.FileBroadcast.read)
        .first()
    )
    assert actual[:2] == (table, table[:0])
    assert [array.tolist() for array in actual[2:]] == [matrix.tolist(), [], [1, 4]]
    broadcast.destroy()
    assert not parcel_files()


def test_stream_avoids_collecting_vocabulary_and_cleans_up_model(
    spark, small_data, training, parcel_files, collected_columns, monkeypatch
):
    monkeypatch.setattr(SparkContext, "broadcast", refuse)
    warehouse = warehouse_from_ledger(spark, small_data)
    warehouse["ledger"] = training
    with working_in(warehouse):
        scored_df = stream_category_predictions(spark, small_data)
    assert collected_columns.isdisjoint({"term", "idf", "weights"})
    assert not parcel_files()
    assert {row.route for row in scored_df.collect()} >= {"review"}
