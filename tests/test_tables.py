"""Tests for atomic commits, version history and idempotent writes in stored tables."""

from dataclasses import replace
from types import SimpleNamespace

import pytest

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.session import SPARK_ERRORS
from tallyhouse.sources.scratch import (
    CHECKPOINT_SETTING,
    materialise_to_scratch,
    scratch_folder,
)
from tallyhouse.sources.tables import Table
from tests.builders import values


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "stock"), "What is in stock.", {"amount": "How much."}
    )


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, "item STRING, amount INT")


def test_replace_preserves_earlier_versions_and_descriptions(spark, table, rows):
    table.replace(rows(("a", 1)))
    table.replace(rows(("b", 2)))
    reader = Table(spark, table.path)
    assert values(reader.read()) == [("b", 2)]
    assert values(reader.read(1)) == [("a", 1)]
    assert reader.version().description == "What is in stock."
    assert reader.read().schema["amount"].metadata == {"comment": "How much."}


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(SPARK_ERRORS):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), 'x') AS item")
        )
    assert values(table.read()) == [("a", 1)]


def test_read_before_first_write_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_write_with_repeated_idempotency_token_is_skipped(table, rows):
    for token in ("first", "first", "second", "second"):
        table.append(rows((token, 1)), token)
    table.merge(rows(("first", 5)), ["item"], token="second")
    table.replace(rows(), token="second")
    assert values(table.read()) == [("first", 1), ("second", 1)]


@pytest.mark.parametrize("partitions", [{}, {"is_even": "amount % 2 = 0"}])
def test_merges_insert_update_and_delete_in_order(table, rows, partitions):
    table = replace(table, partitions=partitions)
    for changes_df in (
        rows(("a", 1), ("b", 1), ("c", 1), (None, 1), ("gone", 0)),
        rows(("a", 2), ("b", 0), ("d", 2), ("d", 3)),
        rows((None, 4), ("b", 4), ("a", 0)),
    ):
        table.merge(changes_df, ["item"], deleted="amount = 0")
    expected = [(None, 4), ("b", 4), ("c", 1), ("d", 2), ("d", 3)]
    assert values(table.read()) == expected
    table.append(rows(("d", 5)))
    assert values(table.read()) == [*expected, ("d", 5)]


def test_merge_rewrites_only_affected_partitions(table, rows):
    table = replace(table, partitions={"item": "item"})
    assert table.replace(rows()).isEmpty()
    old_files = table.replace(rows(("a", 1), ("b", 1))).inputFiles()
    table.merge(rows(("b", 2), ("c", 3)), ["item"])
    assert values(table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    assert set(old_files) & set(table.read().inputFiles()) == {
        x for x in old_files if "item=a" in x
    }
    table.restore(2)
    assert values(table.read()) == [("a", 1), ("b", 1)]


def test_merge_preserves_unaffected_files_within_partition(spark, table, rows):
    table = replace(table, partitions={"shelf": "'top: 100%'"})
    stock_df = spark.range(4, numPartitions=4).selectExpr(
        "string(id) AS item", "1 AS amount"
    )
    old_files = set(table.replace(stock_df).inputFiles())
    for item, n_retained in (("0", 3), ("2", 2), ("0", 2)):
        table.merge(rows((item, 5)), ["item"])
        assert len(old_files.intersection(table.read().inputFiles())) == n_retained
    expected = [("0", 5), ("1", 1), ("2", 5), ("3", 1)]
    assert values(table.read()) == expected
    assert values(spark.read.parquet(table.compact()), "item", "amount") == expected


def test_partitioned_write_avoids_sort_and_spill(spark, table):
    stock_df = spark.range(100).selectExpr("string(id) AS item", "int(id) AS amount")
    replace(table, partitions={"is_even": "amount % 2 = 0"}).replace(stock_df)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan
    assert "Sort" not in plan


def test_compaction_preserves_rows_and_idempotency_token(spark, table, rows):
    table.append(rows(("a", 1), ("b", 1)))
    table.append(rows(("c", 1)))
    table.merge(rows(("a", 2)), ["item"], token="last")
    assert values(spark.read.parquet(table.compact())) == [("a", 2), ("b", 1), ("c", 1)]
    assert table.was_written_by("last")
    assert (table.compact(), table.latest_number()) == (table.compact(), 4)


def test_catalog_view_is_pinned_to_registered_version(spark, table, rows):
    table.replace(rows(("a", 1)))
    table.register("default.stock")
    table.replace(rows(("b", 2)))
    assert values(spark.table("stock")) == [("a", 1)]
    table.register("default.stock")
    assert values(spark.table("stock")) == [("b", 2)]
    assert spark.catalog.getTable("stock").description == "What is in stock."
    assert spark.catalog.listColumns("stock")[1].description == "How much."


def test_scratch_data_is_written_to_checkpoint_directory(spark, rows):
    stored_df = materialise_to_scratch(rows(("a", 1)), "test")
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path for path in stored_df.inputFiles()
    )
    assert values(stored_df) == [("a", 1)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_directory_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
