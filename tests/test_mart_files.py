"""Tests for the column statistics in the marts' Parquet files."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.queries.context import warehouse_from_statements


def columns_with_min_max_stats(spark, mart_name):
    df = spark.range(3, numPartitions=1).selectExpr(
        "id AS household_id",
        "DATE '2020-01-01' AS local_date",
        "'EUR' AS local_currency",
        "id / 2 AS amount",
        "false AS is_latest_date",
    )
    stored_df = warehouse_from_statements(spark, None).table(mart_name).replace(df)
    assert stored_df.filter("local_currency = 'EUR' AND amount > 0").count() == 2
    (path,) = stored_df.inputFiles()
    columns = (
        pq.read_metadata(path.removeprefix("file://")).row_group(0).to_dict()["columns"]
    )
    return {
        x["path_in_schema"]
        for x in columns
        if (x["statistics"] or {}).get("has_min_max")
    }


@pytest.mark.parametrize("kind", ["cash", "investment", "consolidated"])
def test_daily_marts_write_min_max_stats_only_for_household_and_date(spark, kind):
    assert columns_with_min_max_stats(spark, f"eur_{kind}_balances") == {
        "household_id",
        "local_date",
    }


@pytest.mark.parametrize("kind", ["sgd", "eur", "stacked"])
def test_transaction_marts_write_min_max_stats_only_for_household_and_date(spark, kind):
    assert columns_with_min_max_stats(spark, f"{kind}_transactions") == {
        "household_id",
        "local_date",
    }
