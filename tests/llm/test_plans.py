"""Query plan checks: operators use only built-in functions and minimise shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.llm import curriculum, queries
from tallyhouse.sources.scratch import materialise_to_scratch
from tests.test_plans import get_explain_output


@pytest.mark.parametrize(
    "query", [queries.secret_scan, queries.licence_scan, queries.source_mix]
)
def test_plans_have_no_python_udfs_or_cartesian_products(
    spark, small_data, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_explain_output(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    materialise_to_scratch(query(spark, small_data), "result")
    assert not re.findall(
        "Python|Pandas|Arrow|ExistingRDD|CartesianProduct|NestedLoop", "".join(plans)
    )


def test_training_order_shuffles_text_twice(spark, small_data, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    documents_df = spark.read.parquet(f"{small_data}/documents.parquet")
    ordered_df = curriculum.order_for_training(
        documents_df, curriculum.assign_schedules_round_robin(documents_df)
    )
    text_shuffles = re.findall(
        r"\) Exchange\nInput .*(?:row|text)#",
        get_explain_output(ordered_df, "formatted"),
    )
    assert len(text_shuffles) == 2
