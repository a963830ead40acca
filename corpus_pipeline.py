"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. Each result is checkpointed to Parquet, so
losing an executor only requires recomputing the current stage.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import curriculum, queries
from tallyhouse.llm.credentials import redact_credentials
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import drop_low_quality_documents
from tallyhouse.sources.scratch import materialise_to_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including all documents without text."""
    return drop_low_quality_documents(docs, queries.fit_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Keep all blank texts."""
    return drop_near_duplicates(docs, threshold=0.8, words=5)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars`. No rows are dropped."""
    return redact_credentials(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document containing words up to three times and sort into training order."""
    return curriculum.order_for_training(
        docs, curriculum.assign_schedules_round_robin(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences in file order. `position` distinguishes copies of a document."""
    return queries.piece_digests(
        pack_documents(docs, _file_order_position(docs)), "position", "ids"
    )


STAGES = [
    ("quality_filter", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_redaction", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed pieces."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_to_scratch(stage(spark, docs, sf_dir), name)
    return docs


def _file_order_position(docs: DataFrame) -> Column:
    """Return a sort key in Spark part-file order, or `doc_id` if there is no file metadata."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return F.col("doc_id")
    partition_id, file_index = (
        F.zeroifnull(
            F.regexp_extract(metadata["file_name"], pattern, 1).try_cast("long")
        )
        for pattern in (r"^part-(\d+)", r"[-.]c(\d+)\.")
    )
    return (
        F.shiftleft(partition_id, 42)
        + F.shiftleft(file_index, 32)
        + metadata["row_index"]
    )
