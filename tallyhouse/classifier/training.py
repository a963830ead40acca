"""Training set selection and stratified fold assignment for cross-validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.frames import materialise_lookup_table
from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.text import normalise_text, is_blank
from tallyhouse.operators.ordered import SumBefore, with_lookback_columns
from tallyhouse.settings import shuffle_partitions

ENTRY_ID = ("entry_id",)

MAX_FOLDS = 5
SHUFFLE_SEED = 42


class NoTrainingDataError(ValueError):
    """Raised when there is no usable training data."""


def get_trainable_categories(ledger: DataFrame) -> DataFrame:
    """Return categories with at least two usable entries. Raise `NoTrainingDataError` if none."""
    counts = ledger.filter(_is_usable()).groupBy("category").count()
    categories = materialise_lookup_table(counts.filter("count > 1").drop("count"))
    if categories.isEmpty():
        raise NoTrainingDataError(
            "No category has two ledger entries with a description and an amount to learn from."
        )
    return categories


def training_set(ledger: DataFrame, ids: Sequence[str] = ENTRY_ID) -> DataFrame:
    """Select labelled entries with a description and an amount, and normalise the descriptions.

    Categories with only one such entry are excluded, as it can't be in both train and test splits.
    """
    eligible = ledger.filter(_is_usable()).join(
        get_trainable_categories(ledger), "category", "left_semi"
    )
    return eligible.select(
        *ids,
        normalise_text("description").alias("description"),
        "local_amount",
        "category"
    )


def with_training_flag(ledger: DataFrame) -> DataFrame:
    """Add an `in_training` flag marking the entries that `training_set` selects."""
    categories = get_trainable_categories(ledger).withColumn("_learnable", F.lit(True))
    in_training = (F.isnotnull("_learnable") & _is_usable()).alias("in_training")
    return ledger.join(categories, "category", "left").select(
        *ledger.columns, in_training
    )


def assign_stratified_folds(
    training_df: DataFrame, ids: Sequence[str] = ENTRY_ID, seed: int = SHUFFLE_SEED
) -> tuple[DataFrame, int]:
    """Add a `fold` to each training row; return the DataFrame and the number of folds.

    Rows are ordered by category and ID hash, then assigned round-robin. Fold sizes differ by at
    most one row, both per category and overall, regardless of input partitioning.

    To avoid sorting a whole category in one task, each category is bucketed by the leading bits of
    the hash. A row's global index is its bucket's offset, a prefix sum of the bucket sizes, plus
    its index within the bucket.
    """
    bucket_bits = max(
        1, (shuffle_partitions(training_df.sparkSession) - 1).bit_length()
    )
    hashed = training_df.withColumn("_hash", F.xxhash64(F.lit(seed), *ids))
    bucketed = hashed.withColumn("_bucket", F.shiftright("_hash", 64 - bucket_bits))
    bucket_keys = ["category", "_bucket"]
    sizes = bucketed.groupBy(*bucket_keys).agg(F.count("*").alias("_size"))
    sizes = materialise_lookup_table(sizes.withColumn("_deck", F.lit(0)))
    (n_rows,) = sizes.agg(zero_if_null(F.sum("_size"))).first()
    n_folds = max(1, min(MAX_FOLDS, n_rows // 2))

    offsets = materialise_lookup_table(
        with_lookback_columns(sizes, ["_deck"], bucket_keys, _start=SumBefore("_size"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("_hash", *ids)) - 1
    )
    fold = ((zero_if_null("_start") + index_in_bucket) % n_folds).cast("int")
    return (
        bucketed.join(offsets, bucket_keys).select(
            *training_df.columns, fold.alias("fold")
        ),
        n_folds,
    )


def _is_usable() -> Column:
    return (
        ~is_blank("category") & F.isnotnull("description") & F.isnotnull("local_amount")
    )
