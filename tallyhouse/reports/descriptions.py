"""Reports that profile ledger descriptions to guide manual labelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalise_text, is_blank

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_descriptions(ledger: DataFrame) -> DataFrame:
    """Estimate the number of distinct descriptions and households per category and year.

    Rows with a null `year` cover all years. They are computed by merging the yearly HLL sketches,
    so only sketches are shuffled.
    """
    yearly_sketches = (
        ledger.filter(
            F.isnotnull("local_date") & ~is_blank("category") & ~is_blank("description")
        )
        .groupBy("category", F.year("local_date").alias("year"))
        .agg(
            F.count("*").alias("entries"),
            F.hll_sketch_agg(
                F.xxhash64(normalise_text("description")), _HLL_LG_CONFIG_K
            ).alias("descriptions"),
            F.hll_sketch_agg("household_id", _HLL_LG_CONFIG_K).alias("households"),
        )
    )
    return yearly_sketches.groupingSets(
        [["category", "year"], ["category"]], "category", "year"
    ).agg(
        F.sum("entries").alias("n_entries"),
        F.hll_sketch_estimate(F.hll_union_agg("descriptions")).alias(
            "approx_descriptions"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("households")).alias("approx_households"),
    )


def frequent_unlabelled_descriptions(
    ledger: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return descriptions that account for at least `min_share` of the unlabelled entries.

    Despite its name, `approx_count` is exact. Partial aggregation combines frequent descriptions
    before the shuffle, and the total reuses the same shuffle.
    """
    counts = (
        ledger.filter(is_blank("category") & ~is_blank("description"))
        .groupBy(normalise_text("description").alias("description"))
        .agg(F.count("*").alias("approx_count"))
    )
    counts_with_total = counts.withColumn(
        "n_unlabelled", counts.agg(F.sum("approx_count")).scalar()
    )
    return counts_with_total.filter(
        F.col("approx_count") >= min_share * F.col("n_unlabelled")
    )


def conflicting_labels(training_df: DataFrame) -> DataFrame:
    """Find training descriptions with multiple categories, and compute their label agreement."""
    return (
        training_df.groupBy("description", "category")
        .agg(F.count("*").alias("votes"))
        .groupBy("description")
        .agg(
            F.sum("votes").alias("n_entries"),
            F.count("*").alias("n_categories"),
            F.min_by("category", F.struct(-F.col("votes"), "category")).alias(
                "top_category"
            ),
            F.max("votes").alias("n_top"),
        )
        .filter("n_categories > 1")
        .withColumn("agreement", F.col("n_top") / F.col("n_entries"))
    )
