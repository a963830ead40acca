"""Feature extraction for the classifier: description TF-IDF weights and the scaled amount."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.classifier.hyperparameters import DEFAULTS, Hyperparameters
from tallyhouse.classifier.training import ENTRY_ID, with_training_flag
from tallyhouse.functions.frames import is_broadcastable, salted_join, with_columns_once
from tallyhouse.functions.money import zero_if_null
from tallyhouse.sources.scratch import materialise_to_scratch

# Features present in every row. Their names cannot collide with vocabulary terms.
FIXED_FEATURES = ("<intercept>", "<amount>")

# A word is two or more consecutive Unicode letters, digits or underscores.
_WORD_PATTERN = r"[\p{L}\p{N}_]{2,}+"


def with_terms(df: DataFrame, ngram: int) -> DataFrame:
    """Add `terms`: the word n-grams of the normalised `description`, for n from 1 to `ngram`."""
    ngram_cols = [F.col("_words")]
    for n in range(2, ngram + 1):
        # Use a lookahead at the start of each word to capture overlapping n-grams.
        pattern = f"(?<![^ ])(?=((?:[^ ]++ ){{{n - 1}}}[^ ]++))[^ ]++"
        ngram_cols.append(
            F.regexp_extract_all(F.array_join("_words", " "), F.lit(pattern), 1)
        )
    tokenised = df.withColumn(
        "_words", F.regexp_extract_all("description", F.lit(_WORD_PATTERN), 0)
    )
    return with_columns_once(tokenised, {"terms": F.concat(*ngram_cols)}).drop("_words")


def inverse_document_frequency(
    doc_freq: Column, n_rows: int, params: Hyperparameters
) -> Column:
    """Return the smoothed IDF, or null if `doc_freq` is outside the `min_df`/`max_df` limits."""
    is_in_range = doc_freq.between(params.min_df, params.max_df * n_rows)
    return F.when(is_in_range, F.ln((1.0 + n_rows) / (1 + doc_freq)) + 1)


def term_vocabulary(
    training_df: DataFrame,
    params: Hyperparameters = DEFAULTS,
    n_rows: int | None = None,
) -> DataFrame:
    """Return the terms within the document frequency limits, with their `doc_freq` and `idf`."""
    idf = inverse_document_frequency(
        F.col("doc_freq"), n_rows or training_df.count(), params
    )
    return (
        with_terms(training_df.groupBy("description").count(), params.ngram)
        .select("count", F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(F.sum("count").alias("doc_freq"))
        .withColumn("idf", idf)
        .filter("idf IS NOT NULL")
    )


def tfidf_features(
    df: DataFrame,
    vocabulary: DataFrame,
    ids: Sequence[str] = ENTRY_ID,
    ngram: int = DEFAULTS.ngram,
) -> DataFrame:
    """Return each row's in-vocabulary terms with their L2-normalised TF-IDF `weight`.

    Weights are computed once per distinct description. The vocabulary and weights are broadcast if
    small enough. Otherwise the join is salted, as one term or description may cause heavy skew.
    """

    def join_lookup(
        large_df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
    ) -> DataFrame:
        lookup_df = materialise_to_scratch(lookup_df, "lookup")
        if is_broadcastable(lookup_df):
            return large_df.join(F.broadcast(lookup_df), key)
        return salted_join(large_df, lookup_df, key, salt_by)

    term_counts = (
        with_terms(df.select("description").distinct(), ngram)
        .select(
            F.unhex(F.md5("description")).alias("text"),
            F.explode("terms").alias("term"),
        )
        .groupBy("text", "term")
        .agg(F.count("*").alias("term_count"))
    )
    known_terms = join_lookup(
        term_counts, vocabulary.select("term", "idf"), "term", "text"
    )
    term = F.struct(
        "term", "term_count", ((1 + F.ln("term_count")) * F.col("idf")).alias("raw")
    )
    squared_norm = F.aggregate("terms", F.lit(0.0), lambda acc, x: acc + x["raw"] ** 2)
    weights = known_terms.groupBy("text").agg(
        F.array_sort(F.collect_list(term)).alias("terms")
    )
    entries = df.select(*ids, F.unhex(F.md5("description")).alias("text"))
    return (
        join_lookup(
            entries, weights.withColumn("length", F.sqrt(squared_norm)), "text", ids[0]
        )
        .select(*ids, "length", F.inline("terms"))
        .select(
            *ids, "term", "term_count", (F.col("raw") / F.col("length")).alias("weight")
        )
    )


def scale_amount(mean: Column, stddev: Column, params: Hyperparameters) -> Column:
    """Standardise `local_amount` and scale it by `amount_weight`. Null amounts are treated as 0."""
    return params.amount_weight * (zero_if_null("local_amount") - mean) / stddev


def amount_feature(
    ledger: DataFrame, ids: Sequence[str] = ENTRY_ID, params: Hyperparameters = DEFAULTS
) -> DataFrame:
    """Standardise each entry's amount using only the training set's mean and standard deviation."""
    flagged = with_training_flag(ledger)
    stats = flagged.filter("in_training").agg(
        F.avg("local_amount"), F.stddev_pop("local_amount")
    )
    mean, stddev = stats.first()
    feature = scale_amount(F.lit(mean), F.lit(stddev or 1.0), params)
    return flagged.select(*ids, "in_training", feature.alias("amount_feature"))
