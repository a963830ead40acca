"""Builders for small corpus DataFrames. All test texts, names and vectors are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.frames import create_literal_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "node version count size before block row draw key place rule start end spans score position "
    "target taken time host path verdict family words grams vector tile rank section stays _salt"
).split()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = ((row[0], row[1], None, (*row, "web")[2], None) for row in rows)
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    return with_clashing_columns(create_literal_df(spark, full_rows, schema))


def make_embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an embeddings DataFrame from (vec_id, embedding) tuples."""
    return with_clashing_columns(
        create_literal_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to expose name collisions with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def prose(generator: random.Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    syllables = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
    words = (
        "".join(generator.choices(syllables, k=generator.randint(1, 4)))
        for _ in range(n_words)
    )
    text = " ".join(word + "." * (generator.random() < 0.1) for word in words)
    return f"{text.rstrip('.').capitalize()}."


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
