"""Queries that run each operator with its production settings on the tables in a folder.

The folder contains `documents`, `labels`, `pages` and `embeddings`, each as `<name>.parquet`.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import curriculum, licences
from tallyhouse.llm.credentials import RULES, find_credentials
from tallyhouse.llm.embedding_dedup import cluster_by_cosine
from tallyhouse.llm.extraction import ContentModel, extract_main_text
from tallyhouse.llm.jaccard import cluster_by_jaccard
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pivot_search import PivotIndex, quantise
from tallyhouse.llm.quality import KEEP_THRESHOLD, QualityModel, score_quality
from tallyhouse.llm.starter_pages import generate_synthetic_pages
from tallyhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tallyhouse.sources import files

# Default Parquet row group size. A row group is the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table. Repartition a single small file to avoid processing it in one task."""
    path = f"{folder}/{name}.parquet"
    table = spark.read.parquet(path)
    if files.is_file(spark, path) and files.size(spark, path) < _ROW_GROUP_BYTES:
        return table.repartition(spark.sparkContext.defaultParallelism)
    return table


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set reserved for evaluation."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % 5 == 0, F.lit(False))


def fit_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit a quality model on the labelled documents outside the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return QualityModel.fit(read_table(spark, folder, "documents"), labels)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query. The SQL is not designed to scale."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def piece_digests(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed chunk's metadata, a checksum of its token ids, and any `extra_columns`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's credentials as `kind:start:end`, with a digest of the strong matches.

    Spans cover the full match for strong rules and only the value for weak rules.
    """
    kinds = F.lit([rule.kind for rule in RULES])

    def to_sortable_entry(span: Column) -> Column:
        start = F.when(span["strong"], span["match_start"]).otherwise(span["start"])
        text = F.concat_ws(":", span["kind"], start, span["end"])
        return F.struct(
            start, F.array_position(kinds, span["kind"]), text.alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.array_size(spans).cast("long").alias(f"n_{kind}")

    return find_credentials(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES if rule.strong),
        F.sha2(format_spans(F.filter("spans", lambda span: span["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings linked by a cosine similarity of at least 0.95."""
    return cluster_by_cosine(read_table(spark, folder, "embeddings"), threshold=0.95)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    classified = classify_urls(read_table(spark, folder, "pages"), URL_RULES)
    terms = (
        F.array_join(name, ",").alias(name) for name in ("strict_terms", "soft_terms")
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", *terms, "soft_weight"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th embedding, find the top 20 other embeddings by quantised inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise("embedding", scale=64).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return PivotIndex.build(vectors).search(queries, k=20, skip_own_id=True)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the confirmed licence families granted or named in each document's paragraphs."""
    documents = read_table(spark, folder, "documents")
    model = licences.LicenceModel.fit(licences.generate_training_examples(documents))
    detected_licences = licences.document_licences(documents, model)
    return detected_licences.withColumn("families", F.array_join("families", ","))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    documents = read_table(spark, folder, "documents")
    return score_quality(documents, fit_quality_model(spark, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= KEEP_THRESHOLD).cast("int").alias("predicted"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    model = ContentModel.fit(generate_synthetic_pages(spark))
    extracted = extract_main_text(read_table(spark, folder, "pages"), model)
    return extracted.select("page_id", "url", "text", "n_chars")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return piece_digests(pack_documents(read_table(spark, folder, "documents")))


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.8 on five-word shingles."""
    return cluster_by_jaccard(
        read_table(spark, folder, "documents"), threshold=0.8, words=5
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's training allocation and first position, for source weights 5, 2, 1."""
    documents = read_table(spark, folder, "documents")
    plan = curriculum.plan_curriculum(
        documents, curriculum.assign_schedules_round_robin(documents)
    )
    position = F.get("positions", 0).alias("position")
    schedule = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", position
    )
    return schedule.orderBy(F.coalesce("position", F.lit(2.0)), "doc_id")
