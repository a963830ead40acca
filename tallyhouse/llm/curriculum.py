"""Mix data sources with weights that vary during training, using only built-in Spark functions.

A source's schedule is piecewise linear, with weights at evenly spaced knots from the start of
training (time 0) to the end (time 1). Its integral sets the source's share of all words. Its
cumulative integral is the source's demand: the number of words required by a given time. Each
source's documents are taken in shuffled order, epoch by epoch, and each is assigned the time at
which the demand reaches its word offset. Sorting by that time interleaves the sources as scheduled.

There is no limit on source count or size: no source is collected or sorted in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import join_null_safe, salted_join
from tallyhouse.llm.relations import (
    nested_literal,
    find_duplicate_keys,
    with_prefix_sums,
)
from tallyhouse.sources.scratch import materialise_to_scratch

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Three schedules with mean weights 5, 2 and 1. Weight shifts from the first to the last over time.
DEFAULT_SCHEDULES = ((5.75, 5.0, 4.25), (2.0, 2.0, 2.0), (0.25, 1.0, 1.75))


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus word count, capped at `max_epochs` epochs."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "The share must not be negative, and one epoch must be allowed."
            )


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES
) -> DataFrame:
    """Assign `schedules` round-robin to the sources, ordered by code point with nulls last."""
    sources = documents.select("source", F.isnull("source").alias("unnamed")).distinct()
    ranked = with_prefix_sums(sources, [], ["unnamed", "source"], rank=F.lit(1))
    schedule_index = (F.col("rank") % len(schedules)).cast("int")
    schedule = F.get(nested_literal(schedules, "ARRAY<ARRAY<DOUBLE>>"), schedule_index)
    return ranked.select("source", schedule.alias("schedule"))


def plan_curriculum(
    documents: DataFrame, schedules: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many times and when each document appears in training.

    `schedules` has one row per `source`, with a `schedule` of at least one weight. Returns each
    document's `doc_id`, `source` and `size` in words; its source's `source_size` and `target` in
    words; the `positions` of its copies in training time; and the total words `taken`. Targets are
    capped at `max_epochs` times the source size, and the excess is redistributed by weight to the
    other sources. Documents are never split, so a source is within half a document of its target.

    Null is treated as a regular source. A source with no schedule or weight has a target of 0; null
    and negative weights count as 0. Null or blank text has size 0 and is never sampled. Duplicate
    rows and rows with a null id each count as a document. Other columns are ignored. The plan is
    deterministic for the same rows and seed.
    """
    doc_sizes = _compute_document_sizes(
        documents.select("doc_id", "source", "text"), config
    )
    return _plan(doc_sizes, schedules, config).drop("draw")


def order_for_training(
    documents: DataFrame, schedules: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of `documents` as often as `plan_curriculum` samples it, in training order.

    All columns are preserved. The result is range-partitioned, so output files sorted by name
    follow the training order. Duplicate rows are deduplicated before any shuffle and re-expanded
    with a salted join, so they can make up any fraction of the table.
    """
    doc_sizes = _compute_document_sizes(documents, config)
    positions = _plan(doc_sizes, schedules, config).select(
        "draw", F.explode("positions").alias("time")
    )
    rows = documents.select(
        _shuffle_key(config).alias("draw"), F.struct("*").alias("row")
    )
    duplicate_keys = find_duplicate_keys(doc_sizes, "draw")
    if duplicate_keys is None:
        scheduled = rows.join(positions, "draw")
    else:
        unique_rows, unique_positions = (
            df.join(duplicate_keys, "draw", "left_anti") for df in (rows, positions)
        )
        duplicate_rows, duplicate_positions = (
            df.join(duplicate_keys, "draw", "left_semi") for df in (rows, positions)
        )
        expanded = salted_join(
            duplicate_positions, duplicate_rows.dropDuplicates(["draw"]), "draw", "time"
        )
        scheduled = unique_rows.join(unique_positions, "draw").unionByName(expanded)
    return scheduled.orderBy("time", "draw").select("row.*")


def _shuffle_key(config: MixConfig) -> Column:
    """Build a document's seeded pseudorandom sort key. Extra columns only act as tie-breakers.

    The fields are nullable, matching the schema read from Parquet, so joins need no cast.
    """
    content_hash = F.xxhash64(F.lit(config.seed), F.struct("doc_id", "source", "text"))
    metadata_hash = F.xxhash64(F.to_json(F.struct("*").dropFields("text")))
    sort_key = F.struct(content_hash, "doc_id", metadata_hash)
    return sort_key.cast("STRUCT<content BIGINT, doc_id BIGINT, others BIGINT>")


def _compute_document_sizes(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build a narrow table of word counts. `task` lets range partitioning split duplicate rows."""
    word_count = (
        F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    sort_key = _shuffle_key(config).alias("draw")
    partition_id = F.spark_partition_id().alias("task")
    return materialise_to_scratch(
        documents.select("doc_id", "source", word_count, sort_key, partition_id),
        "sizes",
    )


def _plan(doc_sizes: DataFrame, schedules: DataFrame, config: MixConfig) -> DataFrame:
    doc_offsets = with_prefix_sums(
        doc_sizes, ["source"], ["draw", "task"], before="size"
    )
    targets = materialise_to_scratch(
        _compute_source_targets(doc_sizes, schedules, config), "targets"
    )

    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source")
    targets = targets.withColumn("key", join_key).drop("source")
    joined = salted_join(
        doc_offsets.withColumn("key", join_key), targets, "key", "before"
    )

    # Schedule each copy at the time its source's cumulative word count reaches the copy's midpoint.
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(config.max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size")
        + F.col("before")
        + F.col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda offset: (F.col("size") > 0) & (offset < F.col("target"))
    )
    positions = F.transform(
        sampled_midpoints,
        lambda offset: _invert_cumulative_demand(offset / F.col("target")),
    )
    return joined.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.array_size(sampled_midpoints) * F.col("size")).alias("taken"),
        positions.alias("positions"),
        "draw",
    )


def _integrate_schedules(sources: DataFrame) -> DataFrame:
    """Add each schedule's cumulative integral at every knot (`areas`) and its mean `weight`."""
    clamped_weights = F.transform(
        "schedule", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    constant_schedule = F.array_repeat(F.zeroifnull(F.get(clamped_weights, 0)), 2)
    schedule = F.col("schedule")
    num_segments = F.array_size(schedule) - 1
    areas = F.aggregate(
        F.sequence(F.lit(1), num_segments),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(
            acc, acc[i - 1] + (schedule[i - 1] + schedule[i]) / 2
        ),
    )
    return (
        sources.withColumn(
            "schedule",
            F.when(F.array_size(clamped_weights) > 1, clamped_weights).otherwise(
                constant_schedule
            ),
        )
        .withColumn("areas", areas)
        .withColumn("weight", F.element_at("areas", -1) / num_segments)
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the time at which a source's demand reaches a positive `fraction` of its target.

    Demand is quadratic between adjacent knots, so it can be inverted in closed form.
    """
    target_area = fraction * F.element_at("areas", -1)
    segment = F.array_size(F.filter("areas", lambda area: area < target_area)) - 1
    remaining_area = target_area - F.get("areas", segment)
    start_weight = F.get("schedule", segment)
    end_weight = F.get("schedule", segment + 1)
    sqrt_discriminant = F.sqrt(
        F.greatest(
            start_weight * start_weight
            + 2 * (end_weight - start_weight) * remaining_area,
            F.lit(0.0),
        )
    )
    return (segment + 2 * remaining_area / (start_weight + sqrt_discriminant)) / (
        F.array_size("schedule") - 1
    )


def _compute_source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's `target`: its weight times a shared scale factor, up to its cap.

    Sources reach their caps in order of cap / weight. Each source gives a candidate scale, assuming
    all earlier sources are capped. A wrong assumption underestimates it, so the maximum is correct.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    unique_schedules = schedules.groupBy("source").agg(
        F.max("schedule").alias("schedule")
    )
    cap = F.col("source_size") * config.max_epochs
    sources = _integrate_schedules(
        join_null_safe(sources, unique_schedules, ["source"], "left")
    )
    sources = materialise_to_scratch(
        sources.withColumn("cap", F.when(F.col("weight") > 0, cap)), "sources"
    )
    total_words, total_cap = sources.agg(F.sum("source_size"), F.sum("cap")).first()

    # Sum in reverse capping order so that small weights are not lost to floating-point rounding.
    weighted_sources = sources.filter(F.col("weight") > 0).select(
        "source", "weight", "cap", (-F.col("cap") / F.col("weight")).alias("order")
    )
    suffix_sums = with_prefix_sums(
        weighted_sources, [], ["order", "source"], weights="weight", caps="cap"
    )
    capped_words = (total_cap or 0) - F.col("caps") - F.col("cap")
    candidate_scale = (config.share * (total_words or 0) - capped_words) / (
        F.col("weights") + F.col("weight")
    )
    scale = suffix_sums.agg(F.max(candidate_scale)).first()[0] or 0.0
    target = F.least(F.col("weight") * scale, cap.cast("double"))
    return sources.select(
        "source", "source_size", target.alias("target"), "schedule", "areas"
    )
