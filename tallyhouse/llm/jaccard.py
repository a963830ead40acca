"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

1. The first scan fingerprints each shingle set for deduplication and counts frequent shingles.
2. The second scan emits signatures in chunks. Documents that share a signature form a bucket.
3. Each document is assigned to a size-bounded block within its largest bucket, and probes the
   higher-ranked blocks that it shares a bucket with, so each candidate pair is verified once.
4. Only candidate texts are shuffled to the blocks, where exact intersection sizes are computed.
"""

from fractions import Fraction
from functools import partial
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.functions.frames import materialise_lookup_table, salted_join
from tallyhouse.llm import partenum
from tallyhouse.llm.batches import (
    Batches,
    rebatch_by_bytes,
    rebatch_by_rows,
    map_batches,
    map_blocks,
    concat_ranges,
    stream_past,
)
from tallyhouse.llm.components import (
    LINK_COUNT_SCHEMA,
    assign_component_ids,
    count_links,
    with_representatives,
)
from tallyhouse.llm.relations import (
    broadcast_if_small,
    find_duplicate_keys,
    with_prefix_sums,
)
from tallyhouse.llm.shingles import (
    GOLDEN_RATIO,
    InvertedSets,
    hash_uint64,
    build_shingle_sets,
)
from tallyhouse.settings import shuffle_partitions
from tallyhouse.sources.scratch import materialise_to_scratch

_BATCH_BYTES = 4 * 2**20

# The frequent shingle table is broadcast, at nine bytes per shingle.
_MAX_FREQUENT_SHINGLES = 2**21
_MIN_FREQUENCY = 16

# Signatures are matched in shards sized by shingle count, and shuffled as one chunk per row.
_SHARD_SHINGLES = 2**21
_SIGNATURES_PER_CHUNK = 128

# Blocks are sized by shingle count. A minimum weight per document also caps the document count.
_BLOCK_SHINGLES = 2**21
_BLOCK_DOCUMENTS = 4096
_PROBE_BLOCKS = 4
_PROBE_BATCH_SIZE = 256


def cluster_by_jaccard(
    documents: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents whose `words`-word shingle sets have Jaccard similarity >= `threshold`.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in its connected
    component) and `n_links` (the number of other documents directly linked to it). There are no
    false negatives, and every link is verified by comparing 64-bit shingle hashes.

    A text shorter than `words` words is a single shingle. Null or blank texts have no shingles or
    links. Texts are not truncated, and the threshold is inclusive. Rows are deduplicated by id,
    keeping the text with the lowest hash. Rows with a null id are ignored, as are all columns
    except `doc_id` and `text`.
    """
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs at least one word."
        )
    min_similarity = Fraction(str(threshold)).limit_denominator(10**6)
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string")
    )
    texts = _deduplicate_by_key(texts, "node")

    profile = materialise_to_scratch(
        map_batches(texts, partial(_profile_shingle_sets, words), _PROFILE_SCHEMA),
        "profile",
    )
    sets = materialise_to_scratch(
        profile.filter(F.col("node").isNotNull()).drop("shingle", "sets"), "sets"
    )
    members = materialise_to_scratch(with_representatives(sets), "members")
    representatives = members.filter(F.col("node") == F.col("representative"))

    frequent = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(profile)
    )
    emit_signatures = partial(
        _sign,
        words,
        min_similarity,
        frequent,
        _choose_shard_count(sets, min_similarity),
    )
    signatures = map_batches(texts, emit_signatures, _SIGNATURE_CHUNK_SCHEMA)
    postings = materialise_to_scratch(
        _buckets(signatures).join(representatives, "node", "left_semi"), "postings"
    )
    frequent.destroy()

    blocks = materialise_to_scratch(
        _blocks(postings, representatives, block_shingles), "blocks"
    )
    verify = partial(_verify_candidates, words, min_similarity)
    link_counts = stream_past(
        _visits(texts, postings, blocks), verify, LINK_COUNT_SCHEMA
    )
    return assign_component_ids(members, link_counts).select(
        F.col("node").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, words: int = 5
) -> DataFrame:
    """Keep one row, with the smallest `doc_id`, from each `cluster_by_jaccard` cluster.

    All columns are preserved. Rows with a null id belong to no cluster and are kept.
    """
    clusters = cluster_by_jaccard(documents, threshold, words)
    duplicate_ids = materialise_to_scratch(
        clusters.filter("doc_id != component_id").select("doc_id"), "duplicates"
    )
    deduplicated_df = _deduplicate_by_key(documents, "doc_id").join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    return deduplicated_df.select(*documents.columns)


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows on non-null `key` values, keeping the row with the lowest text hash.

    Partial aggregation removes duplicates within each task first, so skewed keys are safe.
    """
    duplicate_keys = find_duplicate_keys(df, key)
    if duplicate_keys is None:
        return df
    min_hash_row = F.min_by(F.struct(*df.columns), F.xxhash64("text")).alias("row")
    deduplicated_df = (
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(min_hash_row)
        .select("row.*")
    )
    return df.join(duplicate_keys, key, "left_anti").unionByName(
        materialise_to_scratch(deduplicated_df, "folded")
    )


# Document rows populate the first three columns, and shingle rows the last two.
_PROFILE_SCHEMA = (
    "node BIGINT, n_shingles BIGINT, fingerprint BINARY, shingle BIGINT, sets BIGINT"
)


def _profile_shingle_sets(words: int, batches: Batches) -> Batches:
    """Emit each set's size and fingerprint, and counts of the shingles shared within a batch."""
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        sets = build_shingle_sets(batch["text"], words)
        digests = [
            xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets
        ]
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        document_stats = {
            "node": batch["node"],
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(digests, pa.binary()),
        }
        shingle_counts = {
            "shingle": shingles[counts > 1].view(np.int64),
            "sets": counts[counts > 1],
        }
        profile = pa.concat_tables(
            map(pa.table, (document_stats, shingle_counts)), promote_options="default"
        )
        yield from profile.to_batches()


def _find_frequent_shingles(profile: DataFrame) -> partenum.FrequentElements:
    """Return the most frequent shingles in the corpus, up to the broadcast size limit."""
    counts = (
        profile.filter(F.col("node").isNull())
        .groupBy("shingle")
        .agg(F.sum("sets").alias("n"))
    )
    level = F.floor(F.log2("n")).cast("byte").alias("level")
    levels = materialise_to_scratch(
        counts.filter(F.col("n") >= _MIN_FREQUENCY).select("shingle", level), "levels"
    )
    remaining_capacity = _MAX_FREQUENT_SHINGLES
    selected_levels = []
    for level, count in sorted(levels.groupBy("level").count().collect(), reverse=True):
        remaining_capacity -= count
        if remaining_capacity >= 0:
            selected_levels.append(level)
    frequent = levels.filter(F.col("level").isin(selected_levels)).toArrow()
    shingles = frequent["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return partenum.FrequentElements(
        shingles[order], frequent["level"].to_numpy()[order]
    )


def _choose_shard_count(sets: DataFrame, threshold: Fraction) -> int:
    """Return a shard count that bounds shard size and balances load across shuffle tasks."""
    (n_shingles,) = sets.agg(F.zeroifnull(F.sum("n_shingles"))).first()
    min_shards = ceil(n_shingles / threshold**2 / _SHARD_SHINGLES)
    return max(min_shards, 8 * shuffle_partitions(sets.sparkSession))


_SIGNATURE_CHUNK_SCHEMA = "block BIGINT, signatures ARRAY<BIGINT>, nodes ARRAY<BIGINT>"


def _sign(
    words: int,
    threshold: Fraction,
    frequent: Broadcast,
    n_shards: int,
    batches: Batches,
) -> Batches:
    """Compute each document's signatures and assign them to shards.

    Signatures with a rare shingle occur in few documents and are partitioned by signature across
    even shards. The rest may be hot keys, so they are partitioned by document across odd shards.
    """
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        sets = zip(
            batch["node"].to_pylist(),
            build_shingle_sets(batch["text"], words),
            strict=True,
        )
        signatures = [
            (node, *partenum.compute_signatures(shingles, threshold, frequent.value))
            for node, shingles in sets
            if len(shingles)
        ]
        if signatures:
            nodes, hashes, is_hot = zip(*signatures, strict=True)
            nodes = np.repeat(nodes, list(map(len, hashes)))
            hashes = np.concatenate(hashes)
            is_hot = np.concatenate(is_hot)
            shards = (
                np.where(is_hot, _hash_nodes(nodes), hashes) % n_shards * 2 + is_hot
            )
            yield _chunk_signatures(shards, hashes, nodes)


def _hash_nodes(nodes: np.ndarray) -> np.ndarray:
    return hash_uint64(nodes.view(np.uint64) + GOLDEN_RATIO).view(np.int64)


def _chunk_signatures(
    shards: np.ndarray, hashes: np.ndarray, nodes: np.ndarray
) -> pa.RecordBatch:
    """Group signatures and their document ids by shard into rows of bounded size."""
    order = np.argsort(shards.astype(np.min_scalar_type(shards.max())), kind="stable")
    shards = shards[order]
    is_chunk_start = np.diff(shards, prepend=-1) != 0
    is_chunk_start[::_SIGNATURES_PER_CHUNK] = True
    offsets = pa.array(np.flatnonzero(np.append(is_chunk_start, True)), pa.int32())
    list_arrays = (
        pa.ListArray.from_arrays(offsets, column[order]) for column in (hashes, nodes)
    )
    return pa.record_batch(
        [shards[is_chunk_start], *list_arrays], ["block", "signatures", "nodes"]
    )


def _buckets(signed: DataFrame) -> DataFrame:
    """Return (`bucket`, `node`) postings for signatures that multiple documents may share."""
    return map_blocks(
        signed, _match_signatures, "bucket BIGINT, node BIGINT"
    ).distinct()


def _match_signatures(parcels: pa.RecordBatch) -> Batches:
    """Emit postings for the shared signatures in an even shard, or all signatures in an odd shard.

    In even shards the bucket id is a hash of the bucket's members, which collapses the many
    signatures shared by two near-duplicates into one bucket.
    """
    buckets, nodes = (
        parcels[name].flatten().to_numpy() for name in ("signatures", "nodes")
    )
    if parcels["block"][0].as_py() % 2 == 0:
        order = np.argsort(buckets)
        hashes, nodes = buckets[order], nodes[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        sizes = np.diff(starts, append=len(hashes))
        shared_groups = np.flatnonzero(sizes > 1)
        bucket_ids = np.add.reduceat(_hash_nodes(nodes), starts)
        bucket_ids, first_indices = np.unique(
            bucket_ids[shared_groups], return_index=True
        )
        starts = starts[shared_groups[first_indices]]
        sizes = sizes[shared_groups[first_indices]]
        buckets = np.repeat(bucket_ids, sizes)
        nodes = nodes[concat_ranges(starts, sizes)]
    yield pa.record_batch({"bucket": buckets, "node": nodes})


def _blocks(
    postings: DataFrame, representatives: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each candidate to one `home` block. Blocks from larger buckets rank (sort) first."""
    bucket_sizes = postings.groupBy("bucket").count().filter(F.col("count") > 1)
    largest_buckets = (
        salted_join(postings, bucket_sizes, "bucket", "node")
        .groupBy("node")
        .agg(F.max(F.struct("count", "bucket")).alias("home"))
        .join(representatives, "node")
        .select("node", "copies", "n_shingles", "home.*")
    )
    weight = F.greatest("n_shingles", F.lit(block_shingles // _BLOCK_DOCUMENTS))
    offsets_df = with_prefix_sums(
        materialise_to_scratch(largest_buckets, "homes"),
        ["bucket"],
        ["node"],
        before=weight,
    )
    block_index = F.floor(F.col("before") / block_shingles).alias("piece")
    block_key = F.struct((-F.col("count")).alias("order"), block_index, "bucket")
    return offsets_df.select("node", "copies", block_key.alias("home"))


def _visits(texts: DataFrame, postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each candidate's text to its own block and to the higher-ranked blocks it probes.

    Routing is per document rather than per block: a text only probes blocks that share one of
    its buckets.

    Probes from a large bucket are split into groups, so task size does not grow with bucket size.
    Pairs within a block are compared only in the group where `at_home` is true.
    """
    target_block = F.col("host")
    source_block = F.col("home")
    group_key = F.xxhash64(
        target_block, F.floor(source_block["piece"] / _PROBE_BLOCKS)
    ).alias("block")
    block_postings = postings.join(blocks, "node")
    bucket_blocks = block_postings.select(
        "bucket", source_block.alias("host")
    ).distinct()
    block_matches = salted_join(block_postings, bucket_blocks, "bucket", "node").filter(
        target_block < source_block
    )
    probes = materialise_to_scratch(
        block_matches.select("node", "copies", "host", group_key).distinct(), "guests"
    )
    probe_groups = (
        blocks.withColumn("host", source_block)
        .select("host", group_key, F.lit(True).alias("at_home"))
        .union(probes.select("host", "block", F.lit(False)))
        .groupBy(target_block.alias("home"), "block")
        .agg(F.bool_or("at_home").alias("at_home"))
    )
    assignments = (
        blocks.join(probe_groups, "home")
        .select("node", "copies", "block", F.lit(False).alias("is_guest"), "at_home")
        .union(probes.select("node", "copies", "block", F.lit(True), F.lit(False)))
        .groupBy("node", "copies")
        .agg(F.collect_list(F.struct("block", "is_guest", "at_home")).alias("trips"))
    )
    candidates = materialise_lookup_table(assignments)
    return texts.join(candidates, "node").select(
        "node", "copies", "text", F.inline("trips")
    )


def _verify_candidates(
    words: int, threshold: Fraction, residents: pa.RecordBatch, guests: Batches
) -> Batches:
    """Count links within the build side (`residents`) and against the probe side (`guests`)."""
    build_index = InvertedSets(build_shingle_sets(residents["text"], words))
    nodes = residents["node"].to_numpy()
    probe_batches = chain([residents.filter(residents["at_home"])], guests)
    for probe_batch in rebatch_by_bytes(
        rebatch_by_rows(probe_batches, _PROBE_BATCH_SIZE), "text", _BATCH_BYTES
    ):
        is_self_join = not probe_batch["is_guest"][0].as_py()
        if is_self_join and probe_batch.num_rows == residents.num_rows:
            probe_index = build_index
        else:
            probe_index = InvertedSets(build_shingle_sets(probe_batch["text"], words))
        intersection_sizes = build_index.overlaps(probe_index)
        union_sizes = (
            build_index.sizes[:, None] + probe_index.sizes - intersection_sizes
        )
        is_linked = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        if is_self_join:
            is_linked &= nodes[:, None] < probe_batch["node"].to_numpy()
        yield from count_links(residents, probe_batch, np.nonzero(is_linked))
