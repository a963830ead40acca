"""Order-preserving packing of documents into fixed-length training sequences.

The sorted corpus is split at document boundaries into chunks of a few megabytes, which are packed
independently. Within a chunk, dynamic programming chooses the cut points that minimise padding plus
the penalties for splitting documents. The texts are shuffled once.

The token stream is deterministic across clusters. So are the cut points, unless duplicates of one
row span megabytes, in which case their distribution across tasks depends on input partitioning.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.llm.batches import Batches, byte_lengths, map_batches, concat_ranges
from tallyhouse.llm.relations import with_prefix_sums
from tallyhouse.llm.tokens import Encoder, encoder_for, read_tokenizer
from tallyhouse.sources.scratch import materialise_to_scratch

_PIECE_SCHEMA = (
    "doc_id BIGINT, position BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT"
)

# Section boundaries are broadcast, so their count is capped. Larger corpora get larger sections.
_MAX_SECTIONS = 2**18
_SEQUENCES_PER_SECTION = 2**32

# Number of candidate cut points per window inside a long sentence.
_TRUNCATIONS_PER_WINDOW = 256

_SORT_KEY = ("major", "minor", "version")
_MAX_INT64 = 2**63 - 1


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties, with penalties measured in padding tokens.

    A cut between documents has no penalty. A cut between sentences costs `sentence_penalty`.
    Sentences longer than `long_sentence` tokens may also be split, at `truncation_penalty`.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 24
    truncation_penalty: int = 96
    long_sentence: int = 128
    stretch_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if min(self.window, self.long_sentence, self.stretch_bytes) < 1:
            raise ValueError(
                "The window, a long sentence and a stretch must have a length."
            )


def pack_documents(
    documents: DataFrame,
    position: ColumnOrName = "doc_id",
    packing: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each `text`, append `packing.end_id`, and split the token stream into sequences.

    Returns one row per document segment: `doc_id`, `position`, the segment's `start` and `length`
    within the document's `doc_tokens`, its token `ids` as little-endian unsigned 32-bit integers,
    and its `sequence_id` and `offset` in that sequence. Each token belongs to exactly one segment.
    Sequence ids are increasing but not consecutive, and the segments of a sequence are contiguous
    from offset 0.

    Documents are ordered by the integer `position`, then `doc_id` (both nulls last), then a text
    hash, which allows any number of rows with null or duplicate ids to be split across partitions.
    A null or empty text yields only the end token, and a long text spans multiple sequences.
    Duplicate rows are all packed. Other columns are ignored, and empty input yields empty output.
    """
    spark = documents.sparkSession
    df = documents.select(
        F.col("doc_id").cast("long"),
        as_column(position).cast("long").alias("position"),
        F.col("text").cast("string"),
    )
    major, minor = (
        F.coalesce(name, F.lit(_MAX_INT64)) for name in ("position", "doc_id")
    )
    df = df.withColumns({"major": major, "minor": minor, "version": F.xxhash64("text")})
    boundaries = spark.sparkContext.broadcast(
        _compute_section_boundaries(df, packing.stretch_bytes)
    )
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_path))
    sectioned_df = map_batches(
        df,
        partial(_assign_sections, boundaries),
        f"{df.schema.toDDL()}, section BIGINT",
    )
    sorted_df = (
        sectioned_df.repartition("section")
        .sortWithinPartitions("section", *_SORT_KEY)
        .select("section", "doc_id", "position", "text")
    )
    return map_batches(
        sorted_df, partial(_pack_sections, packing, tokenizer), _PIECE_SCHEMA
    )


def assemble_sequences(
    segments: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble the segments from `pack_documents` into one row per sequence.

    Each row has the sequence's `ids`, `n_tokens` and segment `offsets`. A sequence is padded to
    `window` unless its length is already a power of two.
    """
    sorted_segments = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    padded_ids = F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
    )


def find_optimal_cuts(
    offsets: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost cut points among ascending `offsets`, including the first and last.

    A sequence costs its padding plus the penalty of the cut that ends it. Cutting at j after a cut
    at i therefore costs (cost[i] + offsets[i]) + window - offsets[j] + penalties[j]. A monotonic
    queue computes the sliding-window minimum of the parenthesised term in linear time.
    Adjacent offsets must be at most `window` apart.
    """
    predecessors = [0]
    queue = deque([(offsets[0], offsets[0], 0)])
    for index in range(1, len(offsets)):
        offset = offsets[index]
        while queue[0][1] < offset - window:
            queue.popleft()
        adjusted_cost, _, best_index = queue[0]
        predecessors.append(best_index)
        adjusted_cost += window + penalties[index]
        while queue and queue[-1][0] >= adjusted_cost:
            queue.pop()
        queue.append((adjusted_cost, offset, index))
    cut_indices = [len(offsets) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [offsets[index] for index in reversed(cut_indices)]


def _compute_section_boundaries(
    df: DataFrame, chunk_bytes: int
) -> list[tuple[int, ...]]:
    """Return the starting sort keys of sections of roughly equal byte size."""
    size = (F.zeroifnull(F.octet_length("text")).cast("long") + 1).alias("size")
    sizes = materialise_to_scratch(df.select(*_SORT_KEY, size), "sizes")
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    section_bytes = max(chunk_bytes, math.ceil(total_bytes / _MAX_SECTIONS))
    offsets_df = with_prefix_sums(sizes, [], _SORT_KEY, before="size")
    sections = offsets_df.groupBy(F.floor(F.col("before") / section_bytes))
    boundaries = sections.agg(F.min(F.struct(*_SORT_KEY)).alias("first")).select(
        "first.*"
    )
    return sorted(map(tuple, boundaries.collect()))


def _assign_sections(firsts: Broadcast, batches: Batches) -> Batches:
    """Add each row's `section`, distributing duplicate keys across the sections they span.

    Counters are kept per key, so a retried task makes the same assignments regardless of row order.
    """
    boundaries = firsts.value
    key_counts = Counter()
    partition_id = TaskContext.get().partitionId()

    def assign_section(key: tuple[int, ...]) -> int:
        last = bisect_right(boundaries, key) - 1
        if last == 0 or boundaries[last - 1] != key:
            return last
        key_counts[key] += 1
        return last - hash((partition_id, key_counts[key])) % (
            last + 1 - bisect_left(boundaries, key)
        )

    for batch in batches:
        keys = zip(*(batch[name].to_pylist() for name in _SORT_KEY), strict=True)
        yield batch.append_column(
            "section", pa.array(map(assign_section, keys), pa.int64())
        )


def _stretches(
    batches: Batches, chunk_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rebatch sorted rows into chunks, flushing at a section boundary or at `chunk_bytes`."""
    buffer, section, buffered_bytes = [], None, 0
    for batch in batches:
        start = 0
        sizes = byte_lengths(batch["text"]).tolist()
        for index, row_section in enumerate(batch["section"].to_pylist()):
            if buffered_bytes and (
                row_section != section or buffered_bytes >= chunk_bytes
            ):
                yield section, pa.concat_batches(
                    [*buffer, batch.slice(start, index - start)]
                )
                buffer, start, buffered_bytes = [], index, 0
            section = row_section
            buffered_bytes = buffered_bytes + sizes[index] + 1
        buffer.append(batch.slice(start))
    if buffered_bytes:
        yield section, pa.concat_batches(buffer)


def _pack_sections(
    packing: PackingConfig, tokenizer: Broadcast, batches: Batches
) -> Batches:
    next_id = 0
    for section, chunk in _stretches(batches, packing.stretch_bytes):
        next_id = max(next_id, section * _SEQUENCES_PER_SECTION)
        segments = _pieces(chunk, encoder_for(tokenizer.value), packing, next_id)
        next_id = segments["sequence_id"][-1].as_py() + 1
        yield segments


def _pieces(
    documents: pa.RecordBatch,
    encoder: Encoder,
    packing: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    ids, doc_ends = encoder.encode(documents["text"])
    sentence_starts = encoder.sentence_starts(ids)
    sentence_starts += np.searchsorted(doc_ends, sentence_starts, side="right")
    ids = np.insert(ids, doc_ends, packing.end_id).astype("<u4", copy=False)
    doc_boundaries = np.append(0, doc_ends + np.arange(1, len(doc_ends) + 1))

    cuts = np.array(
        find_optimal_cuts(
            *_find_candidate_cuts(doc_boundaries, sentence_starts, packing),
            packing.window,
        )
    )
    segment_boundaries = np.union1d(cuts, doc_boundaries)
    starts = segment_boundaries[:-1]
    doc_indices = np.searchsorted(doc_boundaries, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    buffers = [None, pa.py_buffer(4 * segment_boundaries), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "position": documents["position"].take(doc_indices),
            "start": starts - doc_boundaries[doc_indices],
            "length": np.diff(segment_boundaries),
            "ids": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
                pa.binary()
            ),
            "doc_tokens": np.diff(doc_boundaries)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
        }
    )


def _find_candidate_cuts(
    doc_boundaries: np.ndarray, sentence_starts: np.ndarray, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the candidate cut offsets in the token stream and their penalties."""
    penalties = np.full(doc_boundaries[-1] + 1, -1, np.int32)
    penalties[sentence_starts] = packing.sentence_penalty
    penalties[doc_boundaries] = 0
    offsets = np.flatnonzero(penalties >= 0)
    lengths = np.diff(offsets)
    is_long = lengths > min(packing.long_sentence, packing.window)
    interior_offsets = concat_ranges(offsets[:-1][is_long] + 1, lengths[is_long] - 1)
    stride = max(1, packing.window // _TRUNCATIONS_PER_WINDOW)
    penalties[interior_offsets[interior_offsets % stride == 0]] = (
        packing.truncation_penalty
    )
    offsets = np.flatnonzero(penalties >= 0)
    return offsets.tolist(), penalties[offsets].tolist()
