"""Test that sequence packing preserves every token in order and minimises cost."""

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tallyhouse.llm.tokens import encoder_for, read_tokenizer
from tests.builders import values
from tests.llm.builders import make_documents, prose

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x85\xa0\x1c\N{EM SPACE}\N{IDEOGRAPHIC SPACE}.!'1é食🎁<",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition(spark):
    return read_tokenizer(spark)


@pytest.fixture(scope="module")
def tokenizer(definition):
    return Tokenizer.from_str(definition)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_word_lookup_encoder_matches_tokenizer(definition, tokenizer, texts):
    ids, end_offsets = encoder_for(definition).encode(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    assert [list(part) for part in np.split(ids, end_offsets[:-1])] == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_minimum_cost(segments):
    offsets = [0, *itertools.accumulate(length for length, _ in segments)]
    penalties = dict(
        zip(offsets, [0, *(penalty for _, penalty in segments)], strict=True)
    )

    def compute_cost(cuts):
        spans = list(itertools.pairwise(cuts))
        fits_window = all(stop - start <= 10 for start, stop in spans)
        return (
            sum(10 - (stop - start) + penalties[stop] for start, stop in spans)
            if fits_window
            else np.inf
        )

    interior_cuts = (
        itertools.combinations(offsets[1:-1], n) for n in range(len(offsets))
    )
    min_cost = min(
        compute_cost([0, *cuts, offsets[-1]])
        for cuts in itertools.chain(*interior_cuts)
    )
    assert (
        compute_cost(find_optimal_cuts(offsets, list(penalties.values()), 10))
        == min_cost
    )


def test_edge_case_rows_round_trip_in_order_regardless_of_partitioning(
    spark, tokenizer, configure
):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "x" * 5000,
        "word " * 900,
        *(prose(rng, n * n) for n in range(1, 30)),
    ]
    rows = [
        *enumerate(texts, start=-3),
        (50, "Twice."),
        (50, "Twice."),
        (None, "Last."),
    ]
    config = PackingConfig(window=64, stretch_bytes=5000)
    pieces_df = pack_documents(make_documents(spark, rows[::-1]), packing=config)

    sequences = values(assemble_sequences(pieces_df, window=64, pad_id=7))
    tokens = []
    for _, ids, n_tokens, offsets in sequences:
        ids = np.frombuffer(ids, "<u4").tolist()
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (64 - n_tokens)
        )
        assert offsets[0] == 0
        tokens += ids[:n_tokens]
    assert tokens == [
        token for _, text in rows for token in (*encode_token_ids(tokenizer, text), 1)
    ]

    baseline = values(pieces_df)
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    assert (
        values(
            pack_documents(make_documents(spark, rows).repartition(4), packing=config)
        )
        == baseline
    )


@pytest.mark.parametrize(("doc_id", "n_texts"), [(None, 600), (7, 600), (7, 1)])
def test_rows_with_duplicate_ids_are_split_across_sections(
    spark, tokenizer, doc_id, n_texts
):
    texts = [prose(random.Random(n % n_texts), 15) for n in range(600)]
    docs_df = make_documents(
        spark, [(1, "First."), *((doc_id, text) for text in texts)]
    )
    pieces = pack_documents(
        docs_df, packing=PackingConfig(window=64, stretch_bytes=3000)
    )
    pieces = values(pieces, "sequence_id", "offset", "start", "ids")
    actual = []
    for *_, start, ids in pieces:
        actual.append(
            (actual.pop() if start else []) + np.frombuffer(ids, "<u4").tolist()
        )
    expected = [[*encode_token_ids(tokenizer, text), 1] for text in ("First.", *texts)]
    assert (actual[0], sorted(actual)) == (expected[0], sorted(expected))
    section_sizes = np.bincount([sequence_id >> 32 for sequence_id, *_ in pieces])
    assert section_sizes.max() < len(pieces) / 8


def test_cuts_prefer_document_boundaries_then_sentence_boundaries(spark, tokenizer):
    docs_df = make_documents(
        spark,
        [
            (2, "One two. Three four"),
            (1, "So it is. Pi is 3.14 or so. The end is near"),
        ],
    )
    pieces_df = pack_documents(
        docs_df, -docs_df.doc_id, PackingConfig(window=9)
    ).orderBy("sequence_id", "offset")
    assert [
        (row.offset, tokenizer.decode(np.frombuffer(row.ids, "<u4")))
        for row in pieces_df.collect()
    ] == [
        (0, 'One two. Three four"'),
        (0, "So it is."),
        (0, " Pi is 3.14 or so."),
        (0, ' The end is near"'),
    ]
    assert pack_documents(docs_df.limit(0)).isEmpty()


def test_packs_sample_data_losslessly_with_high_utilisation(
    spark, tokenizer, medium_data
):
    rows = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    tokens_by_doc = {
        row["doc_id"]: np.array([*encode_token_ids(tokenizer, row["text"]), 1], "<u4")
        for row in rows
    }
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in (
        queries.packed_pieces(spark, medium_data)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            seq_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(tokens)
        doc_offsets[piece.doc_id] += piece.length
        seq_lengths[piece.sequence_id] += piece.length
    assert list(doc_offsets.items()) == sorted(
        (doc_id, len(tokens)) for doc_id, tokens in tokens_by_doc.items()
    )
    assert max(seq_lengths.values()) <= 2048
    assert sum(seq_lengths.values()) > 0.98 * 2048 * len(seq_lengths)
