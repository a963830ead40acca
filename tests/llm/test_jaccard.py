"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jaccard, partenum, queries
from tallyhouse.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from tallyhouse.llm.shingles import InvertedSets
from tallyhouse.settings import LOOKUP_ROWS_SETTING
from tests.builders import values
from tests.compare import assert_same_rows, run_sql
from tests.llm.builders import make_documents, prose, reference_connected_components


def brute_force_clusters(rows):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - 4)) if words else ()
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(shingles.items(), 2)
        if x and 5 * len(x & y) >= 4 * (len(x) + len(y) - len(x & y))
    ]
    components = reference_connected_components(shingles, edges)
    degrees = Counter(itertools.chain(*edges))
    return sorted(
        (doc_id, len(x), components[doc_id], degrees[doc_id])
        for doc_id, x in shingles.items()
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from(["1/2", "4/5", "1"]),
    st.integers(0, 999),
)
def test_sets_at_the_threshold_share_a_signature(
    n_common, left_fraction, threshold, seed
):
    rng, threshold = np.random.default_rng(seed), Fraction(threshold)
    elements = rng.integers(2**64, size=int(n_common / threshold), dtype=np.uint64)
    n_left = round(left_fraction * (len(elements) - n_common))
    sampled = np.sort(elements[rng.random(len(elements)) < 0.7])
    frequent = partenum.FrequentElements(
        sampled, rng.integers(4, 40, len(sampled), np.int8)
    )
    left, right = (
        set(partenum.compute_signatures(np.sort(subset), threshold, frequent)[0])
        for subset in (elements[: n_left + n_common], elements[n_left:])
    )
    assert left & right


def test_shared_boilerplate_causes_no_signature_collisions():
    rng = np.random.default_rng(1)
    boilerplate, *unique_sets = np.sort(
        rng.integers(2**64, size=(40, 100), dtype=np.uint64)
    )
    frequent = partenum.FrequentElements(boilerplate, np.full(100, 10, np.int8))
    signatures = [
        partenum.compute_signatures(
            np.append(boilerplate, x), Fraction(4, 5), frequent
        )[0]
        for x in unique_sets
    ]
    assert max(Counter(np.concatenate(signatures)).values()) == 1


def test_intersection_sizes_with_frequent_and_rare_elements():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.zipf(1.3, 60).astype(np.uint64)) for _ in range(150)]
    expected = [[len(np.intersect1d(x, y)) for y in sets[90:]] for x in sets[:90]]
    assert (
        InvertedSets(sets[:90]).overlaps(InvertedSets(sets[90:])).tolist() == expected
    )


def test_clusters_skewed_groups_chains_and_boilerplate_in_small_blocks(
    spark, configure
):
    rng = random.Random(4)
    base_text, boilerplate, chain_text = (prose(rng, n) for n in (130, 60, 400))
    texts = [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(150)]
    texts += [f"{boilerplate} {prose(rng, rng.randint(1, 40))}" for _ in range(80)]
    texts += [
        " ".join(chain_text.split()[start : start + 64]) for start in range(0, 300, 6)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    configure(LOOKUP_ROWS_SETTING, 10)
    result_df = cluster_by_jaccard(
        make_documents(spark, rows).repartition(5), block_shingles=1000
    )
    assert values(result_df) == brute_force_clusters(rows)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = prose(random.Random(5), 150_000)
    nine_words = "a b c d e f g h i"
    texts = [
        None,
        "",
        " \t\r\n",
        None,
        "One",
        "oNE\x0b",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "b a",
        "x " * 9,
        "x " * 5,
    ]
    rows = list(
        enumerate(
            [
                *texts,
                nine_words,
                nine_words[:-2],
                nine_words[4:],
                long_text,
                f"{long_text} more",
            ]
        )
    )
    docs_df = make_documents(spark, [*rows, rows[4], rows[5], (None, "One")])
    expected = brute_force_clusters(rows)
    assert values(cluster_by_jaccard(docs_df)) == expected

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    canonical_ids = [
        (doc_id,) for doc_id, _, component, _ in expected if doc_id == component
    ]
    assert values(deduped_df, "doc_id") == [(None,), *canonical_ids]


def test_hot_doc_id_is_sent_to_its_block_once(spark, monkeypatch):
    text = prose(random.Random(6), 100)
    sent_nodes = []
    original_stream_past = jaccard.stream_past

    def spy_stream_past(block_rows_df, *args):
        sent_nodes.extend(values(block_rows_df, "node"))
        return original_stream_past(block_rows_df, *args)

    monkeypatch.setattr(jaccard, "stream_past", spy_stream_past)
    rows = [*((1, f"{text} {n % 2}") for n in range(500)), (2, text), (3, "Apart.")]
    assert values(
        cluster_by_jaccard(make_documents(spark, rows))
    ) == brute_force_clusters(rows)
    assert sent_nodes == [(1,), (2,)]


def test_signatures_are_batched_before_shuffle(spark, monkeypatch):
    rng = random.Random(7)
    shuffle_row_counts = []
    original_buckets = jaccard._buckets

    def spy_buckets(signatures_df):
        shuffle_row_counts.append(signatures_df.count())
        return original_buckets(signatures_df)

    monkeypatch.setattr(jaccard, "_buckets", spy_buckets)
    texts = [prose(rng, 1000) for _ in range(30)]
    rows = list(enumerate([*texts, apply_random_edits(rng, texts[0], 3)]))
    assert values(
        cluster_by_jaccard(make_documents(spark, rows).coalesce(1))
    ) == brute_force_clusters(rows)
    assert shuffle_row_counts[0] < 20 * len(rows)


def test_only_candidate_texts_are_replicated_to_other_blocks(spark):
    texts_df = spark.range(50).selectExpr("id AS node", "'text' AS text")
    members_df = texts_df.selectExpr("node", "1L AS copies", "1L AS n_shingles")
    buckets_df = texts_df.selectExpr("if(node < 30, 1L, 2L) AS bucket", "node")
    postings_df = buckets_df.union(
        texts_df.filter("node IN (0, 49)").selectExpr("3L", "node")
    )
    block_rows_df = jaccard._visits(
        texts_df, postings_df, jaccard._blocks(postings_df, members_df, 2**21)
    )
    assert values(block_rows_df.filter("is_guest"), "node") == [(49,)]
    assert block_rows_df.filter("at_home AND NOT is_guest").count() == 50


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert cluster_by_jaccard(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(make_documents(spark, []), threshold=0)


def test_text_duplicates_matches_reference_sql_on_sample_data(spark, medium_data):
    expected = run_sql(medium_data, queries.get_reference_sql("text_duplicates"))
    assert_same_rows(queries.text_duplicates(spark, medium_data), expected)
