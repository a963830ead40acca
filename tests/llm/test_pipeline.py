"""End-to-end tests for the corpus pipeline stages. The credential in the test data is fake."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.tokens import read_tokenizer
from tallyhouse.sources.scratch import materialise_to_scratch
from tests.builders import values
from tests.llm.builders import make_documents, prose


@pytest.fixture(scope="module")
def outputs(spark, small_data):
    rng = random.Random(1)
    clean_texts = [prose(rng, 200) for _ in range(6)]
    rows = [
        *((doc_id, text, "ab"[doc_id > 1]) for doc_id, text in enumerate(clean_texts)),
        (0, clean_texts[0], "a"),
        (10, clean_texts[1], None),
        (11, f"{clean_texts[2]} Two more.", "b"),
        (12, clean_texts[3].replace(" ", "$$$ "), "b"),
        (13, f"{prose(rng, 90)} password = abcd1234efgh {prose(rng, 90)}", "a"),
        (14, None, "b"),
        (15, "", "b"),
        (None, prose(rng, 50), None),
    ]
    results = {"documents": (docs_df := make_documents(spark, rows))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialise_to_scratch(
            stage(spark, docs_df, small_data), name
        )
    return results


def test_each_stage_transforms_rows_and_preserves_columns(outputs):
    input_df, filtered_df, deduped_df, redacted_df, mixed_df, _ = outputs.values()
    assert all(
        df.columns == input_df.columns
        for df in (filtered_df, deduped_df, redacted_df, mixed_df)
    )
    assert values(filtered_df, "doc_id") == list(zip([None, 0, *range(6), 10, 11, 13]))
    assert values(deduped_df, "doc_id") == list(zip([None, *range(6), 13]))
    (redacted_row,) = redacted_df.filter(
        "text LIKE '%password = <redacted> %'"
    ).collect()
    assert (redacted_row.doc_id, redacted_row.n_chars) == (13, len(redacted_row.text))
    assert len(set(values(redacted_df, "text")) - set(values(deduped_df, "text"))) == 1
    chars_by_source = dict(mixed_df.groupBy("source").sum("n_chars").collect())
    assert chars_by_source["a"] > 1.5 * chars_by_source["b"]


def test_packed_sequences_preserve_source_mix_order(spark, outputs):
    mixed_df = outputs["source_mix"].select(
        "_metadata.file_name", "_metadata.row_index", "text"
    )
    tokenizer = Tokenizer.from_str(read_tokenizer(spark))
    expected = [
        x for *_, text in values(mixed_df) for x in (*tokenizer.encode(text).ids, 1)
    ]
    pieces = values(outputs["packing"], "sequence_id", "offset", "ids")
    assert (
        np.frombuffer(b"".join(ids for *_, ids in pieces), "<u4").tolist() == expected
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, small_data, stage):
    assert stage(spark, make_documents(spark, []), small_data).isEmpty()


def test_pipeline_filters_low_quality_documents_from_sample_data(spark, medium_data):
    packed_ids = set(values(corpus_pipeline.run(spark, medium_data), "doc_id"))
    low_quality_df = queries.read_table(spark, medium_data, "labels").filter(
        "quality = 0"
    )
    assert len(packed_ids) > 400
    assert len(packed_ids.intersection(values(low_quality_df, "doc_id"))) <= 1
