"""Tests for the line-level quality model. The low-quality text is synthetic."""

import random
import zlib

import pyarrow.parquet as pq
import pytest

from tallyhouse.functions.frames import create_literal_df
from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    QualityModel,
    drop_low_quality_documents,
    score_quality,
)
from tests.builders import values
from tests.llm.builders import make_documents, prose


def junk(generator, n_words):
    return prose(generator, n_words).upper().replace(" ", "$$$ ")


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id BIGINT, quality INT")


@pytest.fixture(scope="module")
def model(spark):
    generator = random.Random(1)
    text_builders = [generator.choice([prose, prose, junk]) for _ in range(200)]
    texts = (
        "\n".join(builder(generator, generator.randint(2, 60)) for _ in range(4))
        for builder in text_builders
    )
    label_rows = [
        *enumerate(int(builder is prose) for builder in text_builders),
        (None, 1),
        (0, None),
        (900, 0),
        (901, 1),
    ]
    return QualityModel.fit(
        make_documents(spark, [*enumerate(texts), (900, None)]),
        labels(spark, label_rows),
    )


def test_held_out_accuracy_on_the_sample_corpus(spark, medium_data):
    scored_pdf = queries.quality_scores(spark, medium_data).toArrow().to_pandas()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(x).encode()) % 5 == 0 for x in scored_pdf.doc_id
    ]
    assert list(scored_pdf.predicted) == list(scored_pdf.score >= 0.3)
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9


def test_score_is_length_weighted_mean_of_line_marginals(spark, model):
    generator = random.Random(2)
    lines = [
        prose(generator, 90),
        prose(generator, 50),
        junk(generator, 40),
        junk(generator, 30),
    ]
    (row,) = score_quality(
        make_documents(spark, [(1, "\n \n".join(lines))]), model
    ).collect()
    assert [prob > 0.5 for prob in row.line_scores] == [True, True, False, False]
    weighted_sum = sum(
        len(line) * prob for line, prob in zip(lines, row.line_scores, strict=True)
    )
    assert row.score == pytest.approx(weighted_sum / sum(map(len, lines)))


def test_line_score_depends_on_adjacent_lines_but_not_other_documents(model):
    generator = random.Random(3)
    texts = [
        f"{builder(generator, 40)}\nSo\n{builder(generator, 40)}"
        for builder in (prose, junk)
    ]
    _, batch_marginals = model.line_marginals(texts)
    assert batch_marginals[1] > 0.5 > batch_marginals[4]
    assert list(batch_marginals[3:]) == pytest.approx(
        list(model.line_marginals(texts[1:])[1])
    )


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    generator = random.Random(4)
    clean_text = prose(generator, 30)
    text_with_junk_suffix = f"{clean_text}\n" * 2000 + junk(generator, 150_000)
    documents_df = make_documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, text_with_junk_suffix),
            (None, clean_text),
            (5, clean_text),
            (5, clean_text),
        ],
    )
    scores = [
        score
        for _, score in values(score_quality(documents_df, model), "doc_id", "score")
    ]
    assert scores[1:4] == [0, 0, 0]
    assert scores[0] == pytest.approx(scores[-1])
    assert values(drop_low_quality_documents(documents_df, model)) == values(
        documents_df.where(documents_df.text == clean_text)
    )
    assert score_quality(make_documents(spark, []), model).isEmpty()


def test_score_defaults_to_half_without_labels(spark):
    documents_df = make_documents(spark, [(1, "Words.")])
    assert values(
        score_quality(documents_df, QualityModel.fit(documents_df, labels(spark, []))),
        "score",
    ) == [(0.5,)]
