"""Test the licence classifier on text not seen during training."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import licences, queries
from tests.builders import values
from tests.llm.builders import make_documents, prose

UNSEEN_LICENCE_TEXTS = {
    "This library is released under the MIT licence, see the notes.": "MIT",
    '# Licensed under the Apache License,\n# Version 2.0 (the "License");': "Apache",
    "The code is licensed under the GNU General Public License, version 2.": "GPL",
    "It is licensed under the GNU Lesser General Public License, version 3.": "LGPL",
    "Our server is released under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos are licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "Content licensed under CC BY 4.0 unless noted.": "CC-BY",
    "Maps licensed under CC BY-NC-SA 3.0": "CC-BY-NC",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "He lost his fishing license and was released under caution.": "unknown",
    "An Apache helicopter flew over MIT in public.": "unknown",
    "The table is reserved, and all are within their rights.": "unknown",
    "Version 2.0 of the software is free.": "unknown",
}


@pytest.fixture(scope="module")
def ordinary(spark):
    rng = random.Random(1)
    return make_documents(spark, [(doc_id, prose(rng, 30)) for doc_id in range(400)])


@pytest.fixture(scope="module")
def model(ordinary):
    return licences.LicenceModel.fit(licences.generate_training_examples(ordinary))


def test_classifies_unseen_notices_and_hard_negatives(spark, model):
    texts = (
        f"Some words first.\n{notice}\n\nMore words." for notice in UNSEEN_LICENCE_TEXTS
    )
    actual = values(
        licences.document_licences(make_documents(spark, enumerate(texts)), model)
    )
    assert (
        dict(zip(UNSEEN_LICENCE_TEXTS, (row[1] for row in actual), strict=True))
        == UNSEEN_LICENCE_TEXTS
    )


def test_confidence_is_calibrated_on_perturbed_examples(spark, model):
    examples_df = licences.generate_training_examples(make_documents(spark, []))
    truncated = F.regexp_replace("paragraph", r"^\S+ ", "").alias("paragraph")
    predictions_df = model.classify(
        examples_df.select(F.col("family").alias("truth"), truncated)
    )
    is_correct = (F.col("family") == F.col("truth")).cast("double")
    accuracy, confidence = predictions_df.agg(
        F.avg(is_correct), F.avg("confidence")
    ).first()
    assert accuracy > 0.85
    assert confidence == pytest.approx(accuracy, abs=0.05)


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    docs_df = make_documents(spark, [(1, "Apache 2.0 license, licensed apache, spdx")])
    assert values(licences.find_notices(docs_df, model), "family", "confirmed") == [
        ("Apache", False)
    ]
    assert values(licences.document_licences(docs_df, model)) == [
        (1, "unknown", None, None, [], 1)
    ]


def test_handles_edge_case_rows(spark, model):
    two_notices = "All rights reserved.\nReleased under the MIT License."
    long_text = (
        f"{prose(random.Random(2), 100_000)[:-1]} released under the MIT License"
    )
    rows = [
        (None, two_notices),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, two_notices),
        (4, two_notices),
    ]
    assert values(
        licences.document_licences(make_documents(spark, rows), model),
        "doc_id",
        "families",
    ) == [
        (None, ["MIT", "proprietary"]),
        (1, []),
        (2, []),
        (3, ["MIT"]),
        (4, ["MIT", "proprietary"]),
    ]
    assert licences.document_licences(make_documents(spark, []), model).isEmpty()


def test_licence_scan_matches_keyword_search_on_sample_data(spark, medium_data):
    family_by_keyword = {
        "MIT": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "BY-NC": "CC-BY-NC",
        "rights": "proprietary",
    }
    expected = [
        (
            row["doc_id"],
            ",".join(
                sorted(
                    x for kw, x in family_by_keyword.items() if f" {kw} " in row["text"]
                )
            ),
        )
        for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    ]
    assert values(
        queries.licence_scan(spark, medium_data), "doc_id", "families"
    ) == sorted(expected)
