"""Tests for cross-validation folds, fitting, scoring and model selection."""

import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tallyhouse.classifier.features import (
    amount_feature,
    term_vocabulary,
    tfidf_features,
)
from tallyhouse.classifier.hyperparameters import DEFAULTS, Hyperparameters
from tallyhouse.classifier.training import (
    NoTrainingDataError,
    assign_stratified_folds,
    training_set,
)
from tallyhouse.queries import definitions
from tallyhouse.settings import GROUP_ROWS_SETTING, LOOKUP_ROWS_SETTING
from tallyhouse.sources.inputs import Inputs
from tests.builders import make_entry, make_input_df, values
from tests.compare import assert_same_rows, run_sql


def ledger(spark, *rows):
    """A ledger from (description, amount, category)."""
    entries = [
        make_entry(
            None, amount, entry_id=entry_id, description=description, category=category
        )
        for entry_id, (description, amount, category) in enumerate(rows)
    ]
    return make_input_df(spark, "ledger_entries", entries)


@pytest.fixture(scope="module")
def training(spark, small_data):
    return training_set(Inputs(spark, small_data).read("ledger_entries"))


class DenseProblem:
    """Dense-matrix form of the training problem, built from the reference SQL features."""

    def __init__(self, data_dir):
        training_pdf, tfidf_pdf, amounts_pdf = (
            run_sql(data_dir, definitions.statement(name))
            .to_pandas()
            .set_index("entry_id")
            for name in ("training_set", "tfidf_features", "amount_feature")
        )
        self.features = (
            tfidf_pdf.pivot(columns="term", values="weight")
            .reindex(training_pdf.index)
            .fillna(0)
        )
        self.features["<amount>"] = amounts_pdf["amount_feature"]
        self.features["<intercept>"] = 1.0
        self.categories = sorted(set(training_pdf["category"]))
        self.labels = training_pdf["category"].to_numpy()[:, None] == np.array(
            self.categories
        )

    def matrix(self, classifier):
        weights_pdf = classifier.weights().toArrow().to_pandas()
        assert len(weights_pdf) == self.features.shape[1] * len(self.categories)
        pivoted_pdf = weights_pdf.pivot(
            index="feature", columns="category", values="weight"
        )
        return pivoted_pdf.loc[self.features.columns, self.categories].to_numpy()

    def probabilities(self, weights):
        exp_logits = np.exp(self.features.to_numpy() @ weights)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def objective(self, weights):
        loss = -np.log(self.probabilities(weights)[self.labels]).sum()
        return DEFAULTS.c * loss + (weights[:-1] ** 2).sum() / 2

    def gradient(self, weights):
        gradient = (
            DEFAULTS.c
            * self.features.to_numpy().T
            @ (self.probabilities(weights) - self.labels)
        )
        gradient[:-1] += weights[:-1]
        return gradient

    def minimum(self, weights):
        """Return the minimum objective value, found by gradient descent with momentum."""
        velocity = np.zeros_like(weights)
        for _ in range(600):
            gradient = self.gradient(weights)
            velocity = 0.93 * velocity - 2e-3 * gradient
            weights = weights + velocity
        assert np.abs(gradient).max() < 1e-3
        return self.objective(weights)


@pytest.fixture(scope="module")
def problem(small_data):
    return DenseProblem(small_data)


def test_tfidf_matches_sql_with_broadcast_disabled(training, small_data, configure):
    configure(LOOKUP_ROWS_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    expected = run_sql(small_data, definitions.statement("tfidf_features"))
    assert_same_rows(tfidf_features(training, term_vocabulary(training)), expected)


def test_training_set_excludes_blank_and_singleton_labels(spark):
    labels = ["A", "A", "A ", "B", " ", " ", None]
    ledger_df = ledger(
        spark,
        *((" CAFÉ\t", 1, label) for label in labels),
        (None, 1, "B"),
        ("x", None, "B")
    )
    assert values(training_set(ledger_df)) == [(0, "café", 1, "A"), (1, "café", 1, "A")]
    assert values(amount_feature(ledger_df).where("entry_id IN (0, 8)")) == [
        (0, True, 0),
        (8, False, -0.1),
    ]
    with pytest.raises(NoTrainingDataError):
        training_set(ledger_df.where("entry_id > 0"))


def test_vocabulary_excludes_single_characters_and_high_frequency_terms(spark):
    texts = ["pay é_1 x 食堂-café", "pay é_1, 食堂 café", "pay", "pay pay"]
    training_df = training_set(ledger(spark, *((text, 1, "A") for text in texts)))
    actual = values(term_vocabulary(training_df, Hyperparameters(ngram=3)), "term")
    bigrams_and_trigrams = {
        "pay é_1",
        "é_1 食堂",
        "食堂 café",
        "pay é_1 食堂",
        "é_1 食堂 café",
    }
    assert {term for (term,) in actual} == {
        "é_1",
        "食堂",
        "café",
    } | bigrams_and_trigrams


def test_folds_are_balanced_shuffled_and_independent_of_partitioning(
    training, configure
):
    folds_df, n_folds = assign_stratified_folds(training)
    assignments = values(folds_df, "entry_id", "category", "fold")
    fold_sizes = defaultdict(Counter)
    for _, category, fold in assignments:
        fold_sizes[category][fold] += 1
        fold_sizes[None][fold] += 1
    assert n_folds == 5
    assert all(
        np.ptp([counts[fold] for fold in range(5)]) <= 1
        for counts in fold_sizes.values()
    )
    largest_category = max(
        filter(None, fold_sizes), key=lambda category: fold_sizes[category].total()
    )
    fold_deltas = (
        np.diff(
            [fold for _, category, fold in assignments if category == largest_category]
        )
        % 5
    )
    assert np.bincount(fold_deltas).max() < 0.4 * len(fold_deltas)

    configure(LOOKUP_ROWS_SETTING, 3)
    configure(GROUP_ROWS_SETTING, 10)
    repartitioned_folds_df, _ = assign_stratified_folds(training.repartition(3))
    assert values(repartitioned_folds_df, "entry_id", "category", "fold") == assignments


def test_small_training_set_reduces_fold_count(spark):
    folds_df, n_folds = assign_stratified_folds(
        training_set(ledger(spark, *[("x", 1, "A")] * 7))
    )
    assert (n_folds, sorted(Counter(values(folds_df, "fold")).values())) == (
        3,
        [2, 2, 3],
    )
