"""Tests for the cost of model fitting: data passes, aggregations and driver memory."""

import threading

import numpy as np
import pytest
from tallyhouse.functions.frames import create_literal_df
from tallyhouse.session import DriverBudget, side_by_side


class ConcurrencyTracker:
    """Count concurrent calls to `visit`, each blocking until two have overlapped or it times out."""

    def __init__(self):
        self.present = []
        self.sizes = []
        self.joined = threading.Event()

    def visit(self, timeout_seconds):
        self.present.append(None)
        self.sizes.append(len(self.present))
        if len(self.present) > 1:
            self.joined.set()
        self.joined.wait(timeout_seconds)
        self.present.pop()


def make_training_rows(spark, texts, n_categories, n_copies):
    """Build synthetic training rows: about 80% use a fixed label per text, the rest a random one."""
    rng = np.random.default_rng(0)
    label_by_text = {}
    rows = []
    for text in texts:
        random_label = rng.integers(n_categories)
        label = (
            label_by_text.setdefault(text, random_label)
            if rng.random() < 0.8
            else random_label
        )
        rows.append((text, 1.0, str(label)))
    df = create_literal_df(
        spark, rows, "description STRING, local_amount DOUBLE, category STRING"
    )
    return df.crossJoin(spark.range(n_copies))


def test_driver_budget_is_shared_by_small_jobs_and_released_on_failure(spark):
    budget = DriverBudget(2)
    tracker = ConcurrencyTracker()
    with pytest.raises(KeyError), budget.taking(3):
        raise KeyError

    def job():
        with budget.taking(1):
            tracker.visit(30)

    side_by_side(spark, [job, job])
    assert max(tracker.sizes) == 2
