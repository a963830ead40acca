"""End-to-end tests on the sample tables for every built-in job that fits a classifier."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tallyhouse.queries import definitions
from tallyhouse.queries.catalogue import BUILTIN_JOBS
from tallyhouse.sources.banks import ACTIVE_SHEETS
from tests.compare import run_sql

JOBS = (
    "bookkeeping_cycle",
    "classify_and_rebuild",
    "classify_dry_run",
    "classify_write_back",
    "select_classifier",
    "repeated_write_back",
    "cross_validate_classifier",
    "out_of_fold_label_review",
    "threshold_tradeoff",
    "stream_category_predictions",
    "fit_classifier",
)


@pytest.fixture(scope="module")
def result(spark, small_data, medium_data):
    """Look up a job's result. Jobs run concurrently, as each mostly waits for small Spark jobs."""

    def run_job(name):
        data_dir = medium_data if name == "bookkeeping_cycle" else small_data
        return BUILTIN_JOBS[name](spark, data_dir).toArrow().to_pandas()

    with ThreadPoolExecutor(3) as pool:
        futures = {name: pool.submit(run_job, name) for name in JOBS}
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def stated(small_data):
    return lambda name, folder=small_data: run_sql(
        folder, definitions.statement(name)
    ).to_pandas()


def dominant_categories(training):
    """Map descriptions seen at least five times to the category with an 80%+ share, if any."""
    counts = training.groupby(["description", "category"]).size().reset_index(name="n")
    totals = counts.groupby("description")["n"].transform("sum")
    dominant = counts[(totals >= 5) & (counts["n"] >= 0.8 * totals)]
    return dominant.set_index("description")["category"]


def assert_accurate_on_frequent_descriptions(
    training, descriptions, predicted, is_confident
):
    expected = descriptions.map(dominant_categories(training))
    assert expected.notna().any()
    assert is_confident[expected.notna()].mean() >= 0.5
    assert (predicted == expected)[expected.notna() & predicted.notna()].mean() >= 0.9


def is_blank(categories):
    return categories.fillna("").str.strip() == ""


def test_weights_cover_every_category_and_feature(result, stated):
    weights = result("fit_classifier").pivot(
        index="feature", columns="category", values="weight"
    )
    assert set(weights.index) == {
        *stated("term_vocabulary")["term"],
        "<amount>",
        "<intercept>",
    }
    assert set(weights.columns) == set(stated("training_set")["category"])
    assert np.isfinite(weights.to_numpy()).all()


def test_first_trial_matches_cross_validation(result, stated):
    folds = result("cross_validate_classifier")
    trials = result("select_classifier")
    assert folds["n_test"].sum() == len(stated("training_set"))
    assert list(trials["is_chosen"]) == [True]
    metric_columns = ["mean_accuracy", "std_accuracy"]
    assert list(trials.loc[0, metric_columns]) == list(folds.loc[0, metric_columns])
    assert trials.loc[0, "mean_accuracy"] >= 0.77


def test_label_review_and_threshold_tradeoff_use_same_predictions(result):
    review = result("out_of_fold_label_review")
    is_correct = review["category"] == review["predicted_category"]
    assert is_correct.sum() == result("cross_validate_classifier")["n_correct"].sum()
    tradeoff = result("threshold_tradeoff").set_index("threshold")
    assert (
        tradeoff.loc[0.8, "n_written"] - tradeoff.loc[0.8, "n_correct"]
        == review.is_suspect.sum()
    )
    assert tradeoff.loc[0, "coverage"] == 1
    assert tradeoff.loc[0.8, "coverage"] >= 0.4
    assert tradeoff.loc[0.8, "accuracy"] >= 0.85


def test_write_back_matches_dry_run(result, stated):
    dry_run = result("classify_dry_run").set_index("row_id").sort_index()
    assert list(dry_run.index) == sorted(stated("inference_inputs")["row_id"])
    will_write = dry_run["will_write"] == "YES"
    descriptions = dry_run["_description_computed"]
    assert_accurate_on_frequent_descriptions(
        stated("training_set"), descriptions, dry_run.predicted_category, will_write
    )

    rows = result("classify_write_back").set_index("row_id").sort_index()
    filled = rows[rows["is_predicted"]]
    unchanged = rows[~rows["is_predicted"]]
    assert dict(filled["category"]) == dict(dry_run["predicted_category"][will_write])
    assert unchanged["category"].equals(unchanged["old_category"])
    assert list(rows.index[rows["confidence"].notna()]) == list(dry_run.index)


def test_streamed_rows_are_routed_by_confidence(result, stated):
    rows = result("stream_category_predictions")
    assert sorted(rows["row_id"]) == sorted(stated("inference_inputs")["row_id"])
    will_write = rows["route"] == "write"
    assert list(will_write) == list(rows["confidence"] >= 0.8)
    assert_accurate_on_frequent_descriptions(
        stated("training_set"), rows.description, rows.predicted_category, will_write
    )


def test_repeated_write_backs_apply_only_confident_predictions(
    result, stated, small_data
):
    ledger = (
        run_sql(small_data, "FROM ledger_entries").to_pandas().set_index("entry_id")
    )
    rows = result("repeated_write_back").set_index("entry_id")
    assert set(rows.index) == set(ledger.index[is_blank(ledger["category"])])
    assert list(rows["category"].notna()) == list(rows["confidence"] >= 0.8)
    descriptions = ledger["description"].str.lower().str.strip()[rows.index]
    is_first_round = rows["filled_in_round"] == 1
    assert_accurate_on_frequent_descriptions(
        stated("training_set"), descriptions, rows["category"], is_first_round
    )


def assert_only_blanks_are_filled(before, after, join_keys, is_filled):
    joined = after.assign(filled=is_filled).merge(
        before, "outer", join_keys, suffixes=("", "_old"), indicator=True
    )
    assert set(joined["_merge"]) <= {"both", "left_only"}
    assert joined["filled"][joined["_merge"] == "left_only"].all()
    joined = joined[joined["_merge"] == "both"]
    assert list(joined["filled"]) == list(
        joined["category"].fillna("") != joined["category_old"].fillna("")
    )
    assert is_blank(joined["category_old"][joined["filled"]]).all()
    assert joined["local_amount"].equals(joined["local_amount_old"])


def test_rebuild_changes_only_blank_categories(result, stated):
    before = stated("build_ledger")
    after = result("classify_and_rebuild")
    assert_only_blanks_are_filled(
        before, after, ["row_id", "bank_source"], after["is_predicted"]
    )
    needs_prediction = before["row_id"].isin(stated("inference_inputs")["row_id"])
    assert after["is_predicted"].sum() >= needs_prediction.sum() / 4


def test_two_bookkeeping_cycles_fill_blank_export_categories(
    result, stated, medium_data
):
    before = stated("ledger_from_exports", medium_data)
    after = result("bookkeeping_cycle")
    is_filled = after["filled_in_run"].notna()
    assert_only_blanks_are_filled(
        before, after, ["file_id", "record_no", "bank_source"], is_filled
    )
    assert set(after["filled_in_run"][is_filled]) == {1, 2}
    assert (
        list(after["confidence"] >= 0.8)
        == list(is_filled)
        == list(after["confidence"].notna())
    )

    active_file_ids = run_sql(
        medium_data, f"FROM statement_files WHERE layout IN {ACTIVE_SHEETS}"
    )["file_id"]
    needs_prediction = is_blank(before["category"]) & before["file_id"].isin(
        active_file_ids.to_pylist()
    )
    assert is_filled.sum() >= needs_prediction.sum() / 4
    training, filled = (
        rows.assign(description=rows["description"].str.lower().str.strip())
        for rows in (before[~is_blank(before["category"])], after[is_filled])
    )
    assert_accurate_on_frequent_descriptions(
        training, filled["description"], filled["category"], is_filled[is_filled]
    )
