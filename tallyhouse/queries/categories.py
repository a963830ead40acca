"""Jobs that train a classifier on labelled transactions and predict missing spending categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.classifier import evaluation, features, inputs, training
from tallyhouse.classifier.filling import fill_ledger
from tallyhouse.classifier.hyperparameters import CONFIDENCE_THRESHOLD
from tallyhouse.operators.transactions import enrich_categories
from tallyhouse.plans.classify import (
    Categoriser,
    keep_books,
    resumable_run,
    select_and_save,
    train_and_save,
    write_back_repeatedly,
)
from tallyhouse.plans.sheets import sheets_table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.queries.context import (
    warehouse_before_date,
    as_of_timestamp,
    create_replay_warehouse,
    warehouse_from_ledger,
    warehouse_from_statements,
)
from tallyhouse.reports import descriptions, spending
from tallyhouse.sources.banks import ACTIVE_SHEETS, get_layouts


def approx_distinct_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct descriptions and households per category."""
    return descriptions.distinct_descriptions(
        warehouse_from_ledger(spark, data_dir)["ledger"]
    )


def frequent_unlabelled_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent unlabelled descriptions, to prioritise manual labelling."""
    return descriptions.frequent_unlabelled_descriptions(
        warehouse_from_ledger(spark, data_dir)["ledger"]
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled ledger entries used to train the classifier."""
    return training.training_set(warehouse_from_ledger(spark, data_dir)["ledger"])


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions labelled with more than one category."""
    return descriptions.conflicting_labels(training_set(spark, data_dir))


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unigram and bigram vocabulary, with document frequencies and weights."""
    return features.term_vocabulary(training_set(spark, data_dir))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sublinear, L2-normalised TF-IDF weights for each training description."""
    training_df = training_set(spark, data_dir)
    return features.tfidf_features(training_df, features.term_vocabulary(training_df))


def amount_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's amount feature for each ledger entry."""
    return features.amount_feature(warehouse_from_ledger(spark, data_dir)["ledger"])


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to shuffled folds, stratified by category."""
    folds_df, _ = training.assign_stratified_folds(training_set(spark, data_dir))
    return folds_df.select("entry_id", "category", "fold")


def inference_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlabelled rows of the active sheets with their model inputs."""
    statement_rows = warehouse_from_statements(spark, data_dir)["statement_rows"]
    return inputs.unlabelled_rows(statement_rows, get_layouts(ACTIVE_SHEETS)).drop(
        "cells"
    )


def inference_inputs_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract model inputs from unlabelled CSV records by header. Quarantine skipped exports."""
    warehouse = warehouse_from_statements(spark, data_dir)
    quarantine_table = warehouse.side_table(
        "quarantine/skipped_exports", "Exports with no category column."
    )
    quarantine_table.replace(
        inputs.exports_without_category(warehouse["statement_files"])
    )
    return inputs.unlabelled_records(warehouse["statement_files"])


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier to all training rows, save it, and return its weights."""
    warehouse = warehouse_from_ledger(spark, data_dir)
    return train_and_save(warehouse, as_of_timestamp(warehouse)).weights()


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the accuracy on each held-out fold."""
    predictions = evaluation.out_of_fold_predictions(training_set(spark, data_dir))
    return evaluation.fold_accuracies(predictions)


def select_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune hyperparameters until the target accuracy is met, save the model and list the trials."""
    warehouse = warehouse_from_ledger(spark, data_dir)
    with resumable_run(
        warehouse, "select", as_of_timestamp(warehouse)
    ) as run_timestamp:
        return select_and_save(warehouse, run_timestamp).as_table(spark)


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction coverage and accuracy at each confidence threshold."""
    predictions = evaluation.out_of_fold_predictions(training_set(spark, data_dir))
    return evaluation.threshold_tradeoff(predictions)


def out_of_fold_label_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manual label with its out-of-fold prediction."""
    predictions = evaluation.out_of_fold_predictions(training_set(spark, data_dir))
    return evaluation.suspect_labels(predictions).drop("description", "local_amount")


def _scored_entries(warehouse: Warehouse) -> DataFrame:
    classifier = train_and_save(warehouse, as_of_timestamp(warehouse))
    return classifier.predict(inputs.unlabelled_entries(warehouse["ledger"]))


def predict_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict each unlabelled entry's category and confidence."""
    return _scored_entries(warehouse_from_ledger(spark, data_dir))


def spending_with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per category group, with high-confidence predictions broken out."""
    warehouse = warehouse_from_ledger(spark, data_dir)
    filled_entries = fill_ledger(
        warehouse["sgd_entries"], _scored_entries(warehouse), CONFIDENCE_THRESHOLD
    )
    return spending.spending_by_origin(
        enrich_categories(filled_entries, warehouse["category_dimension"])
    )


def repeated_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank ledger categories by self-training, retraining on earlier rounds' predictions."""
    warehouse = warehouse_from_ledger(spark, data_dir)
    with resumable_run(
        warehouse, "repeat", as_of_timestamp(warehouse)
    ) as run_timestamp:
        filled_entries = write_back_repeatedly(warehouse, run_timestamp)
    return filled_entries.selectExpr(
        "entry_id",
        "filled_in_cycle AS filled_in_round",
        "predicted_category AS category",
        "confidence",
    )


def classify_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the active sheets' predictions for review without modifying the sheets."""
    warehouse = warehouse_from_ledger(spark, data_dir)
    with resumable_run(
        warehouse, "dry-run", as_of_timestamp(warehouse)
    ) as run_timestamp:
        predictions = Categoriser(warehouse, run_timestamp).dry_run(
            f"{warehouse.folder}/predictions"
        )
    return predictions.drop("cells")


def classify_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the active sheets and fill blank categories with high-confidence predictions."""
    warehouse = warehouse_from_ledger(spark, data_dir)
    with resumable_run(
        warehouse, "write-back", as_of_timestamp(warehouse)
    ) as run_timestamp:
        categoriser = Categoriser(warehouse, run_timestamp)
        return categoriser.outcomes(
            categoriser.write_back(f"{warehouse.folder}/backups").rows
        )


def classify_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger, train on it, write predictions to the sheets, and rebuild the ledger."""
    warehouse = warehouse_from_statements(spark, data_dir)
    with resumable_run(
        warehouse, "rebuild", as_of_timestamp(warehouse)
    ) as run_timestamp:
        return Categoriser(warehouse, run_timestamp).rebuild_ledger(
            f"{warehouse.folder}/backups"
        )


def bookkeeping_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bookkeeping pipeline on prior years' CSV exports, then on all, in one warehouse.

    Returns the final SGD transactions, each with the run, if any, that filled in its category.
    """
    warehouse = create_replay_warehouse(spark, data_dir)
    historical_warehouse = warehouse_before_date(
        warehouse, warehouse.period.year_start, ["export_files"]
    )
    run_timestamps = [
        keep_books(run_warehouse, as_of_timestamp(run_warehouse))
        for run_warehouse in (historical_warehouse, warehouse)
    ]
    filled_in_run = F.array_position(F.lit(run_timestamps), F.col("predicted_by")).cast(
        "int"
    )
    lineage = sheets_table(warehouse).read().drop("household_id")
    return (
        warehouse.table("sgd_transactions")
        .read()
        .join(lineage, "row_id")
        .select(
            *("file_id", "record_no", "household_id", "bank_source", "local_date"),
            *(
                "local_currency",
                "local_amount",
                "category",
                "description",
                "category3",
                "sgd_amount",
            ),
            filled_in_run.alias("filled_in_run"),
            F.when(filled_in_run.isNotNull(), F.col("confidence")).alias("confidence"),
        )
    )
