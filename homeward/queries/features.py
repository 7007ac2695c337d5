"""Feature engineering on staged stays: the training table, train/test splits and feature encoding."""

from pyspark.sql import DataFrame, SparkSession

from homeward import tables
from homeward.ml import layout, splits
from homeward.operators.requests import valid_requests
from homeward.operators.training import (
    TARGET_COLUMNS,
    build_labelled_cohort,
    with_model_features,
)
from homeward.plans.builds import publish_training_table
from homeward.runtime import materialize, run_concurrently
from homeward.schemas import HORIZONS
from homeward.sources.dataset import Dataset
from homeward.sources.warehouse import Warehouse


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the training table of adopted dogs and cats, with standardized features and a label per horizon."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    publish_training_table(warehouse, data.staged(numbered=True), data.rules)
    return warehouse.read(tables.TRAINING)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically assign exactly 20% of the training rows, rounded up, to the test set."""
    targets_df = _load_targets(Dataset(spark, folder))
    return splits.holdout_assignments(targets_df, splits.holdout_split(targets_df))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the training rows 80/20 for each horizon, stratified by label."""
    targets_df = _load_targets(Dataset(spark, folder))
    return splits.horizon_assignments(
        targets_df, splits.horizon_splits(targets_df, HORIZONS)
    )


def feature_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the feature vector layout on the training table: category levels, then numeric features and their medians."""
    return layout.feature_layout(Dataset(spark, folder).training())


def impute_features(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing features for all staged stays, using fill values computed from the training rows only."""
    data = Dataset(spark, folder)
    fill_values, staged_df = run_concurrently(
        spark,
        lambda: layout.compute_fill_values(data.training()),
        lambda: data.staged(numbered=True),
    )
    return layout.impute(
        with_model_features(staged_df, data.rules), fill_values, "source_row_id"
    )


def encode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode valid scoring requests as sparse vectors, using the feature layout fitted on the training table."""
    data = Dataset(spark, folder)
    requests_df = valid_requests(data.spread_table("scoring_requests"))
    return layout.sparse_entries(
        requests_df, layout.feature_layout(data.training()), "request_id"
    )


def request_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report categorical feature drift between training data and scoring requests, including unseen categories."""
    data = Dataset(spark, folder)
    return layout.category_drift(
        data.training(), valid_requests(data.spread_table("scoring_requests"))
    )


def _load_targets(data: Dataset) -> DataFrame:
    return materialize(
        build_labelled_cohort(data.staged(numbered=True)).select(
            "source_row_id", *TARGET_COLUMNS
        )
    )
