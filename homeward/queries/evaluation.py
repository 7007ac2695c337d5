"""Evaluation of logged predictions against actual outcomes, per model version."""

from pyspark.sql import DataFrame, SparkSession

from homeward.ml import metrics
from homeward.sources.dataset import Dataset

_VERSION_AND_HORIZON = ("model_version", "days_window")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute regression metrics for predicted versus actual days to adoption."""
    predictions_df = metrics.logged_waits(Dataset(spark, folder).table("forecast_log"))
    return metrics.regression_metrics(predictions_df, ["model_version"])


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each prediction horizon."""
    return metrics.classification_metrics(
        _load_probabilities(spark, folder), _VERSION_AND_HORIZON
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of the predicted adoption probabilities."""
    return metrics.roc_auc(_load_probabilities(spark, folder), _VERSION_AND_HORIZON)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and false-positive rate at every cutoff, for threshold tuning."""
    return metrics.threshold_sweep(
        _load_probabilities(spark, folder), _VERSION_AND_HORIZON
    )


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the probabilities shown to users with the observed adoption rate within each horizon."""
    return metrics.calibration_table(
        _load_probabilities(spark, folder), _VERSION_AND_HORIZON
    )


def _load_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.logged_probabilities(Dataset(spark, folder).table("forecast_log"))
