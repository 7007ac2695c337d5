"""Exact model evaluation metrics, computed for any number of groups at once.

Classification metrics read a binary (1/0) ``label`` and a ``probability``. Regression metrics read
``actual_days`` and ``predicted_days``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from homeward.functions.numbers import days_from_log, is_finite, ratio_or_zero
from homeward.ml.scoring import decision
from homeward.operators.ordering import with_running_totals

CALIBRATION_BINS = 10


def logged_probabilities(forecasts_df: DataFrame) -> DataFrame:
    """Filter logged forecasts to those with a horizon, a valid probability and a known wait, and add ``label``."""
    is_valid = forecasts_df.days_window.isNotNull() & forecasts_df.probability.between(
        0, 1
    )
    return (
        _filter_known_waits(forecasts_df)
        .filter(is_valid)
        .selectExpr("*", "CAST(actual_days <= days_window AS INT) AS label")
    )


def logged_waits(forecasts_df: DataFrame) -> DataFrame:
    """Filter logged forecasts to those with a finite prediction and a known wait, and add ``predicted_days``."""
    valid_df = _filter_known_waits(forecasts_df).filter(
        is_finite(forecasts_df.predicted_log_days)
    )
    return valid_df.withColumn(
        "predicted_days", days_from_log(forecasts_df.predicted_log_days)
    )


def regression_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute mean absolute error, root mean squared error and R squared.

    R squared is null for a single row. If all actual values are equal, it is 1 for a perfect fit and 0 otherwise.
    """
    mse_sql = "avg(pow(predicted_days - actual_days, 2))"
    return scored_df.groupBy(*group_cols).agg(
        expr("count(*) AS row_count"),
        expr("avg(abs(predicted_days - actual_days)) AS mae"),
        expr(f"sqrt({mse_sql}) AS rmse"),
        expr(f"""CASE WHEN count(*) < 2 THEN NULL
                     WHEN min(actual_days) = max(actual_days) THEN if({mse_sql} = 0, 1D, 0D)
                     ELSE 1 - try_divide({mse_sql}, var_pop(actual_days)) END AS r2"""),
    )


def classification_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, accuracy, and precision, recall and F1 for label 1. A zero denominator gives 0."""
    confusion_cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts_df = scored_df.groupBy(*group_cols).agg(
        *(
            expr(
                f"count_if(label = {label} AND {decision('probability')} = {predicted}) AS {name}"
            )
            for name, (label, predicted) in confusion_cells.items()
        )
    )
    tp, fp, fn, tn = (counts_df[name] for name in confusion_cells)
    return counts_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def roc_auc(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, with ties counting as half.

    The AUC is null unless both classes are present. Pairs are never materialized: the negative count at each
    probability is weighted by the running total of higher-scored positives.
    """
    concordant_pairs_sql = "sum(negatives * (running_positives - positives / 2))"
    return (
        _cumulative_label_counts(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positive_rows"),
            F.sum("negatives").alias("negative_rows"),
            expr(
                f"try_divide({concordant_pairs_sql}, CAST(sum(positives) AS DOUBLE) * sum(negatives)) AS roc_auc"
            ),
        )
    )


def threshold_sweep(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and false-positive rate using each distinct probability as an inclusive threshold."""
    counts_df = _cumulative_label_counts(scored_df, group_cols)
    tp = counts_df.running_positives
    fp = counts_df.running_negatives
    return counts_df.select(
        *group_cols,
        counts_df.probability.alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, counts_df.total_positives).alias("recall"),
        ratio_or_zero(fp, counts_df.total_negatives).alias("false_positive_rate"),
    )


def calibration_table(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    num_bins: int = CALIBRATION_BINS,
) -> DataFrame:
    """Compute the mean predicted probability and the observed positive rate for each probability bin."""
    bin_no = expr(
        f"least(CAST(floor(probability * {num_bins}) AS INT), {num_bins - 1}) AS bin_no"
    )
    return scored_df.groupBy(*group_cols, bin_no).agg(
        count("*").alias("row_count"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("observed_share"),
    )


def _filter_known_waits(forecasts_df: DataFrame) -> DataFrame:
    return forecasts_df.filter(
        is_finite(forecasts_df.actual_days) & (forecasts_df.actual_days >= 0)
    )


def _cumulative_label_counts(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    counts_df = scored_df.groupBy(*group_cols, "probability").agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    return with_running_totals(
        counts_df, [-col("probability")], ["positives", "negatives"], group_cols
    )
