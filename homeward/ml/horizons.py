"""Adoption models: one classifier per horizon, and a regressor for days to adoption.

The classifiers are trained independently, so probabilities may not increase monotonically with the horizon.
Each model scans the training table several times, so pass a materialized DataFrame.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from homeward.errors import InputError
from homeward.functions.numbers import log_days, to_number
from homeward.ml import metrics
from homeward.ml.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    fit_classifier,
    fit_classifiers,
    fit_regressor,
)
from homeward.ml.scoring import decision, scored_apart, with_probabilities, with_score
from homeward.ml.splits import (
    ROW_ID,
    Split,
    holdout_split,
    horizon_assignments,
    horizon_splits,
    stratified_splits,
)
from homeward.operators.training import MIN_ROWS_PER_LABEL, get_labelled_horizons
from homeward.schemas import TARGET, label_column, require_columns


@dataclass(frozen=True)
class HorizonClassifiers:
    """Fitted classifiers by horizon, with their training table and train/test splits."""

    training: DataFrame
    splits: Mapping[int, Split]
    models: Mapping[int, PipelineModel]

    @classmethod
    def fit(
        cls, training: DataFrame, settings: Mapping[int, BoostingSettings] | None = None
    ) -> "HorizonClassifiers":
        """Fit all labelled horizons concurrently. Horizons missing from ``settings`` use the defaults."""
        splits, settings = trainable_splits(training), settings or {}
        splits_by_label = {label_column(days): split for days, split in splits.items()}
        models = fit_classifiers(
            training,
            splits_by_label,
            [settings.get(days, DEFAULT_SETTINGS) for days in splits],
        )
        return cls(training, splits, dict(zip(splits, models, strict=True)))

    def predictions(self) -> DataFrame:
        """Return the label, split assignment, probability and prediction for each training row and horizon."""
        scored = horizon_assignments(
            with_probabilities(self.training, self.models), self.splits, ["probability"]
        )
        return scored.drop("test_rows").selectExpr(
            "*", f"{decision('probability')} AS prediction"
        )

    def test_metrics(self) -> DataFrame:
        """Compute classification metrics and ROC AUC on each horizon's test set."""

        def score_test_set(days: int) -> DataFrame:
            scored = with_score(
                self.training.filter(self.splits[days].is_test),
                self.models[days],
                "probability",
            )
            return scored.selectExpr(
                f"{days} AS window_days",
                f"{label_column(days)} AS label",
                "probability",
            )

        scores = scored_apart(map(score_test_set, self.splits))
        group_cols = ["window_days"]
        return metrics.classification_metrics(scores, group_cols).join(
            metrics.roc_auc(scores, group_cols), group_cols
        )


@dataclass(frozen=True)
class WaitRegressor:
    """A fitted regressor for days to adoption, with its training table and train/test split."""

    training: DataFrame
    split: Split
    model: PipelineModel

    @classmethod
    def fit(
        cls, training: DataFrame, settings: BoostingSettings = DEFAULT_SETTINGS
    ) -> "WaitRegressor":
        """Fit on the log-transformed wait time. Rows with a missing, non-numeric or negative target are dropped."""
        require_columns(training, [TARGET], "training the regressor")
        wait_days = to_number(training[TARGET])
        valid_df = training.filter(wait_days >= 0)
        split = holdout_split(valid_df)
        if not split.label_counts:
            raise InputError(f"no training row has a usable {TARGET}")
        return cls(
            valid_df,
            split,
            fit_regressor(valid_df, log_days(wait_days), split, settings),
        )

    def predictions(self) -> DataFrame:
        """Return the target, split assignment and predicted days for each row."""
        scored = with_score(self.training, self.model, "predicted_days")
        return scored.selectExpr(
            ROW_ID, TARGET, f"{self.split.side} AS split", "predicted_days"
        )

    def test_metrics(self) -> DataFrame:
        """Compute regression metrics on the test set, in days."""
        scored = with_score(
            self.training.filter(self.split.is_test), self.model, "predicted_days"
        )
        return metrics.regression_metrics(
            scored.withColumn("actual_days", to_number(col(TARGET)))
        )


def trainable_splits(
    training: DataFrame, horizons: Sequence[int] = ()
) -> dict[int, Split]:
    """Return the splits for ``horizons``, defaulting to all labelled horizons.

    Raises ``InputError`` if the table is empty or a horizon has too few rows of either class.
    """
    splits = horizon_splits(training, horizons or get_labelled_horizons(training))
    for days, split in splits.items():
        if not split.label_counts:
            raise InputError("the training table is empty")
        if (
            min(split.label_counts.get(label, 0) for label in (0, 1))
            < MIN_ROWS_PER_LABEL
        ):
            raise InputError(
                f"the {days}-day horizon has fewer than {MIN_ROWS_PER_LABEL} rows of one label"
            )
    return splits


def backtest_newest_year(
    df: DataFrame, horizon: int, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the latest intake year with a classifier trained only on earlier years.

    Returns no rows unless the earlier years contain both classes.
    """
    label = label_column(horizon)
    latest_year = lit(df.agg(F.max("intake_year")).first()[0])
    train_df = df.filter(df.intake_year < latest_year)
    test_df = df.filter(df.intake_year == latest_year)
    (split,) = stratified_splits(train_df, [label], test_share=Fraction(0))
    if len(split.label_counts) < 2:
        scored = test_df.filter("false").withColumn(
            "probability", lit(None).cast("double")
        )
    else:
        scored = with_score(
            test_df, fit_classifier(train_df, label, split, settings), "probability"
        )
    prediction_expr = f"{decision('probability')} AS prediction"
    return scored.selectExpr(
        ROW_ID, "intake_year", f"{label} AS label", "probability", prediction_expr
    )
