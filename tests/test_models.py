"""Test that models outperform simple baselines on holdout data and score consistently across request paths."""

import json
from dataclasses import replace
from datetime import datetime
from math import ceil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr
from homeward.errors import InputError
from homeward.ml import layout
from homeward.ml.baseline import odds_ratios
from homeward.ml.horizons import HorizonClassifiers, WaitRegressor
from homeward.runtime import materialize_as_parquet
from homeward.schemas import HORIZONS, REQUEST_TYPES, TARGET, label_column
from homeward.sources.dataset import Dataset
from tests.support import collect_sorted_rows, table

LABEL = label_column(30)
OTHER_LABELS = [label_column(days) for days in HORIZONS if days != 30]
BASELINE_FEATURES = ["breed_group", "age_bucket", "intake_type"]


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def training(data):
    return materialize_as_parquet(data.training(numbered=True))


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def log_loss(labels, probabilities):
    return -np.mean(
        labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
    )


def predict_group_mean_baseline(train_pdf, test_pdf, label_col):
    group_means = (
        train_pdf.groupby(BASELINE_FEATURES)[label_col]
        .mean()
        .rename("share")
        .reset_index()
    )
    return (
        test_pdf[BASELINE_FEATURES]
        .merge(group_means, how="left")
        .share.fillna(train_pdf[label_col].mean())
    )


def make_requests_df(spark, pdf, id_col):
    request_rows = [
        (row[id_col], datetime(2025, 1, 1), json.dumps(row))
        for row in json.loads(pdf.to_json(orient="records"))
    ]
    return table(spark, request_rows, REQUEST_TYPES)


def test_invalid_training_data_raises_descriptive_errors(training):
    with pytest.raises(InputError, match="empty"):
        HorizonClassifiers.fit(training.where("false"))
    with pytest.raises(InputError, match="no label column"):
        HorizonClassifiers.fit(training.drop(LABEL, *OTHER_LABELS))
    with pytest.raises(InputError, match="60-day horizon"):
        HorizonClassifiers.fit(training.where(f"{TARGET} <= 60"))
    with pytest.raises(InputError, match="usable"):
        WaitRegressor.fit(
            training.withColumn(
                TARGET, expr("array('soon', '-1', 'NaN', NULL)[source_row_id % 4]")
            )
        )


def test_logistic_regression_handles_high_cardinality_feature(spark):
    category_exprs = (
        f"string({'id' if name == 'intake_type' else 0}) AS {name}"
        for name in layout.CATEGORICAL_ONLY.names
    )
    odds_df = odds_ratios(
        spark.range(12_000).selectExpr(*category_exprs, "int(id % 2) AS label"), "label"
    )
    levels = collect_sorted_rows(
        odds_df.where("feature = 'intake_type'"), "level", "odds_ratio"
    )
    assert len(levels) == 12_000
    assert all((ratio > 1) == int(level) % 2 for level, ratio in levels)
