"""Logistic regression baseline on categorical features only: less accurate than the trees, but interpretable."""

from math import exp

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from homeward.ml.layout import (
    CATEGORICAL_ONLY,
    VECTOR_COLUMN,
    encoding_stages,
    fit_slots,
)
from homeward.runtime import create_literal_df, materialize

# L2 penalty: the multiplier on the sum of squared coefficients in the loss. The intercept is not regularized.
WEIGHT_PENALTY = 0.005
INTERCEPT = "intercept"

_ODDS_SCHEMA = "feature string, level string, row_count bigint, odds_ratio double"


def odds_ratios(training: DataFrame, label: str) -> DataFrame:
    """Return the odds ratio of label 1 for each category level, or no rows unless both classes are present.

    Rows with the same categories and label are aggregated into one weighted row. The optimum is unchanged,
    and the cost per iteration no longer grows with the table size.
    """
    spark = training.sparkSession
    counts = materialize(
        training.groupBy(*CATEGORICAL_ONLY.names, label).agg(count("*").alias("weight"))
    )
    num_classes, row_count = counts.agg(count_distinct(label), F.sum("weight")).first()
    if num_classes < 2:
        return create_literal_df(spark, [], _ODDS_SCHEMA)

    slots = fit_slots(counts, CATEGORICAL_ONLY, weight="weight")
    encoder = PipelineModel(encoding_stages(spark, slots))
    encoded = materialize(
        encoder.transform(counts).select(VECTOR_COLUMN, label, "weight")
    )
    # Spark ML halves the L2 penalty, so regParam is doubled. The tolerance is near machine precision, so the
    # optimizer may finish by logging that its line search made no further progress.
    model = LogisticRegression(
        labelCol=label,
        weightCol="weight",
        regParam=2 * WEIGHT_PENALTY,
        standardization=False,
        maxIter=2_000,
        tol=1e-13,
    ).fit(encoded)
    slot_coefs = zip(slots, model.coefficients.toArray(), strict=True)
    rows = [
        (slot.feature, slot.level, slot.row_count, exp(coef))
        for slot, coef in slot_coefs
    ]
    return create_literal_df(
        spark,
        [*rows, (INTERCEPT, INTERCEPT, row_count, exp(model.intercept))],
        _ODDS_SCHEMA,
    )
