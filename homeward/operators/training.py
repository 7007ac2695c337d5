"""The training table: adopted dogs and cats with standardized features and one label per horizon.

Only adoptions are included, so any model trained on this table is conditional on eventual adoption.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, when

from homeward.errors import InputError
from homeward.functions.ages import life_stage_flags
from homeward.functions.breeds import mix_flag
from homeward.functions.numbers import indicator
from homeward.functions.sql import sql_explode_rows, sql_list
from homeward.functions.times import season_flags
from homeward.operators.barriers import filter_without_pushdown
from homeward.operators.taxonomy import standardize
from homeward.schemas import (
    ADOPTION,
    HORIZONS,
    INTAKE_CALENDAR,
    SPECIES,
    TARGET,
    UNKNOWN,
    label_column,
    require_columns,
)
from homeward.sources.breed_rules import BreedRules

MIN_ROWS_PER_LABEL = 2

# Categorical columns whose nulls are imputed as Unknown before features are derived.
IMPUTED_CATEGORICAL_COLUMNS = (
    "animal_type",
    "breed",
    "color",
    "sex_upon_intake",
    "age_bucket",
    "intake_type",
    "intake_condition",
)

# Feature columns of the training table, placed between the key and the targets.
FEATURE_COLUMNS = (
    "animal_type",
    "breed",
    "breed_clean",
    "breed_group",
    "is_mix",
    "color",
    "color_primary",
    "sex_upon_intake",
    "age_upon_intake",
    "age_in_days",
    "age_bucket",
    "has_name",
    "intake_type",
    "intake_condition",
    *INTAKE_CALENDAR,
    "is_puppy_kitten",
    "is_senior",
    "is_summer",
    "is_holiday_season",
)
TARGET_COLUMNS = (TARGET, *map(label_column, HORIZONS))


def build_training_table(
    staged_df: DataFrame, rules: BreedRules, key_col: str = "source_row_id"
) -> DataFrame:
    """Return the adoption cohort with model features, days to adoption and one label per horizon."""
    return with_model_features(build_labelled_cohort(staged_df), rules).selectExpr(
        key_col, *FEATURE_COLUMNS, *TARGET_COLUMNS
    )


def build_labelled_cohort(staged_df: DataFrame) -> DataFrame:
    """Return the adoption cohort with ``TARGET_COLUMNS``, for callers that do not need breed rules."""
    label_exprs = (
        f"CAST(length_of_stay_days <= {days} AS INT) AS {label_column(days)}"
        for days in HORIZONS
    )
    return filter_adoption_cohort(staged_df).selectExpr(
        "*", f"length_of_stay_days AS {TARGET}", *label_exprs
    )


def filter_adoption_cohort(staged_df: DataFrame) -> DataFrame:
    """Filter staged stays to adopted dogs and cats with a known length of stay."""
    adoptions = staged_df.filter(
        f"outcome_type = '{ADOPTION}' AND animal_type IN {sql_list(SPECIES)}"
    )
    return filter_without_pushdown(adoptions, "length_of_stay_days >= 0")


def with_model_features(staged_df: DataFrame, rules: BreedRules) -> DataFrame:
    """Add model features to staged stays, regardless of outcome. Missing ages remain null."""
    require_columns(staged_df, ["breed", "color"], "deriving model features")
    return with_flags(
        standardize(staged_df.fillna(UNKNOWN, IMPUTED_CATEGORICAL_COLUMNS), rules)
    )


def with_flags(stays: DataFrame) -> DataFrame:
    """Add non-null 0/1 indicator features and convert the two staged boolean features to the same encoding."""
    return stays.withColumns(_flag_exprs())


def get_labelled_horizons(training_df: DataFrame) -> list[int]:
    """Return the horizons that have a label column, raising ``InputError`` if there are none."""
    horizons = [days for days in HORIZONS if label_column(days) in training_df.columns]
    if not horizons:
        raise InputError(
            f"the training table has no label column such as {label_column(HORIZONS[0])}"
        )
    return horizons


def check_training_readiness(training_df: DataFrame) -> DataFrame:
    """Return class counts and a ``verdict`` (``empty``, ``too_few`` or ``ready``) for each labelled horizon.

    Raise an error if the input lacks the breed or color column, or has no label columns.
    """
    require_columns(training_df, ["breed", "color"], "training")
    class_counts_expr = sql_explode_rows(
        {
            "window_days": days,
            "row_count": "count(*)",
            "positive_rows": f"count_if({label_column(days)} = 1)",
            "negative_rows": f"count_if({label_column(days)} = 0)",
        }
        for days in get_labelled_horizons(training_df)
    )
    verdict = (
        when(col("row_count") == 0, "empty")
        .when(least("positive_rows", "negative_rows") < MIN_ROWS_PER_LABEL, "too_few")
        .otherwise("ready")
    )
    return training_df.selectExpr(class_counts_expr).withColumn("verdict", verdict)


@cache
def _flag_exprs() -> dict[str, Column]:
    return {
        "has_name": indicator(col("has_name")),
        "intake_is_weekend": indicator(col("intake_is_weekend")),
        "is_mix": mix_flag(col("breed")),
        **life_stage_flags(col("age_in_days")),
        **season_flags(col("intake_month")),
    }
