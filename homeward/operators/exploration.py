"""Features for exploratory data analysis, derived directly from raw, uncleaned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from homeward.functions.breeds import primary_breed
from homeward.functions.numbers import nan_to_null
from homeward.operators.joins import lookup_join
from homeward.operators.ordering import with_row_numbers
from homeward.schemas import ADOPTION, SPECIES

STAY_DAYS_COLUMN = "time_in_shelter_days"
CATEGORICAL_COLUMNS = (
    "animal_type",
    "color",
    "intake_type",
    "intake_condition",
    "intake_weekday",
    "primary_breed",
    "sex",
)
_FEATURES = (
    "animal_type",
    "color",
    "intake_type",
    "intake_condition",
    "age_years",
    "intake_month",
    "intake_weekday",
    "intake_hour",
    "primary_breed",
    "sex",
)


def is_adoption() -> Column:
    """Return whether a raw record's ``outcome_type`` is exactly ``Adoption``."""
    return col("outcome_type") == ADOPTION


def is_adopted_pet() -> Column:
    """Return whether a raw record is an adoption whose ``animal_type`` is exactly ``Dog`` or ``Cat``."""
    return is_adoption() & col("animal_type").isin(*SPECIES)


def binary_sex(sex: Column) -> Column:
    """Map text containing ``Male`` (case-sensitive) to ``Male``, and any other text, even ``Unknown``, to ``Female``."""
    return when(sex.contains("Male"), "Male").when(sex.isNotNull(), "Female")


def with_basic_features(raw_df: DataFrame) -> DataFrame:
    """Add ``age_years``, ``primary_breed`` and ``sex``, and replace a NaN length of stay with null."""
    return raw_df.withColumns(
        {
            "age_years": nan_to_null(raw_df.age_upon_intake_years),
            "primary_breed": primary_breed(raw_df.breed),
            "sex": binary_sex(raw_df.sex_upon_intake),
            STAY_DAYS_COLUMN: nan_to_null(raw_df[STAY_DAYS_COLUMN]),
        }
    )


def build_exploration_features(raw_df: DataFrame) -> DataFrame:
    """Return ``record_no``, ten features and the length-of-stay target for adopted dogs and cats."""
    return with_basic_features(raw_df.filter(is_adopted_pet())).select(
        "record_no", *_FEATURES, STAY_DAYS_COLUMN
    )


def encode_dummy_columns(
    df: DataFrame, key_col: str, categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Dummy-encode columns in long format, with one row per indicator equal to 1. Each column's first level is dropped.

    Free-text columns have unbounded cardinality, so the levels are kept as rows and never pivoted into columns.
    """
    level_cols = ["source_column", "level"]
    unpivoted_df = df.unpivot(key_col, list(categorical_cols), *level_cols).filter(
        "level IS NOT NULL"
    )
    levels_df = with_row_numbers(
        unpivoted_df.select(*level_cols).distinct(),
        "level_no",
        ["level"],
        ["source_column"],
        start=0,
    )
    return lookup_join(
        unpivoted_df, levels_df.filter("level_no > 0"), level_cols, [key_col], "inner"
    ).selectExpr(
        key_col,
        "source_column",
        "CAST(level_no AS INT)",
        "concat(source_column, '_', level) AS dummy_column",
    )
