"""Exploratory analysis of the raw records. Values are not cleaned, so case and whitespace are significant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from homeward.operators import exploration, profiling
from homeward.operators.exploration import STAY_DAYS_COLUMN, is_adopted_pet, is_adoption
from homeward.operators.ordering import get_top_rows
from homeward.schemas import RECORD_FIELDS
from homeward.sources.dataset import Dataset

PREVIEW_ROWS = 5

_STAY_STAT_ALIASES = {"value_count": "stay_count"} | {
    name: f"{name}_days" for name in ("mean", "std", "min", *profiling.QUARTILES, "max")
}


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column's type and missing values, overall and among adopted dogs and cats."""
    return profiling.profile_columns(_load_raw_stays(spark, folder), is_adopted_pet())


def preview_rows(
    spark: SparkSession, folder: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` records in export order."""
    return get_top_rows(_load_raw_stays(spark, folder), ["record_no"], limit).select(
        "row_position", "record_no", *RECORD_FIELDS
    )


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count all adopted animals by species, and adopted dogs and cats by sex."""
    adopted_df = exploration.with_basic_features(
        _load_raw_stays(spark, folder).filter(is_adoption())
    )
    sex_columns = {
        name: when(is_adopted_pet(), adopted_df[name])
        for name in ("sex_upon_intake", "sex")
    }
    return profiling.rank_value_counts(
        adopted_df.withColumns(sex_columns), ["animal_type", *sex_columns]
    )


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten most frequent breeds and primary breeds among adopted dogs and cats."""
    adopted_df = exploration.with_basic_features(
        _load_raw_stays(spark, folder).filter(is_adopted_pet())
    )
    return profiling.get_top_values(adopted_df, ["breed", "primary_breed"])


def describe_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute length-of-stay summary statistics for adopted animals of all species."""
    return profiling.describe(
        _load_raw_stays(spark, folder).filter(is_adoption()), STAY_DAYS_COLUMN
    ).withColumnsRenamed(_STAY_STAT_ALIASES)


def stay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a length-of-stay histogram for adopted animals, using 50 equal-width bins."""
    return profiling.compute_histogram(
        _load_raw_stays(spark, folder).filter(is_adoption()), STAY_DAYS_COLUMN
    ).withColumnsRenamed(_STAY_STAT_ALIASES)


def median_stay_by_animal(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the exact median time to adoption of dogs and cats."""
    adopted_df = _load_raw_stays(spark, folder).filter(is_adopted_pet())
    return profiling.compute_medians(
        adopted_df, STAY_DAYS_COLUMN, "animal_type"
    ).withColumnsRenamed(_STAY_STAT_ALIASES)


def stay_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for time to adoption by species."""
    adopted_df = _load_raw_stays(spark, folder).filter(is_adopted_pet())
    return profiling.compute_box_stats(
        adopted_df, STAY_DAYS_COLUMN, "animal_type"
    ).withColumnsRenamed(_STAY_STAT_ALIASES)


def exploration_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build an exploratory feature table of adopted dogs and cats."""
    return exploration.build_exploration_features(_load_raw_stays(spark, folder))


def dummy_columns(
    spark: SparkSession,
    folder: str,
    columns: tuple[str, ...] = exploration.CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Dummy-encode the categorical exploratory features, dropping the first level of each."""
    return exploration.encode_dummy_columns(
        exploration_features(spark, folder), "record_no", columns
    )


def _load_raw_stays(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table("shelter_stays")
