"""Dashboard reports.

Reports reference stay attributes by column name. A fact table joined to its dimensions has the same
column names as the staging table, so each report accepts either.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr

from homeward.functions.numbers import rounded_ratio
from homeward.operators.barriers import filter_without_pushdown
from homeward.operators.marts import DAY_DECIMALS, MONTH_COLUMNS, RATE_DECIMALS
from homeward.operators.ordering import (
    get_top_rows,
    with_descending_rank,
    with_row_numbers,
)
from homeward.operators.training import with_model_features
from homeward.schemas import ADOPTION, HORIZONS, UNKNOWN
from homeward.sources.breed_rules import BreedRules

TOP_BREEDS = 10


def count_adoptions_by_month(stays: DataFrame) -> DataFrame:
    """Count adoptions per outcome month, numbering rows chronologically. Months with no adoptions are omitted."""
    monthly_counts = (
        _filter_adoptions(stays)
        .groupBy(*MONTH_COLUMNS)
        .agg(count("*").alias("total_adoptions"))
    )
    numbered_df = with_row_numbers(
        filter_without_pushdown(monthly_counts, "outcome_year IS NOT NULL"),
        "row_position",
        MONTH_COLUMNS,
    )
    return numbered_df.selectExpr(
        *monthly_counts.columns, "CAST(row_position AS INT)"
    ).orderBy("row_position")


def count_outcomes_by_animal(stays: DataFrame) -> DataFrame:
    """Count stays per species and outcome, in descending order. Unknown outcomes form their own group."""
    totals = stays.groupBy("animal_type", "outcome_type").agg(count("*").alias("total"))
    ranked_df = with_descending_rank(totals, "total_rank", "total", ["outcome_type"])
    return ranked_df.selectExpr(*totals.columns, "CAST(total_rank AS INT)").orderBy(
        "total_rank"
    )


def get_top_breeds(stays: DataFrame, limit: int = TOP_BREEDS) -> DataFrame:
    """Return the most adopted breeds across both species, breaking ties by name."""
    counts = (
        _filter_adoptions(stays)
        .groupBy("breed")
        .agg(count("breed").alias("adoption_count"))
    )
    return get_top_rows(
        counts.filter("adoption_count > 0"), [desc("adoption_count"), "breed"], limit
    )


def compute_mean_stay_by_animal(stays: DataFrame) -> DataFrame:
    """Return the mean non-null length of stay per species across all outcomes, in descending order."""
    mean = rounded_ratio(
        F.sum("length_of_stay_days"), count("length_of_stay_days"), DAY_DECIMALS
    )
    means = stays.groupBy("animal_type").agg(mean.alias("avg_stay_days"))
    ranked_df = with_descending_rank(
        means, "stay_rank", "avg_stay_days", ["animal_type"]
    )
    return ranked_df.selectExpr(*means.columns, "CAST(stay_rank AS INT)").orderBy(
        "stay_rank"
    )


def summarize_breed_group_outcomes(
    staged_df: DataFrame, rules: BreedRules
) -> DataFrame:
    """Return the adoption rate and exact median days to adoption per species, breed group and color family.

    All stays are included. The median is computed from a frequency table of days to adoption. These are
    whole days within the valid year range, which bounds the aggregation state per group.
    """
    group_cols = ["animal_type", "breed_group", "color_primary"]
    wait_counts = (
        with_model_features(staged_df, rules)
        .groupBy(*group_cols, expr("if(is_adopted, length_of_stay_days, NULL) AS wait"))
        .agg(count("*").alias("stays"), count_if("is_adopted").alias("adopted"))
    )
    return wait_counts.groupBy(*group_cols).agg(
        F.sum("stays").alias("total_pets"),
        F.sum("adopted").alias("adopted_count"),
        rounded_ratio(F.sum("adopted"), F.sum("stays"), RATE_DECIMALS).alias(
            "adoption_rate"
        ),
        expr("percentile(wait, 0.5, stays) AS median_days_to_adoption"),
    )


def compute_horizon_adoption_rates(
    staged_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return the adoption rate within each horizon, among all completed stays and among adoptions only.

    The classifiers estimate the latter; the gap shows how much that overstates the probability of adoption.
    """
    group_cols = ["animal_type", "age_bucket"]
    horizon_entries = ", ".join(
        f"{days}, count_if(is_adopted AND length_of_stay_days <= {days})"
        for days in horizons
    )
    counts = (
        staged_df.fillna(UNKNOWN, "age_bucket")
        .groupBy(*group_cols)
        .agg(
            expr("count(length_of_stay_days) AS stays"),
            expr("count_if(is_adopted AND length_of_stay_days IS NOT NULL) AS adopted"),
            expr(f"map({horizon_entries}) AS within"),
        )
        .filter("stays > 0")
    )
    return counts.selectExpr(
        "*", "explode(within) AS (window_days, adopted_within)"
    ).selectExpr(
        *group_cols,
        "window_days",
        "stays",
        "adopted",
        "adopted_within",
        "adopted_within / stays AS share_of_all",
        "try_divide(adopted_within, adopted) AS share_of_adopted",
    )


def _filter_adoptions(stays: DataFrame) -> DataFrame:
    return stays.filter(stays.outcome_type == ADOPTION)
