"""Outcome summary marts. Rates and means are derived from additive measures after aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, grouping_id

from homeward.functions.numbers import rounded_ratio
from homeward.operators.barriers import filter_without_pushdown
from homeward.operators.ordering import with_descending_rank

MONTH_COLUMNS = ("outcome_year", "outcome_month")
MONTHLY_KEY = (*MONTH_COLUMNS, "animal_type")
CUBE_DIMENSIONS = ("outcome_year", "animal_type", "age_bucket")
MIN_STAYS_PER_BREED = 20
RATE_DECIMALS = 4
DAY_DECIMALS = 2

ADDITIVE_MEASURES = {
    "total_pets": "count(*)",
    "adopted_count": "count_if(is_adopted)",
    "transferred_count": "count_if(is_transferred)",
    "died_or_euthanized_count": "count_if(is_died_or_euthanized)",
    "timed_stays": "count(length_of_stay_days)",
    "total_stay_days": "coalesce(sum(length_of_stay_days), 0)",
}
RATES = {
    "adoption_rate": "adopted_count",
    "transfer_rate": "transferred_count",
    "died_or_euthanized_rate": "died_or_euthanized_count",
}
MONTHLY_COLUMNS = (
    *MONTHLY_KEY,
    "total_pets",
    *RATES.values(),
    "avg_length_of_stay_days",
    *RATES,
)
_HAS_OUTCOME_DATE = "outcome_year IS NOT NULL"
_ADOPTION_METRICS = (
    "total_pets",
    "adopted_count",
    "adoption_rate",
    "avg_length_of_stay_days",
)


def build_monthly_summary(staged: DataFrame) -> DataFrame:
    """Compute outcome counts, rates and mean length of stay by outcome month and species. Supports streaming input."""
    return with_rates(aggregate_monthly_totals(staged)).select(*MONTHLY_COLUMNS)


def aggregate_monthly_totals(staged: DataFrame) -> DataFrame:
    """Aggregate ``ADDITIVE_MEASURES`` by outcome month and species."""
    return _aggregate_totals(
        filter_without_pushdown(staged, _HAS_OUTCOME_DATE), MONTHLY_KEY
    )


def apply_monthly_deltas(
    totals_df: DataFrame, removed_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Update the monthly totals by subtracting ``removed_df`` and adding ``added_df``. Drop groups left with no stays."""
    negated_df = removed_df.selectExpr(
        *MONTHLY_KEY, *(f"-{name} AS {name}" for name in ADDITIVE_MEASURES)
    )
    combined_df = (
        totals_df.select(*MONTHLY_KEY, *ADDITIVE_MEASURES)
        .unionByName(negated_df)
        .unionByName(added_df)
    )
    return (
        combined_df.groupBy(*MONTHLY_KEY)
        .agg(*_measure_sum_exprs())
        .filter("total_pets > 0")
    )


def build_breed_summary(
    staged: DataFrame, min_stays: int = MIN_STAYS_PER_BREED
) -> DataFrame:
    """Compute adoption metrics per species and breed with at least ``min_stays`` stays. ``rate_rank`` 1 is the highest rate."""
    totals_df = _aggregate_totals(
        filter_without_pushdown(staged, "breed IS NOT NULL"), ["animal_type", "breed"]
    )
    metrics_df = with_rates(totals_df.filter(f"total_pets >= {min_stays}")).select(
        "animal_type", "breed", *_ADOPTION_METRICS
    )
    return with_descending_rank(
        metrics_df, "rate_rank", "adoption_rate", ["breed"]
    ).select(*metrics_df.columns, "rate_rank")


def build_outcome_cube(stays: DataFrame) -> DataFrame:
    """Compute adoption metrics for every grouping set of year, species and age bucket.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1), which distinguishes a subtotal from an
    unknown age. Stays are pre-aggregated to the finest grain, so the cube does not expand each stay into eight rows.
    """
    base_totals_df = _aggregate_totals(
        filter_without_pushdown(stays, _HAS_OUTCOME_DATE), CUBE_DIMENSIONS
    )
    cube_df = base_totals_df.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"), *_measure_sum_exprs()
    )
    return with_rates(cube_df).select("rolled_up", *CUBE_DIMENSIONS, *_ADOPTION_METRICS)


def with_rates(totals_df: DataFrame) -> DataFrame:
    """Add the three outcome rates and the mean length of stay, derived from the ``ADDITIVE_MEASURES`` columns."""
    rate_exprs = {
        name: rounded_ratio(totals_df[count_col], totals_df.total_pets, RATE_DECIMALS)
        for name, count_col in RATES.items()
    }
    mean_stay = rounded_ratio(
        totals_df.total_stay_days, totals_df.timed_stays, DAY_DECIMALS
    )
    return totals_df.withColumns({"avg_length_of_stay_days": mean_stay, **rate_exprs})


def _aggregate_totals(stays: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return stays.groupBy(*group_cols).agg(
        *(expr(f"{agg_sql} AS {name}") for name, agg_sql in ADDITIVE_MEASURES.items())
    )


def _measure_sum_exprs() -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in ADDITIVE_MEASURES]
