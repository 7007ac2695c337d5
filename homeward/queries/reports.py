"""Outcome marts and reports.

Here the dashboard reports read the staged stays directly, which avoids generating surrogate keys only to
join the dimensions back. ``python -m homeward report`` runs the same functions on a published star schema.
"""

from pyspark.sql import DataFrame, SparkSession

from homeward import tables
from homeward.operators import marts, reports, sketches, visits
from homeward.plans import builds
from homeward.sources.dataset import Dataset
from homeward.sources.warehouse import Warehouse


def monthly_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish outcome counts, rates and mean length of stay by month and species."""
    warehouse = Warehouse.scratch(spark)
    builds.publish_monthly_summary(warehouse, Dataset(spark, folder).staged())
    return warehouse.read(tables.MONTHLY_SUMMARY)


def breed_adoption_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish adoption rate and mean length of stay for each species and breed with enough stays, ranked by rate."""
    warehouse = Warehouse.scratch(spark)
    builds.publish_breed_summary(warehouse, Dataset(spark, folder).staged())
    return warehouse.read(tables.BREED_SUMMARY)


def adoptions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count adoptions per calendar month, in chronological order."""
    return reports.count_adoptions_by_month(Dataset(spark, folder).staged())


def outcomes_by_animal(spark: SparkSession, folder: str) -> DataFrame:
    """Count outcomes by species and outcome type, most frequent first."""
    return reports.count_outcomes_by_animal(Dataset(spark, folder).staged())


def top_breeds(
    spark: SparkSession, folder: str, limit: int = reports.TOP_BREEDS
) -> DataFrame:
    """List the most adopted breeds."""
    return reports.get_top_breeds(Dataset(spark, folder).staged(), limit)


def avg_stay_by_animal(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean length of stay per species, longest first."""
    return reports.compute_mean_stay_by_animal(Dataset(spark, folder).staged())


def outcome_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of adoption metrics over year, species and age bucket."""
    return marts.build_outcome_cube(Dataset(spark, folder).staged())


def breed_group_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare adoption rate and median time to adoption across breed groups and color families."""
    data = Dataset(spark, folder)
    return reports.summarize_breed_group_outcomes(data.staged(), data.rules)


def horizon_adoption_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute adoption rates per horizon, showing the upward selection bias from using only adopted animals."""
    return reports.compute_horizon_adoption_rates(Dataset(spark, folder).staged())


def repeat_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Order each animal's stays chronologically, and flag those that follow an adoption."""
    return visits.build_visit_history(
        Dataset(spark, folder).staged(numbered=True, deduplicate=True)
    )


def daily_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count the dogs and cats in care at the end of each day, for capacity planning."""
    return visits.compute_daily_census(Dataset(spark, folder).staged(deduplicate=True))


def adoption_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative adoption rate by day of stay, accounting for open stays and other outcomes."""
    return visits.compute_adoption_curve(Dataset(spark, folder).staged())


def approx_stay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and 90th percentile of length of stay for each common breed."""
    return sketches.estimate_stay_quantiles(Dataset(spark, folder).staged())


def approx_distinct_animals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct animals admitted per month, per year and overall."""
    return sketches.estimate_distinct_animals(Dataset(spark, folder).staged())


def approx_frequent_breeds(spark: SparkSession, folder: str) -> DataFrame:
    """Find the breeds that account for at least 1% of adoptions, using a fixed-memory sketch."""
    return sketches.estimate_frequent_breeds(Dataset(spark, folder).staged())
