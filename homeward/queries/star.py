"""Queries for the star schema and its dimensions."""

from pyspark.sql import DataFrame, SparkSession

from homeward import tables
from homeward.operators.star import ANIMAL, BREED, TIME, build_star, stored_for_star
from homeward.plans.builds import publish_breed_summary, publish_sql, publish_star
from homeward.plans.dashboard import build_dashboard_feed
from homeward.runtime import run_concurrently
from homeward.sources.dataset import Dataset
from homeward.sources.warehouse import Warehouse

# Aggregate the facts before joining the breed dimension, and rank only the distinct counts, so that neither a skewed
# breed key nor high breed cardinality can overload a task.
BREED_YEAR_SUMMARY_SQL = """
WITH yearly AS (
    SELECT dates.outcome_year, animals.animal_type, facts.breed_key,
        count(*) AS total_pets, count_if(facts.is_adopted) AS adopted_count
    FROM mart.fact_pet_outcomes AS facts
    JOIN mart.dim_time AS dates USING (time_key)
    JOIN mart.dim_animal AS animals USING (animal_key)
    GROUP BY ALL
), common AS (
    SELECT outcome_year, animal_type, breed, yearly.total_pets, yearly.adopted_count,
        (20000 * yearly.adopted_count + yearly.total_pets) div (2 * yearly.total_pets) / 10000D AS adoption_rate,
        overall.adoption_rate AS overall_adoption_rate
    FROM yearly
    JOIN mart.dim_breed USING (breed_key)
    JOIN mart.breed_adoption_summary AS overall USING (animal_type, breed)
), ranks AS (
    SELECT outcome_year, animal_type, adopted_count, 1 - count(*)
        + sum(count(*)) OVER (PARTITION BY outcome_year, animal_type ORDER BY adopted_count DESC) AS adoption_rank
    FROM common
    GROUP BY outcome_year, animal_type, adopted_count
)
SELECT outcome_year, animal_type, breed, total_pets, adopted_count, adoption_rate, overall_adoption_rate, adoption_rank
FROM common JOIN ranks USING (outcome_year, animal_type, adopted_count)
"""


def star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build, validate and publish the three dimensions and the fact table, and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    publish_star(warehouse, _load_stays(Dataset(spark, folder)))
    return warehouse.read(tables.FACT)


def dim_animal(spark: SparkSession, folder: str) -> DataFrame:
    """Build the animal dimension, with a surrogate key for each combination of species, sex and age bucket."""
    return ANIMAL.build(Dataset(spark, folder).staged())


def dim_breed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the breed dimension, assigning surrogate keys to the staged breeds in alphabetical order."""
    return BREED.build(Dataset(spark, folder).staged())


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the time dimension, with a surrogate key and calendar attributes for each distinct outcome date."""
    return TIME.build(Dataset(spark, folder).staged())


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the facts to the animal, breed and time dimensions, producing a denormalized table for reporting tools."""
    denormalized_df = build_star(_load_stays(Dataset(spark, folder))).joined()
    return denormalized_df.select(
        "source_row_id",
        *ANIMAL.natural_key,
        "breed",
        "full_date",
        "outcome_is_weekend",
        "outcome_type",
        "length_of_stay_days",
        "is_adopted",
    )


def star_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema, then query it to build one feed of data points for the four dashboard charts."""
    warehouse = Warehouse.scratch(spark)
    publish_star(warehouse, _load_stays(Dataset(spark, folder)))
    return build_dashboard_feed(warehouse)


def warehouse_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema and breed mart, then derive a mart of adoptions by breed and year from them in SQL."""
    warehouse = Warehouse.scratch(spark)
    data = Dataset(spark, folder)
    run_concurrently(
        spark,
        lambda: publish_star(warehouse, _load_stays(data)),
        lambda: publish_breed_summary(warehouse, data.staged()),
    )
    publish_sql(warehouse, BREED_YEAR_SUMMARY_SQL, tables.BREED_YEAR_SUMMARY)
    return warehouse.read(tables.BREED_YEAR_SUMMARY)


def _load_stays(data: Dataset) -> DataFrame:
    return stored_for_star(data.staged(numbered=True))
