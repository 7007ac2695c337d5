"""Data quality checks for the shelter's own stays and for affiliate batches."""

from pyspark.sql import DataFrame, SparkSession

from homeward.operators import keys, quality
from homeward.operators.star import DIMENSIONS
from homeward.operators.training import build_labelled_cohort, check_training_readiness
from homeward.plans import deliveries
from homeward.plans.builds import validate_staging
from homeward.runtime import create_literal_df
from homeward.sources.dataset import Dataset
from homeward.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nine data quality checks that gate a refresh after staging."""
    validation_result = validate_staging(Dataset(spark, folder).staged())
    return create_literal_df(spark, validation_result.results, quality.REPORT_SCHEMA)


def affiliate_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nine staging checks on each affiliate batch as received, without cleaning its values."""
    return quality.check_report(
        Dataset(spark, folder).table("affiliate_stays"), ["batch_id"]
    )


def affiliate_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the affiliate batches that pass their checks, and return per-batch validation results."""
    return deliveries.validate_and_publish_affiliate_batches(
        Warehouse.scratch(spark), Dataset(spark, folder).table("affiliate_stays")
    )


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine individual affiliate rows that fail a blocking check, and return them with their failed checks."""
    stays_df = Dataset(spark, folder).table("affiliate_stays")
    quarantined_df = deliveries.quarantine_bad_rows(Warehouse.scratch(spark), stays_df)
    output_columns = [
        "batch_id",
        "source_row_id",
        "animal_type",
        "outcome_type",
        "length_of_stay_days",
    ]
    return quarantined_df.select(*output_columns, "failed_checks", "failed_count")


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate row IDs in each affiliate batch, which would violate the fact table's primary key."""
    return keys.find_primary_key_violations(
        Dataset(spark, folder).table("affiliate_stays"), "source_row_id", ["batch_id"]
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each affiliate batch that have no matching dimension member in the star schema."""
    data = Dataset(spark, folder)
    staged_df = data.staged()
    dimension_members = {
        dimension: dimension.members(staged_df) for dimension in DIMENSIONS
    }
    return keys.count_foreign_key_violations(
        data.table("affiliate_stays"), dimension_members, "batch_id"
    )


def check_training_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every horizon has both label classes before starting an expensive training run."""
    return check_training_readiness(
        build_labelled_cohort(Dataset(spark, folder).staged())
    )
