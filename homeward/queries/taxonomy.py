"""Breed and color normalization, and the option catalog for the intake form."""

from pyspark.sql import DataFrame, SparkSession

from homeward.operators import catalog, taxonomy
from homeward.operators.training import filter_adoption_cohort
from homeward.plans.serving import export_catalog
from homeward.sources.dataset import Dataset
from homeward.sources.warehouse import Warehouse


def normalize_breeds(spark: SparkSession, folder: str) -> DataFrame:
    """Map each staged breed to its canonical spelling."""
    data = Dataset(spark, folder)
    return taxonomy.summarize_breed_spellings(data.staged(), data.rules)


def classify_breeds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each normalized breed to its training group, and report which rule was applied."""
    data = Dataset(spark, folder)
    return taxonomy.summarize_breed_classes(data.staged(), data.rules)


def normalize_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Map each staged coat color to its color family."""
    return taxonomy.summarize_color_families(Dataset(spark, folder).staged())


def breed_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stays that each training keyword matches and classifies, to find unused and shadowed rules."""
    data = Dataset(spark, folder)
    return taxonomy.compute_rule_coverage(data.staged(), data.rules)


def form_breed_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Detect training-serving skew: breeds whose features differ between the intake form and training."""
    data = Dataset(spark, folder)
    return taxonomy.compare_form_and_training_features(
        filter_adoption_cohort(data.staged()), data.rules
    )


def option_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Export the form's options as a nested JSON document, then read it back and flatten it into rows."""
    return catalog.flatten_catalog(
        export_catalog(Warehouse.scratch(spark), Dataset(spark, folder).training())
    )


def forms_outside_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Find submitted form values that are not in the current catalog."""
    data = Dataset(spark, folder)
    catalog_document = export_catalog(Warehouse.scratch(spark), data.training())
    return catalog.find_values_outside_catalog(
        data.table("intake_forms"), catalog_document
    )
