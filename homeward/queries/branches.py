"""Queries over branch shelter CSV files, whose schemas vary from file to file."""

from pyspark.sql import DataFrame, SparkSession

from homeward import tables
from homeward.operators import branch_files
from homeward.plans import deliveries
from homeward.schemas import STANDARD_COLUMNS
from homeward.sources.dataset import Dataset
from homeward.sources.warehouse import Warehouse


def export_files_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the files into one raw table, parsing each with its own header and rejecting unparseable files."""
    warehouse = Warehouse.scratch(spark)
    deliveries.ingest_branch_files(warehouse, _files(spark, folder))
    return warehouse.read(tables.BRANCH_RECORDS).select(
        "file_id", "record_index", *STANDARD_COLUMNS
    )


def export_files_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """List the unparseable files, each with the error that its branch needs to fix."""
    return branch_files.get_rejected_files(_files(spark, folder))


def export_header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Map the 13 standard columns to their source headers in each file."""
    return branch_files.build_header_mapping(_files(spark, folder))


def export_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types to detect schema drift between deliveries."""
    return branch_files.profile_file_schemas(_files(spark, folder))


def export_files_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage files of every schema into one table, distinguishing missing columns from null values."""
    return deliveries.stage_branch_records(
        Warehouse.scratch(spark), branch_files.parse_file_records(_files(spark, folder))
    )


def export_files_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, stage and validate each file, publish those that pass, and return per-file validation results."""
    staged_df = export_files_staging(spark, folder)
    return deliveries.validate_and_publish_branch_files(
        Warehouse.scratch(spark), _files(spark, folder), staged_df
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).spread_table("export_files")
