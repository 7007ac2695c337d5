"""Ingestion and validation of data from other shelters: branch CSV files and pre-staged affiliate batches."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, when

from homeward import tables
from homeward.operators import quality
from homeward.operators.branch_files import (
    parse_file_records,
    validate_files,
    get_rejected_files,
    stage_file_records,
)
from homeward.operators.joins import lookup_join
from homeward.operators.sizing import materialize_with_size
from homeward.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest_branch_files(warehouse: Warehouse, files_df: DataFrame) -> None:
    """Overwrite the raw branch records table and the table of unparseable files with their rejection reasons."""
    table_dfs = {
        tables.BRANCH_RECORDS: parse_file_records(files_df),
        tables.REJECTED_FILES: get_rejected_files(files_df),
    }
    versions = warehouse.write_all(table_dfs)
    warehouse.publish(versions)
    if rejected_count := versions[tables.REJECTED_FILES].row_count:
        log.warning(
            "%d branch files could not be read; see %s",
            rejected_count,
            tables.REJECTED_FILES,
        )


def stage_branch_records(warehouse: Warehouse, records_df: DataFrame) -> DataFrame:
    """Overwrite the staging table shared by all branch schemas, and warn about files without a species column."""
    staged_df = warehouse.replace(tables.BRANCH_STAGING, stage_file_records(records_df))
    file_count, sample_file_id = (
        staged_df.filter("is_dog IS NULL")
        .agg(count_distinct("file_id"), F.min("file_id"))
        .first()
    )
    if file_count:
        log.warning(
            "%d files, such as %d, have no species column; the dog-and-cat filter was skipped",
            file_count,
            sample_file_id,
        )
    return staged_df


def validate_and_publish_branch_files(
    warehouse: Warehouse, files_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Publish per-file validation results together with the staged rows of passing files, and return the results."""
    validation_results = materialize_with_size(validate_files(files_df, staged_df))
    joined_df = lookup_join(
        staged_df, validation_results, ["file_id"], ["source_row_id"]
    )
    valid_df = joined_df.filter("verdict = 'passed'").select(staged_df.columns)
    warehouse.publish(
        warehouse.write_all(
            {
                tables.FILE_VALIDATION_RESULTS: validation_results.rows,
                tables.VALIDATED_BRANCH_STAYS: valid_df,
            }
        )
    )
    return warehouse.read(tables.FILE_VALIDATION_RESULTS)


def validate_and_publish_affiliate_batches(
    warehouse: Warehouse, stays_df: DataFrame
) -> DataFrame:
    """Publish the batches that pass validation. Each batch is accepted or rejected in full.

    Returns each batch's validation result and its row count in the published table.
    """
    batch_checks_df = quality.with_verdict(
        quality.count_bad_rows(stays_df, ["batch_id"])
    )
    validation_results = materialize_with_size(
        batch_checks_df.selectExpr("*", "fail_count = 0 AS passed")
    )
    valid_df = (
        lookup_join(stays_df, validation_results, ["batch_id"], stays_df.columns)
        .filter("passed")
        .select(stays_df.columns)
    )
    versions = warehouse.write_all(
        {
            tables.BATCH_VALIDATION_RESULTS: validation_results.rows,
            tables.VALIDATED_AFFILIATE_STAYS: valid_df,
        }
    )
    warehouse.publish(versions)
    published_df = warehouse.open(versions[tables.VALIDATED_AFFILIATE_STAYS])
    row_counts_df = published_df.groupBy("batch_id").agg(
        count("*").alias("published_rows")
    )
    return validation_results.rows.join(row_counts_df, "batch_id", "left").fillna(
        0, "published_rows"
    )


def quarantine_bad_rows(warehouse: Warehouse, stays_df: DataFrame) -> DataFrame:
    """Split affiliate rows into a valid table and a quarantine table that lists each row's failed checks."""
    checked_df = quality.with_failed_checks(stays_df)
    target_table = when(checked_df.failed_count > 0, tables.QUARANTINED_ROWS).otherwise(
        tables.VALID_AFFILIATE_ROWS
    )
    columns_by_table = {
        tables.VALID_AFFILIATE_ROWS: stays_df.columns,
        tables.QUARANTINED_ROWS: checked_df.columns,
    }
    warehouse.publish(
        warehouse.write_routed(checked_df, target_table, columns_by_table)
    )
    return warehouse.read(tables.QUARANTINED_ROWS)
