"""Individual steps of a warehouse refresh. Each step overwrites its tables, so it can be rerun independently."""

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql.functions import col, count, count_if, isnull

from homeward import tables
from homeward.conventions import MAIN_EXPORT_CONVENTIONS, SourceConventions
from homeward.errors import InputError, IntegrityError, NotFoundError
from homeward.functions.text import trim_to_null
from homeward.operators import marts, quality, staging
from homeward.operators.audits import duplicate_diagnostics
from homeward.operators.star import DIMENSIONS, Star, build_star
from homeward.operators.training import build_training_table
from homeward.schemas import STANDARD_COLUMNS
from homeward.sources.breed_rules import BreedRules
from homeward.sources.csv_files import naming_unreadable_files, read_export
from homeward.sources.sql_views import run_sql
from homeward.sources.warehouse import Version, Warehouse

log = logging.getLogger(__name__)

_MAX_REPORTED_VIOLATIONS = 5


@dataclass(frozen=True)
class TableSize:
    """Row and column counts of a published table."""

    rows: int
    columns: int


@dataclass(frozen=True)
class StagingReport:
    """Row counts per staging step, duplicate row and animal ID counts in the staged table, and parsing details.

    ``unreadable_times`` counts, per column, the dog and cat rows with a non-blank timestamp that matches no format.
    ``source_columns`` maps each standard column to its raw column, or to None if the source lacks it.
    """

    raw_rows: int
    dogs_and_cats: int
    copies_removed: int
    staged_rows: int
    surplus_copies: int
    rows_sharing_animal_id: int | None
    distinct_animal_ids: int | None
    unreadable_times: dict[str, int]
    source_columns: dict[str, str | None]


@dataclass(frozen=True)
class Verdict:
    """Results of the staging data quality checks. Warnings are non-blocking."""

    results: list[Row]

    def checks_with(self, status: str) -> list[str]:
        return [result.check_name for result in self.results if result.status == status]

    @property
    def passed(self) -> bool:
        return not self.checks_with(quality.FAIL)

    def require_pass(self) -> "Verdict":
        """Raise ``IntegrityError`` if any check failed."""
        if not self.passed:
            raise IntegrityError(f"staging did not pass its checks: {self}")
        return self

    def __str__(self) -> str:
        failed = self.checks_with(quality.FAIL)
        warned = self.checks_with(quality.WARN)
        details = [
            f"{result.status} {result.check_name}"
            for result in self.results
            if not result.passed
        ]
        return "; ".join([f"{len(failed)} FAIL, {len(warned)} WARN", *details])


def load_raw(
    warehouse: Warehouse,
    source: str,
    conventions: SourceConventions = MAIN_EXPORT_CONVENTIONS,
) -> TableSize:
    """Overwrite the raw table with the CSV export at ``source``. If any file is malformed, the table is unchanged."""
    with naming_unreadable_files():
        return _replace_table(
            warehouse,
            tables.RAW_STAYS,
            read_export(warehouse.spark, source, conventions),
        )


def publish_staging(
    warehouse: Warehouse,
    raw_df: DataFrame,
    deduplicate: bool = False,
    conventions: SourceConventions = MAIN_EXPORT_CONVENTIONS,
) -> StagingReport:
    """Overwrite the staging table. Duplicates may be real history, so they are kept unless ``deduplicate`` is set."""
    column_mapping = {
        column: raw_df.columns[index]
        for column, index in staging.match_columns(raw_df.columns, conventions).items()
    }
    if "animal_type" not in column_mapping:
        log.warning(
            "the source has no species column, so the dog-and-cat filter is skipped"
        )
    cleaned_df = staging.clean_text_columns(
        staging.conform_schema(
            staging.with_source_row_id(raw_df), ["source_row_id"], conventions
        )
    )
    raw_time_columns = {f"written_{name}": col(name) for name in staging.TIME_COLUMNS}
    parsed_df = staging.parse_timestamp_columns(
        cleaned_df.withColumns(raw_time_columns), conventions
    )
    observation = Observation()
    stays_df = parsed_df.observe(observation, *_staging_count_exprs()).filter(
        staging.is_in_scope()
    )
    size = _replace_table(
        warehouse,
        tables.STAGING,
        staging.finalize_stays(stays_df, deduplicate, "source_row_id"),
    )

    # Spark may optimize away the observation when the result is empty, so fall back to an explicit aggregation.
    metrics = (
        observation.get
        if size.rows
        else parsed_df.agg(*_staging_count_exprs()).first().asDict()
    )
    report = StagingReport(
        metrics["raw_rows"],
        metrics["dogs_and_cats"],
        metrics["dogs_and_cats"] - size.rows,
        **duplicate_diagnostics(warehouse.read(tables.STAGING)).first().asDict(),
        unreadable_times={name: metrics[name] for name in staging.TIME_COLUMNS},
        source_columns=dict.fromkeys(STANDARD_COLUMNS) | column_mapping,
    )
    for name in filter(metrics.get, staging.TIME_COLUMNS):
        log.warning(
            "%d values of %s fit none of the time formats %s",
            metrics[name],
            name,
            conventions.time_formats,
        )
    log.info("%s", report)
    return report


def validate_staging(staged_df: DataFrame) -> Verdict:
    """Run all staging checks without stopping at the first failure."""
    validation_result = Verdict(quality.check_report(staged_df).collect())
    log.log(
        logging.INFO if validation_result.passed else logging.WARNING,
        "staging checks: %s",
        validation_result,
    )
    return validation_result


def publish_star(warehouse: Warehouse, staged_df: DataFrame) -> dict[str, int]:
    """Atomically overwrite the three dimensions and the fact table, and return the row count of each."""
    versions = write_star(warehouse, build_star(staged_df))
    warehouse.publish(versions)
    return {name: version.row_count for name, version in versions.items()}


def write_star(warehouse: Warehouse, star: Star) -> dict[str, Version]:
    """Write and validate the four star schema tables without publishing them."""
    table_dfs = {dimension.table: df for dimension, df in star.dimensions.items()} | {
        tables.FACT: star.fact
    }
    versions = warehouse.write_all(table_dfs)
    verify_star(read_star(warehouse, versions))
    return versions


def read_star(warehouse: Warehouse, versions: dict[str, Version] | None = None) -> Star:
    """Read the star schema at ``versions``, defaulting to a consistent snapshot of the four published tables."""
    versions = versions or warehouse.published()
    if tables.FACT not in versions:
        raise NotFoundError(f"no star has been published in {warehouse.root}")
    dimensions = {
        dimension: warehouse.open(versions[dimension.table]) for dimension in DIMENSIONS
    }
    return Star(warehouse.open(versions[tables.FACT]), dimensions)


def verify_star(star: Star) -> None:
    """Raise ``IntegrityError`` unless all primary keys are unique and non-null and all foreign keys resolve."""
    violations = (
        star.key_violations()
        .orderBy("table_name", "key")
        .take(_MAX_REPORTED_VIOLATIONS)
    )
    if violations:
        details = "; ".join(
            f"{row.table_name} has {row.row_count} rows with key {row.key}"
            for row in violations
        )
        raise IntegrityError(f"the star breaks its key constraints: {details}")


def publish_monthly_summary(warehouse: Warehouse, staged_df: DataFrame) -> TableSize:
    """Overwrite the mart of outcomes by month and species."""
    summary_df = marts.build_monthly_summary(staged_df).sortWithinPartitions(
        *marts.MONTHLY_KEY
    )
    return _replace_table(warehouse, tables.MONTHLY_SUMMARY, summary_df)


def publish_breed_summary(warehouse: Warehouse, staged_df: DataFrame) -> TableSize:
    """Overwrite the mart of adoption rates by species and breed."""
    return _replace_table(
        warehouse, tables.BREED_SUMMARY, marts.build_breed_summary(staged_df)
    )


def publish_training_table(
    warehouse: Warehouse, staged_df: DataFrame, rules: BreedRules
) -> TableSize:
    """Overwrite the training table. If no stay qualifies, raise ``InputError`` and leave the table unchanged."""
    version = warehouse.write(tables.TRAINING, build_training_table(staged_df, rules))
    if not version.row_count:
        raise InputError(
            "no staged stay is an adoption with a known wait, so there is nothing to train on"
        )
    return _publish(warehouse, tables.TRAINING, version)


def publish_sql(warehouse: Warehouse, query: str, target: str) -> TableSize:
    """Overwrite ``target`` with the result of a query over the published tables. A failed query changes nothing."""
    try:
        return _replace_table(warehouse, target, run_sql(warehouse, query))
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(
            f"the query for {target} failed: {' '.join(str(error).splitlines()[:2])}"
        ) from error


def _staging_count_exprs() -> list[Column]:
    def is_unparseable(name: str) -> Column:
        return (
            staging.is_in_scope()
            & isnull(name)
            & trim_to_null(col(f"written_{name}")).isNotNull()
        )

    unparseable_counts = (
        count_if(is_unparseable(name)).alias(name) for name in staging.TIME_COLUMNS
    )
    return [
        count("*").alias("raw_rows"),
        count_if(staging.is_in_scope()).alias("dogs_and_cats"),
        *unparseable_counts,
    ]


def _replace_table(warehouse: Warehouse, name: str, df: DataFrame) -> TableSize:
    return _publish(warehouse, name, warehouse.write(name, df))


def _publish(warehouse: Warehouse, name: str, version: Version) -> TableSize:
    warehouse.publish({name: version})
    size = TableSize(version.row_count, len(version.schema["fields"]))
    log.info("%s has %d rows and %d columns", name, size.rows, size.columns)
    return size
