"""Parse and validate branch shelter CSV files. Each file is a single ``csv_text`` value with its own schema."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, col, count, expr, size, transform

from homeward.functions import csv_text
from homeward.functions.sql import sql_explode_rows, sql_string
from homeward.functions.text import normalize_header
from homeward.operators import quality
from homeward.operators.barriers import add_codegen_barrier, with_non_inlined_column
from homeward.operators.staging import PRESENCE_FLAGS, derive_columns, build_typed_stays
from homeward.runtime import get_shuffle_partitions
from homeward.schemas import COLUMN_ALIASES, STANDARD_COLUMNS

# Records are shuffled in batches of this size, so a very large file is distributed across many tasks.
RECORDS_PER_BUNDLE = 250


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Add each file's ``headers``, their normalized ``names``, and its parse error (``fault``), if any."""
    stripped_df = files_df.withColumn(
        "csv_text", csv_text.without_byte_order_mark(files_df.csv_text)
    )
    headers_df = with_non_inlined_column(
        stripped_df,
        "headers",
        csv_text.split_fields(csv_text.first_record(stripped_df.csv_text)),
    )
    checked_df = with_non_inlined_column(
        headers_df, "fault", csv_text.file_fault(headers_df.csv_text, size("headers"))
    )
    return checked_df.withColumn("names", transform("headers", normalize_header))


def get_rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the unreadable files with their rejection ``reason``."""
    return (
        inspect_files(files_df)
        .filter("fault IS NOT NULL")
        .selectExpr("file_id", "file_name", "fault AS reason")
    )


def build_header_mapping(files_df: DataFrame) -> DataFrame:
    """Map each standard column to its source header and position in each readable file, or to nulls if absent."""
    column_positions = (
        {"column_name": sql_string(name), "field_position": f"positions.{name}"}
        for name in STANDARD_COLUMNS
    )
    return (
        _get_readable_files(files_df)
        .selectExpr("file_id", "headers", sql_explode_rows(column_positions))
        .selectExpr(
            "file_id",
            "column_name",
            "element_at(headers, field_position) AS source_header",
            "field_position",
        )
    )


def parse_file_records(files_df: DataFrame) -> DataFrame:
    """Parse the records of readable files into the standard columns and add column presence flags."""
    records_df = _split_into_fields(
        _get_readable_files(files_df), ["file_id", "positions"]
    ).filter("record_index > 0")
    mapped_df = records_df.selectExpr(
        "file_id",
        "record_index",
        *(f"get(fields, positions.{name} - 1) AS {name}" for name in STANDARD_COLUMNS),
        *(
            f"positions.{name} IS NOT NULL AS {flag}"
            for name, flag in PRESENCE_FLAGS.items()
        ),
    )
    return add_codegen_barrier(mapped_df.withColumns(_null_token_cleanup_exprs()))


def profile_file_schemas(files_df: DataFrame) -> DataFrame:
    """Count non-null values and infer the narrowest compatible type for each column of each readable file."""
    records_df = _split_into_fields(_get_readable_files(files_df), ["file_id", "names"])
    cells_df = records_df.selectExpr(
        "file_id", "record_index", "fields", "posexplode(names) AS (place, header)"
    )
    value = csv_text.null_if_token(
        expr("if(record_index > 0, get(fields, place), NULL)")
    )
    return (
        cells_df.withColumn("value", value)
        .groupBy("file_id", expr("place + 1 AS field_position"), "header")
        .agg(
            F.max("record_index").alias("record_count"),
            count("value").alias("filled_count"),
            csv_text.narrowest_type(
                bit_and(csv_text.fitting_types(col("value")))
            ).alias("inferred_type"),
        )
    )


def stage_file_records(records_df: DataFrame) -> DataFrame:
    """Stage the output of ``parse_file_records``, using each record's index in its file as ``source_row_id``."""
    numbered_df = records_df.withColumnRenamed("record_index", "source_row_id")
    return derive_columns(build_typed_stays(numbered_df), ["file_id", "source_row_id"])


def validate_files(files_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Mark each file ``rejected`` if unreadable, otherwise ``failed`` or ``passed`` by quality checks on its staged rows."""
    file_errors_df = inspect_files(files_df).select("file_id", "file_name", "fault")
    checked_df = quality.with_verdict(
        file_errors_df.join(
            quality.count_bad_rows(staged_df, ["file_id"]), "file_id", "left"
        )
    )
    return checked_df.selectExpr(
        "file_id",
        "file_name",
        "CASE WHEN fault IS NOT NULL THEN 'rejected' WHEN fail_count > 0 THEN 'failed' ELSE 'passed' END AS verdict",
        "if(fault IS NULL, coalesce(row_count, 0), NULL) AS staged_rows",
        "if(fault IS NULL, fail_count, NULL) AS fail_count",
        "if(fault IS NULL, warn_count, NULL) AS warn_count",
    )


def _get_readable_files(files_df: DataFrame) -> DataFrame:
    """Return the readable files with the 1-based ``positions`` of the standard columns."""

    def build_position_sql(aliases: Sequence[str]) -> str:
        cases = (
            f"WHEN array_contains(names, '{alias}') THEN array_position(names, '{alias}')"
            for alias in aliases
        )
        return f"CAST(CASE {' '.join(cases)} END AS INT)"

    positions_sql = ", ".join(
        f"{build_position_sql(aliases)} AS {name}"
        for name, aliases in COLUMN_ALIASES.items()
    )
    return with_non_inlined_column(
        inspect_files(files_df).filter("fault IS NULL"),
        "positions",
        expr(f"struct({positions_sql})"),
    )


def _split_into_fields(
    files_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode each file into one row per record with its ``fields``. The header has ``record_index`` 0."""
    batch_size = RECORDS_PER_BUNDLE
    batches_sql = f"transform(sequence(1, size(records), {batch_size}), first -> slice(records, first, {batch_size}))"
    records_df = (
        files_df.withColumn("records", csv_text.split_records(files_df.csv_text))
        .selectExpr(
            *passthrough_cols, f"posexplode({batches_sql}) AS (bundle_no, bundle)"
        )
        .repartition(
            get_shuffle_partitions(files_df.sparkSession), "file_id", "bundle_no"
        )
        .selectExpr(
            *passthrough_cols, "bundle_no", "posexplode(bundle) AS (place, record)"
        )
    )
    record_index = expr(f"bundle_no * {batch_size}L + place AS record_index")
    return records_df.select(
        *passthrough_cols,
        record_index,
        csv_text.split_fields(records_df.record).alias("fields"),
    )


@cache
def _null_token_cleanup_exprs() -> dict[str, Column]:
    return {name: csv_text.null_if_token(col(name)) for name in STANDARD_COLUMNS}
