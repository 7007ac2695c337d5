"""Transform raw, manually entered records into typed dog and cat stays.

Apart from optional row numbering and deduplication, staging is a filter and a few projections.
It requires no shuffle and supports both streaming and batch DataFrames.
"""

from collections.abc import Iterable
from functools import cache
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from homeward.conventions import MAIN_EXPORT_CONVENTIONS, SourceConventions
from homeward.functions.ages import age_bucket, parse_age_days
from homeward.functions.text import trim_to_null, clean_title, normalize_name
from homeward.functions.times import calendar_parts, parse_timestamp, whole_days_between
from homeward.operators.barriers import add_codegen_barrier
from homeward.operators.ordering import with_row_numbers_by_key
from homeward.schemas import (
    CAT,
    DOG,
    OUTCOME_FLAGS,
    SPECIES,
    STAGED_COLUMNS,
    STANDARD_COLUMNS,
    require_columns,
)

TIME_COLUMNS = ("intake_datetime", "outcome_datetime")
CASE_PRESERVED_COLUMNS = ("animal_id", "name", "age_upon_intake")
_TEXT_COLUMNS = tuple(name for name in STANDARD_COLUMNS if name not in TIME_COLUMNS)
_TEXT_COLUMNS_PER_STEP = 4
_COMMON_VALUES = {
    "animal_type": SPECIES,
    "outcome_type": [outcome for types in OUTCOME_FLAGS.values() for outcome in types],
}

# Flags that record whether a source has a column, for cases where a missing column differs from a null value.
PRESENCE_FLAGS = {
    name: f"source_has_{name}"
    for name in ("animal_type", "outcome_type", *TIME_COLUMNS)
}

# Predicate for staged stays where the animal is still in the shelter.
IS_OPEN = (
    "intake_datetime IS NOT NULL AND outcome_datetime IS NULL AND outcome_type IS NULL"
)


def stage_stays(
    raw_df: DataFrame,
    deduplicate: bool = False,
    conventions: SourceConventions = MAIN_EXPORT_CONVENTIONS,
) -> DataFrame:
    """Build the staging table. ``source_row_id`` is assigned in ``record_no`` order before any filtering."""
    return stage_records(
        with_source_row_id(raw_df), deduplicate, "source_row_id", conventions
    )


def stage_records(
    raw_df: DataFrame,
    deduplicate: bool = False,
    key_col: str = "record_no",
    conventions: SourceConventions = MAIN_EXPORT_CONVENTIONS,
) -> DataFrame:
    """Stage records using an existing ``key_col``, for streams and consumers that do not need row numbers."""
    require_columns(raw_df, [key_col], "staging")
    return finalize_stays(
        build_typed_stays(conform_schema(raw_df, [key_col], conventions), conventions),
        deduplicate,
        key_col,
    )


def finalize_stays(stays: DataFrame, deduplicate: bool, key_col: str) -> DataFrame:
    """Optionally deduplicate typed stays, then add the derived columns."""
    return derive_columns(
        deduplicate_stays(stays, key_col) if deduplicate else stays, [key_col]
    )


def match_columns(
    headers: Iterable[str], conventions: SourceConventions = MAIN_EXPORT_CONVENTIONS
) -> dict[str, int]:
    """Map standard columns to header positions, preferring the highest-priority alias, then the leftmost header."""
    names = [normalize_name(header) for header in headers]
    column_aliases = conventions.column_aliases
    matched_aliases = {
        column: [alias for alias in aliases if alias in names]
        for column, aliases in column_aliases.items()
    }
    return {
        column: names.index(aliases[0])
        for column, aliases in matched_aliases.items()
        if aliases
    }


def conform_schema(
    raw_df: DataFrame,
    passthrough_cols: Iterable[str] = (),
    conventions: SourceConventions = MAIN_EXPORT_CONVENTIONS,
) -> DataFrame:
    """Project any schema to ``passthrough_cols``, the 13 standard string columns (null if absent) and presence flags."""
    headers = raw_df.columns
    source_cols = {
        column: f"_{position}"
        for column, position in match_columns(headers, conventions).items()
    }
    return raw_df.toDF(
        *(f"_{position}" for position in range(len(headers)))
    ).selectExpr(
        *(f"_{headers.index(name)} AS {name}" for name in passthrough_cols),
        *(
            f"CAST({source_cols.get(column, 'NULL')} AS STRING) AS {column}"
            for column in STANDARD_COLUMNS
        ),
        *(
            f"{column in source_cols} AS {flag}"
            for column, flag in PRESENCE_FLAGS.items()
        ),
    )


def with_source_row_id(records: DataFrame) -> DataFrame:
    """Add ``source_row_id``, the record's row number in the export."""
    require_columns(records, ["record_no"], "numbering records")
    return with_row_numbers_by_key(records, "source_row_id", "record_no")


def clean_text_columns(records: DataFrame) -> DataFrame:
    """Trim the non-timestamp standard columns, convert blanks to null and title-case categorical values."""
    for names in batched(_TEXT_COLUMNS, _TEXT_COLUMNS_PER_STEP):
        records = add_codegen_barrier(records.withColumns(_text_cleanup_exprs(names)))
    return records


def parse_timestamp_columns(
    records: DataFrame, conventions: SourceConventions = MAIN_EXPORT_CONVENTIONS
) -> DataFrame:
    """Parse the intake and outcome timestamps."""
    return records.withColumns(_timestamp_exprs(tuple(conventions.time_formats)))


@cache
def is_in_scope() -> Column:
    """Return a predicate matching cleaned dog and cat records, or all records if the source has no species column."""
    return col("animal_type").isin(*SPECIES) | ~col(PRESENCE_FLAGS["animal_type"])


def deduplicate_stays(stays: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate on the standard columns, which determine all others, keeping the smallest ``key_col``.

    Partial aggregation collapses large sets of duplicates before the shuffle.
    """
    return stays.groupBy(*STANDARD_COLUMNS, *PRESENCE_FLAGS.values()).agg(
        F.min(key_col).alias(key_col)
    )


def build_typed_stays(
    records: DataFrame, conventions: SourceConventions = MAIN_EXPORT_CONVENTIONS
) -> DataFrame:
    """Clean conformed records, filter to dogs and cats, and parse their timestamps."""
    return parse_timestamp_columns(
        clean_text_columns(records).filter(is_in_scope()), conventions
    )


def derive_columns(stays: DataFrame, key_cols: Iterable[str]) -> DataFrame:
    """Add derived columns to typed stays and select ``key_cols`` followed by the staged columns."""
    return (
        stays.withColumns(_measure_exprs())
        .withColumns(_attribute_exprs())
        .selectExpr(*key_cols, *STAGED_COLUMNS)
    )


@cache
def _text_cleanup_exprs(names: tuple[str, ...]) -> dict[str, Column]:
    return {
        name: (
            trim_to_null(col(name))
            if name in CASE_PRESERVED_COLUMNS
            else clean_title(col(name), _COMMON_VALUES.get(name, ()))
        )
        for name in names
    }


@cache
def _timestamp_exprs(formats: tuple[str, ...]) -> dict[str, Column]:
    return {name: parse_timestamp(col(name), formats) for name in TIME_COLUMNS}


@cache
def _measure_exprs() -> dict[str, Column]:
    return {
        "age_in_days": parse_age_days(col("age_upon_intake")),
        "length_of_stay_days": whole_days_between(
            col("intake_datetime"), col("outcome_datetime")
        ),
    }


@cache
def _attribute_exprs() -> dict[str, Column]:
    species = col("animal_type")
    outcome = col("outcome_type")
    attributes = {
        "age_bucket": age_bucket(col("age_in_days")),
        "has_name": isnotnull("name"),
        "is_dog": _nullable_flag("animal_type", species == DOG),
        "is_cat": _nullable_flag("animal_type", species == CAT),
        **{
            name: _nullable_flag("outcome_type", outcome.isin(*types))
            for name, types in OUTCOME_FLAGS.items()
        },
    }
    for prefix in ("intake", "outcome"):
        timestamp_col = f"{prefix}_datetime"
        weekend_col = f"{prefix}_is_weekend"
        attributes |= calendar_parts(col(timestamp_col), prefix)
        attributes[weekend_col] = _nullable_flag(timestamp_col, attributes[weekend_col])
    return attributes


def _nullable_flag(source_col: str, condition: Column) -> Column:
    """Return ``condition`` with nulls treated as false, or null if the source has no ``source_col``."""
    return when(col(PRESENCE_FLAGS[source_col]), coalesce(condition, lit(False)))
