"""Helpers for building test DataFrames and comparing results."""

import math
import random
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeward.schemas import STAY_TYPES

# Synthetic default stay record. Tests override individual fields.
DEFAULT_STAY = {
    "animal_id": "A1",
    "animal_name": "Max",
    "animal_type": "Dog",
    "breed": "Beagle",
    "color": "Black",
    "sex_upon_intake": "Intact Male",
    "age_upon_intake": "2 years",
    "intake_datetime": "2020-03-01 10:00:00",
    "outcome_datetime": "2020-03-11 10:00:00",
    "intake_type": "Stray",
    "intake_condition": "Normal",
    "outcome_type": "Adoption",
}

# Small synthetic CSV export.
SAMPLE_CSV_EXPORT = (
    "Animal ID,Name,Animal Type,Breed,Color,Sex upon Intake,Age upon Intake,"
    "Intake Datetime,Outcome Datetime,Intake Type,Intake Condition,Outcome Type\n"
    "A1,Max,dog,Lab/Pit Bull,black/white,Neutered Male,2 years,"
    "2017-06-15 10:00:00,2017-06-22 09:00:00,Stray,Normal,Adoption\n"
    "A2,,Cat,Domestic Shorthair Mix,Tortie,Intact Female,3 weeks,"
    "2017-06-17 12:00:00,2017-07-17 12:00:00,Stray,Nursing,adoption\n"
    "A3,Rex,Dog,Chow Chow,Red,,8 years,2017-06-01 08:00:00,2017-06-22 18:00:00,Owner Surrender,Aged,Transfer\n"
    "A4,,Bird,Chicken,White,Unknown,1 year,2017-06-02 08:00:00,2017-06-03 08:00:00,Stray,Normal,Adoption\n"
    "A1,Max,dog,Lab/Pit Bull,black/white,Neutered Male,2 years,"
    "2017-06-15 10:00:00,2017-06-22 09:00:00,Stray,Normal,Adoption\n"
    "A2,Luna,Cat,,,Spayed Female,unknown,2017-12-02 09:00:00,2017-12-02 15:00:00,Stray,Sick,Euthanasia\n"
    "A5,Bo,Dog,Beagle,Tricolor,Intact Male,1 year,2017-11-05 09:00:00,not a date,Stray,Normal,\n"
)


@contextmanager
def override_spark_conf(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(
    spark: SparkSession,
    rows: Iterable[Mapping | tuple],
    schema: str | Mapping[str, str],
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Missing mapping keys become null."""
    spark_schema = StructType.fromDDL(
        schema if isinstance(schema, str) else ", ".join(map(" ".join, schema.items()))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_stays_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Create a raw stays DataFrame with one row per mapping, each overriding fields of DEFAULT_STAY."""
    return table(
        spark,
        [
            {"record_no": i, **DEFAULT_STAY, **fields}
            for i, fields in enumerate(overrides, 1)
        ],
        STAY_TYPES,
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    dtype: str = "string",
) -> list:
    """Apply a column function to the values and return the results in input order."""
    input_df = table(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in input_df.select(function(col("value"))).collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    return _sort_nulls_first(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, statement: str, data_dir: Path) -> None:
    """Assert that the schema and rows match the statement's DuckDB result, with a tolerance for doubles."""
    expected = connect_duckdb(data_dir).sql(statement)
    duckdb_to_spark_types = {
        "VARCHAR": "string",
        "INTEGER": "int",
        "TIMESTAMP": "timestamp_ntz",
    }
    expected_types = [
        duckdb_to_spark_types.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))

    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_nulls_first(expected.fetchall())
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not all(map(_values_match, *pair))
    ]
    assert not mismatches[:3]
    assert len(actual_rows) == len(expected_rows)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected


def _sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
