"""Access to a shelter network's input tables, stored in one directory as ``<table>.parquet``."""

import hashlib
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from homeward.operators.staging import with_source_row_id, stage_records
from homeward.operators.training import build_training_table
from homeward.runtime import materialize_as_parquet
from homeward.sources.arrivals import read_arrivals
from homeward.sources.breed_rules import KEYWORD_SCHEMA, REWRITE_SCHEMA, BreedRules
from homeward.sources.filesystem import FileSystem

# Spark's minimum input split size for file scans.
_MIN_SPLIT_BYTES = 4 * 2**20
# Hash partitioning on a unique key is as balanced as round-robin partitioning and avoids its sort.
_UNIQUE_KEYS = {
    "shelter_stays": ["record_no"],
    "export_files": ["file_id"],
    "partner_export": ["file_id"],
    "intake_forms": ["form_id"],
}


class Dataset:
    """Provides the raw input tables and the cleaned DataFrames that most queries start from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystem(spark, folder)

    def path(self, name: str) -> str:
        """Return a table's path, which may be a single file or a directory."""
        path = f"{self.folder}/{name}.parquet"
        self._files.require(path, f"table {name}")
        return path

    def table(self, name: str) -> DataFrame:
        """Read a table as stored."""
        return self.spark.read.parquet(self.path(name))

    def spread_table(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning only if it is too small for one split per core."""
        return self._spread(self.table(name), name)

    def stream(self, name: str, column_types: Mapping[str, str]) -> DataFrame:
        """Read a table as a file stream with explicit column types."""
        return self._spread(
            read_arrivals(self.spark, self.path(name), column_types), name
        )

    def fingerprint(self, *names: str) -> str:
        """Return a short hash that changes when any of the named tables is moved or rewritten."""
        paths = [self._files.absolute(self.path(name)) for name in names]
        file_metadata = [
            (path, self._files.size(path), self._files.modified_at(path))
            for path in paths
        ]
        return hashlib.sha256(repr(file_metadata).encode()).hexdigest()[:16]

    @cached_property
    def rules(self) -> BreedRules:
        """The shelter's breed rules."""
        return BreedRules.from_tables(
            self.spark.read.schema(REWRITE_SCHEMA).parquet(self.path("breed_rewrites")),
            self.spark.read.schema(KEYWORD_SCHEMA).parquet(self.path("breed_keywords")),
        )

    def staged(self, numbered: bool = False, deduplicate: bool = False) -> DataFrame:
        """Return staged stays, keyed by ``source_row_id`` if ``numbered``, otherwise by the cheaper ``record_no``."""
        raw_df = self.table("shelter_stays")
        records_df = self._spread(
            with_source_row_id(raw_df) if numbered else raw_df, "shelter_stays"
        )
        return stage_records(records_df, deduplicate, _get_key_column(numbered))

    def training(self, numbered: bool = False) -> DataFrame:
        """Build the training table, using the same key as ``staged``."""
        return build_training_table(
            self.staged(numbered), self.rules, _get_key_column(numbered)
        )

    @cached_property
    def stored_training(self) -> DataFrame:
        """The training table, materialized once because model fitting scans it repeatedly."""
        return materialize_as_parquet(self.training(numbered=True))

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = self._files.size(self.path(name)) < parallelism * _MIN_SPLIT_BYTES
        return (
            df.repartition(parallelism, *_UNIQUE_KEYS.get(name, ())) if is_small else df
        )


def _get_key_column(numbered: bool) -> str:
    return "source_row_id" if numbered else "record_no"
