"""A directory of versioned tables with atomic single- and multi-table commits.

Overwriting Parquet in place exposes partial writes to readers and destroys the last good version. Instead, each
write goes to a new directory, ``<root>/<namespace>/<name>/<version>``, and becomes visible only when a small
numbered manifest references it. Nothing is deleted here; old versions are left to the storage retention policy.
A warehouse supports only one writer process at a time.
"""

import json
import logging
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import reduce
from operator import or_
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, spark_partition_id
from pyspark.sql.types import StructType

from homeward.errors import InputError, NotFoundError
from homeward.runtime import create_literal_df, map_concurrently, make_scratch_path
from homeward.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

_TABLE_NAME_PATTERN = re.compile(r"[a-z]\w*\.[a-z]\w*", re.ASCII)
_PARTITION_COLUMN = "part_of_table"
_KEY_RANGES = 16


@dataclass(frozen=True)
class Version:
    """The files that make up one snapshot of a table, document or model.

    ``row_count`` is None if unknown. ``basis`` is set on a table that is kept in sync with
    another, and holds the ``identity`` of the corresponding upstream version.
    """

    paths: list[str]
    schema: dict | None = None
    row_count: int | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    basis: str | None = None

    @property
    def identity(self) -> str:
        """The most recently written path, which uniquely identifies this version."""
        return self.paths[-1]


@dataclass(frozen=True)
class KeyMatch:
    """Key lookup result: matched ``rows``, unmatched rows in the same files (``neighbors``), and untouched paths."""

    name: str
    rows: DataFrame
    neighbors: DataFrame
    other_paths: list[str]


class Warehouse:
    """Writes, publishes and reads the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self._publishing = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, isolated warehouse in the session's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, "warehouse"))

    def published(self) -> dict[str, Version]:
        """Return a consistent snapshot of all published versions, keyed by name."""
        return self._manifest(self._last_manifest_number())

    def version(self, name: str) -> Version:
        """Return the published version of ``name``."""
        versions = self.published()
        if name not in versions:
            raise NotFoundError(f"{name} has not been published in {self.root}")
        return versions[name]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of the published table. Replacing the table later does not affect the DataFrame."""
        return self.open(self.version(name))

    def open(self, version: Version) -> DataFrame:
        """Read a version, whether or not it is published."""
        if version.schema is None:
            raise InputError(f"{version.identity} holds a model, not rows")
        reader = self.spark.read.format(version.format).schema(
            StructType.fromJson(version.schema)
        )
        return reader.options(recursiveFileLookup=True, **version.options).load(
            version.paths
        )

    def contents(self) -> DataFrame:
        """List each published entry with its format, row count (if known) and most recently written path."""
        entries = [
            (
                name,
                version.format,
                version.row_count,
                version.identity if version.paths else None,
            )
            for name, version in sorted(self.published().items())
        ]
        return create_literal_df(
            self.spark,
            entries,
            "name string, format string, row_count bigint, location string",
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced version directories: superseded versions and output from aborted or running jobs."""
        relative_paths = (
            _decode_file_uri(path).removeprefix(_decode_file_uri(self.root))
            for version in self.published().values()
            for path in version.paths
        )
        referenced_dirs = {
            self.root + "/".join(path.split("/")[:4]) for path in relative_paths
        }
        return sorted(
            set(self._files.matching(f"{self.root}/[a-z]*/*/[0-9]*")) - referenced_dirs
        )

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count``, counted from the published files (null if unpublished)."""
        versions = self.published()

        def count_rows(name: str) -> DataFrame:
            if name in versions:
                return self.open(versions[name]).select(lit(name), F.count("*"))
            return self.spark.range(1).select(lit(name), lit(None).cast("long"))

        return reduce(DataFrame.union, map(count_rows, names)).toDF(
            "table_name", "row_count"
        )

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for the next version of ``name``. Writing to it creates the namespace."""
        return f"{self.folder(name)}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def folder(self, name: str) -> str:
        """Return the directory that contains all versions of ``name``."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise InputError(f"{name!r} is not a name of the form namespace.name")
        return f"{self.root}/{name.replace('.', '/')}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Version:
        """Write ``df`` without publishing it. If ``partition_by`` is set, write one file per partition value."""
        version_dir = self.new_folder(name)
        observation = Observation()
        if partition_by:
            num_partitions = self.spark.sparkContext.defaultParallelism
            partitioned_df = df.withColumn(
                _PARTITION_COLUMN, concat_ws("-", *partition_by)
            ).repartition(num_partitions, _PARTITION_COLUMN)
            partitioned_df.observe(
                observation, F.count("*").alias("rows")
            ).write.partitionBy(_PARTITION_COLUMN).parquet(version_dir)
        else:
            df.observe(observation, F.count("*").alias("rows")).write.parquet(
                version_dir
            )
        return Version([version_dir], df.schema.jsonValue(), observation.get["rows"])

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, Version]:
        """Write several tables concurrently without publishing them."""
        versions = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, versions, strict=True))

    def write_routed(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, Version]:
        """Write each row to its ``destination`` table in one pass. ``columns_by_table`` sets each table's columns."""
        version_dir = self.new_folder(next(iter(columns_by_table)))
        observation = Observation()
        count_exprs = (
            count_if(col(_PARTITION_COLUMN) == name).alias(name)
            for name in columns_by_table
        )
        df.withColumn(_PARTITION_COLUMN, destination).observe(
            observation, *count_exprs
        ).write.partitionBy(_PARTITION_COLUMN).parquet(version_dir)
        schemas = {
            name: df.select(*columns).schema.jsonValue()
            for name, columns in columns_by_table.items()
        }
        return {
            name: Version(
                [f"{version_dir}/{_PARTITION_COLUMN}={name}"] if count else [],
                schemas[name],
                count,
            )
            for name, count in observation.get.items()
        }

    def write_appended(self, name: str, df: DataFrame) -> Version:
        """Write a version of a published table with ``df`` appended, reusing all existing files."""
        current_version = self.version(name)
        appended_version = self.write(name, df)
        return (
            Version(
                [*current_version.paths, *appended_version.paths],
                current_version.schema,
            )
            if appended_version.row_count
            else current_version
        )

    def match(self, name: str, keys_df: DataFrame) -> KeyMatch:
        """Find the files of a published table that contain any key in ``keys_df``.

        Only the key columns are scanned, and file statistics are used for data skipping. A directory with no
        matches is not listed and remains a single manifest entry.
        """
        current_version = self.version(name)
        target_df = self.open(current_version)
        touched_files = (
            _find_files_with_keys(target_df, keys_df)
            if current_version.paths
            else set()
        )
        ancestor_dirs = {
            file[: slash.start()]
            for file in touched_files
            for slash in re.finditer("/", file)
        }
        manifest_paths = {
            _decode_file_uri(quote(path, safe="/:@")) for path in current_version.paths
        }
        expanded_files = self.open(
            Version(sorted(manifest_paths & ancestor_dirs), current_version.schema)
        ).inputFiles()
        touched_df = self.open(Version(sorted(touched_files), current_version.schema))
        matched_df, unmatched_df = (
            touched_df.join(keys_df, keys_df.columns, how).select(target_df.columns)
            for how in ("semi", "anti")
        )
        return KeyMatch(
            name,
            matched_df,
            unmatched_df,
            sorted(
                (
                    manifest_paths - ancestor_dirs
                    | set(map(_decode_file_uri, expanded_files))
                )
                - touched_files
            ),
        )

    def write_replacing(
        self, match: KeyMatch, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Version:
        """Write a version that replaces the matched rows with ``df``, merging inserts, updates and deletes.

        Uses copy-on-write: only files containing a matched row are rewritten; the rest are reused.
        """
        rewritten_version = self.write(
            match.name, match.neighbors.unionByName(df), partition_by
        )
        return Version(
            [*match.other_paths, *rewritten_version.paths], rewritten_version.schema
        )

    def create_if_absent(self, name: str, schema: StructType) -> None:
        """Publish an empty table if ``name`` does not already exist."""
        if name not in self.published():
            self.publish({name: Version([], schema.jsonValue(), 0)})

    def publish(self, versions: Mapping[str, Version]) -> None:
        """Commit all ``versions`` atomically, replacing any published entries with the same names."""
        with self._publishing:
            manifest_number = self._last_manifest_number()
            entries = {
                name: asdict(version)
                for name, version in {
                    **self._manifest(manifest_number),
                    **versions,
                }.items()
            }
            self._files.create_text(
                self._manifest_path(manifest_number + 1), json.dumps(entries)
            )
        log.info("published %s", ", ".join(versions))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write and publish one table, and return a DataFrame that reads the new version."""
        version = self.write(name, df)
        self.publish({name: version})
        return self.open(version)

    def attach(self, name: str, path: str) -> None:
        """Publish existing Parquet files as an external table. The files are never copied or modified."""
        fs = FileSystem(self.spark, path)
        fs.require(path, "Parquet source")
        self.publish(
            {
                name: Version(
                    fs.matching(path), self.spark.read.parquet(path).schema.jsonValue()
                )
            }
        )

    def _manifest_path(self, manifest_number: int) -> str:
        return f"{self.root}/_manifests/{manifest_number:010d}.json"

    def _manifest(self, manifest_number: int) -> dict[str, Version]:
        entries = (
            json.loads(self._files.read_text(self._manifest_path(manifest_number)))
            if manifest_number
            else {}
        )
        return {name: Version(**entry) for name, entry in entries.items()}

    def _last_manifest_number(self) -> int:
        """Find the latest manifest number by exponential search, relying on consecutive numbering from 1.

        This avoids listing the thousands of manifests that a streaming job can produce.
        """

        def is_missing(manifest_number: int) -> bool:
            return not self._files.exists(self._manifest_path(manifest_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def filter_by_key_ranges(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter to a few ranges covering the first column of ``keys_df``, so Parquet can skip row groups outside them."""
    key, dtype = keys_df.dtypes[0]
    key_ranges = (
        keys_df.select(key)
        .repartitionByRange(_KEY_RANGES, key)
        .groupBy(spark_partition_id())
    )
    bounds = key_ranges.agg(
        F.min(key).cast("string"), F.max(key).cast("string")
    ).collect()
    predicates = (
        col(key).between(lit(low).cast(dtype), lit(high).cast(dtype))
        for _, low, high in bounds
    )
    return df.filter(reduce(or_, predicates, lit(False)))


def _find_files_with_keys(df: DataFrame, keys_df: DataFrame) -> set[str]:
    candidates_df = filter_by_key_ranges(
        df.select(*keys_df.columns, "_metadata.file_path"), keys_df
    )
    matched_df = candidates_df.join(keys_df, keys_df.columns, "left_semi")
    return {
        _decode_file_uri(row.file_path)
        for row in matched_df.select("file_path").distinct().collect()
    }


def _decode_file_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"
