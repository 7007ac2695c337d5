"""Streaming source for incoming Parquet files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from homeward.sources.filesystem import FileSystem


def read_arrivals(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using ``column_types`` as the schema."""
    fs = FileSystem(spark, path)
    fs.require(path, "stream source")
    if fs.is_file(path):
        # The file stream source requires a directory or glob, so build a glob that matches only this file.
        directory, _, name = fs.absolute(path).rpartition("/")
        path = f"{directory}/{{{name}}}"
    reader = spark.readStream.schema(
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
