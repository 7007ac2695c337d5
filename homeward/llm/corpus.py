"""Read corpus tables and locate tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from homeward.errors import InputError
from homeward.sources.dataset import Dataset
from homeward.sources.filesystem import FileSystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MIN_TASK_BYTES = 2**20
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning a single file that is too small for Spark to split across all cores."""
    path = Dataset(spark, data_dir).path(name)
    fs = FileSystem(spark, path)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if (
        fs.is_file(path)
        and 2 * _MIN_TASK_BYTES <= fs.size(path) < parallelism * _MIN_SPLIT_BYTES
    ):
        return df.repartition(min(parallelism, fs.size(path) // _MIN_TASK_BYTES))
    return df


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise InputError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return str(Path(tokenizer_dir, name))
