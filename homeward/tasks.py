"""Helpers for running this library's vectorized code on executors, where Spark has no built-in equivalent."""

import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeward.runtime import make_scratch_path
from homeward.sources.filesystem import FileSystem

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

_PACKAGE_DIR = Path(__file__).parent

type Batches = Iterator[pa.RecordBatch]

_prepared_contexts: WeakSet = WeakSet()
_worker_setup_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors.

    Also cap the Arrow batch size unless already configured, since several copies of each batch are held off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    with _worker_setup_lock:
        if spark.sparkContext in _prepared_contexts or not _PACKAGE_DIR.is_dir():
            return
        if spark.sparkContext.master.partition("[")[0] == "local":
            _extend_import_path(spark)
        else:
            _distribute_package_archive(spark)
        _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``, which yields column dicts matching ``schema``."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def _extend_import_path(spark: SparkSession) -> None:
    """Add the package to the workers' ``PYTHONPATH``, since in local mode they can import it in place."""
    worker_env = spark.sparkContext.environment
    worker_env["PYTHONPATH"] = os.pathsep.join(
        filter(None, [str(_PACKAGE_DIR.parent), worker_env.get("PYTHONPATH")])
    )


def _distribute_package_archive(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = f"{make_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
    fs = FileSystem(spark, path)
    fs.create_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.absolute(path))
