"""Helpers for running vectorized text functions in Spark tasks, in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from homeward.tasks import prepare_workers

# Vectorized code uses several times its input size in memory, and is fastest when that fits in the CPU cache.
CHUNK_BYTES = 2**18
_BYTES_PER_ROW = 64

type Text = str | Column


def to_utf8(text: Text) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(text, lit("")).cast("binary")


def decode_utf8(texts: list[bytes]) -> list[str]:
    """Decode UTF-8, using replacement characters for invalid bytes because Spark does not validate strings."""
    return [text.decode(errors="replace") for text in texts]


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``chunk_bytes``. Each may exceed that size by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def text_column(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array],
    text: Text,
    return_type: str,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF of type ``return_type``, one chunk at a time."""
    prepare_workers(spark)

    @arrow_udf(return_type)
    def from_text(texts: pa.Array) -> pa.Array:
        results = [func(texts[row_slice].to_pylist()) for row_slice in chunks(texts)]
        return pa.concat_arrays(results) if results else func([b""])[:0]

    return from_text(to_utf8(text))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(fields).to_struct_array()
