"""Optimizer barriers for expensive per-row expressions. They do not change results or shuffle data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer

_PARTITION_ID_UPPER_BOUND = 2**30


def with_non_inlined_column(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often downstream filters reference it.

    Catalyst pushes a filter through a projection by inlining the column's expression at every reference.
    It does not push through a generator, so the value is exploded from a single-element array.
    """
    return df.withColumn(output_col, explode_outer(array(expr)))


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on derived columns without predicate pushdown, so they are not recomputed for the filter.

    Intended for conditions that keep most rows. Use a plain ``where`` for a selective one, so it is pushed down.
    """
    return (
        with_non_inlined_column(df, "_keep", F.expr(condition))
        .filter("_keep")
        .drop("_keep")
    )


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Start a new whole-stage codegen method at this point in the plan.

    Spark fuses adjacent projections into one Java method, and the JVM does not JIT-compile methods larger
    than 8,000 bytes. Coalescing to more partitions than exist breaks the fusion and is otherwise a no-op.
    """
    return df.coalesce(_PARTITION_ID_UPPER_BOUND)
