"""Descriptive statistics for any table: missing values, frequencies and distributions."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from homeward.functions.choice import first_match
from homeward.functions.numbers import to_number
from homeward.functions.sql import sql_explode_rows, sql_double, sql_string
from homeward.operators.joins import lookup_join
from homeward.operators.ordering import get_top_rows, with_descending_rank
from homeward.operators.quantiles import compute_exact_quantiles, compute_frequencies
from homeward.operators.sizing import materialize_with_size
from homeward.runtime import create_literal_df, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Box plot whiskers extend at most this many interquartile ranges beyond Q1 and Q3.
WHISKER_IQR_MULTIPLIER = 1.5


def unpivot_typed_values(raw_df: DataFrame) -> DataFrame:
    """Unpivot an export with inferred types to one row per non-null cell, with its ``data_type`` and typed value.

    For duplicate headers, only the first column is included.
    """
    type_labels = {
        "string": "string",
        "bigint": "integer",
        "double": "double",
        "boolean": "boolean",
    }

    def build_cell_exprs(
        name: str, value_expr: str, source_dtype: str
    ) -> dict[str, str]:
        typed_exprs = {
            f"{type_labels[dtype]}_value": (
                value_expr if dtype == source_dtype else f"{dtype}(NULL)"
            )
            for dtype in type_labels
        }
        return {
            "column_name": sql_string(name),
            "data_type": sql_string(type_labels[source_dtype]),
            **typed_exprs,
        }

    columns = [
        (column.removesuffix("__1"), column, dtype)
        for column, dtype in raw_df.drop("record_no").dtypes
    ]
    cells = [
        build_cell_exprs(name, f"`{column}`", dtype)
        for name, column, dtype in columns
        if "__" not in name
    ]
    has_value = " OR ".join(
        f"{label}_value IS NOT NULL" for label in type_labels.values()
    )
    return raw_df.selectExpr(
        "record_no",
        sql_explode_rows(cells or [build_cell_exprs("", "string(NULL)", "string")]),
    ).filter(has_value)


def profile_columns(df: DataFrame, cohort_filter: Column) -> DataFrame:
    """Return each column's position, type and null/NaN counts, overall and within the cohort, in a single scan."""

    def build_profile_exprs(position: int, name: str, dtype: str) -> dict[str, object]:
        is_missing = f"`{name}` IS NULL" + (
            f" OR isnan(`{name}`)" if dtype in ("float", "double") else ""
        )
        return {
            "column_name": sql_string(name),
            "column_position": position,
            "data_type": sql_string(dtype),
            "row_count": "count(*)",
            "missing_count": f"count_if({is_missing})",
            "cohort_rows": "count_if(_in_cohort)",
            "cohort_missing": f"count_if(_in_cohort AND ({is_missing}))",
        }

    profiles = (
        build_profile_exprs(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    )
    return df.withColumn("_in_cohort", cohort_filter).selectExpr(
        sql_explode_rows(profiles)
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each ``column_name`` and non-null ``column_value``."""
    values = df.unpivot([], list(columns), "column_name", "column_value").filter(
        "column_value IS NOT NULL"
    )
    return values.groupBy("column_name", "column_value").agg(
        count("*").alias("row_count")
    )


def rank_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts with each value's ``count_rank`` within its column. Ties share a rank."""
    counts = count_values(df, columns)
    ranked_df = with_descending_rank(
        counts, "count_rank", "row_count", ["column_value"], ["column_name"]
    )
    return ranked_df.selectExpr(*counts.columns, "CAST(count_rank AS INT)")


def get_top_values(df: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Return the most frequent values of each column, breaking ties by value."""
    counts = materialize(count_values(df, columns))
    order_by = [desc("row_count"), "column_value"]
    top_value_dfs = (
        get_top_rows(counts.filter(counts.column_name == name), order_by, limit)
        for name in columns
    )
    return reduce(DataFrame.union, top_value_dfs)


def describe(df: DataFrame, column: str) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of a column's finite values."""
    counts = materialize_with_size(compute_frequencies(df, to_number(df[column])))
    mean = sql_double(
        counts.rows.selectExpr(
            "try_divide(sum(value * frequency), sum(frequency))"
        ).first()[0]
    )
    agg_exprs = [
        expr(f"{mean} AS mean"),
        expr(
            f"sqrt(try_divide(sum(frequency * pow(value - {mean}, 2)), sum(frequency) - 1)) AS std"
        ),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    summary = compute_exact_quantiles(counts, QUARTILES, other_figures=agg_exprs)
    return summary.select("value_count", "mean", "std", "min", *QUARTILES, "max")


def compute_medians(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Return the count and exact median of a column's finite values for each group."""
    return compute_exact_quantiles(
        compute_frequencies(df, to_number(df[column]), [group_col]),
        {"median": 0.5},
        [group_col],
    )


def compute_box_stats(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Return the quartiles, whisker endpoints and outlier count for each group that has finite values."""
    counts = materialize_with_size(
        compute_frequencies(df, to_number(df[column]), [group_col]).filter(
            "frequency > 0"
        )
    )
    fence_offset = f"{sql_double(WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    quartiles = compute_exact_quantiles(counts, QUARTILES, [group_col])
    return (
        lookup_join(counts.rows, quartiles, [group_col], ["value"])
        .groupBy(*quartiles.columns)
        .agg(
            expr(
                f"least(q1, min(if(value >= q1 - {fence_offset}, value, NULL))) AS whisker_low"
            ),
            expr(
                f"greatest(q3, max(if(value <= q3 + {fence_offset}, value, NULL))) AS whisker_high"
            ),
            expr(
                f"sum(if(value < q1 - {fence_offset} OR value > q3 + {fence_offset}, frequency, 0)) AS outlier_count"
            ),
        )
    )


def compute_histogram(df: DataFrame, column: str, num_bins: int = 50) -> DataFrame:
    """Count a column's finite values in equal-width bins, keeping empty bins. The last bin includes the maximum."""
    values = df.select(to_number(df[column]).alias("value")).filter("value IS NOT NULL")
    edges = _compute_bin_edges(
        *values.agg(F.min("value"), F.max("value")).first(), num_bins
    )
    bin_ranges = [
        (number, *bounds) for number, bounds in enumerate(pairwise(edges), start=1)
    ]
    bins_df = create_literal_df(
        df.sparkSession, bin_ranges, "bin_no int, bin_start double, bin_end double"
    )
    # Compare against the edges instead of dividing by the bin width so boundary values land in the correct bin.
    bin_no = first_match(
        (expr(f"value < {sql_double(end)}"), number) for number, _, end in bin_ranges
    ).otherwise(num_bins)
    counts = values.groupBy(bin_no.alias("bin_no")).agg(count("*").alias("value_count"))
    return bins_df.join(counts, "bin_no", "left").fillna(0, "value_count")


def _compute_bin_edges(
    low: float | None, high: float | None, num_bins: int
) -> list[float]:
    if low is None:
        return []
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / num_bins
    return [*(low + i * width for i in range(num_bins)), high]
