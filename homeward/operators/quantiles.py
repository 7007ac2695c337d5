"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module keeps the values in a
distributed frequency table and uses cumulative frequencies to find the two values that bracket each quantile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from homeward.functions.sql import sql_double
from homeward.operators.ordering import with_running_totals
from homeward.operators.sizing import Measured


def compute_frequencies(
    df: DataFrame, value_expr: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``frequency`` of each ``value`` per group. Nulls get frequency 0, which preserves all-null groups."""
    return (
        df.select(*group_cols, value_expr.alias("value"))
        .groupBy(*group_cols, "value")
        .agg(count("value").alias("frequency"))
    )


def compute_exact_quantiles(
    frequencies: DataFrame | Measured,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
    other_figures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate a frequency table to ``value_count``, the named quantiles and any ``other_figures`` per group.

    Quantile p is at position p * (n - 1) of the sorted values, with linear interpolation between adjacent values.
    """
    cumulative_df = with_running_totals(
        frequencies, ["value"], ["frequency"], group_cols
    )
    return cumulative_df.groupBy(*group_cols).agg(
        expr("coalesce(sum(frequency), 0) AS value_count"),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
        *other_figures,
    )


def _interpolate_quantile(probability: float) -> Column:
    position = f"({sql_double(probability)} * (total_frequency - 1))"
    lower = f"min(if(running_frequency > floor({position}), value, NULL))"
    upper = f"min(if(running_frequency > ceil({position}), value, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")
