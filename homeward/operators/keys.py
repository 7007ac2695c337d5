"""Primary and foreign key checks to run on a batch before loading it into the star schema."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from homeward.operators.joins import lookup_join
from homeward.operators.star import Dimension, with_outcome_date
from homeward.runtime import map_concurrently


def find_primary_key_violations(
    df: DataFrame, key_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the values of ``key_col`` that are null or duplicated within a group, with their row counts."""
    return (
        df.groupBy(*group_cols, key_col)
        .agg(count("*").alias("row_count"))
        .filter(f"{key_col} IS NULL OR row_count > 1")
        .selectExpr(
            *group_cols,
            key_col,
            f"if({key_col} IS NULL, 'null_key', 'duplicate_key') AS violation",
            "row_count",
        )
    )


def count_foreign_key_violations(
    stays_df: DataFrame, dimension_dfs: Mapping[Dimension, DataFrame], group_col: str
) -> DataFrame:
    """Count referencing stays, orphaned stays and missing dimension members for each group and dimension."""
    dated_stays_df = with_outcome_date(stays_df)

    def count_orphans(dimension: Dimension) -> DataFrame:
        key_counts_df = dated_stays_df.groupBy(group_col, *dimension.natural_key).agg(
            count("*").alias("stays")
        )
        dimension_keys_df = dimension_dfs[dimension].selectExpr(
            *dimension.natural_key, "true AS is_known"
        )
        is_orphan = f"{dimension.is_referred_to} AND is_known IS NULL"
        return (
            lookup_join(
                key_counts_df, dimension_keys_df, dimension.natural_key, [group_col]
            )
            .groupBy(group_col)
            .agg(
                lit(dimension.name).alias("dimension_name"),
                expr(
                    f"sum(if({dimension.is_referred_to}, stays, 0)) AS referring_rows"
                ),
                expr(f"sum(if({is_orphan}, stays, 0)) AS orphan_rows"),
                expr(f"count_if({is_orphan}) AS missing_members"),
            )
        )

    return reduce(
        DataFrame.union,
        map_concurrently(stays_df.sparkSession, count_orphans, dimension_dfs),
    )
