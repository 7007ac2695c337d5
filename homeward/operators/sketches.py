"""Approximate aggregations using fixed-size sketches, built per partition before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from homeward.operators.barriers import filter_without_pushdown
from homeward.operators.marts import MIN_STAYS_PER_BREED

STAY_QUANTILES = {"p25_days": 0.25, "p50_days": 0.5, "p75_days": 0.75, "p90_days": 0.9}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# With this many counters, the error in a breed's count is less than 0.05% of all adoptions.
MAX_TRACKED_BREEDS = 4_000
# Minimum estimated share to report a breed. Set slightly below 1% so that breeds at 1% are not missed.
MIN_BREED_SHARE = 0.009

_SKETCH_MERGE_BUCKETS = 64


def estimate_stay_quantiles(
    staged_df: DataFrame, min_stays: int = MIN_STAYS_PER_BREED
) -> DataFrame:
    """Estimate length-of-stay quartiles and p90 per species and breed with at least ``min_stays`` known durations."""
    duration_col = "length_of_stay_days"
    estimates = percentile_approx(
        duration_col, list(STAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(STAY_QUANTILES)
    )
    return (
        filter_without_pushdown(staged_df, "breed IS NOT NULL")
        .groupBy("animal_type", "breed")
        .agg(count(duration_col).alias("stay_count"), estimates.alias("estimates"))
        .filter(f"stay_count >= {min_stays}")
        .selectExpr("animal_type", "breed", "stay_count", *quantile_exprs)
    )


def estimate_distinct_animals(staged_df: DataFrame) -> DataFrame:
    """Count stays and estimate distinct animals per species by intake month, by year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall rollups.
    """
    monthly_sketches = (
        filter_without_pushdown(
            staged_df, "animal_id IS NOT NULL AND intake_datetime IS NOT NULL"
        )
        .groupBy("animal_type", "intake_year", "intake_month")
        .agg(
            count("*").alias("stays"),
            hll_sketch_agg("animal_id", DISTINCT_PRECISION).alias("animals"),
        )
    )
    grouping_sets = [
        ["animal_type", "intake_year", "intake_month"],
        ["animal_type", "intake_year"],
        ["animal_type"],
    ]
    return monthly_sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("stays").alias("stays"),
        hll_sketch_estimate(hll_union_agg("animals")).alias("distinct_animals"),
    )


def estimate_frequent_breeds(
    staged_df: DataFrame, min_share: float = MIN_BREED_SHARE
) -> DataFrame:
    """Find breeds with at least ``min_share`` of adoptions in one pass, using a top-k sketch instead of exact counts.

    Partial sketches are merged in two stages so that no single task has to read all of them.
    """
    num_candidates = min(MAX_TRACKED_BREEDS, round(2 / min_share))
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS (breed, estimated_adoptions)"
    # Group by the constant flag to return no rows when there are no adoptions; Spark cannot combine zero sketches.
    return (
        filter_without_pushdown(staged_df.filter("is_adopted"), "breed IS NOT NULL")
        .withColumn("merger", pmod(spark_partition_id(), lit(_SKETCH_MERGE_BUCKETS)))
        .groupBy("is_adopted", "merger")
        .agg(
            count("*").alias("adoptions"),
            expr(f"approx_top_k_accumulate(breed, {MAX_TRACKED_BREEDS}) AS part"),
        )
        .groupBy("is_adopted")
        .agg(
            expr("sum(adoptions) AS total"),
            expr(f"approx_top_k_combine(part, {MAX_TRACKED_BREEDS}) AS sketch"),
        )
        .selectExpr(top_k_expr, "total AS total_adoptions")
        .filter(f"estimated_adoptions >= {min_share} * total_adoptions")
    )
