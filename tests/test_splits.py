"""Test that splits have exact sizes, preserve label proportions and are independent of partitioning and row order."""

from math import ceil, sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, expr, lit, xxhash64

from homeward.ml import splits
from homeward.queries import features
from tests.support import get_physical_plan, collect_sorted_rows


def make_labelled_df(spark, row_count):
    return spark.range(row_count).selectExpr(
        "id * 3 AS source_row_id", "CAST(id % 7 < 2 AS INT) AS label"
    )


@pytest.mark.parametrize("count", [0, 1, 6, 101, 1_000_003])
def test_stratified_split_sizes_and_label_proportions(spark, count):
    df = make_labelled_df(spark, count)
    (split,) = splits.stratified_splits(df, ["label"])
    count_exprs = [
        F.count("*"),
        count_if(expr(split.is_test)),
        count_if(expr(split.is_validation)),
    ]
    counts_by_label = collect_sorted_rows(df.groupBy("label").agg(*count_exprs))
    assert (
        sum(test_count for _, _, test_count, _ in counts_by_label)
        == split.test_rows
        == ceil(count / 5)
    )
    assert sum(validation_count for *_, validation_count in counts_by_label) == ceil(
        split.train_rows / 10
    )
    for _, label_count, test_count, validation_count in counts_by_label:
        assert abs(test_count - split.test_rows * label_count / count) < 1
        assert abs(validation_count - (label_count - test_count) / 10) < 2


def test_holdout_selects_lowest_hashes_regardless_of_partitioning(spark):
    df = make_labelled_df(spark, 50_000)
    expected = collect_sorted_rows(
        df.orderBy(xxhash64(lit(splits.SEED), "source_row_id")).limit(10_000)
    )
    for input_df in (df, df.repartition(3).sortWithinPartitions(desc("source_row_id"))):
        assert (
            collect_sorted_rows(input_df.where(splits.holdout_split(input_df).is_test))
            == expected
        )
    assert "Exchange" not in get_physical_plan(
        df.where(splits.holdout_split(df).is_test)
    )


@pytest.mark.parametrize("query", [features.holdout_split, features.stratified_split])
def test_splits_are_evenly_distributed_across_sample_export(spark, data_root, query):
    assignments_pdf = query(spark, str(data_root / "sf0.01")).toPandas()
    for _, group_pdf in assignments_pdf.groupby(
        "window_days" if "window_days" in assignments_pdf else "test_rows"
    ):
        is_test = group_pdf.sort_values("source_row_id").split == "test"
        assert group_pdf.source_row_id.is_unique
        assert set(group_pdf.test_rows) == {is_test.sum()} == {ceil(len(group_pdf) / 5)}
        assert abs(is_test.iloc[: len(group_pdf) // 2].mean() - 0.2) <= 2 / sqrt(
            len(group_pdf)
        )
