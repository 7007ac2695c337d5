"""Test that refresh steps avoid shuffling or sorting rows unnecessarily."""

import re

import pytest
from homeward.operators.ordering import with_row_numbers_by_key
from homeward.operators.sizing import MAX_BROADCAST_BYTES_SETTING
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    override_spark_conf,
    table,
)

FACT_ROW_COUNT = 64_000


def get_shuffled_rows_by_stage(spark):
    """Return shuffle write record counts for the most recent stages, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    recent_stages = (
        context.statusStore()
        .stageList(None, False, False, empty_quantiles, None)
        .take(50)
    )
    return {
        stage.stageId(): stage.shuffleWriteRecords()
        for stage in map(recent_stages.apply, range(recent_stages.size()))
    }


@pytest.mark.parametrize("first", [-20_000, -(2**63), 2**63 - 50_000])
def test_row_numbering_with_key_gaps_avoids_shuffle_join(spark, first):
    keys = [
        first + offset
        for offset in range(50_000)
        if offset % 7 and not 25_000 < offset < 35_000
    ]
    records_df = table(
        spark, [(key,) for key in [*reversed(keys), keys[5], None]], "key bigint"
    )
    with override_spark_conf(
        spark,
        {
            MAX_BROADCAST_BYTES_SETTING: "16000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        numbered_df = with_row_numbers_by_key(records_df, "no", "key")
        assert not re.search(
            "SortMergeJoin|ShuffledHashJoin", get_physical_plan(numbered_df)
        )
        assert numbered_df.dtypes == [("key", "bigint"), ("no", "bigint")]
        assert collect_sorted_rows(numbered_df, "no", "key") == [
            (None, None),
            *sorted([*enumerate(keys, start=1), (6, keys[5])]),
        ]
