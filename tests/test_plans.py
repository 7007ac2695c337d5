"""Test physical plan properties that affect performance at scale, and recovery from task failures."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from homeward import tables
from homeward.operators import exploration, marts, reports
from homeward.operators.staging import stage_records
from homeward.operators.training import build_training_table
from homeward.plans import builds
from homeward.queries.statements import SqlStatementRegistry
from homeward.sources.dataset import Dataset
from tests.support import assert_matches_sql, get_physical_plan, override_spark_conf

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def raw(data):
    return data.table("shelter_stays")


@pytest.fixture
def full_plans(spark):
    with override_spark_conf(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


def get_scanned_columns(df):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {field.partition(":")[0] for field in schema.split(",")}


def test_cleaning_and_feature_engineering_do_not_shuffle(data, raw, full_plans):
    assert "Exchange" not in get_physical_plan(
        build_training_table(stage_records(raw), data.rules, "record_no")
    )


def test_top_breeds_prunes_columns_and_uses_top_k_plan(raw, full_plans):
    top_breeds_df = reports.get_top_breeds(stage_records(raw))
    assert get_scanned_columns(top_breeds_df) == {
        "animal_type",
        "breed",
        "outcome_type",
    }
    assert "TakeOrderedAndProject" in get_physical_plan(top_breeds_df)


@pytest.mark.parametrize("summarize", [marts.build_monthly_summary])
def test_summaries_use_one_pruned_scan_and_one_shuffle(raw, full_plans, summarize):
    summary_df = summarize(stage_records(raw))
    assert get_scanned_columns(summary_df) == {
        "animal_type",
        "intake_datetime",
        "outcome_datetime",
        "outcome_type",
    }
    assert get_physical_plan(summary_df).count("Exchange") == 1
    assert get_physical_plan(summary_df).count("regexp_extract(outcome_datetime") == 1


def test_filters_on_raw_columns_are_pushed_down(raw, full_plans):
    assert "EqualTo(outcome_type,Adoption)" in get_physical_plan(
        exploration.build_exploration_features(raw)
    )


def test_task_retries_do_not_change_job_output(
    raw, warehouse, data_root, large_data_plans
):
    @udf("bigint")
    def fail_on_first_attempt(record_no):
        if record_no % 100 == 99 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("an executor was lost")
        return record_no

    report = builds.publish_staging(
        warehouse, raw.withColumn("record_no", fail_on_first_attempt("record_no"))
    )
    builds.publish_star(warehouse, warehouse.read(tables.STAGING))
    assert warehouse.version(tables.STAGING).row_count == report.staged_rows
    assert_matches_sql(
        warehouse.read(tables.FACT),
        SqlStatementRegistry()["star_schema"],
        data_root / "sf0.001",
    )
