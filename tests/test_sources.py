"""Test read/write round trips for CSV, JSON, database and warehouse sources."""

import json
import re
from math import inf
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import lit
from homeward.errors import InputError, NotFoundError
from homeward.operators.catalog import flatten_catalog
from homeward.plans.builds import publish_sql
from homeward.runtime import CHECKPOINT_DIR_SETTING, get_checkpoint_dir
from homeward.sources.sql_views import run_sql
from homeward.sources.warehouse import Version, Warehouse, filter_by_key_ranges
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    override_spark_conf,
    table,
)

# Synthetic notes that cover serialization edge cases.
EDGE_CASE_NOTES = [
    "a,b",
    'said "hi"',
    '"',
    '""',
    "ends in \\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n\n",
    "  padded\t",
    " ",
    " N/A",
    "none",
    "#hash",
    "nul\0byte",
    '\0"x',
    "é🐾",
    "diary, " * 200_000,
]


def test_written_tables_are_invisible_until_published(spark, warehouse):
    versions = warehouse.write_all({"a.one": spark.range(1), "a.two": spark.range(2)})
    with pytest.raises(NotFoundError):
        warehouse.read("a.one")
    warehouse.publish(versions)
    reopened = Warehouse(spark, warehouse.root)
    assert collect_sorted_rows(reopened.row_counts(["a.one", "a.two", "a.none"])) == [
        ("a.none", None),
        ("a.one", 1),
        ("a.two", 2),
    ]


def test_publish_updates_current_version_and_preserves_reader_snapshot(
    spark, warehouse
):
    snapshot_df = warehouse.replace("a.numbers", spark.range(3))
    for count in range(20):
        warehouse.publish(
            {"a.numbers": Version([], snapshot_df.schema.jsonValue(), count)}
        )
        assert warehouse.version("a.numbers").row_count == count
    assert snapshot_df.count() == 3


def test_replacing_rows_rewrites_only_affected_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    before_df = warehouse.replace(
        "a.numbers", spark.range(0, 40, numPartitions=4).withColumn("note", lit("old"))
    )
    match = warehouse.match("a.numbers", table(spark, [(1,), (2,), (99,)], "id bigint"))
    upserts_df = table(spark, [(1, "new"), (99, "new")], "id bigint, note string")
    warehouse.publish({"a.numbers": warehouse.write_replacing(match, upserts_df)})

    after_df = warehouse.read("a.numbers")
    assert collect_sorted_rows(after_df) == [
        (0, "old"),
        (1, "new"),
        *((i, "old") for i in range(3, 40)),
        (99, "new"),
    ]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 3
    assert collect_sorted_rows(
        run_sql(warehouse, "SELECT * FROM a.numbers")
    ) == collect_sorted_rows(after_df)

    assert warehouse.unused_folders() == []
    warehouse.replace("a.numbers", after_df)
    assert len(warehouse.unused_folders()) == 2


def test_merge_pushes_down_key_filters_and_preserves_unaffected_directories(
    spark, warehouse
):
    target_df = warehouse.replace("a.numbers", spark.range(0, 40, numPartitions=4))
    warehouse.publish(
        {
            "a.numbers": warehouse.write_appended(
                "a.numbers", spark.range(40, 60, numPartitions=2)
            )
        }
    )
    keys_df = table(spark, [(41,), (45,)], "id bigint")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,4[15]\)",
        get_physical_plan(filter_by_key_ranges(target_df, keys_df)),
    )
    merged_version = warehouse.write_replacing(
        warehouse.match("a.numbers", keys_df), keys_df.filter("id = 41")
    )
    assert sorted(path.endswith(".parquet") for path in merged_version.paths) == [
        False,
        False,
        True,
    ]
    assert collect_sorted_rows(warehouse.open(merged_version)) == [
        (i,) for i in range(60) if i != 45
    ]


@pytest.mark.parametrize(
    "query",
    ["SELECT * FROM a.absent", "SELEC 1", "SELECT 1 div id AS id FROM a.numbers"],
)
def test_failed_query_leaves_target_table_unchanged(spark, warehouse, query):
    warehouse.replace("a.numbers", spark.range(3))
    publish_sql(warehouse, "SELECT sum(id) AS total FROM a.numbers", "b.total")
    with pytest.raises(InputError):
        publish_sql(warehouse, query, "b.total")
    assert collect_sorted_rows(run_sql(warehouse, "SELECT * FROM b.total")) == [(3,)]


def test_routed_write_allows_empty_target_table(spark, warehouse):
    df = spark.range(3).withColumn("reason", lit("none"))
    warehouse.publish(
        warehouse.write_routed(
            df, lit("a.good"), {"a.good": ["id"], "a.bad": ["id", "reason"]}
        )
    )
    assert collect_sorted_rows(warehouse.read("a.good")) == [(0,), (1,), (2,)]
    assert (
        collect_sorted_rows(warehouse.read("a.bad"))
        == collect_sorted_rows(run_sql(warehouse, "SELECT id, reason FROM a.bad"))
        == []
    )


def test_path_traversal_in_table_name_is_rejected(spark, warehouse):
    with pytest.raises(InputError, match="namespace.name"):
        warehouse.replace("../elsewhere", spark.range(1))


def test_warehouse_root_is_under_configured_checkpoint_dir(spark, warehouse):
    assert urlsplit(warehouse.root).path.startswith(
        spark.conf.get(CHECKPOINT_DIR_SETTING)
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(cluster_session)
