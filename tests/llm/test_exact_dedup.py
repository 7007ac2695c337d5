"""Verify that exact deduplication matches grouping by full text, even with hash collisions."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import length, lower

from homeward.llm import queries
from homeward.llm.exact_dedup import (
    aggregate_duplicates,
    find_exact_duplicates,
    sha256,
    drop_exact_duplicates,
)
from homeward.queries.statements import SqlStatementRegistry
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_nulls_first,
    make_edge_case_documents,
)
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    keep_ids = {
        text: max(ids, key=lambda doc_id: (doc_id is not None, doc_id))
        for text, ids in groups.items()
    }
    return sort_nulls_first(
        (member_id, keep_ids[text], len(ids), member_id == keep_ids[text])
        for text, ids in groups.items()
        for member_id in ids
    )


def collect_dedup_results(result):
    return collect_sorted_rows(result, "doc_id", "keep_id", "group_size", "kept")


def test_sample_matches_sql_without_python_udfs(spark, sample, either_plan):
    result = queries.exact_copies(spark, str(sample))
    assert_matches_sql(
        result,
        SqlStatementRegistry(Path(queries.__file__).parent)["exact_copies"],
        sample,
    )
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize(
    "digest", [sha256, length], ids=["sound digest", "colliding digest"]
)
def test_skewed_input_matches_reference(spark, digest, either_plan):
    rows = [(i, "hot" if i % 3 == 0 else f"{i % 700}") for i in range(1200)] + [
        (-1, "Hot"),
        (-2, "hot "),
    ]
    assert collect_dedup_results(
        find_exact_duplicates(make_documents(spark, rows, 7), salts=4, digest=digest)
    ) == reference_exact_dedup(rows)


def test_both_shuffles_partition_by_content_and_only_first_is_salted(spark):
    df = make_documents(spark, [(1, "a"), (2, "a")]).selectExpr(
        "doc_id", "text AS content", "md5(text) AS digest"
    )
    shuffles = [
        line
        for line in get_physical_plan(aggregate_duplicates(df, 8)).splitlines()
        if "hashpartitioning" in line
    ]
    assert [("content" in line, "salt" in line) for line in shuffles] == [
        (True, False),
        (True, True),
    ]


def test_deduplicates_by_custom_key_expression(spark):
    deduplicated_df = drop_exact_duplicates(
        make_documents(spark, [(1, "Ab"), (2, "aB"), (3, "c")]), lower("text")
    )
    assert collect_sorted_rows(deduplicated_df) == [(2, "aB"), (3, "c")]


def test_edge_case_rows(spark, either_plan):
    docs = make_edge_case_documents(spark)
    assert collect_dedup_results(find_exact_duplicates(docs)) == reference_exact_dedup(
        EDGE_CASE_ROWS
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df) == sort_nulls_first(
        {row for row in collect_sorted_rows(docs) if row[0] != 1}
    )


def test_empty_table(spark):
    assert (
        find_exact_duplicates(make_documents(spark, [])).count()
        == drop_exact_duplicates(make_documents(spark, [])).count()
        == 0
    )
