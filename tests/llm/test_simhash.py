"""Verify SimHash fingerprints against a reference, and sharded BK-tree components against all-pairs comparison."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from homeward.errors import InputError
from homeward.llm import queries
from homeward.llm.bk_trees import BKForest
from homeward.llm.components import connected_components, union_labels
from homeward.llm.simhash import (
    find_near_duplicates,
    shard_masks,
    find_spanning_links,
    drop_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_nulls_first,
    make_edge_case_documents,
    generate_text,
    reference_connected_components,
    read_parquet_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows, table


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(1, len(words) - 2) if words else 0)
    hashes = np.array(
        [
            xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def flip_bits(value, bits):
    return value ^ sum(1 << bit for bit in bits)


def find_pairs_within_hamming_distance(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_sample_with_near_duplicates_matches_brute_force(spark, sample, tmp_path):
    rows = read_parquet_rows(sample, "documents", "doc_id", "text") + [
        (-i, generate_text(0, 800 + 9 * i)) for i in range(1, 40)
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    links = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(fingerprints, links)
    assert any(fingerprints[a] != fingerprints[b] for a, b in links)
    assert collect_sorted_rows(
        queries.simhash_groups(spark, str(tmp_path)),
        "doc_id",
        "fingerprint",
        "component_id",
    ) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 2**12) | st.integers(2**64 - 2**12, 2**64 - 1), min_size=1),
    st.integers(0, 64),
)
def test_bk_tree_radius_search_matches_brute_force(values, radius):
    values = np.array(list(values), np.uint64)
    roots = np.zeros(len(values), np.int64)
    matches = zip(
        *BKForest.build(values, roots).search(values ^ 5, roots, radius), strict=True
    )
    assert sorted(matches) == list(
        map(
            tuple,
            np.argwhere(np.bitwise_count((values ^ 5)[:, None] ^ values) <= radius),
        )
    )


@given(
    st.sampled_from([10, 10**8, 10**11]), st.integers(0, 6), st.permutations(range(64))
)
def test_fingerprints_within_radius_share_a_shard_at_any_corpus_size(
    corpus_size, radius, bits
):
    assert any(
        not mask & flip_bits(0, bits[:radius])
        for mask in shard_masks(corpus_size, radius, 256)
    )


def test_expected_shard_size_is_bounded_as_corpus_grows():
    for corpus_size in (10**6, 10**8, 10**11):
        assert all(
            corpus_size / 2 ** mask.bit_count() <= 256
            for mask in shard_masks(corpus_size, 3, 256)
        )


def test_splitting_dense_cluster_into_trees_preserves_components(spark, either_plan):
    rng = random.Random(3)
    cluster = {
        flip_bits(-99, rng.sample(range(40), rng.randint(2, 7))) for _ in range(500)
    }
    values = cluster | {rng.getrandbits(63) for _ in range(200)}
    links = find_spanning_links(
        table(spark, [(value,) for value in values], "fingerprint long"),
        3,
        tree_size=32,
    )
    assert reference_connected_components(
        values, collect_sorted_rows(links)
    ) == reference_connected_components(
        values, find_pairs_within_hamming_distance(values, 3)
    )


def test_resharding_oversized_shard_preserves_components(spark):
    rng = random.Random(4)
    values = {
        flip_bits(-1, rng.sample(range(16, 40), rng.randint(3, 12))) for _ in range(700)
    }
    df = table(spark, [(value,) for value in values], "fingerprint long")
    links = collect_sorted_rows(
        find_spanning_links(df, 3, tree_size=16, trees_per_shard=3)
    )
    assert reference_connected_components(
        values, links
    ) == reference_connected_components(
        values, find_pairs_within_hamming_distance(values, 3)
    )


def test_split_shard_uses_broadcast_join(spark):
    links = find_spanning_links(spark.range(100).toDF("fingerprint"), 3, tree_size=16)
    assert "BroadcastHashJoin" in get_physical_plan(links)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    links = [
        *pairwise(rng.sample(range(-300, 0), 300)),
        *((999, leaf) for leaf in range(500)),
    ]
    links += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(300)
    ]
    expected = reference_connected_components(
        {node for link in links for node in link}, links
    )
    result = connected_components(table(spark, links, "a long, b long"))
    assert collect_sorted_rows(result) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_local_union_find_matches_reference(links):
    labels = union_labels(np.arange(30), *np.array(links).T)
    assert dict(enumerate(labels)) == reference_connected_components(range(30), links)


def test_keeps_lowest_doc_id_per_near_duplicate_group(spark, large_data_plans):
    original = generate_text(1, 3000)
    rows = [
        (7, original),
        (3, original.upper().replace("É", "é").replace(" ", "\n")),
        (9, f"{original} end"),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(
            make_documents(spark, [*rows, (5, generate_text(2, 3000))])
        ),
        "doc_id",
    ) == [(3,), (5,)]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    result = collect_sorted_rows(
        find_near_duplicates(docs), "doc_id", "component_id", "fingerprint"
    )
    expected = [
        (doc_id, 1 if doc_id in (2, 3) else doc_id, reference_simhash(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_nulls_first(
        (*ids, value % 2**64) for *ids, value in result
    ) == sort_nulls_first(expected)
    assert collect_sorted_rows(drop_near_duplicates(docs)) == sort_nulls_first(
        {row for row in collect_sorted_rows(docs) if row[0] not in (2, 3)}
    )


def test_empty_table_and_invalid_max_distance(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
    with pytest.raises(InputError, match="distance"):
        find_near_duplicates(make_documents(spark, []), max_distance=64)
