"""Verify that MinHash contamination search matches a brute-force comparison of all item-document pairs."""

import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from homeward.llm import queries
from homeward.llm.decontamination import (
    ContainmentIndex,
    find_contamination,
    shingle_hashes,
    shingle_set,
    drop_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, table

ITEM_SCHEMA = "item_id long, text string"


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        " ".join(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {""}


def brute_force_contamination(docs, items):
    shingled_items = [(item_id, shingles(text)) for item_id, text in items]
    for doc_id, doc_shingles in sorted(
        (doc_id, shingles(text)) for doc_id, text in docs
    ):
        containment = {
            item_id: len(item_shingles & doc_shingles) / len(item_shingles)
            for item_id, item_shingles in shingled_items
        }
        matched_ids = sorted(
            item_id for item_id, score in containment.items() if score >= 0.8
        )
        yield doc_id, bool(matched_ids), matched_ids, (
            max(containment.values()) if matched_ids else 0
        )


def test_sample_matches_brute_force(spark, sample):
    docs = read_parquet_rows(sample, "documents", "doc_id", "text")
    items = read_parquet_rows(sample, "benchmark", "item_id", "text")
    result = queries.benchmark_contamination(spark, str(sample))
    expected = list(brute_force_contamination(docs, items))
    assert any(contaminated for _, contaminated, *_ in expected)
    assert collect_sorted_rows(result) == expected
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "bytes_per_pass", [2**20, 20_000], ids=["one pass", "several passes"]
)
def test_full_truncated_and_fragmented_items_match_brute_force(spark, bytes_per_pass):
    rng = random.Random(4)
    items = [
        (i, generate_text(-i - 1, size))
        for i, size in enumerate([5, 6, 9, 14, 20, 36, 70, 300, 1500] * 3)
    ]
    docs = []
    for i in range(300):
        words = rng.choice(items)[1].upper().split()
        words = words[: round(len(words) * rng.uniform(0.7, 1.2))]
        step = rng.choice([1, 10, 2000])
        parts = [
            ",\n".join(words[start : start + step + 4])
            for start in range(0, len(words), step)
        ]
        docs.append(
            (
                i,
                f"{generate_text(i, rng.choice([0, 50, 5000]))} {' filler '.join(parts)}.",
            )
        )
    expected = list(brute_force_contamination(docs, items))
    input_dfs = make_documents(spark, docs), table(spark, items, ITEM_SCHEMA)
    assert 100 < sum(contaminated for _, contaminated, *_ in expected) < 280
    assert (
        collect_sorted_rows(
            find_contamination(*input_dfs, bytes_per_pass=bytes_per_pass)
        )
        == expected
    )
    clean_df = drop_contaminated(*input_dfs, bytes_per_pass=bytes_per_pass)
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (doc_id,) for doc_id, contaminated, *_ in expected if not contaminated
    ]


def test_index_limits_common_phrase_candidates_and_finds_borderline_items():
    phrase = "which of the following is"
    items = [f"{phrase} {generate_text(i, 49)}" for i in range(2000)]
    index = ContainmentIndex(
        pa.table({"item_id": range(2000), "text": list(map(str.encode, items))}),
        5,
        0.8,
        1e-6,
    )
    assert (
        len(
            index.candidates(
                [f"{generate_text(-1, 200)} {phrase} {generate_text(-2, 200)}".encode()]
            ).get(0, [])
        )
        < 100
    )
    borderline_docs = [
        f"{generate_text(-i, 90)} {item.rsplit(maxsplit=10)[0]}".encode()
        for i, item in enumerate(items, 1)
    ]
    candidates = index.candidates(borderline_docs)
    assert all(i in candidates[i] for i in range(2000))


def test_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(14)]
    docs = make_documents(spark, [(1, " ".join(words[:12])), (2, " ".join(words[:11]))])
    result = find_contamination(docs, table(spark, [(9, " ".join(words))], ITEM_SCHEMA))
    assert collect_sorted_rows(result) == [(1, True, [9], 0.8), (2, False, [], 0)]


@settings(deadline=None)
@given(st.lists(st.text("aAb É́.7", max_size=30), max_size=5), st.integers(1, 5))
def test_hashed_shingle_overlap_matches_exact_overlap(texts, shingle_words):
    texts = [text.encode() for text in texts]
    hashes = shingle_hashes(texts, shingle_words)
    hashed = [set(hashes[row]) for row in range(len(texts))]
    exact = [shingle_set(text, shingle_words) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


def test_edge_case_rows_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    suffix = " ".join(EDGE_CASE_ROWS[3][1].split()[-8:])
    items = [
        (1, None),
        (2, ""),
        (3, "ba ko"),
        (4, suffix),
        (4, suffix),
        (None, generate_text(5, 40)),
    ]
    benchmark = with_conflicting_columns(table(spark, items, ITEM_SCHEMA))
    result = find_contamination(docs, benchmark)
    assert result.count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(result.filter("contaminated"), "doc_id", "item_ids") == [
        (4, [4]),
        (5, [None]),
        (5, [None]),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark)) == [
        row for row in collect_sorted_rows(docs) if row[0] not in (4, 5)
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark.limit(0))
    ) == collect_sorted_rows(docs)
    assert find_contamination(make_documents(spark, []), benchmark).collect() == []
    assert collect_sorted_rows(
        find_contamination(make_documents(spark, [(1, "Ba, ko!")]), benchmark),
        "item_ids",
    ) == [([3],)]
