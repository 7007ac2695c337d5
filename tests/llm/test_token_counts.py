"""Verify that vectorized BPE merging and per-word encoding match the tokenizers library on the full text."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from homeward.errors import InputError, NotFoundError
from homeward.llm import queries
from homeward.llm.corpus import tokenizer_path
from homeward.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from homeward.llm.token_counts import VectorizedBpeMerger, count_tokens
from homeward.llm.tokenization import CachingEncoder, LibraryEncoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    reference_token_ids,
    sort_nulls_first,
    make_edge_case_documents,
    read_parquet_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows

FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0\u2003\u2028\u3000a'.,=0Σ\u0301é中🐾",
    "  ",
    "'s",
    "aaa",
    " the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
    ).map("".join)
)


@cache
def build_encoder_and_reference(name, method):
    """Return an encoder and its reference tokenizer, using a small word cache to force frequent eviction."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return CachingEncoder(tokenizer, method, remembered_bytes=2_000), tokenizer


def expected_counts(rows):
    ids = reference_token_ids(COUNTING_TOKENIZER, (text for _, text in rows))
    return sort_nulls_first(
        (row[0], len((row[1] or "").encode()), len(doc_tokens))
        for row, doc_tokens in zip(rows, ids, strict=True)
    )


def test_sample_matches_reference_tokenizer(spark, sample):
    result = queries.document_token_counts(spark, str(sample))
    expected = expected_counts(read_parquet_rows(sample, "documents", "doc_id", "text"))
    assert collect_sorted_rows(result) == [(*row, row[2] > 512) for row in expected]
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "name, method",
    [(COUNTING_TOKENIZER, VectorizedBpeMerger), (TRAINING_TOKENIZER, LibraryEncoder)],
)
@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_token_ids_match_reference_on_edge_case_text(name, method, texts):
    encoder, tokenizer = build_encoder_and_reference(name, method)
    ids = encoder.encode([text.encode() for text in texts])
    assert [ids[row].tolist() for row in range(len(ids))] == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_repeated_symbols_merge_left_to_right():
    texts = [
        symbol * length
        for symbol in ("a", "=", " ", "ab", "0")
        for length in (*range(1, 40), 100_001)
    ]
    ids = build_encoder_and_reference(COUNTING_TOKENIZER, VectorizedBpeMerger)[
        0
    ].encode([text.encode() for text in texts])
    assert ids.lengths.tolist() == list(
        map(len, reference_token_ids(COUNTING_TOKENIZER, texts))
    )


def test_trailing_whitespace_is_tokenized_independently_of_next_text():
    texts = ["one\n\n", "two\xa0 ", "three"]
    ids = build_encoder_and_reference(COUNTING_TOKENIZER, VectorizedBpeMerger)[
        0
    ].encode([text.encode() for text in texts])
    assert [ids[row].tolist() for row in range(3)] == reference_token_ids(
        COUNTING_TOKENIZER, texts
    )


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer.from_file(tokenizer_path(TRAINING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    assert (
        CachingEncoder(tokenizer, LibraryEncoder).encode([b"a cat sat"])[0].tolist()
        == tokenizer.encode("a cat sat").ids
    )


def test_edge_case_rows_and_empty_table(spark):
    path = tokenizer_path(COUNTING_TOKENIZER)
    assert collect_sorted_rows(
        count_tokens(make_edge_case_documents(spark), path)
    ) == expected_counts(EDGE_CASE_ROWS)
    assert count_tokens(make_documents(spark, []), path).count() == 0


def test_rejects_unsupported_or_missing_tokenizer(spark):
    with pytest.raises(InputError, match="byte-level"):
        count_tokens(make_documents(spark, []), tokenizer_path(TRAINING_TOKENIZER))
    with pytest.raises(NotFoundError):
        count_tokens(make_documents(spark, []), tokenizer_path("missing.json"))
