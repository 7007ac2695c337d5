"""Verify that token IDs round-trip losslessly through the token store, for both full scans and random access."""

import zlib
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_digest

from homeward.errors import InputError
from homeward.llm import addressable_codes, queries
from homeward.llm.corpus import tokenizer_path
from homeward.llm.queries import TRAINING_TOKENIZER
from homeward.llm.token_store import (
    TokenFile,
    look_up_tokens,
    read_token_store,
    write_token_store,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows, table
from tests.support import override_spark_conf as session_settings


def storage_sort_key(row):
    doc_id, text = row
    return (
        doc_id is not None,
        doc_id,
        int.from_bytes(xxh64_digest(text or "", seed=42), signed=True),
    )


def expected_documents(rows):
    rows = sorted(rows, key=storage_sort_key)
    ids = [
        np.array([*doc_tokens, 1], "<u4")
        for doc_tokens in reference_token_ids(
            TRAINING_TOKENIZER, (text for _, text in rows)
        )
    ]
    offsets = accumulate(map(len, ids), initial=0)
    return [
        (row[0], offset, len(doc_tokens), doc_tokens.tobytes())
        for row, doc_tokens, offset in zip(rows, ids, offsets, strict=False)
    ]


def write_and_read_store(docs, store_dir, **options):
    write_token_store(
        docs, str(store_dir), tokenizer_path(TRAINING_TOKENIZER), 1, **options
    )
    return read_token_store(docs.sparkSession, str(store_dir))


def test_sample_round_trip(spark, sample, either_plan):
    expected = expected_documents(
        read_parquet_rows(sample, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(queries.stored_token_ids(spark, str(sample))) == [
        (*row, zlib.crc32(ids)) for *row, ids in expected
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 4, 8]), min_size=1, max_size=4),
    st.sampled_from([1, 63, 512, 513, 3000]),
)
def test_addressable_codes_support_full_decode_and_random_access(widths, count):
    rng = np.random.default_rng(count)
    values = (rng.integers(2**32, size=count) >> rng.integers(33, size=count)).astype(
        np.uint32
    )
    levels = addressable_codes.encode(values, widths)
    positions = rng.permutation(count)
    assert np.array_equal(addressable_codes.decode_all(levels), values)
    assert np.array_equal(
        addressable_codes.decode_at(levels, positions), values[positions]
    )


def test_encode_produces_expected_levels():
    first, second = addressable_codes.encode(
        np.array([0x05, 0x21, 0x0F, 0x10], np.uint32), [4]
    )
    assert (first.chunks.tolist(), first.bitmap[0], first.ranks.tolist()) == (
        [0x15, 0x0F],
        0b1010,
        [0],
    )
    assert (second.chunks.tolist(), second.bitmap[0]) == ([0x12], 0)


def test_token_lookup_across_many_compact_files(spark, tmp_path):
    rows = [(i * 7 % 101, generate_text(i, 400)) for i in range(101)]
    store_dir = tmp_path / "a store"
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert collect_sorted_rows(
            write_and_read_store(
                make_documents(spark, rows), store_dir, tokens_per_file=1
            )
        ) == expected_documents(rows)
    all_tokens = np.frombuffer(
        b"".join(row[-1] for row in expected_documents(rows)), "<u4"
    )
    valid_positions = [*range(0, len(all_tokens) - 1, 37), len(all_tokens) - 1]
    positions_df = table(
        spark,
        [
            (position,)
            for position in chain(valid_positions, [0, None, -1, len(all_tokens)])
        ],
        "position long",
    )
    assert collect_sorted_rows(look_up_tokens(positions_df, str(store_dir))) == [
        (position, all_tokens[position]) for position in valid_positions
    ]
    assert sum(file.stat().st_size for file in store_dir.glob("*.dac")) < 1.5 * len(
        all_tokens
    )


def test_edge_case_rows_and_empty_table(spark, tmp_path):
    assert collect_sorted_rows(
        write_and_read_store(make_edge_case_documents(spark), tmp_path / "odd")
    ) == expected_documents(EDGE_CASE_ROWS)
    assert (
        write_and_read_store(make_documents(spark, []), tmp_path / "empty").count() == 0
    )


@pytest.mark.parametrize(
    "doc_id, texts",
    [(None, 200), (7, 1)],
    ids=["texts without an id", "copies of one row"],
)
def test_skewed_doc_id_is_distributed_across_tasks(spark, tmp_path, doc_id, texts):
    rows = [(doc_id, generate_text(i % texts, 5)) for i in range(200)] + [
        (i, generate_text(i, 5)) for i in range(20)
    ]
    assert collect_sorted_rows(
        write_and_read_store(
            make_documents(spark, rows, partitions=8), tmp_path / "store"
        )
    ) == expected_documents(rows)
    manifest = spark.read.parquet(str(tmp_path / "store" / "manifest"))
    assert (
        max(count for (count,) in collect_sorted_rows(manifest, "n_documents"))
        < len(rows) / 3
    )


def test_rejects_existing_output_incomplete_store_and_truncated_file(spark, tmp_path):
    write_and_read_store(make_documents(spark, [(1, "some text")]), tmp_path / "store")
    with pytest.raises(InputError, match="exists already"):
        write_and_read_store(make_documents(spark, []), tmp_path / "store")
    with pytest.raises(InputError, match="no finished output"):
        read_token_store(spark, str(tmp_path))
    (file,) = tmp_path.glob("store/*.dac")
    file.write_bytes(file.read_bytes()[:-8])
    with pytest.raises(InputError, match="cut off"):
        TokenFile.read(str(file))
