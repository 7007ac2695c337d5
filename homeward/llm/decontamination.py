"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its distinct word shingles that occur in the document. Plain
MinHash estimates Jaccard similarity, which is near zero for a short item in a long document even if it is copied in
full. Following Zhu et al., "LSH Ensemble" (2016), items are therefore partitioned by size, and for each partition a
document is split into blocks with no more shingles than the partition's smallest item.

For a given hash function, an item's minimum-hash shingle occurs in the document with probability equal to the
containment, and is then also its block's minimum with probability above 1/2. This bound holds regardless of document
length or shingle positions. An item becomes a candidate when several hash functions match, which a boilerplate phrase
alone rarely causes, and the bound determines how many hash functions the target false negative rate requires. Every
candidate is verified against the exact word shingles.
"""

from collections.abc import Iterator
from itertools import count
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, pmod, xxhash64

from homeward.errors import InputError
from homeward.llm.ragged import RaggedArray, concat_ranges
from homeward.llm.words import HashIndex, mix64, word_hashes, extract_words
from homeward.llm.workers import Text, text_column, to_utf8
from homeward.operators.sizing import materialize_with_size
from homeward.runtime import materialize_as_parquet

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-6
BENCHMARK_BYTES_PER_PASS = 8 * 2**20

_MAX_BLOCK_SIZE = 64
_MIN_HASH_MATCHES = 4
_MATCHES = pa.list_(pa.struct({"item_id": pa.int64(), "containment": pa.float64()}))


class ContainmentIndex:
    """An index of benchmark item MinHash signatures, partitioned by item size."""

    def __init__(
        self,
        items: pa.Table,
        shingle_words: int,
        min_containment: float,
        miss_probability: float,
    ):
        self._ids = items["item_id"].to_pylist()
        self._texts = items["text"].to_pylist()
        self._shingle_words = shingle_words
        self._min_containment = min_containment
        num_hashes = required_num_hashes(min_containment / 2, miss_probability)
        self._multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | 1

        shingles = shingle_hashes(self._texts, shingle_words)
        sizes = np.array(
            [
                len(np.unique(shingles[item_index]))
                for item_index in range(len(shingles))
            ],
            np.int64,
        )
        minhashes = [
            shingles.with_values(shingles.values * factor).reduce(np.minimum)
            for factor in self._multipliers
        ]
        signatures = np.stack(minhashes, axis=1)
        block_sizes = np.minimum(2 ** np.frexp(sizes)[1] // 2, _MAX_BLOCK_SIZE)
        self._partitions = {}
        for block_size in np.unique(block_sizes[sizes > 0]).tolist():
            members = np.flatnonzero(block_sizes == block_size)
            order = np.argsort(signatures[members], axis=None)
            self._partitions[block_size] = (
                HashIndex(signatures[members].ravel()[order]),
                members[order // num_hashes],
            )

    def matches(self, texts: list[bytes]) -> pa.Array:
        """Return the benchmark items contained in each text, with their exact containment scores."""
        results = [[] for _ in texts]
        for doc_index, item_indices in self.candidates(texts).items():
            doc_shingles = shingle_set(texts[doc_index], self._shingle_words)
            for item_index in item_indices:
                item_shingles = shingle_set(
                    self._texts[item_index], self._shingle_words
                )
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= self._min_containment:
                    results[doc_index].append((self._ids[item_index], containment))
        return pa.array(results, _MATCHES)

    def candidates(self, texts: list[bytes]) -> dict[int, list[int]]:
        """Map each text's index to the items whose MinHash matches one of its blocks for enough hash functions."""
        shingles = shingle_hashes(texts, self._shingle_words)
        # Pad each text's final block by repeating its last shingle, which does not change the block's minimum.
        max_size = max(self._partitions, default=1)
        block_counts = -(-shingles.lengths // max_size)
        positions = concat_ranges(shingles.offsets[:-1], block_counts * max_size)
        padded = shingles.values[
            np.minimum(
                positions, np.repeat(shingles.offsets[1:] - 1, block_counts * max_size)
            )
        ]
        blocks = padded.reshape(-1, max_size).T.copy()
        doc_indices = np.repeat(np.arange(len(texts)), block_counts)

        hash_matches = []
        for factor in self._multipliers:
            hashes, pairs = blocks * factor, [doc_indices[:0]]
            for size, (index, item_indices) in self._partitions.items():
                hashes = hashes.reshape(
                    max_size // size, len(hashes) * size // max_size, len(doc_indices)
                ).min(axis=1)
                hits, entries = index.find(hashes.ravel())
                pairs.append(
                    doc_indices.take(hits, mode="wrap") << 32 | item_indices[entries]
                )
            hash_matches.append(np.unique(np.concatenate(pairs)))
        pairs, counts = np.unique(np.concatenate(hash_matches), return_counts=True)
        candidates_by_doc: dict[int, list[int]] = {}
        for pair in pairs[counts >= _MIN_HASH_MATCHES].tolist():
            candidates_by_doc.setdefault(pair >> 32, []).append(pair & 0xFFFFFFFF)
        return candidates_by_doc


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: Text = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted matching ``item_ids`` and maximum ``containment`` per input row.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. Matching ignores case, punctuation and whitespace.
    There are no false positives, and the false negative probability is at most ``miss_probability``. A text shorter
    than a shingle counts as one shingle, so such an item only matches a document with the same words. Null texts and
    texts without words never match, and uncontaminated documents have containment 0. Null IDs and duplicate documents
    pass through, while duplicate items are listed once. Empty input returns no rows; an empty benchmark flags nothing.

    The benchmark is sized and broadcast in batches of about ``bytes_per_pass``. The documents are never shuffled.
    """
    df = docs.select("doc_id", to_utf8(text).alias("text"), array().alias("matches"))
    indexes = _build_indexes(
        benchmark, shingle_words, min_containment, miss_probability, bytes_per_pass
    )
    for batch_id, index in enumerate(indexes):
        df = materialize_as_parquet(df) if batch_id else df
        df = df.withColumn(
            "matches",
            concat("matches", _matches_column(docs.sparkSession, index, "text")),
        )
    return df.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "sort_array(array_distinct(matches.item_id)) AS item_ids",
        "coalesce(array_max(matches.containment), 0D) AS containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: Text = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag as contaminated."""
    indexes = _build_indexes(
        benchmark, shingle_words, min_containment, miss_probability, bytes_per_pass
    )
    for batch_id, index in enumerate(indexes):
        docs = (materialize_as_parquet(docs) if batch_id else docs).filter(
            F.size(_matches_column(docs.sparkSession, index, text)) == 0
        )
    return docs


def required_num_hashes(p_match: float, miss_probability: float) -> int:
    """Return the fewest hash functions that satisfy ``miss_probability`` if each matches with probability ``p_match``."""

    def false_negative_rate(n: int) -> float:
        return sum(
            comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(_MIN_HASH_MATCHES)
        )

    return next(
        n
        for n in count(_MIN_HASH_MATCHES)
        if false_negative_rate(n) <= miss_probability
    )


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[str, ...]]:
    words = extract_words(text)
    return set(
        zip(
            *(words[start:] for start in range(min(shingle_words, len(words)))),
            strict=False,
        )
    )


def shingle_hashes(texts: list[bytes], shingle_words: int) -> RaggedArray:
    """Compute a 64-bit hash for each shingle of each text, in order."""
    words = word_hashes(texts)
    # Zero-pad each text so that shingles never span two texts and a short text still yields one full shingle.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_words), 0)
    hashes = np.zeros(len(padded) + 1, np.uint64)
    for start in range(shingle_words):
        hashes = mix64(hashes[:-1] + padded[start:])
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    start_offsets = words.offsets[:-1] + shingle_words * np.arange(len(words))
    return RaggedArray.from_lengths(
        hashes[concat_ranges(start_offsets, counts)], counts
    )


def _build_indexes(
    benchmark: DataFrame,
    shingle_words: int,
    min_containment: float,
    miss_probability: float,
    bytes_per_pass: int,
) -> Iterator[ContainmentIndex]:
    """Yield one index per benchmark batch. Callers materialize between batches so a task holds one index at a time."""
    if (
        shingle_words < 1
        or not 0 < min_containment <= 1
        or not 0 < miss_probability < 1
    ):
        raise InputError(
            "shingles need a word, and containment and miss probability must lie between 0 and 1"
        )
    items = materialize_with_size(
        benchmark.select(
            col("item_id").cast("long"), to_utf8("text").alias("text")
        ).distinct()
    )
    num_batches = max(1, ceil(items.size_bytes / bytes_per_pass))
    for batch_id in range(num_batches):
        batch_df = items.rows.filter(
            pmod(xxhash64("item_id", "text"), lit(num_batches)) == batch_id
        )
        yield ContainmentIndex(
            batch_df.toArrow(), shingle_words, min_containment, miss_probability
        )


def _matches_column(spark: SparkSession, index: ContainmentIndex, text: Text) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    return_type = "array<struct<item_id: long, containment: double>>"
    return text_column(
        spark, lambda texts: broadcast_index.value.matches(texts), text, return_type
    )
