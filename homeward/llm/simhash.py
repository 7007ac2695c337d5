"""Near-duplicate detection with 64-bit SimHash fingerprints and BK-trees.

Distinct fingerprints are sharded by blocks of their bits, so that any two within the Hamming radius share a shard
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Each shard is indexed as a BK-tree. A shard too
large for one tree is split across several tasks, and its trees are broadcast to the tasks that hold the rest of it.
Even larger shards are resharded by their remaining bits, so each fingerprint is queried against only a few trees.
The search is exact: it finds the same groups as an all-pairs comparison.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sort_array,
    when,
)
from xxhash import xxh64_intdigest

from homeward.errors import InputError
from homeward.llm.bk_trees import BITS, BKForest
from homeward.llm.components import connected_components, union_labels
from homeward.llm.survivors import filter_kept_rows, text_hash
from homeward.llm.workers import Text, text_column
from homeward.operators.joins import lookup_join
from homeward.operators.sizing import materialize_with_size
from homeward.runtime import materialize, get_shuffle_partitions
from homeward.tasks import Batches, map_batches

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TREE_SIZE = 256
TREES_PER_SHARD = 32
HASH_SEED = 42

_HASH_BATCH_SIZE = 2**16 - 1
_PROBE_BATCH_SIZE = 4096
_MAX_SHARDS_PER_FINGERPRINT = 64


def find_near_duplicates(
    docs: DataFrame,
    text: Text = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Assign each input row to a group of near-duplicates.

    Returns ``doc_id``, ``fingerprint`` (signed), ``component_id``, ``group_size``, ``kept`` and ``text_hash``.
    Fingerprints that differ in at most ``max_distance`` bits are linked, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. That document is kept; a null id is kept only if the group has no other id.
    Null, empty and blank texts have fingerprint zero and are linked like any other. Duplicate rows get the same
    result, and empty input returns no rows.
    """
    fingerprint = fingerprint_column(docs.sparkSession, text, shingle_words).alias(
        "fingerprint"
    )
    hashed = materialize(
        docs.select("doc_id", fingerprint, text_hash(text).alias("text_hash"))
    )
    roots = connected_components(
        find_spanning_links(hashed, max_distance, tree_size)
    ).toDF("fingerprint", "root")
    with_roots = lookup_join(hashed, roots, ["fingerprint"], ["doc_id"])
    labeled = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    group_stats = labeled.groupBy("root").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("size")
    )
    component_id = coalesce("first_id", "doc_id")
    return lookup_join(
        labeled, group_stats.filter("size > 1"), ["root"], ["doc_id"]
    ).select(
        "doc_id",
        "fingerprint",
        component_id.alias("component_id"),
        coalesce("size", lit(1)).alias("group_size"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: Text = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``find_near_duplicates`` group, dropping any copies of it."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs, text, shingle_words, max_distance), text
    )


def fingerprint_column(
    spark: SparkSession, text: Text, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the SimHash of a text: each bit is set if more than half of its shingles' XXH64 hashes have it set.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle is one shingle.
    """

    def hash_texts(texts: list[bytes]) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_fingerprint(text, shingle_words) for text in texts), "<i8"
            )
        )

    return text_column(spark, hash_texts, text, "long")


def find_spanning_links(
    df: DataFrame,
    radius: int,
    tree_size: int = TREE_SIZE,
    trees_per_shard: int = TREES_PER_SHARD,
) -> DataFrame:
    """Return ``fingerprint`` pairs that form the same connected components as all pairs within ``radius`` bits."""
    if not 0 <= radius < BITS:
        raise InputError(f"the distance must be between 0 and {BITS - 1} bits")
    distinct = materialize_with_size(df.select("fingerprint").distinct())
    masks = np.array(shard_masks(distinct.count, radius, tree_size), np.uint64).view(
        np.int64
    )
    pending = distinct.rows.withColumns({"shard": lit(0), "masks": lit(masks)})
    assigned, is_any_split = [], False
    while True:
        sharded = pending.select("*", explode("masks").alias("mask"))
        sharded = sharded.selectExpr(
            "fingerprint", "xxhash64(shard, mask, fingerprint & mask) AS shard"
        )
        oversized = materialize_with_size(
            _find_oversized_shards(sharded, radius, tree_size, trees_per_shard)
        )
        with_sizes = lookup_join(sharded, oversized, ["shard"], ["fingerprint"])
        assigned.append(with_sizes.filter("masks IS NULL"))
        is_any_split |= oversized.count > 0
        if not oversized.count or oversized.rows.filter("masks IS NOT NULL").isEmpty():
            break
        pending = materialize(with_sizes.filter("masks IS NOT NULL"))

    parts = (
        reduce(DataFrame.union, assigned)
        .groupBy("shard", "parts", expr("pmod(xxhash64(fingerprint), parts) AS part"))
        .agg(sort_array(collect_set("fingerprint")).alias("members"))
        .filter("size(members) > 1 OR parts > 1")
    )
    parts = materialize(parts) if is_any_split else parts
    links = map_batches(
        parts.select("members"),
        partial(_links_within_trees, radius=radius),
        "left long, right long",
    )
    return (
        links.union(_links_between_parts(parts.filter("parts > 1"), radius))
        if is_any_split
        else links
    )


def shard_masks(num_fingerprints: int, radius: int, tree_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    The bits are split into blocks, and each mask omits ``radius`` blocks. Larger inputs use more blocks and
    therefore wider masks, which keeps a typical shard within one tree at any scale.
    """
    blocks = radius + 1
    while num_fingerprints > tree_size / 2 * 2 ** (BITS // blocks * (blocks - radius)):
        if comb(blocks + 1, radius) > _MAX_SHARDS_PER_FINGERPRINT:
            break
        blocks += 1
    bounds = [BITS * block // blocks for block in range(blocks + 1)]
    return list(
        map(
            sum,
            combinations(
                [2**end - 2**start for start, end in pairwise(bounds)], blocks - radius
            ),
        )
    )


def _find_oversized_shards(
    sharded: DataFrame, radius: int, tree_size: int, trees_per_shard: int
) -> DataFrame:
    """Return the shards that need multiple ``parts``, with resharding ``masks`` for those that need too many.

    The masks split the bits that vary in the shard round-robin into ``radius + 1`` blocks, so fingerprints within
    the radius match on at least one block.
    """
    varying = f"filter(sequence(0, {BITS - 1}), bit -> bit_get(differences, bit) = 1)"
    block = f"filter({varying}, (bit, number) -> number % {radius + 1} = block)"
    masks = f"transform(sequence(0, {radius}), block -> aggregate({block}, 0L, (mask, bit) -> mask | (1L << bit)))"
    return (
        sharded.groupBy("shard")
        .agg(
            ceil(count("*") / tree_size),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint)"),
        )
        .toDF("shard", "parts", "differences")
        .filter("parts > 1")
        .withColumn(
            "masks",
            when(
                expr(f"parts > {trees_per_shard} AND size({varying}) > {radius}"),
                expr(masks),
            ),
        )
        .drop("differences")
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _links_within_trees(batches: Batches, radius: int) -> Iterator[dict]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        fingerprints = batch["members"].flatten().to_numpy().view(np.uint64)
        roots = np.repeat(np.cumsum(sizes) - sizes, sizes)
        forest = BKForest.build(fingerprints, roots)
        labels = np.arange(len(roots))
        for start in range(0, len(roots), _PROBE_BATCH_SIZE):
            probe_slice = slice(start, start + _PROBE_BATCH_SIZE)
            probes, nodes = forest.search(
                fingerprints[probe_slice], roots[probe_slice], radius
            )
            labels = union_labels(labels, start + probes, nodes)
        yield _links_to_labels(fingerprints, labels)


def _links_between_parts(parts: DataFrame, radius: int) -> DataFrame:
    """Query each part of a split shard against the trees of the preceding parts.

    The trees are broadcast if their measured size is small enough; otherwise a shuffle join is used.
    """
    tree_schema = (
        "shard long, tree long, fingerprints binary, edge_masks binary, children binary"
    )
    trees = materialize_with_size(map_batches(parts, _build_trees, tree_schema))
    queries = (
        trees.rows.filter("tree > 0")
        .repartition(min(trees.count, get_shuffle_partitions(parts.sparkSession)))
        .selectExpr(
            "shard", "fingerprints AS probes", "explode(sequence(0L, tree - 1)) AS tree"
        )
        .join(trees.join_side("*"), ["shard", "tree"])
    )
    return map_batches(
        queries, partial(_search_trees, radius=radius), "left long, right long"
    )


def _build_trees(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        members = [part.values.to_numpy().view(np.uint64) for part in batch["members"]]
        trees = [
            BKForest.build(fingerprints, np.zeros(len(fingerprints), np.int64))
            for fingerprints in members
        ]
        arrays = {
            name: [getattr(tree, name).tobytes() for tree in trees]
            for name in BKForest.__annotations__
        }
        yield {"shard": batch["shard"], "tree": batch["part"], **arrays}


def _search_trees(batches: Batches, radius: int) -> Iterator[dict]:
    for batch in batches:
        for row in batch.to_pylist():
            tree = BKForest.from_bytes(
                row["fingerprints"], row["edge_masks"], row["children"]
            )
            probes = np.frombuffer(row["probes"], "<u8")
            matched, nodes = tree.search(
                probes, np.zeros(len(probes), np.int64), radius
            )
            if len(matched):
                combined = np.concatenate([probes, tree.fingerprints])
                yield _links_to_labels(
                    combined,
                    union_labels(
                        np.arange(len(combined)), matched, len(probes) + nodes
                    ),
                )


def _links_to_labels(fingerprints: np.ndarray, labels: np.ndarray) -> dict:
    is_linked = labels != np.arange(len(labels))
    signed = fingerprints.view(np.int64)
    return {"left": signed[is_linked], "right": signed[labels[is_linked]]}
