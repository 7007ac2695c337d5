"""Skew-resistant exact deduplication using only built-in DataFrame functions.

Duplicates are aggregated in three stages: within each partition, per digest and salt, and then across salts.
Every stage groups by the full content as well as the digest, so a hash collision never merges different texts.
Texts with a unique digest cannot have duplicates and are excluded from these shuffles.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha2,
    spark_partition_id,
    unhex,
)

from homeward.llm.survivors import filter_kept_rows, text_hash
from homeward.llm.workers import Text, to_utf8
from homeward.operators.joins import lookup_join, null_safe_join
from homeward.operators.sizing import materialize_with_size
from homeward.runtime import materialize

NUM_SALTS = 64


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    text: Text = "text",
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_hash`` for each input row.

    Texts are compared byte for byte; pass an expression as ``text`` to compare a normalized form. Each group keeps
    its largest ``doc_id``, or a null id if it has no other. Null and empty texts form one group. Duplicate rows
    each count towards ``group_size`` and get the same result. Empty input returns no rows.
    """
    contents = docs.select(
        "doc_id", to_utf8(text).alias("content"), text_hash(text).alias("text_hash")
    )
    digest_column = {"digest": digest(col("content"))}
    doc_digests = materialize(contents.withColumns(digest_column).drop("content"))

    candidate_keys = materialize_with_size(
        _join_on_digest(doc_digests, _find_duplicate_digests(doc_digests))
        .select("doc_id", "text_hash")
        .distinct()
    )
    candidate_texts = null_safe_join(
        contents, candidate_keys.join_side("*"), ["doc_id", "text_hash"], "semi"
    )
    candidates = candidate_texts.withColumns(digest_column)
    groups = materialize_with_size(
        aggregate_duplicates(candidates, salts).drop("content")
    )

    # Collision-free digests identify a single text, so those rows can be joined on the digest alone.
    collisions = _find_duplicate_digests(groups.rows)
    if collisions.isEmpty():
        return _select_dedup_results(
            lookup_join(doc_digests, groups, ["digest"], ["doc_id"])
        )
    joined_by_digest = lookup_join(
        _join_on_digest(doc_digests, collisions, "anti"), groups, ["digest"], ["doc_id"]
    )
    colliding = _join_on_digest(candidates, collisions)
    joined_by_content = lookup_join(
        colliding,
        aggregate_duplicates(colliding, salts),
        ["digest", "content"],
        ["doc_id"],
    )
    return _select_dedup_results(joined_by_digest).union(
        _select_dedup_results(joined_by_content)
    )


def drop_exact_duplicates(
    docs: DataFrame, text: Text = "text", salts: int = NUM_SALTS
) -> DataFrame:
    """Return one row of ``docs`` per distinct text, as selected by ``find_exact_duplicates``."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, text, salts), text)


def aggregate_duplicates(df: DataFrame, salts: int) -> DataFrame:
    """Compute ``keep_id`` and ``group_size`` per ``digest`` and ``content`` with a salted aggregation.

    Each partition has a single salt, so partial aggregation emits one row per text and partition. The first shuffle
    distributes those rows over ``salts`` tasks, and the second merges at most ``salts`` rows per text.
    """
    salted = df.withColumn("salt", spark_partition_id() % salts)
    per_salt = salted.groupBy("digest", "salt", "content").agg(
        F.max("doc_id").alias("id"), count("*").alias("size")
    )
    return per_salt.groupBy("digest", "content").agg(
        F.max("id").alias("keep_id"), F.sum("size").alias("group_size")
    )


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return df.groupBy("digest").count().filter("count > 1").select("digest")


def _join_on_digest(df: DataFrame, digests: DataFrame, how: str = "semi") -> DataFrame:
    return lookup_join(df, digests, ["digest"], ["doc_id"], how)


def _select_dedup_results(joined: DataFrame) -> DataFrame:
    keep_id = coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
        "text_hash",
    )
