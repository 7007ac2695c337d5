"""Filter documents using the results of a deduplication step."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, xxhash64

from homeward.llm.workers import Text, to_utf8
from homeward.operators.sizing import materialize_with_size


def text_hash(text: Text) -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(to_utf8(text))


def filter_kept_rows(docs: DataFrame, flags: DataFrame, text: Text) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``flags`` (``doc_id``, ``text_hash``, ``kept``), deduplicated.

    Only the keys of dropped or duplicated rows are joined. If their measured size is small enough to broadcast, no
    text is shuffled. Otherwise the texts are shuffled once, by id, so that a large duplicate group does not cause skew.
    """
    by_key = flags.groupBy("doc_id", "text_hash").agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    duplicates = materialize_with_size(by_key.filter("NOT kept OR copies > 1"))
    keys = duplicates.join_side("doc_id", "text_hash", "kept")
    unique_docs = _join_on_row_key(docs, keys, text, "anti")
    if duplicates.rows.filter("kept").isEmpty():
        return unique_docs
    hash_col = f"_{uuid.uuid4().hex}"
    kept_duplicates = _join_on_row_key(
        docs, keys.filter("kept"), text, "semi"
    ).withColumn(hash_col, text_hash(text))
    return unique_docs.union(
        kept_duplicates.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    )


def _join_on_row_key(
    docs: DataFrame, keys: DataFrame, text: Text, how: str
) -> DataFrame:
    right_id_col = f"_{uuid.uuid4().hex}"
    right_hash_col = f"_{uuid.uuid4().hex}"
    join_condition = col("doc_id").eqNullSafe(col(right_id_col)) & (
        text_hash(text) == col(right_hash_col)
    )
    return docs.join(
        keys.select("doc_id", "text_hash").toDF(right_id_col, right_hash_col),
        join_condition,
        how,
    )
