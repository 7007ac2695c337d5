"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input data directory. All stages except the
last preserve the input schema. Null text is treated as empty throughout: it passes the filters, one such document
survives deduplication, and it is packed as a single EOS token. Duplicate rows are reduced to one, with tie-breaking
documented per stage. Other columns pass through unchanged, including nulls, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from homeward.llm.corpus import read_table
from homeward.llm.decontamination import drop_contaminated
from homeward.llm.exact_dedup import drop_exact_duplicates
from homeward.llm.queries import packing_layout, severity_model
from homeward.llm.simhash import drop_near_duplicates
from homeward.llm.toxicity import drop_toxic
from homeward.runtime import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the severity model trained on the labelled documents."""
    return drop_toxic(docs, severity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates by SimHash and keep the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token IDs a position in a training sequence."""
    return packing_layout(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
