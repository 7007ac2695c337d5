"""Queries that run each operator with production settings on a full table from an input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    substring_index,
    when,
)

from homeward.llm import warc
from homeward.llm.corpus import read_table, tokenizer_path
from homeward.llm.decontamination import find_contamination
from homeward.llm.exact_dedup import find_exact_duplicates
from homeward.llm.language import fit_language_model, identify_languages
from homeward.llm.packing import pack_documents
from homeward.llm.simhash import find_near_duplicates
from homeward.llm.token_counts import count_tokens
from homeward.llm.token_store import read_token_store, write_token_store
from homeward.llm.toxicity import SeverityModel, fit_severity_model, score_toxicity
from homeward.runtime import make_scratch_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 512
HOLDOUT_MODULUS = 5


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    ).drop("text_hash")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_layout(read_table(spark, folder, "documents")).drop("token_ids")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives, make them seekable, and return metadata for each record read via the index."""
    monolithic_path = make_scratch_path(spark, "archives")
    seekable_path = make_scratch_path(spark, "indexed-archives")
    warc.write_archives(read_table(spark, folder, "pages"), monolithic_path)
    warc.normalize_archives(spark, monolithic_path, seekable_path)
    is_response = col("record_type") == "response"
    declared_digest = substring_index("payload_digest", ":", -1)
    return warc.fetch_records(
        warc.read_index(spark, seekable_path), seekable_path
    ).select(
        warc.parse_page_id("record_id").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(col("declared_bytes"))
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag."""
    return score_toxicity(
        read_table(spark, folder, "documents"), severity_model(spark, folder)
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    groups = find_exact_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest", "text_hash"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but a 20% holdout set."""
    docs = read_table(spark, folder, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    model = fit_language_model(docs.filter(~is_held_out))
    predictions = identify_languages(docs, model).withColumnRenamed(
        "language", "lang_pred"
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and matching benchmark items."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write token ids to a token store, read them back, and return each document's metadata and checksum."""
    docs = read_table(spark, folder, "documents")
    store_path = make_scratch_path(spark, "token-store")
    write_token_store(
        docs, store_path, tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return (
        read_token_store(spark, store_path)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )


def severity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Fit the toxicity severity model on the labelled documents in ``folder``."""
    return fit_severity_model(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "labels"),
        "toxic",
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents for training and return each piece's position, token ids and checksum."""
    pieces = pack_documents(
        docs, tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )
