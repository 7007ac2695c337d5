"""Compact, random-access storage for a corpus's token ids.

A store is a folder of ``.dac`` files in ascending ``doc_id`` order, with a Parquet ``manifest`` that records each
file's start offset in the corpus. A file has these sections, each little-endian and padded to a multiple of 8 bytes:

- the magic bytes ``TOKENDAC``, then the document, distinct token id and level counts, as 64-bit integers;
- each level's chunk width and chunk count, as 64-bit integers;
- the 64-bit document ids, then their null mask (one byte each, 1 for null), then the 64-bit token count of each;
- the dictionary of distinct 32-bit token ids, most frequent first: a token is stored as its dictionary index;
- each level's chunks, continuation bitmap and rank directory (see ``addressable_codes``).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, spark_partition_id

from homeward.errors import InputError
from homeward.llm import addressable_codes, files
from homeward.llm.addressable_codes import WORDS_PER_RANK_BLOCK, Level
from homeward.llm.ragged import RaggedArray
from homeward.llm.survivors import text_hash
from homeward.llm.tokenization import BroadcastTokenizer
from homeward.llm.workers import Text, chunks, to_utf8
from homeward.operators.ordering import with_running_totals
from homeward.operators.sizing import materialize_with_size
from homeward.runtime import get_shuffle_partitions
from homeward.tasks import Batches, map_batches

CHUNK_WIDTHS = (8, 2, 2, 4)
TOKENS_PER_FILE = 2**23

_MAGIC_BYTES = b"TOKENDAC"
_OUTPUT_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TokenFile:
    """The encoded documents of a single ``.dac`` file."""

    doc_ids: pa.Array
    lengths: np.ndarray
    symbols: np.ndarray
    levels: list[Level]

    @classmethod
    def encode(
        cls, doc_ids: pa.Array, tokens: RaggedArray, widths: Sequence[int]
    ) -> Self:
        distinct, counts = np.unique(tokens.values, return_counts=True)
        symbols = distinct[np.argsort(-counts, kind="stable")]
        symbol_indices = np.zeros(int(distinct[-1]) + 1, np.uint32)
        symbol_indices[symbols] = np.arange(len(symbols))
        return cls(
            doc_ids,
            tokens.lengths,
            symbols,
            addressable_codes.encode(symbol_indices[tokens.values], widths),
        )

    @classmethod
    def read(cls, path: str) -> Self:
        """Read a file's sections as array views, without decoding the tokens."""
        with files.open_file(path) as source:
            if source.read(len(_MAGIC_BYTES)) != _MAGIC_BYTES:
                raise InputError(f"not a token file: {path}")

            def read_array(dtype: str, count: int) -> np.ndarray:
                padded_size = 8 * ceil(count * np.dtype(dtype).itemsize / 8)
                if source.tell() + padded_size > source.size():
                    raise InputError(f"the token file is cut off: {path}")
                return np.frombuffer(source.read_buffer(padded_size), dtype, count)

            def read_level(width: int, count: int) -> Level:
                blocks = ceil(count / (64 * WORDS_PER_RANK_BLOCK))
                packed = read_array("u1", ceil(count * width / 8))
                return Level(
                    width,
                    count,
                    packed,
                    read_array("<u8", blocks * WORDS_PER_RANK_BLOCK),
                    read_array("<u4", blocks),
                )

            num_docs, num_symbols, num_levels = read_array("<i8", 3).tolist()
            shapes = read_array("<i8", 2 * num_levels).reshape(-1, 2).tolist()
            doc_ids = pa.array(
                read_array("<i8", num_docs), mask=read_array("?", num_docs)
            )
            return cls(
                doc_ids,
                read_array("<i8", num_docs),
                read_array("<u4", num_symbols),
                [read_level(*shape) for shape in shapes],
            )

    def write(self, path: str) -> None:
        sections = [
            np.array([len(self.doc_ids), len(self.symbols), len(self.levels)], "<i8"),
            np.array([(level.width, level.count) for level in self.levels], "<i8"),
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.lengths.astype("<i8"),
            self.symbols.astype("<u4"),
            *(
                array
                for level in self.levels
                for array in (level.chunks, level.bitmap, level.ranks)
            ),
        ]
        with files.create(path) as sink:
            sink.write(_MAGIC_BYTES)
            for array in sections:
                sink.write(array.tobytes() + bytes(-array.nbytes % 8))

    def tokens(self) -> RaggedArray:
        return RaggedArray.from_lengths(
            self.symbols[addressable_codes.decode_all(self.levels)], self.lengths
        )

    def tokens_at(self, offsets: np.ndarray) -> np.ndarray:
        return self.symbols[addressable_codes.decode_at(self.levels, offsets)]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    text: Text = "text",
    chunk_widths: Sequence[int] = CHUNK_WIDTHS,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize the documents, append ``eos_id`` to each, and write them to a new folder in ascending ``doc_id`` order.

    The texts are shuffled once and tokenized once. Files roll over after the chunk of documents that reaches
    ``tokens_per_file``, so no document is split. A null or empty text is stored as just ``eos_id``. Null ids sort
    first. Rows with the same id are all stored, ordered by the signed XXH64 of their text, and are spread across
    partitions if there are many. Other columns are ignored regardless of name, and empty input writes an empty store.
    """
    if not chunk_widths or not set(chunk_widths) <= {1, 2, 4, 8}:
        raise InputError("chunk widths must be 1, 2, 4 or 8 bits")
    spark = docs.sparkSession
    tokenizer, folder = BroadcastTokenizer.load(
        spark, tokenizer_file
    ), files.new_folder(spark, folder)

    def write(batches: Batches) -> Iterator[dict]:
        encoded = tokenizer.encode_documents(batches, eos_id)
        for file_index, (doc_ids, tokens) in enumerate(
            _batch_by_token_count(encoded, tokens_per_file)
        ):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.dac"
            )
            TokenFile.encode(doc_ids, tokens, chunk_widths).write(
                f"{folder}/{file_name}"
            )
            yield {
                "file": [file_name],
                "n_documents": [len(tokens)],
                "n_tokens": [len(tokens.values)],
            }

    file_stats = map_batches(
        _range_partition_by_id(docs, text),
        write,
        "file string, n_documents long, n_tokens long",
    )
    manifest = with_running_totals(file_stats, ["file"], ["n_tokens"])
    manifest.selectExpr(
        *file_stats.columns, "running_n_tokens - n_tokens AS start"
    ).write.parquet(f"{folder}/manifest")
    files.write_success_marker(spark, folder)


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, corpus ``start`` offset, ``n_tokens`` and ``token_ids`` (32-bit integers)."""
    folder = files.resolve_completed_folder(spark, folder)

    def read(batches: Batches) -> Iterator[dict]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            token_file = TokenFile.read(f"{folder}/{entry['file']}")
            tokens = token_file.tokens()
            starts = entry["start"] + tokens.offsets[:-1]
            ids = tokens.to_binary().cast(pa.binary())
            columns = {
                "doc_id": token_file.doc_ids,
                "start": starts,
                "n_tokens": token_file.lengths,
                "token_ids": ids,
            }
            for rows in chunks(ids, _OUTPUT_BATCH_BYTES):
                yield {name: values[rows] for name, values in columns.items()}

    manifest = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    return map_batches(
        manifest, read, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def look_up_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each distinct corpus ``position``. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    folder = files.resolve_completed_folder(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    bin_size = manifest.agg(F.ceil(avg("n_tokens"))).first()[0] or 1
    file_bins = expr(
        f"explode(sequence(start div {bin_size}, (start + n_tokens - 1) div {bin_size})) AS region"
    )
    file_offsets = (
        positions.selectExpr(
            "CAST(position AS BIGINT)", f"position div {bin_size} AS region"
        )
        .distinct()
        .join(
            materialize_with_size(manifest.select("*", file_bins)).join_side("*"),
            "region",
        )
        .filter("position BETWEEN start AND start + n_tokens - 1")
        .selectExpr("file", "position", "position - start AS place")
    )

    def look_up(batches: Batches) -> Iterator[dict]:
        file_cache: dict[str, TokenFile] = {}
        for batch in batches:
            for name in batch["file"].unique().to_pylist():
                if name not in file_cache:
                    file_cache = {name: TokenFile.read(f"{folder}/{name}")}
                rows = batch.filter(pc.equal(batch["file"], name))
                yield {
                    "position": rows["position"],
                    "token_id": file_cache[name].tokens_at(rows["place"].to_numpy()),
                }

    by_file = file_offsets.repartition("file").sortWithinPartitions("position")
    return map_batches(by_file, look_up, "position long, token_id long")


def _range_partition_by_id(docs: DataFrame, text: Text) -> DataFrame:
    """Ranges of ``doc_id`` and ``text``. A range may end within one id, or even among copies of one row."""
    keys = ["doc_id", "text_hash", "origin"]
    keyed = docs.select(
        "doc_id", text_hash(text), spark_partition_id(), to_utf8(text)
    ).toDF(*keys, "text")
    partitioned = keyed.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), *keys
    )
    return partitioned.sortWithinPartitions(*keys).select("doc_id", "text")


def _batch_by_token_count(
    encoded: Iterator[tuple[pa.Array, RaggedArray]], tokens_per_file: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    doc_ids, tokens = [], []

    def flush() -> tuple[pa.Array, RaggedArray]:
        batch = pa.concat_arrays(doc_ids), RaggedArray.concatenate(tokens)
        doc_ids.clear()
        tokens.clear()
        return batch

    for chunk_doc_ids, chunk_tokens in encoded:
        doc_ids.append(chunk_doc_ids)
        tokens.append(chunk_tokens)
        if sum(len(chunk.values) for chunk in tokens) >= tokens_per_file:
            yield flush()
    if tokens:
        yield flush()
