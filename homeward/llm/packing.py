"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Each piece is assigned a sequence and offset on arrival and is never reassigned. Each partition can therefore be
tokenized and packed as a stream, with bounded state and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from homeward.errors import InputError
from homeward.llm.ragged import RaggedArray, concat_ranges
from homeward.llm.tokenization import BroadcastTokenizer
from homeward.llm.workers import Text, to_utf8
from homeward.tasks import Batches, map_batches

SEQUENCE_LENGTH = 4096
OPEN_BINS = 512

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, token_ids binary"
# Pieces are packed in windows sorted by descending length, so short pieces fill the gaps left by long ones.
_PIECES_PER_OPEN_BIN = 4


class OpenBins:
    """A best-fit packer with up to ``max_open_bins`` open bins. Bit f of a bitset is set if a bin has f free slots."""

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._free_sizes = 0
        self._bins_by_free_size: dict[int, list[int]] = defaultdict(list)
        self._open = self._made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting open bin, or a new bin if none fits, and return the bin id and offset.

        If a new bin would exceed the open bin limit, the fullest bin is closed first.
        """
        if fitting_sizes := self._free_sizes >> length:
            free_size = length + _lowest_set_bit(fitting_sizes)
            bin_id = self._take(free_size)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit(self._free_sizes))
            free_size, bin_id = self._capacity, self._made
            self._made += 1
        if free_size > length:
            self._bins_by_free_size[free_size - length].append(bin_id)
            self._free_sizes |= 1 << (free_size - length)
            self._open += 1
        return bin_id, self._capacity - free_size

    def _take(self, free_size: int) -> int:
        bins = self._bins_by_free_size[free_size]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_size
        self._open -= 1
        return bins.pop(0)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    text: Text = "text",
    sequence_length: int = SEQUENCE_LENGTH,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    ``end_id`` is appended to every document, so a null or empty text is one token long. Only documents longer than
    a sequence are split, into full-length pieces and a remainder. The columns are ``doc_id``, zero-based ``piece``,
    ``start`` within the document, ``length``, ``sequence_id``, ``offset`` within the sequence, and ``token_ids`` as
    little-endian unsigned 32-bit integers. Null ids and duplicate rows are packed normally; empty input returns
    no rows. Each partition is sorted by ``doc_id`` to break ties and make task retries deterministic.
    """
    if sequence_length < 1 or open_bins < 1:
        raise InputError(
            "packing needs a sequence length and a number of open bins of at least 1"
        )
    tokenizer = BroadcastTokenizer.load(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Batches) -> Iterator[dict]:
        bins = OpenBins(sequence_length, open_bins)
        base_sequence_id = TaskContext.get().partitionId() << 32
        for doc_ids, tokens in tokenizer.encode_documents(batches, end_id):
            piece_counts = -(-tokens.lengths // sequence_length)
            doc_indices = np.repeat(np.arange(len(tokens)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                tokens.lengths[doc_indices] - piece_indices * sequence_length,
                sequence_length,
            )
            order = np.lexsort(
                (
                    -lengths,
                    np.arange(len(lengths)) // (_PIECES_PER_OPEN_BIN * open_bins),
                )
            )
            assignments = np.empty((len(lengths), 2), np.int64)
            assignments[order] = [
                bins.place(length) for length in lengths[order].tolist()
            ]
            yield {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices,
                "start": piece_indices * sequence_length,
                "length": lengths,
                "sequence_id": base_sequence_id + assignments[:, 0],
                "offset": assignments[:, 1],
                "token_ids": RaggedArray.from_lengths(
                    tokens.values, lengths
                ).to_binary(),
            }

    sorted_docs = docs.select(
        "doc_id", to_utf8(text).alias("text")
    ).sortWithinPartitions("doc_id", "text")
    return map_batches(sorted_docs, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids``, with the ``doc_ids`` and ``lengths`` of its pieces for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
