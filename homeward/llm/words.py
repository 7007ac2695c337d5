"""Vectorized tokenization and word hashing for batches of texts. Case and punctuation are ignored."""

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import regex

from homeward.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from homeward.llm.workers import CHUNK_BYTES, decode_utf8

WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def extract_words(text: bytes) -> list[str]:
    """Tokenize a text into lowercase runs of letters and digits."""
    return WORD_PATTERN.findall(text.decode(errors="replace").lower())


def word_hashes(texts: list[bytes]) -> RaggedArray:
    """Return a 64-bit hash per word of each text, in order, using the same tokenization as ``extract_words``."""
    batches, segment_offsets = segment_texts(texts)
    return RaggedArray.concatenate(list(map(_word_hashes, batches))).join_rows(
        segment_offsets
    )


def segment_texts(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray]:
    """Split very long texts at spaces to keep per-character arrays small.

    Returns batches of segments and an offsets array: the index of each text's first segment, then the total count.
    """
    batches, segment_counts = [[]], []
    for text in texts:
        first, *rest = _iter_segments(text)
        batches[-1].append(first)
        batches += ([segment] for segment in rest)
        segment_counts.append(1 + len(rest))
    return batches, lengths_to_offsets(segment_counts)


def code_points(texts: list[bytes]) -> RaggedArray:
    """Return the code points of each text, lowercased and padded with a space on both sides."""
    padded = [f" {text.lower()} " for text in decode_utf8(texts)]
    return RaggedArray.from_lengths(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"),
        list(map(len, padded)),
    )


@cache
def character_class_table(pattern: regex.Pattern) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for the pattern's character class."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    table = np.zeros(len(all_code_points), bool)
    for match in pattern.finditer(
        all_code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        table[match.start() : match.end()] = True
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


class HashIndex:
    """Batch hash lookup in a sorted array. A prefilter on the low bits rejects most misses before the binary search."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._hashes = sorted_hashes
        self._low_bits = 2 ** (32 * len(sorted_hashes)).bit_length() - 1
        self._may_be_present = np.zeros(self._low_bits + 1, bool)
        self._may_be_present[sorted_hashes.view(np.int64) & self._low_bits] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of positions in ``hashes`` and positions in the sorted array."""
        candidates = np.flatnonzero(
            self._may_be_present[hashes.view(np.int64) & self._low_bits]
        )
        match_starts = np.searchsorted(self._hashes, hashes[candidates], "left")
        match_counts = (
            np.searchsorted(self._hashes, hashes[candidates], "right") - match_starts
        )
        return np.repeat(candidates, match_counts), concat_ranges(
            match_starts, match_counts
        )


def _iter_segments(text: bytes) -> Iterator[bytes]:
    start = 0
    while (end := text.find(b" ", start + CHUNK_BYTES)) > 0:
        yield text[start:end]
        start = end
    yield text[start:]


def _word_hashes(texts: list[bytes]) -> RaggedArray:
    chars = code_points(texts)
    is_word_char = character_class_table(WORD_PATTERN)[chars.values]
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    position_char_keys = concat_ranges(0, lengths).view(np.uint64)
    position_char_keys <<= 21
    position_char_keys |= chars.values[is_word_char]
    hashes = RaggedArray.from_lengths(mix64(position_char_keys), lengths).reduce()
    return RaggedArray(hashes, np.searchsorted(starts, chars.offsets))
