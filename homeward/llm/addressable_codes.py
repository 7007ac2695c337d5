"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

See Brisaboa, Ladra and Navarro, "DACs: Bringing Direct Access to Variable-Length Codes" (2013). Level 0 stores the
low-order bits of every value, and a bitmap marks the values that continue on the next level. A continuation's position
is the number of preceding set bits, which a rank directory provides in constant time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

WORDS_PER_RANK_BLOCK = 8


@dataclass(frozen=True)
class Level:
    """One DAC level: ``width``-bit chunks, a continuation bitmap, and a rank directory sampled every 512 bits."""

    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        return (
            self.chunks[bit_offsets >> 3] >> (bit_offsets & 7) & (2**self.width - 1)
        ).astype(np.uint32)

    def continues_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        blocks, words = np.divmod(positions >> 6, WORDS_PER_RANK_BLOCK)
        popcounts = np.bitwise_count(
            self.bitmap.reshape(-1, WORDS_PER_RANK_BLOCK)[blocks]
        )
        prefix_counts = (
            popcounts * (np.arange(WORDS_PER_RANK_BLOCK) < words[:, None])
        ).sum(axis=1, dtype=np.int64)
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return (
            self.ranks[blocks]
            + prefix_counts
            + np.bitwise_count(self.bitmap[positions >> 6] & low_bits_mask)
        )


def encode(values: np.ndarray, widths: Sequence[int]) -> list[Level]:
    """Encode unsigned integers into as many levels as needed. Each width must divide 8, and the last one repeats."""
    levels = []
    for width in chain(widths, repeat(widths[-1])):
        if not len(values):
            return levels
        continues = values >= 2**width
        bitmap = _pad_to_multiple(
            np.packbits(continues, bitorder="little"), 8 * WORDS_PER_RANK_BLOCK
        ).view("<u8")
        popcounts = (
            np.bitwise_count(bitmap).reshape(-1, WORDS_PER_RANK_BLOCK).sum(axis=1)
        )
        chunks_per_byte = 8 // width
        unpacked = _pad_to_multiple(
            values.astype(np.uint8) & (2**width - 1), chunks_per_byte
        )
        chunks = np.bitwise_or.reduce(
            [unpacked[i::chunks_per_byte] << i * width for i in range(chunks_per_byte)]
        )
        levels.append(
            Level(
                width,
                len(values),
                chunks,
                bitmap,
                (np.cumsum(popcounts) - popcounts).astype("<u4"),
            )
        )
        values = values[continues] >> width


def decode_at(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode the values at ``positions``. Each value costs one chunk read and one rank query per level it spans."""
    level, *remaining_levels = levels
    values = level.chunks_at(positions)
    continues = level.continues_at(positions)
    if continues.any():
        values[continues] |= (
            decode_at(remaining_levels, level.rank(positions[continues])) << level.width
        )
    return values


def decode_all(levels: Sequence[Level]) -> np.ndarray:
    """Decode all values in order. A full scan needs no rank queries because continuations share that order."""
    level, *remaining_levels = levels
    slots = [
        level.chunks >> shift & (2**level.width - 1)
        for shift in range(0, 8, level.width)
    ]
    values = np.stack(slots, axis=1).ravel()[: level.count].astype(np.uint32)
    if remaining_levels:
        continuation_indices = np.flatnonzero(
            np.unpackbits(level.bitmap.view(np.uint8), bitorder="little").view(bool)
        )
        values[continuation_indices] |= decode_all(remaining_levels) << level.width
    return values


def _pad_to_multiple(array: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(array, (0, -len(array) % multiple))
