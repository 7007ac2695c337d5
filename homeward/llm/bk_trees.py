"""Burkhard-Keller trees over 64-bit fingerprints. Build and search are vectorized across trees, level by level."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from homeward.llm.ragged import lengths_to_offsets, concat_ranges

BITS = 64

# Entry d is the bitmask that selects a node's edges at distances 1 through d.
_DISTANCE_MASKS = np.array([2**distance - 1 for distance in range(BITS + 1)], np.uint64)


@dataclass(frozen=True)
class BKForest:
    """An array-backed forest of BK-trees.

    Node ``i`` stores ``fingerprints[i]`` and has a child at Hamming distance d if bit d - 1 of its edge mask is set.
    ``children`` lists the child nodes sorted by parent, then by distance.
    """

    fingerprints: np.ndarray
    edge_masks: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, roots: np.ndarray) -> Self:
        """Build a forest by inserting ``fingerprints[i]`` into the tree rooted at index ``roots[i]``.

        Fingerprints must be unique within each tree.
        """
        nodes = np.arange(len(fingerprints))
        parents = roots.copy()
        distances = np.zeros(len(nodes), np.int64)
        non_roots = pending = nodes[nodes != roots]
        while len(pending):
            distances[pending] = np.bitwise_count(
                fingerprints[pending] ^ fingerprints[parents[pending]]
            )
            edge_keys = parents[pending] * (BITS + 1) + distances[pending]
            _, first_indices, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edge_children = pending[first_indices][edge_indices]
            must_descend = edge_children != pending
            pending = pending[must_descend]
            parents[pending] = edge_children[must_descend]

        masks = np.zeros(len(nodes), np.uint64)
        np.bitwise_or.at(
            masks,
            parents[non_roots],
            _DISTANCE_MASKS[distances[non_roots] - 1] + np.uint64(1),
        )
        return cls(
            fingerprints,
            masks,
            non_roots[np.lexsort((distances[non_roots], parents[non_roots]))],
        )

    @classmethod
    def from_bytes(
        cls, fingerprints: bytes, edge_masks: bytes, children: bytes
    ) -> Self:
        return cls(
            np.frombuffer(fingerprints, "<u8"),
            np.frombuffer(edge_masks, "<u8"),
            np.frombuffer(children, "<i8"),
        )

    def search(
        self, probes: np.ndarray, roots: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe indices, node indices) for all matches within Hamming distance ``radius`` in each probe's tree.

        By the triangle inequality, a probe at distance d from a node can only match in subtrees whose edge distance
        is between d - radius and d + radius, so all other subtrees are pruned.
        """
        child_offsets = lengths_to_offsets(np.bitwise_count(self.edge_masks))
        probe_indices = np.arange(len(probes))
        nodes = roots
        matches = [(probe_indices[:0], nodes[:0])]
        while len(nodes):
            distances = np.bitwise_count(
                probes[probe_indices] ^ self.fingerprints[nodes]
            ).astype(np.int64)
            matches.append(
                (probe_indices[distances <= radius], nodes[distances <= radius])
            )
            masks = self.edge_masks[nodes]
            skip_counts = np.bitwise_count(
                masks & _DISTANCE_MASKS[np.maximum(distances - radius - 1, 0)]
            )
            visit_counts = (
                np.bitwise_count(
                    masks & _DISTANCE_MASKS[np.minimum(distances + radius, BITS)]
                )
                - skip_counts
            )
            probe_indices = np.repeat(probe_indices, visit_counts)
            nodes = self.children[
                concat_ranges(child_offsets[nodes] + skip_counts, visit_counts)
            ]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))
