"""An inverted index from hashes to their positions, small enough to load in every task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from caseload.llm import arrays

_SLOTS_PER_KEY_BITS = 4


class InvertedIndex(NamedTuple):
    """Sorted keys and their posting lists. The postings of ``keys[i]`` are ``places[offsets[i] : offsets[i + 1]]``."""

    keys: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    # Bitmap of the key prefixes present in the index. It rejects most hashes without a binary search.
    taken: np.ndarray
    shift: int

    @staticmethod
    def of(hashes: np.ndarray) -> InvertedIndex:
        """Build an index that maps each 64-bit hash to its positions in ``hashes``."""
        order = arrays.sort_order(hashes)
        starts, lengths = arrays.find_runs(hashes[order])
        prefix_bits = len(starts).bit_length() + _SLOTS_PER_KEY_BITS
        bitmap = np.zeros(2**prefix_bits, bool)
        bitmap[hashes >> 64 - prefix_bits] = True
        return InvertedIndex(
            hashes[order[starts]],
            arrays.lengths_to_offsets(lengths),
            order,
            bitmap,
            64 - prefix_bits,
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes found in the index, and their key IDs (indices into ``keys``)."""
        positions = np.flatnonzero(self.taken[(hashes >> self.shift).view(np.int64)])
        key_ids = np.minimum(
            np.searchsorted(self.keys, hashes[positions]), len(self.keys) - 1
        )
        is_match = self.keys[key_ids] == hashes[positions]
        return positions[is_match], key_ids[is_match]

    def counts(self, key_ids: np.ndarray) -> np.ndarray:
        """Return the posting list length for each of the given keys."""
        return self.offsets[key_ids + 1] - self.offsets[key_ids]

    def expand(self, key_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand the given keys into their postings, returning each posting's index into ``key_ids`` and position."""
        counts = self.counts(key_ids)
        return (
            arrays.get_segment_ids(counts),
            self.places[arrays.concat_ranges(self.offsets[key_ids], counts)],
        )
