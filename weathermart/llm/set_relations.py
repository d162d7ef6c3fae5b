"""Exact Jaccard similarity self-join within a single task, using set relations to avoid redundant computation.

Follows Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from weathermart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from weathermart.llm.jaccard import JaccardThreshold


class SetIndex:
    """Inverted index over sets sorted by a global element order. Leading elements unique to a set may be omitted.

    ``sizes`` gives the full set sizes. The posting list of each prefix element is split into one block per set size,
    and each block is sorted by the element's position in the set.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, threshold: JaccardThreshold
    ) -> None:
        self.sizes, self.threshold = sizes, threshold
        self.lengths = np.array([len(elements) for elements in sets])
        self.offsets = lengths_to_offsets(self.lengths)
        set_ids = parent_indices(self.lengths)
        flat_elements = np.concatenate(sets)

        element_order = flat_elements.argsort()
        self.holder_starts, self.holder_counts = find_runs(flat_elements[element_order])
        self.holders = set_ids[element_order]
        self.elements = np.empty(len(flat_elements), np.int64)
        self.elements[element_order] = parent_indices(self.holder_counts)

        positions = concat_ranges(sizes - self.lengths, self.lengths)
        in_prefix = positions < threshold.prefix(sizes)[set_ids]
        self.stride = int(sizes.max()) + 1
        blocks = self.elements[in_prefix] * self.stride + sizes[set_ids[in_prefix]]
        positions = positions[in_prefix]
        order = np.lexsort((positions, blocks))
        self.block_starts, block_lengths = find_runs(blocks[order])
        self.block_keys = blocks[order[self.block_starts]]
        self.entry_keys = parent_indices(block_lengths) * self.stride + positions[order]
        self.entry_sets = set_ids[in_prefix][order]

    def answers(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's id with the ids of all other sets that match it.

        A set probes the index only if no earlier probe matched it. Otherwise its matches are derived incrementally
        from that probe's overlap counts.
        """
        is_pending = np.ones(len(self.sizes), bool)
        for probe in range(len(self.sizes)):
            if not is_pending[probe]:
                continue
            is_pending[probe] = False
            matches = self._verified(probe, self.candidates(probe))
            yield probe, matches
            pending_matches = matches[is_pending[matches]]
            is_pending[pending_matches] = False
            if len(pending_matches):
                overlaps = self._holding(self._elements_of(probe))
                for set_id in pending_matches:
                    yield set_id, self._derived(set_id, probe, overlaps)

    def candidates(self, probe: int) -> np.ndarray:
        """Return the other sets that pass the prefix, length and positional filters, without reading pruned entries."""
        size = self.sizes[probe]
        threshold = self.threshold
        positions = np.arange(size - self.lengths[probe], threshold.prefix(size))
        base_keys = self._elements_of(probe)[: len(positions)] * self.stride
        max_sizes = threshold.largest_partner(size, positions).clip(max=self.stride - 1)
        first = self.block_keys.searchsorted(
            base_keys + threshold.smallest_partner(size)
        )
        blocks = concat_ranges(
            first,
            (self.block_keys.searchsorted(base_keys + max_sizes, "right") - first).clip(
                min=0
            ),
        )

        set_sizes = self.block_keys[blocks] % self.stride
        last_position = set_sizes - threshold.overlap(size, set_sizes)
        starts = self.block_starts[blocks]
        ends = self.entry_keys.searchsorted(
            blocks * self.stride + last_position, "right"
        )
        candidate_ids = np.unique(self.entry_sets[concat_ranges(starts, ends - starts)])
        return candidate_ids[candidate_ids != probe]

    def _verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(len(self.holder_starts), bool)
        in_probe[self._elements_of(probe)] = True
        lengths = self.lengths[candidates]
        is_shared = in_probe[
            self.elements[concat_ranges(self.offsets[candidates], lengths)]
        ]
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        return candidates[
            overlaps
            >= self.threshold.overlap(self.sizes[probe], self.sizes[candidates])
        ]

    def _derived(self, set_id: int, probe: int, overlaps: np.ndarray) -> np.ndarray:
        """Derive a set's matches by adjusting the probe's overlap counts for only the elements that differ."""
        target = self._elements_of(set_id)
        base = self._elements_of(probe)
        added = np.setdiff1d(target, base, assume_unique=True)
        removed = np.setdiff1d(base, target, assume_unique=True)
        overlaps = overlaps + self._holding(added) - self._holding(removed)
        overlaps[set_id] = 0
        return np.flatnonzero(
            overlaps >= self.threshold.overlap(self.sizes[set_id], self.sizes)
        )

    def _holding(self, elements: np.ndarray) -> np.ndarray:
        """Count how many of the given elements each set contains."""
        set_ids = self.holders[
            concat_ranges(self.holder_starts[elements], self.holder_counts[elements])
        ]
        return np.bincount(set_ids, minlength=len(self.sizes))

    def _elements_of(self, set_id: int) -> np.ndarray:
        return self.elements[self.offsets[set_id] : self.offsets[set_id + 1]]
