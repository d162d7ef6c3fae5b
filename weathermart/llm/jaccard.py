"""Overlap, size and prefix filter bounds for a Jaccard threshold, in exact integer arithmetic."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np

Sizes = TypeVar("Sizes", int, np.ndarray)


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets match when ``100 * intersection >= percent * union``."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    def overlap(self, size: Sizes, other_size: Sizes) -> Sizes:
        """Return the minimum intersection size required for sets of these sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def smallest_partner(self, size: Sizes) -> Sizes:
        """Return the minimum size of a matching set."""
        return -(-self.percent * size // 100)

    def largest_partner(self, size: Sizes, position: Sizes = 0) -> Sizes:
        """Return the maximum size of a matching set, given the first common element is at ``position`` in this set."""
        return (size - position) * (100 + self.percent) // self.percent - size

    def prefix(self, size: Sizes) -> Sizes:
        """Return the prefix filter length. Under a common sort order, the prefixes of matching sets must overlap."""
        return size - self.smallest_partner(size) + 1
