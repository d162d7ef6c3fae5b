"""Locality-sensitive hashing of unit vectors with the E8 lattice, the densest sphere packing in eight dimensions.

E8 consists of the integer points with an even sum, plus those points shifted by one half on every axis. Decoding
follows Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice Quantizers and Codes" (1982).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

_ROOT_CANDIDATES = np.array(
    [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
)
# The 240 offsets from a lattice point to its nearest neighbours.
ROOTS = _ROOT_CANDIDATES[
    ((_ROOT_CANDIDATES**2).sum(axis=1) == 2) & (_ROOT_CANDIDATES.sum(axis=1) % 2 == 0)
]

_WIDTH_PER_DISTANCE = 6.0
_RANDOM_COLLISIONS_PER_CELL = 16
_BLOCK_COUNTS = range(3, 7)
_TRIALS = 5000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each row."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    is_integer_nearest = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(is_integer_nearest[:, None], integer, half_integer)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round every coordinate. If the sum is odd, round the one with the largest rounding error the other way."""
    rounded = np.rint(points)
    max_error_index = np.arange(len(points)), np.abs(points - rounded).argmax(axis=1)
    rounded[max_error_index] += np.copysign(
        rounded.sum(axis=1) % 2, points[max_error_index] - rounded[max_error_index]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH. Each table randomly projects a vector to ``8 * blocks`` dimensions and decodes each block.

    A vector probes its primary cell and the ``probes`` nearest neighbouring cells.
    """

    tables: int
    blocks: int
    width: float
    probes: int = 4

    @classmethod
    def for_recall(cls, cosine: float, n_vectors: int, recall: float) -> LatticeHash:
        """Choose enough blocks to limit random collisions and enough tables to reach ``recall`` at the threshold.

        Gaussian projections of two unit vectors depend only on their cosine, so both rates are simulated without data.
        """
        width = _WIDTH_PER_DISTANCE * math.sqrt(2 - 2 * cosine)
        for n_blocks in _BLOCK_COUNTS:
            single_table = cls(1, n_blocks, width)
            if (
                cls(1, 1, width, probes=0).meeting_rate(0.0) ** n_blocks * n_vectors
                <= _RANDOM_COLLISIONS_PER_CELL
            ):
                break
        return cls(
            math.ceil(
                math.log1p(-recall) / math.log1p(-single_table.meeting_rate(cosine))
            ),
            n_blocks,
            width,
        )

    def meeting_rate(self, cosine: float) -> float:
        """Estimate the per-table collision probability of two vectors with this cosine similarity.

        Two vectors collide when either probes the other's primary cell.
        """
        rng = np.random.default_rng(0)
        shape = (_TRIALS, 8 * self.blocks)
        left = rng.normal(size=shape)
        offsets = rng.uniform(0, 2, shape)
        right = cosine * left + math.sqrt(1 - cosine**2) * rng.normal(size=shape)
        left_keys, right_keys = (
            self._visited(points / self.width + offsets) for points in (left, right)
        )
        return float(
            ((left_keys == right_keys[:, :1]) | (right_keys == left_keys[:, :1]))
            .any(axis=1)
            .mean()
        )

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return a row of cell keys per vector, primary cell first. Keys are not shared across tables or dimensions."""
        rng = np.random.default_rng([table, unit_vectors.shape[1]])
        projection = (
            rng.normal(size=(unit_vectors.shape[1], 8 * self.blocks)) / self.width
        )
        return self._visited(
            unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
        ) + rng.integers(1 << 63)

    def _visited(self, projected: np.ndarray) -> np.ndarray:
        # Keys are linear in the doubled coordinates, so each neighbour's key differs by a constant offset.
        multipliers = np.random.default_rng(0).integers(1 << 63, size=(self.blocks, 8))
        points = projected.reshape(-1, 8)
        centres = nearest_points(points)
        primary_keys = (2 * centres).astype(np.int64).reshape(
            projected.shape
        ) @ multipliers.ravel()
        key_offsets = (multipliers @ (2 * ROOTS.T).astype(np.int64)).ravel()
        scores = (
            (points - centres).astype(np.float32) @ ROOTS.T.astype(np.float32)
        ).reshape(len(primary_keys), -1)
        probe_keys = [primary_keys]
        for _ in range(self.probes):
            nearest = scores.argmax(axis=1)
            scores[np.arange(len(primary_keys)), nearest] = -np.inf
            probe_keys.append(primary_keys + key_offsets[nearest])
        return np.column_stack(probe_keys)
