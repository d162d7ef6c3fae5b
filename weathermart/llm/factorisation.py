"""A second-order factorisation machine on sparse rows (Rendle, "Factorization Machines", 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from weathermart.llm.arrays import lengths_to_offsets, concat_ranges


class SparseRows(NamedTuple):
    """Sparse rows stored contiguously. Each row has at least one feature and no duplicate features."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        entries = concat_ranges(
            lengths_to_offsets(self.lengths)[indices], self.lengths[indices]
        )
        return SparseRows(
            self.features[entries], self.values[entries], self.lengths[indices]
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-entry ``terms`` within each row."""
        return np.add.reduceat(terms, lengths_to_offsets(self.lengths)[:-1])


@dataclass(frozen=True)
class FactorisationMachine:
    """Model with a weight and a latent vector per feature. Pairwise interactions are dot products of those vectors."""

    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Sum each row's linear terms and pairwise interactions, in time linear in its number of features."""
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return _sigmoid(self.logits(rows).astype(np.float64))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # The sum over all pairs equals (square of the sum - sum of the squares) / 2.
        scaled = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        totals = rows.sums(scaled)
        interactions = (
            np.einsum("ij,ij->i", totals, totals)
            - rows.sums(np.einsum("ij,ij->i", scaled, scaled))
        ) / 2
        return (
            rows.sums(self.weights[rows.features] * rows.values) + interactions,
            scaled,
            totals,
        )

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        *,
        rank: int = 4,
        steps: int = 500,
        batch_size: int = 128,
        learning_rate: float = 0.03,
        l2_penalty: float = 2e-3,
    ) -> FactorisationMachine:
        """Minimise L2-regularised logistic loss with Adam. Deterministic for the same rows in the same order."""
        rng = np.random.default_rng(0)
        parameters = rng.normal(0, 0.01, (n_features, 1 + rank)).astype(np.float32)
        model = cls(parameters[:, 0], parameters[:, 1:])
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(labels), size=batch_size)
            batch = rows.take(batch_indices)
            logits, scaled, totals = model._forward(batch)
            errors = ((_sigmoid(logits) - labels[batch_indices]) / batch_size).repeat(
                batch.lengths
            ) * batch.values
            entry_gradients = [
                errors,
                *(totals.repeat(batch.lengths, axis=0) - scaled).T * errors,
            ]
            gradient = l2_penalty * parameters
            for column, entry_gradient in enumerate(entry_gradients):
                gradient[:, column] += np.bincount(
                    batch.features, entry_gradient, n_features
                )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            parameters -= learning_rate * (1 - step / steps) * direction
        return cls(model.weights.copy(), model.factors.copy())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
