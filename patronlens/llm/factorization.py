"""A factorization machine for binary classification (Rendle, "Factorization Machines", 2010)."""

from typing import NamedTuple

import numpy as np

from patronlens.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

_BATCH_SIZE = 64
_LEARNING_RATE = 0.1
_PENALTY = 0.01
_INITIAL_SPREAD = 0.02


class SparseRows(NamedTuple):
    """A CSR feature matrix: feature indices (``slots``), ``values`` and row ``offsets``. Rows must be non-empty."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        offsets = lengths_to_offsets(lengths)
        positions = np.arange(offsets[-1]) + np.repeat(
            self.offsets[indices] - offsets[:-1], lengths
        )
        return self._make([self.slots[positions], self.values[positions], offsets])

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-feature ``terms`` within each row, along the last axis."""
        return np.add.reduceat(terms, self.offsets[:-1], axis=-1)


class FactorizationMachine(NamedTuple):
    """A linear weight and latent ``factors`` per feature. Pairwise interactions are dot products of the factors."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return _sigmoid(self.forward(rows)[0])

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's log-odds, the factors scaled by their feature values, and their per-row sums.

        The pairwise interaction term is half the difference between the squared sum and the sum of squares, so
        it takes time linear in the number of features.
        """
        scaled = self.factors.take(rows.slots, axis=1) * rows.values
        row_sums = rows.sums(scaled)
        interactions = (
            (row_sums**2).sum(axis=0) - rows.sums((scaled**2).sum(axis=0))
        ) / 2
        return (
            self.bias
            + rows.sums(self.weights[rows.slots] * rows.values)
            + interactions,
            scaled,
            row_sums,
        )


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, n_slots: int, rank: int, steps: int, seed: int
) -> FactorizationMachine:
    """Minimize L2-regularized logistic loss with mini-batch AdaGrad. With no training rows, the model predicts 0.5."""
    rng = np.random.default_rng(seed)
    # Row 0 holds the linear weights and the rest hold the factors. Features unseen in training stay at zero.
    params = np.zeros((1 + rank, n_slots))
    seen_slots = np.unique(rows.slots)
    params[1:, seen_slots] = rng.normal(0, _INITIAL_SPREAD, (rank, len(seen_slots)))
    bias = np.array(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    model = FactorizationMachine(bias, params[0], params[1:])
    grad_sq_sum = np.full_like(params, 0.01)
    bias_grad_sq_sum = 0.01
    for _ in range(steps if len(labels) else 0):
        indices = rng.integers(len(labels), size=_BATCH_SIZE)
        batch = rows.take(indices)
        log_odds, scaled, row_sums = model.forward(batch)
        errors, row_ids = (
            _sigmoid(log_odds) - labels[indices]
        ) / _BATCH_SIZE, offsets_to_segment_ids(batch.offsets)
        weight_grads = errors[row_ids] * batch.values
        slots, inverse = np.unique(batch.slots, return_inverse=True)
        gradient = np.stack(
            [
                np.bincount(inverse, terms)
                for terms in [
                    weight_grads,
                    *(weight_grads * (row_sums[:, row_ids] - scaled)),
                ]
            ]
        )
        gradient += _PENALTY * params[:, slots]
        grad_sq_sum[:, slots] += gradient**2
        params[:, slots] -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[:, slots])
        bias_grad_sq_sum += errors.sum() ** 2
        bias -= _LEARNING_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum)
    return model._make(array.astype(np.float32) for array in model)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
