"""A second-order factorisation machine for binary classification (Rendle 2010).

Each pairwise feature interaction is weighted by the inner product of the two factor vectors. The
sum over all pairs is half of "the square of the sum minus the sum of the squares", so the cost per
row is linear rather than quadratic in its number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.tasks import counts_to_offsets


@dataclass(frozen=True)
class SparseRows:
    """A CSR feature matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` and must not be empty."""

    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row. Its last axis must be aligned with ``values``."""
        return np.add.reduceat(terms, self.offsets[:-1], axis=-1)

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        counts = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = counts_to_offsets(counts)
        positions = np.repeat(
            self.offsets[row_indices] - offsets[:-1], counts
        ) + np.arange(offsets[-1])
        return SparseRows(self.slots[positions], self.values[positions], offsets)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for minimising log loss with an L2 penalty by Adam on seeded mini-batches."""

    rank: int = 8
    steps: int = 300
    batch_rows: int = 128
    learning_rate: float = 0.03
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one ``parameters`` column per feature slot: its linear weight, then factors."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        slots: int,
        config: TrainingConfig = TrainingConfig(),
    ) -> FactorisationMachine:
        """Fit the model to 0/1 labels. With no training data, it always predicts 0.5."""
        parameters = np.zeros((1 + config.rank, slots))
        if not len(labels):
            return cls(parameters)
        rng = np.random.default_rng(config.seed)
        parameters[1:] = rng.normal(scale=0.02, size=(config.rank, slots))
        model = cls(parameters)
        first_moment = 0.0
        second_moment = 0.0
        for step in range(1, config.steps + 1):
            batch = rng.integers(len(labels), size=config.batch_rows)
            gradient = model.gradient(rows.take(batch), labels[batch])
            gradient += config.penalty * parameters
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-3)
            )
            parameters -= (
                config.learning_rate * (1 - (step - 1) / config.steps) * update
            )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        weights, *factors = self.parameters
        logits = rows.sums(weights[rows.slots] * rows.values)
        for factor in factors:
            terms = factor[rows.slots] * rows.values
            logits += (rows.sums(terms) ** 2 - rows.sums(terms**2)) / 2
        return (1 + np.tanh(logits / 2)) / 2

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss, with the same shape as ``parameters``."""
        counts = np.diff(rows.offsets)
        linear_grads = (
            np.repeat(self.probabilities(rows) - labels, counts)
            * rows.values
            / len(labels)
        )
        terms = self.parameters[1:].take(rows.slots, axis=1) * rows.values
        other_term_sums = np.repeat(rows.sums(terms), counts, axis=1) - terms
        grads = [linear_grads, *(linear_grads * other_term_sums)]
        num_slots = self.parameters.shape[1]
        return np.array([np.bincount(rows.slots, grad, num_slots) for grad in grads])
