"""A second-order factorization machine for sparse rows (Rendle, 2010).

The logit of a row ``x`` is ``bias + sum_i w[i] x[i] + sum_(i<j) <v[i], v[j]> x[i] x[j]``.
Interaction weights are dot products of latent factors, so they can be learned even for features
that rarely co-occur. The interaction term is computed in linear time as half of
``|sum_i v[i] x[i]|^2 - sum_i |v[i] x[i]|^2``.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from panelcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format: feature indices, values and row offsets."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices, in that order."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )

    def keep(self, mask: np.ndarray) -> "SparseRows":
        """Filter entries by a boolean mask, preserving the number of rows."""
        entries = np.flatnonzero(mask)
        offsets = np.searchsorted(entries, self.offsets)
        return SparseRows(self.features[entries], self.values[entries], offsets)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, which holds one vector per stored entry, within each sparse row."""
        is_nonempty = np.diff(self.offsets) > 0
        sums = np.zeros((len(is_nonempty), terms.shape[1]), terms.dtype)
        sums[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return sums


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for AdaGrad on the logistic loss.

    Training runs for ``epochs`` passes, or more if needed to reach ``min_steps``. Each step drops
    a ``dropout`` fraction of the entries, so the model learns to predict from a subset of features.
    """

    factors: int = 8
    epochs: int = 4
    min_steps: int = 150
    batch_rows: int = 64
    rate: float = 4.0
    factor_rate: float = 0.1
    bias_rate: float = 1.0
    dropout: float = 0.15
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier. Each ``table`` row holds a feature's linear weight, then its factors."""

    bias: float
    table: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        lr_scales: np.ndarray,
        training: TrainingSettings,
    ) -> "FactorizationMachine":
        """Fit to 0/1 labels. ``lr_scales`` scales the learning rate of each linear weight."""
        rng = np.random.default_rng(training.seed)
        weights = rng.normal(0, 0.01, (len(lr_scales), 1 + training.factors)).astype(
            np.float32
        )
        weights[:, 0] = 0
        learning_rates = np.full_like(weights, training.factor_rate)
        learning_rates[:, 0] = training.rate * lr_scales
        bias = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        bias_grad_sq_sum = 1.0
        grad_sq_sum = np.full_like(weights, 1e-2)

        num_batches = -(-len(labels) // training.batch_rows)
        for _ in range(max(training.epochs, -(-training.min_steps // num_batches))):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), num_batches
            ):
                batch = rows.take(batch_indices)
                batch = batch.keep(rng.random(len(batch.features)) >= training.dropout)
                logits, terms, sums = cls(bias, weights)._forward(batch)
                errors = (_sigmoid(logits) - labels[batch_indices]).astype(np.float32)
                row_indices = offsets_to_row_indices(batch.offsets)
                entry_grads = sums[row_indices] - terms
                entry_grads[:, 0] = 1
                entry_grads *= (errors[row_indices] * batch.values)[:, None]
                active, inverse = np.unique(batch.features, return_inverse=True)
                gradient = np.stack(
                    [np.bincount(inverse, col) for col in entry_grads.T], axis=1
                )
                grad_sq_sum[active] += gradient**2
                weights[active] -= (
                    learning_rates[active] * gradient / np.sqrt(grad_sq_sum[active])
                )
                bias_grad_sq_sum += errors.sum() ** 2
                bias -= training.bias_rate * errors.sum() / np.sqrt(bias_grad_sq_sum)
        return cls(float(bias), weights)

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return _sigmoid(self._forward(rows)[0].astype(np.float64))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.table.take(rows.features, axis=0) * rows.values[:, None]
        sums = rows.sums(terms)
        sum_of_squares = rows.sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])[:, None]
        )[:, 0]
        interactions = (
            np.einsum("ij,ij->i", sums[:, 1:], sums[:, 1:]) - sum_of_squares
        ) / 2
        return self.bias + sums[:, 0] + interactions, terms, sums


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
