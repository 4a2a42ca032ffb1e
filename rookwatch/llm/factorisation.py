"""A factorisation machine for binary classification (Rendle, ICDM 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """CSR-style rows of `features` and `values`, with row offsets in `starts`. No row is empty."""

    starts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def total(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-entry `terms` within each row, along the last axis."""
        return np.add.reduceat(terms, self.starts, axis=-1)


@dataclass(frozen=True)
class FactorisationMachine:
    """A linear model plus pairwise interactions, weighted by dot products of latent factors."""

    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Compute the log-odds of each row in time linear in its number of features.

        Pairwise interactions are computed as `(square of the sum - sum of the squares) / 2`.
        """
        scaled_factors = self.factors.take(rows.features, axis=1) * rows.values
        interactions = (
            rows.total(scaled_factors) ** 2 - rows.total(scaled_factors**2)
        ).sum(axis=0) / 2
        return rows.total(self.weights[rows.features] * rows.values) + interactions

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return (1 + np.tanh(self.margins(rows) / 2)) / 2

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the logistic loss gradients with respect to the weights and the factors."""
        row_lengths = np.diff(rows.starts, append=len(rows.features))
        errors = np.repeat(self.probabilities(rows) - labels, row_lengths) * rows.values
        scaled_factors = self.factors.take(rows.features, axis=1) * rows.values
        leave_one_out_sums = (
            np.repeat(rows.total(scaled_factors), row_lengths, axis=1) - scaled_factors
        )
        terms = [errors, *(errors * leave_one_out_sums)]
        grads = np.array(
            [np.bincount(rows.features, term, len(self.weights)) for term in terms]
        )
        return [grads[0], grads[1:]]


def fit_factorisation_machine(
    batches: Sequence[tuple[SparseRows, np.ndarray]],
    n_features: int,
    rank: int,
    min_steps: int = 240,
    learning_rate: float = 0.15,
    l2_penalties: tuple[float, float] = (0.05, 1.0),
) -> FactorisationMachine:
    """Minimise logistic loss with mini-batch AdaGrad. Empty `batches` yield an all-zero model.

    `l2_penalties` are the regularisation strengths for the weights and the factors, respectively.
    """
    init_std = 0.01 if batches else 0.0
    factors = np.random.default_rng(0).normal(0, init_std, (rank, n_features))
    model = FactorisationMachine(np.zeros(n_features), factors)
    params = model.weights, model.factors
    accumulators = [np.ones_like(param) for param in params]
    for step in range(max(min_steps, len(batches)) if batches else 0):
        gradients = model.gradients(*batches[step % len(batches)])
        for param, gradient, accumulator, l2_penalty in zip(
            params, gradients, accumulators, l2_penalties
        ):
            gradient += l2_penalty * param
            accumulator += gradient**2
            param -= learning_rate * gradient / np.sqrt(accumulator)
    return model
