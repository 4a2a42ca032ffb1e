"""A linear-chain conditional random field over hashed features (Lafferty et al., ICML 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np

from rookwatch.llm.batches import concat_ranges

# (source, target) indices that pair tokens with their neighbours in one direction.
_Link = tuple[slice | np.ndarray, slice | np.ndarray]
_CONVERGENCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class SequenceBatch:
    """A batch of concatenated token sequences. Tokens of the same type share their features.

    Attributes:
        lengths: Number of tokens in each sequence; must be positive.
        kinds: Zero-based type ID of each token.
        features, owners: Feature indices and the token type each one belongs to.
    """

    lengths: np.ndarray
    kinds: np.ndarray
    features: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF parameterised by `weights[label, feature]` and `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def infer(self, batch: SequenceBatch, stretch: int = 128) -> "Posterior":
        """Run forward-backward on full sequences. The chunk length `stretch` only affects speed."""
        scores = np.array(
            [np.bincount(batch.owners, w[batch.features]) for w in self.weights]
        )
        return Posterior(
            batch, np.exp(scores - scores.max(axis=0)), self.transitions, stretch
        )


class Posterior:
    """Posterior label distribution for a batch, computed from `potentials[label, token type]`.

    Sequences are split into chunks of at most `stretch` tokens and processed together in
    time-major order: the first token of every chunk, then the second, and so on. Messages
    propagate across chunk boundaries.
    """

    def __init__(
        self,
        batch: SequenceBatch,
        potentials: np.ndarray,
        transitions: np.ndarray,
        stretch: int,
    ) -> None:
        positions = concat_ranges(np.zeros_like(batch.lengths), batch.lengths)
        chunk_starts = np.flatnonzero(positions % stretch == 0)
        order, links = _pack_sequences(np.diff(chunk_starts, append=len(positions)))
        self._columns = np.empty_like(order)
        self._columns[order] = np.arange(len(order))
        continuation_starts = chunk_starts[positions[chunk_starts] > 0]
        boundary_link = (
            self._columns[continuation_starts - 1],
            self._columns[continuation_starts],
        )

        self._links = [boundary_link, *links]
        self._moves = np.exp(transitions)
        self._potentials = potentials.take(batch.kinds[order], axis=1)
        backward_links = [
            (target, source) for source, target in (boundary_link, *reversed(links))
        ]
        self._forward = _pass_messages(self._potentials, self._moves.T, self._links)
        self._backward = _pass_messages(self._potentials, self._moves, backward_links)

    def marginals(self) -> np.ndarray:
        """Return the marginal probabilities, indexed by `[label, token]`."""
        beliefs = self._forward * self._potentials * self._backward
        beliefs /= beliefs.sum(axis=0)
        return beliefs.take(self._columns, axis=1)

    def transition_counts(self) -> np.ndarray:
        """Return the expected transition counts, indexed by `[label, next label]`."""
        counts = np.zeros_like(self._moves)
        for source, target in self._links:
            left = self._forward[:, source] * self._potentials[:, source]
            right = self._backward[:, target] * self._potentials[:, target]
            counts += left / (left * (self._moves @ right)).sum(axis=0) @ right.T
        return counts * self._moves


def fit_crf(
    batches: Sequence[tuple[SequenceBatch, np.ndarray]],
    n_labels: int,
    n_features: int,
    min_steps: int = 100,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.02,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood with mini-batch AdaGrad."""
    model = LinearChainCRF(
        np.zeros((n_labels, n_features)), np.zeros((n_labels, n_labels))
    )
    params = model.weights, model.transitions
    accumulators = [np.ones_like(param) for param in params]
    for step in range(max(min_steps, len(batches))):
        gradients = _compute_gradients(model, *batches[step % len(batches)])
        for param, gradient, accumulator in zip(params, gradients, accumulators):
            gradient -= l2_penalty * param
            accumulator += gradient**2
            param += learning_rate * gradient / np.sqrt(accumulator)
    return model


def _compute_gradients(
    model: LinearChainCRF, batch: SequenceBatch, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the weight and transition gradients as observed minus expected counts."""
    posterior = model.infer(batch)
    marginals = posterior.marginals()
    expected = posterior.transition_counts()
    n_labels, n_features = model.weights.shape
    residuals = [
        np.bincount(batch.kinds, (labels == n) - marginals[n]) for n in range(n_labels)
    ]
    weight_grads = [
        np.bincount(batch.features, row[batch.owners], n_features) for row in residuals
    ]
    transition_ids = np.delete(
        labels[:-1] * n_labels + labels[1:], np.cumsum(batch.lengths)[:-1] - 1
    )
    observed = np.bincount(transition_ids, minlength=n_labels**2).reshape(
        n_labels, n_labels
    )
    return [np.array(weight_grads), observed - expected]


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[_Link]]:
    """Return the time-major token order, longest chunk first, and the links between time steps."""
    starts = (np.cumsum(lengths) - lengths)[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    order = np.concatenate(
        [starts[:size] + step for step, size in enumerate(batch_sizes)]
    )
    steps = [
        slice(*bounds) for bounds in pairwise([0, *np.cumsum(batch_sizes).tolist()])
    ]
    return order, [
        (slice(a.start, a.start + b.stop - b.start), b) for a, b in pairwise(steps)
    ]


def _pass_messages(
    potentials: np.ndarray, transitions: np.ndarray, links: Sequence[_Link]
) -> np.ndarray:
    """Compute each token's incoming message in one direction. `links[0]` crosses chunk boundaries.

    Each chunk is first processed independently. Messages then propagate across chunk boundaries
    until convergence, which rarely takes more than a few dozen tokens.
    """
    messages = np.full_like(potentials, 1 / len(transitions))
    for step, (source, target) in enumerate(cycle([*links[1:], links[0]]), 1):
        message = transitions @ (messages[:, source] * potentials[:, source])
        message /= message.sum(axis=0)
        if (
            step >= len(links)
            and not (
                np.abs(message - messages[:, target]) > _CONVERGENCE_TOLERANCE
            ).any()
        ):
            return messages
        messages[:, target] = message
