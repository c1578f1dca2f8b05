"""Linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorised across sequences."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from aislewise.llm.arrays import lengths_to_offsets, concat_ranges

STEP_SIZE = 0.3
PENALTY = 1.0


class Features(NamedTuple):
    """Sparse feature matrix for ``kinds`` distinct tokens: token ``tokens[i]`` has feature ``features[i]``."""

    kinds: int
    tokens: np.ndarray
    features: np.ndarray


class TrainingSequences(NamedTuple):
    """A flattened batch of sequences of the given ``lengths``, with each token's id and ground-truth label."""

    features: Features
    tokens: np.ndarray
    labels: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """CRF with emission weights ``weights[label, feature]`` and transition scores ``transitions[label, next]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, batches: Iterable[TrainingSequences], shape: tuple[int, int], share: float
    ) -> ChainCrf:
        """Maximise the L2-regularised conditional log-likelihood with AdaGrad, taking one step per batch.

        ``share`` is the fraction of the training set in each batch. A batch updates only its active features' weights.
        """
        weights = np.zeros(shape, np.float32)
        transitions = np.zeros((shape[0], shape[0]))
        adagrad_state = [
            (params, np.ones_like(params)) for params in (weights, transitions)
        ]
        for batch in batches:
            is_active = np.bincount(batch.features.features, minlength=shape[1]) > 0
            reindexed = batch.features._replace(
                features=(is_active.cumsum() - 1)[batch.features.features]
            )
            gradients = cls(weights[:, is_active], transitions).gradients(
                batch._replace(features=reindexed)
            )
            for (params, grad_sq_sums), gradient, columns in zip(
                adagrad_state, gradients, (is_active, slice(None))
            ):
                gradient -= share * PENALTY * params[:, columns]
                grad_sq_sums[:, columns] += gradient**2
                params[:, columns] += (
                    STEP_SIZE * gradient / np.sqrt(grad_sq_sums[:, columns])
                )
        return cls(weights, transitions)

    def gradients(self, batch: TrainingSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for weights and transitions: observed minus expected counts."""
        features, tokens, labels, lengths = batch
        emissions = self._evidence(features)[tokens]
        exp_transitions = np.exp(self.transitions)
        forward, backward = forward_backward(emissions, exp_transitions, lengths)
        errors = -_normalise_rows(forward * backward)
        errors[np.arange(len(labels)), labels] += 1
        token_errors = (
            np.bincount(tokens, error, features.kinds)[features.tokens]
            for error in errors.T
        )
        weight_grad = [
            np.bincount(features.features, error, self.weights.shape[1])
            for error in token_errors
        ]

        next_indices = np.flatnonzero(concat_ranges(0, lengths))
        left_msgs = forward[next_indices - 1]
        right_msgs = (emissions * backward)[next_indices]
        transition_grad = -exp_transitions * (
            (
                left_msgs
                / np.sum(
                    left_msgs @ exp_transitions * right_msgs, axis=1, keepdims=True
                )
            ).T
            @ right_msgs
        )
        np.add.at(transition_grad, (labels[next_indices - 1], labels[next_indices]), 1)
        return np.array(weight_grad), transition_grad

    def marginals(
        self, features: Features, tokens: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each token's marginal label probabilities, conditioned on its full sequence."""
        forward, backward = forward_backward(
            self._evidence(features)[tokens], np.exp(self.transitions), lengths
        )
        return _normalise_rows(forward * backward)

    def _evidence(self, features: Features) -> np.ndarray:
        scores = [
            np.bincount(features.tokens, row[features.features], features.kinds)
            for row in self.weights
        ]
        return np.ascontiguousarray(np.exp(scores - np.max(scores, axis=0)).T)


def forward_backward(
    emissions: np.ndarray, exp_transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward and backward messages for each token, up to a scaling factor.

    All sequences are processed together. Tokens are packed in time-major order, longest sequence first, so the
    sequences active at each step are a prefix of those active at the previous step.
    """
    steps = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    packed_emissions = np.empty_like(emissions)
    packed_emissions[packed_indices] = emissions
    forward = packed_emissions.copy()
    backward = np.ones_like(packed_emissions)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        prev_start, start, stop = step_offsets[step - 1 : step + 2].tolist()
        return slice(prev_start, prev_start + stop - start), slice(start, stop)

    transition_steps = range(1, len(step_offsets) - 1)
    for prev, curr in map(get_step_slices, transition_steps):
        forward[curr] = _normalise_rows(
            forward[prev] @ exp_transitions * packed_emissions[curr]
        )
    for prev, curr in map(get_step_slices, reversed(transition_steps)):
        backward[prev] = _normalise_rows(
            (backward[curr] * packed_emissions[curr]) @ exp_transitions.T
        )
    return forward[packed_indices], backward[packed_indices]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]
