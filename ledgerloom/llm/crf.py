"""A linear-chain conditional random field (CRF) with binary labels, vectorized across sequences.

Sequences are concatenated: the inputs are one feature row per element and the length of each sequence.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.batches import lengths_to_offsets

# Sequences up to this length are batched by time step. Longer ones use a recursive prefix scan instead.
LONG_CHAIN = 256

_MAX_STEPS, _TOLERANCE = 200, 1e-6


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission score ``features @ weights`` for label 1 and score ``transitions[a, b]`` for a followed by b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of label 1."""
        return forward_backward(features @ self.weights, self.transitions, lengths)[0]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the marginals of label 1, the expected transition counts, and the summed log partition function."""
    log_normalizers = np.logaddexp(0, emissions)
    potentials = np.exp(
        np.column_stack([-log_normalizers, emissions - log_normalizers])
    )
    transition_potentials = np.exp(transitions)
    forward = _forward_pass(potentials, transition_potentials, lengths)
    backward = _forward_pass(potentials[::-1], transition_potentials.T, lengths[::-1])[
        ::-1
    ]
    starts = lengths_to_offsets(lengths)[:-1]
    prev_forward = np.roll(forward, 1, axis=0)
    prev_forward[starts] = 0
    incoming_messages = prev_forward @ transition_potentials
    incoming_messages[starts] = 1
    scaled_backward = backward / _row_sums(incoming_messages * backward)
    marginals = np.clip(incoming_messages[:, 1] * scaled_backward[:, 1], 0, 1)
    return (
        marginals,
        prev_forward.T @ scaled_backward * transition_potentials,
        log_normalizers.sum() + np.log(_row_sums(incoming_messages * potentials)).sum(),
    )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    l2_penalty: float = 0.03,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the log-likelihood minus ``l2_penalty`` times half the squared parameter norm."""
    non_start_indices = np.setdiff1d(
        np.arange(len(labels)), lengths_to_offsets(lengths)
    )
    observed = np.concatenate(
        [
            labels @ features,
            np.bincount(
                2 * labels[non_start_indices - 1] + labels[non_start_indices],
                minlength=4,
            ),
        ]
    )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = _unpack_parameters(params)
        marginals, transition_counts, log_partition = forward_backward(
            features @ model.weights, model.transitions, lengths
        )
        expected = np.concatenate([marginals @ features, transition_counts.ravel()])
        value = log_partition - observed @ params + l2_penalty / 2 * params @ params
        return value, expected - observed + l2_penalty * params

    return _unpack_parameters(_minimize_bfgs(loss, np.zeros(features.shape[1] + 4)))


def _unpack_parameters(params: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))


def _row_sums(weights: np.ndarray) -> np.ndarray:
    return weights[:, :1] + weights[:, 1:]


def _forward_pass(
    potentials: np.ndarray, transition_potentials: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each element's label probabilities, conditioned on its sequence up to that element."""
    beliefs = potentials.copy()
    starts = lengths_to_offsets(lengths)[:-1]
    is_long = lengths > LONG_CHAIN
    for indices in _indices_by_time_step(starts[~is_long], lengths[~is_long]):
        unnormalized = (
            beliefs.take(indices - 1, axis=0)
            @ transition_potentials
            * beliefs.take(indices, axis=0)
        )
        beliefs[indices] = unnormalized / _row_sums(unnormalized)
    for start, length in zip(starts[is_long], lengths[is_long]):
        tail = slice(start + 1, start + length)
        beliefs[tail] = _propagate_beliefs(
            beliefs[start], transition_potentials * potentials[tail, None, :]
        )
    return beliefs


def _propagate_beliefs(
    initial_belief: np.ndarray, step_matrices: np.ndarray
) -> np.ndarray:
    """Return the belief after each of ``step_matrices``, recursing on pairwise products to get every second belief."""
    beliefs = np.tile(initial_belief, (len(step_matrices) + 1, 1))
    if len(step_matrices) > 1:
        pair_products = step_matrices[:-1:2] @ step_matrices[1::2]
        beliefs[2::2] = _propagate_beliefs(
            initial_belief,
            pair_products / pair_products.sum(axis=(1, 2), keepdims=True),
        )
    unnormalized = np.einsum("na,nab->nb", beliefs[:-1:2], step_matrices[::2])
    beliefs[1::2] = unnormalized / _row_sums(unnormalized)
    return beliefs[1:]


def _indices_by_time_step(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Group the element indices of all sequences by time step, starting from each sequence's second element."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = starts[longest_first]
    steps = np.arange(1, lengths.max(initial=0))
    return [
        starts[:num_active] + step
        for step, num_active in zip(
            steps, np.searchsorted(-lengths[longest_first], -steps)
        )
    ]


def _minimize_bfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex ``loss``, which returns its value and gradient, using BFGS with backtracking line search."""
    value, gradient = loss(params)
    identity = inverse_hessian = np.eye(len(params))
    for _ in range(_MAX_STEPS):
        step = -inverse_hessian @ gradient
        if -gradient @ step <= _TOLERANCE * max(value, 1):
            break
        step /= max(1, np.abs(step).max() / 4)
        while (trial_result := loss(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 4
        gradient_delta = trial_result[1] - gradient
        if gradient_delta @ step <= 0:
            break
        projection = identity - np.outer(step, gradient_delta) / (gradient_delta @ step)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (gradient_delta @ step)
        params, (value, gradient) = params + step, trial_result
    return params
