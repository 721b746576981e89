"""A linear-chain conditional random field with two labels, over named binary features."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

MAX_CHAIN_LENGTH = 64


@dataclass(frozen=True)
class Crf:
    """A fitted CRF. ``weights`` score label 1 relative to label 0; ``transitions[a][b]`` scores ``b`` after ``a``."""

    weights: dict[str, float]
    transitions: Sequence[Sequence[float]]

    def evidence(self, features: Iterable[str]) -> float:
        return sum(self.weights.get(name, 0.0) for name in features)

    def decode(self, emissions: Sequence[float]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to label 0."""
        if not emissions:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_0 + trans_00, score_1 + trans_10),
                max(score_0 + trans_01, score_1 + trans_11) + emission,
            )
        labels = [score_1 > score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    sequences: Iterable[tuple[Sequence[Sequence[str]], Sequence[bool]]],
    *,
    l2_penalty: float = 0.05,
    num_iterations: int = 150
) -> Crf:
    """Fit a CRF to (features per position, labels) sequences by maximizing the L2-regularized log-likelihood with Adam.

    Sequences are split into chains of at most ``MAX_CHAIN_LENGTH`` positions so they can be processed as one batch.
    """
    chains = [
        (
            features[start : start + MAX_CHAIN_LENGTH],
            labels[start : start + MAX_CHAIN_LENGTH],
        )
        for features, labels in sequences
        for start in range(0, len(labels), MAX_CHAIN_LENGTH)
    ]
    mask, targets = np.zeros((2, MAX_CHAIN_LENGTH, len(chains)), bool)
    vocabulary = {}
    row_indices = []
    feature_indices = []
    for chain_idx, (features, labels) in enumerate(chains):
        mask[: len(labels), chain_idx], targets[: len(labels), chain_idx] = True, labels
        for position, names in enumerate(features):
            row_indices += [position * len(chains) + chain_idx] * len(names)
            feature_indices += [
                vocabulary.setdefault(name, len(vocabulary)) for name in names
            ]
    row_indices = np.array(row_indices, int)
    feature_indices = np.array(feature_indices, int)
    observed_transitions = np.bincount(
        (2 * targets[:-1] + targets[1:])[mask[1:]], minlength=4
    )

    parameters, first_moment, second_moment = np.zeros((3, len(vocabulary) + 4))
    for iteration in range(num_iterations):
        emissions = np.bincount(
            row_indices, parameters[feature_indices], mask.size
        ).reshape(mask.shape)
        marginals, expected_transitions = compute_marginals(
            emissions, parameters[-4:].reshape(2, 2), mask
        )
        weight_gradient = np.bincount(
            feature_indices, (marginals - targets).ravel()[row_indices], len(vocabulary)
        )
        gradient = (
            np.concatenate(
                [weight_gradient, expected_transitions.ravel() - observed_transitions]
            )
            + l2_penalty * parameters
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters -= (
            0.2
            * (1 - iteration / num_iterations)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return Crf(
        dict(zip(vocabulary, parameters.tolist())),
        parameters[-4:].reshape(2, 2).tolist(),
    )


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return label 1 marginals and expected transition counts, using forward-backward over (position, chain) arrays."""
    likelihoods = np.stack(
        [np.ones(emissions.shape), np.exp(emissions.clip(-50, 50))], axis=-1
    )
    transition_potentials = np.exp(transitions)
    forward = np.empty_like(likelihoods)
    belief = 1.0
    for position, likelihood in enumerate(likelihoods):
        forward[position] = belief * likelihood
        forward[position] /= forward[position].sum(axis=-1, keepdims=True)
        belief = forward[position] @ transition_potentials

    marginals = forward.copy()
    expected_transitions = np.zeros((2, 2))
    for position in range(len(emissions) - 2, -1, -1):
        has_next = mask[position + 1]
        joint = forward[position, has_next, :, None] * transition_potentials
        joint *= marginals[position + 1, has_next, None, :] / joint.sum(
            axis=1, keepdims=True
        )
        marginals[position, has_next] = joint.sum(axis=2)
        expected_transitions += joint.sum(axis=0)
    return marginals[..., 1], expected_transitions
