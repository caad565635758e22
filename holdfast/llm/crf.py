"""A linear-chain conditional random field: forward-backward inference and training."""

from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import Sparse, sizes_to_offsets, parent_indices

_CHUNK_LENGTH = 256
_CONVERGENCE_TOLERANCE = 1e-13


def _forward_pass(
    emissions: np.ndarray, is_start: np.ndarray, potentials: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position, given the transition ``potentials``.

    Arrays are indexed by step, label and chunk. All chunks run in parallel from an initial guess,
    then rerun from the previous chunk's final message until the initial messages converge to the
    exact result. The chain mixes quickly, so two iterations are nearly always enough.
    """
    messages = np.empty_like(emissions)
    initial = np.ones(emissions.shape[1:])
    while True:
        belief = initial
        for step, emission in enumerate(emissions):
            messages[step] = np.where(is_start[step], 1.0, belief)
            belief = messages[step] * emission
            belief = potentials.T @ (belief / belief.sum(axis=0))
        if np.allclose(
            belief[:, :-1], initial[:, 1:], rtol=_CONVERGENCE_TOLERANCE, atol=0
        ):
            return messages
        initial[:, 1:] = belief[:, :-1]


def forward_backward(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected transition counts.

    ``emissions`` holds the exponentiated scores of concatenated sequences, as positions by labels.
    ``is_start`` marks the first position of each sequence, and ``transitions`` are log weights.
    """
    length, n_labels = emissions.shape
    steps = min(_CHUNK_LENGTH, int(length**0.5) + 1)
    padding = steps - length % steps

    def to_chunks(array: np.ndarray) -> np.ndarray:
        padded = np.concatenate(
            [array, np.ones((padding, array.shape[1]), array.dtype)]
        )
        return padded.reshape(-1, steps, array.shape[1]).transpose(1, 2, 0).copy()

    potentials = np.exp(transitions - transitions.max())
    emissions = to_chunks(emissions)
    is_end = to_chunks(np.append(is_start, True)[1:, None])
    is_start = to_chunks(is_start[:, None])
    forward = _forward_pass(emissions, is_start, potentials)
    forward *= emissions
    reverse = np.s_[::-1, :, ::-1]
    backward = _forward_pass(emissions[reverse], is_end[reverse], potentials.T)[reverse]
    marginals = forward * backward
    normalizers = marginals.sum(axis=1, keepdims=True)
    marginals /= normalizers

    weighted_backward = backward * emissions
    weighted_backward /= weighted_backward.sum(axis=1, keepdims=True)
    forward *= ~is_end / normalizers
    pair_sums = (forward[:-1] @ weighted_backward[1:].transpose(0, 2, 1)).sum(axis=0)
    pair_sums += forward[-1, :, :-1] @ weighted_backward[0, :, 1:].T
    return (
        marginals.transpose(2, 0, 1).reshape(-1, n_labels)[:length],
        pair_sums * potentials,
    )


def _row_sums(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    return np.column_stack([np.bincount(rows, column, n_rows) for column in values.T])


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with feature-by-label weights and label-to-label transition weights.

    Positions are given as row indices into a ``features`` matrix, so each distinct word's features
    are extracted and summed only once. Every row must have at least one feature.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, columns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return exponentiated label scores for the CSR rows in ``columns`` and ``offsets``."""
        scores = np.add.reduceat(
            self.weights.take(columns, axis=0), offsets[:-1], dtype=float
        )
        return np.exp(scores - scores.max(axis=1, keepdims=True))

    def marginals(
        self, features: Sparse, rows: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        emissions = self.evidence(features.columns, features.bounds).take(rows, axis=0)
        return forward_backward(emissions, is_start, self.transitions)[0]

    @classmethod
    def fit(
        cls,
        features: Sparse,
        rows: np.ndarray,
        labels: np.ndarray,
        is_start: np.ndarray,
        n_labels: int,
        batch_size: int = 4096,
        learning_rate: float = 0.1,
    ) -> "ChainCrf":
        """Maximise the conditional likelihood with one pass of AdaGrad over the given positions."""
        crf = cls(np.zeros((features.width, n_labels), np.float32), np.eye(n_labels))
        weight_accum = np.ones_like(crf.weights)
        transition_accum = np.ones_like(crf.transitions)
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            unique_rows, inverse = np.unique(rows[batch], return_inverse=True)
            entries, sizes = features.entries(unique_rows)
            emissions = crf.evidence(
                features.columns[entries], sizes_to_offsets(sizes)
            )[inverse]
            marginals, expected_counts = forward_backward(
                emissions, is_start[batch], crf.transitions
            )

            one_hot = np.eye(n_labels)[labels[batch]]
            residuals = _row_sums(inverse, one_hot - marginals, len(unique_rows))
            active, feature_idx = np.unique(
                features.columns[entries], return_inverse=True
            )
            gradient = _row_sums(
                feature_idx, residuals[parent_indices(sizes)], len(active)
            )
            weight_accum[active] += gradient**2
            crf.weights[active] += (
                learning_rate * gradient / np.sqrt(weight_accum[active])
            )

            gradient = (
                one_hot[:-1].T @ (one_hot[1:] * ~is_start[batch][1:, None])
                - expected_counts
            )
            transition_accum += gradient**2
            crf.transitions[:] += (
                5 * learning_rate * gradient / np.sqrt(transition_accum)
            )
        return crf
