"""A character-level CNN that scores a text span together with its surrounding context.

Each character embedding is summed with a region embedding: before, inside or after the span. One
convolution with ReLU is followed by max and mean pooling per region, and a linear layer outputs
the logit. Long spans are split into windows and take the maximum window score.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import sizes_to_offsets, parent_indices
from holdfast.llm.logistic import sigmoid

BEFORE, WINDOW, AFTER = 24, 40, 16

_REGIONS = [
    slice(a, b)
    for a, b in sliding_window_view(sizes_to_offsets([BEFORE, WINDOW, AFTER]), 2)
]
_REGION_BY_POSITION = parent_indices([BEFORE, WINDOW, AFTER])
# ASCII plus one out-of-vocabulary id for all other characters.
_VOCAB_SIZE = 129
_DIMENSIONS, _KERNEL, _FILTERS = 16, 5, 32
_WINDOW_BATCH_SIZE = 512


def encode(samples: Sequence[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Encode (before, span, after) triples as character id windows, with each triple's count."""
    windows, counts = [], []
    for before, span, after in samples:
        starts = [*range(0, len(span) - WINDOW, WINDOW), max(len(span) - WINDOW, 0)]
        before, after = before[-BEFORE:].rjust(BEFORE, "\0"), after[:AFTER].ljust(
            AFTER, "\0"
        )
        windows += [
            before + span[i : i + WINDOW].ljust(WINDOW, "\0") + after for i in starts
        ]
        counts.append(len(starts))
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32)
    char_ids = np.minimum(code_points, _VOCAB_SIZE - 1).astype(np.uint8)
    return char_ids.reshape(-1, len(_REGION_BY_POSITION)), np.array(counts, int)


@dataclass(frozen=True)
class CharNetwork:
    """The weights of the character-level CNN, with methods for training and inference."""

    embedding: np.ndarray
    region_marks: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, dtype: type = np.float32
    ) -> "CharNetwork":
        """Create a network with randomly initialized weights."""
        shapes_and_scales = [
            ((_VOCAB_SIZE, _DIMENSIONS), 0.3),
            ((len(_REGIONS), _DIMENSIONS), 0.1),
            ((_DIMENSIONS * _KERNEL, _FILTERS), (_DIMENSIONS * _KERNEL) ** -0.5),
            (_FILTERS, 0.0),
            (2 * len(_REGIONS) * _FILTERS, 0.05),
            (1, 0.0),
        ]
        return cls(
            *[
                rng.normal(0, scale, shape).astype(dtype)
                for shape, scale in shapes_and_scales
            ]
        )

    @classmethod
    def fit(
        cls,
        samples: Sequence[tuple[str, str, str]],
        labels: np.ndarray,
        steps: int,
        seed: int,
        batch_size: int = 64,
        learning_rate: float = 0.005,
    ) -> "CharNetwork":
        """Train with Adam on class-balanced mini-batches."""
        rng = np.random.default_rng(seed)
        network, (char_ids, counts) = cls.untrained(rng), encode(samples)
        targets = np.repeat(labels, counts).astype(np.float32)
        rows_by_class = [np.flatnonzero(targets == label) for label in (0, 1)]
        moments = [[0.0, 0.0] for _ in vars(network)]
        for step in range(1, steps + 1):
            batch = np.concatenate(
                [rng.choice(rows, batch_size // 2) for rows in rows_by_class]
            )
            grads = network.gradients(char_ids[batch], targets[batch])
            for weights, grad, moment in zip(vars(network).values(), grads, moments):
                moment[:] = (
                    0.9 * moment[0] + 0.1 * grad,
                    0.999 * moment[1] + 0.001 * grad**2,
                )
                m_hat = moment[0] / (1 - 0.9**step)
                v_hat = moment[1] / (1 - 0.999**step)
                weights -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
        return network

    def logits(self, samples: Sequence[tuple[str, str, str]]) -> np.ndarray:
        """Return the logit for each (before, span, after) triple."""
        if not samples:
            return np.zeros(0)
        char_ids, counts = encode(samples)
        batches = np.split(
            char_ids, range(_WINDOW_BATCH_SIZE, len(char_ids), _WINDOW_BATCH_SIZE)
        )
        window_logits = np.concatenate([self.forward(batch)[-1] for batch in batches])
        return np.maximum.reduceat(window_logits, sizes_to_offsets(counts)[:-1]).astype(
            float
        )

    def forward(self, char_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run a forward pass; return the input patches, activations, pooled features and logits."""
        embedded = self.embedding[char_ids] + self.region_marks[_REGION_BY_POSITION]
        padded = np.pad(embedded, [(0, 0), (_KERNEL // 2, _KERNEL // 2), (0, 0)])
        patches = sliding_window_view(padded, _KERNEL, axis=1).swapaxes(2, 3)
        patches = patches.reshape(-1, _KERNEL * _DIMENSIONS)
        hidden = np.maximum(patches @ self.filters + self.filter_bias, 0)
        hidden = hidden.reshape(*char_ids.shape, _FILTERS)
        pool_outputs = [
            pool(hidden[:, region], axis=1)
            for region in _REGIONS
            for pool in (np.max, np.mean)
        ]
        pooled = np.hstack(pool_outputs)
        return patches, hidden, pooled, pooled @ self.output + self.output_bias

    def gradients(self, char_ids: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss for each weight array, in field order."""
        patches, hidden, pooled, logits = self.forward(char_ids)
        d_logits = (sigmoid(logits) - targets) / len(targets)
        d_pooled = np.outer(d_logits, self.output).reshape(
            len(d_logits), len(_REGIONS), 2, 1, _FILTERS
        )
        d_hidden = np.zeros_like(hidden)
        for i, region in enumerate(_REGIONS):
            segment = hidden[:, region]
            is_max = np.arange(segment.shape[1])[:, None] == segment.argmax(
                axis=1, keepdims=True
            )
            d_max = d_pooled[:, i, 0]
            d_mean = d_pooled[:, i, 1]
            d_hidden[:, region] = is_max * d_max + d_mean / segment.shape[1]
        d_hidden = (d_hidden * (hidden > 0)).reshape(-1, _FILTERS)

        seq_len = char_ids.shape[1]
        d_patches = (d_hidden @ self.filters.T).reshape(
            *char_ids.shape, _KERNEL, _DIMENSIONS
        )
        d_padded = np.zeros(
            (len(char_ids), seq_len + _KERNEL - 1, _DIMENSIONS), hidden.dtype
        )
        for shift in range(_KERNEL):
            d_padded[:, shift : shift + seq_len] += d_patches[:, :, shift]
        d_embedded = d_padded[:, _KERNEL // 2 : _KERNEL // 2 + seq_len]
        one_hot = np.eye(_VOCAB_SIZE, dtype=hidden.dtype)[char_ids.ravel()]
        return [
            one_hot.T @ d_embedded.reshape(-1, _DIMENSIONS),
            np.stack([d_embedded[:, region].sum(axis=(0, 1)) for region in _REGIONS]),
            patches.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ pooled,
            d_logits.sum(keepdims=True),
        ]
