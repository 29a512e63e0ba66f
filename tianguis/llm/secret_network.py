"""A small character-level CNN in NumPy (based on Zhang, Zhao and LeCun, 2015).

The input is a window of a candidate secret plus its left and right context. Characters pass through
an embedding, a convolution and a ReLU. Features are pooled separately over each region of the
input, and one hidden layer maps them to the log-odds that the candidate is a secret.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

BEFORE, VALUE, AFTER = 32, 48, 12
EMBEDDING, WIDTH, FILTERS, HIDDEN = 12, 5, 32, 32
BATCH, LEARNING_RATE = 64, 0.01

_WINDOW_LENGTH = BEFORE + VALUE + AFTER
_VALUE_SLICE = slice(BEFORE, BEFORE + VALUE)
# Far left context, near left context, candidate prefix, whole candidate and right context.
_POOLING_SLICES = (
    slice(0, BEFORE - 12),
    slice(BEFORE - 12, BEFORE),
    slice(BEFORE, BEFORE + 6),
    _VALUE_SLICE,
    slice(BEFORE + VALUE, _WINDOW_LENGTH),
)
_ASCII = [chr(code) for code in range(128)]
# One-hot encode each character's lowercase form and its class (one of four). Padding is all zeros.
_ONE_HOT = np.zeros((128, 132), np.float32)
_ONE_HOT[np.arange(128), [ord(char.lower()) for char in _ASCII]] = 1
_ONE_HOT[:, 128:] = [
    [c.isdigit(), c.isupper(), c.islower(), not c.isalnum()] for c in _ASCII
]
_ONE_HOT[0] = 0

Weights = dict[str, np.ndarray]


class Finding(NamedTuple):
    """A candidate secret and its surrounding text."""

    before: str
    value: str
    after: str


def extract_windows(findings: Iterable[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return encoded windows that fully cover each candidate, and the window count per finding."""
    windows, counts = [], []
    for before, value, after in findings:
        last_start = max(len(value) - VALUE, 0)
        starts = [*range(0, last_start, VALUE), last_start]
        left, right = before[-BEFORE:].rjust(BEFORE, "\0"), after[:AFTER].ljust(
            AFTER, "\0"
        )
        windows += [
            left + value[start : start + VALUE].ljust(VALUE, "\0") + right
            for start in starts
        ]
        counts.append(len(starts))
    codes = np.frombuffer("".join(windows).encode("ascii", "replace"), np.uint8)
    return codes.reshape(-1, _WINDOW_LENGTH), np.array(counts, int)


def predict_log_odds(weights: Weights, findings: Iterable[Finding]) -> np.ndarray:
    """Return the predicted log-odds for each finding, averaged over its windows."""
    windows, counts = extract_windows(findings)
    logits = np.zeros(len(windows))
    for start in range(0, len(windows), 4 * BATCH):
        batch = slice(start, start + 4 * BATCH)
        logits[batch] = _forward(weights, windows[batch])["verdict"]
    return np.add.reduceat(logits, np.cumsum(counts) - counts) / counts


def fit(findings: list[Finding], labels: np.ndarray, epochs: int, seed: int) -> Weights:
    """Minimise cross-entropy with Adam (Kingma and Ba, 2015), decaying the learning rate to zero.

    The convolution and hidden layer matrices use orthogonalised updates (Muon; Jordan et al.,
    2024), so rare patterns are learnt about as fast as common ones.
    """
    rng = np.random.default_rng(seed)
    weights = initialise_weights(rng)
    windows, counts = extract_windows(findings)
    labels = np.repeat(labels, counts).astype(np.float32)
    first_moments, second_moments = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    shuffled_indices = np.concatenate(
        [rng.permutation(len(windows)) for _ in range(epochs)]
    )
    for step, start in enumerate(range(0, len(shuffled_indices), BATCH), 1):
        batch = shuffled_indices[start : start + BATCH]
        step_size = (
            LEARNING_RATE
            * (1 - start / len(shuffled_indices))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, windows[batch], labels[batch]
        ).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            if name in ("filters", "hidden"):
                weights[name] -= step_size * _orthogonalise_update(first_moments[name])
            else:
                weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
    return weights


def initialise_weights(rng: np.random.Generator) -> Weights:
    def he_normal(n_in: int, *n_out: int) -> np.ndarray:
        return rng.normal(0, (2 / n_in) ** 0.5, (n_in, *n_out)).astype(np.float32)

    return {
        "embedding": rng.normal(0, 0.3, (_ONE_HOT.shape[1], EMBEDDING)).astype(
            np.float32
        ),
        "filters": he_normal(WIDTH * EMBEDDING, FILTERS),
        "filter_bias": np.zeros(FILTERS, np.float32),
        "hidden": he_normal((len(_POOLING_SLICES) + 1) * FILTERS, HIDDEN),
        "hidden_bias": np.zeros(HIDDEN, np.float32),
        "output": he_normal(HIDDEN) / 4,
        "output_bias": np.zeros(1, np.float32),
    }


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Return the gradients of the mean cross-entropy loss with respect to the weights."""
    activations = _forward(weights, windows)
    batch_size = len(windows)
    d_logits = (sigmoid(activations["verdict"]) - labels) / batch_size
    d_hidden = np.outer(d_logits, weights["output"]) * (activations["hidden"] > 0)
    *d_max_pools, d_mean_pool = np.split(
        d_hidden @ weights["hidden"].T, len(_POOLING_SLICES) + 1, axis=1
    )

    features = activations["features"]
    d_features = np.zeros_like(features)
    d_features[:, _VALUE_SLICE] = d_mean_pool[:, None] / VALUE
    for region, d_max_pool in zip(_POOLING_SLICES, d_max_pools):
        max_indices = features[:, region].argmax(axis=1) + region.start
        d_features[
            np.arange(batch_size)[:, None], max_indices, np.arange(FILTERS)
        ] += d_max_pool
    d_features = (d_features * (features > 0)).reshape(-1, FILTERS)

    d_padded = np.zeros(
        (batch_size, _WINDOW_LENGTH + WIDTH - 1, EMBEDDING), features.dtype
    )
    for shift, filters in enumerate(np.split(weights["filters"], WIDTH)):
        d_padded[:, shift : shift + _WINDOW_LENGTH] += (d_features @ filters.T).reshape(
            batch_size, _WINDOW_LENGTH, -1
        )
    d_embedded = d_padded[:, WIDTH // 2 : WIDTH // 2 + _WINDOW_LENGTH].reshape(
        -1, EMBEDDING
    )
    d_char_embeddings = [
        np.bincount(windows.ravel(), column, 128) for column in d_embedded.T
    ]
    return {
        "embedding": _ONE_HOT.T
        @ np.column_stack(d_char_embeddings).astype(features.dtype),
        "filters": activations["patches"].T @ d_features,
        "filter_bias": d_features.sum(axis=0),
        "hidden": activations["pooled"].T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": activations["hidden"].T @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _orthogonalise_update(update: np.ndarray) -> np.ndarray:
    """Equalise the update's singular values and rescale it to the size of a typical Adam update."""
    u, _, vt = np.linalg.svd(update, full_matrices=False)
    return 0.2 * max(update.shape) ** 0.5 * (u @ vt)


def _forward(weights: Weights, windows: np.ndarray) -> dict[str, np.ndarray]:
    padded = np.pad(windows, ((0, 0), (WIDTH // 2, WIDTH // 2)))
    char_ngrams = np.lib.stride_tricks.sliding_window_view(padded, WIDTH, axis=1)
    embedding = _ONE_HOT @ weights["embedding"]
    patches = embedding.take(char_ngrams, axis=0).reshape(-1, WIDTH * EMBEDDING)
    features = np.maximum(patches @ weights["filters"] + weights["filter_bias"], 0)
    features = features.reshape(len(windows), _WINDOW_LENGTH, FILTERS)
    max_pools = [features[:, region].max(axis=1) for region in _POOLING_SLICES]
    pooled = np.hstack([*max_pools, features[:, _VALUE_SLICE].mean(axis=1)])
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    logits = hidden @ weights["output"] + weights["output_bias"]
    return dict(
        patches=patches, features=features, pooled=pooled, hidden=hidden, verdict=logits
    )
