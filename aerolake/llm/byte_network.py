"""A small convolutional network over bytes, in numpy.

A window of bytes goes through filters of several widths, each filter's largest
response over the window is kept, and a softmax over these gives the classes. Since
the input is one of 256 bytes at each place, a filter of width w is w tables of 256
weights, and applying it means looking up and adding.
"""

from __future__ import annotations

import numpy as np

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Windows worked on at once, so that the responses stay in the processor's cache.
BLOCK = 32

Model = dict[str, list[np.ndarray] | np.ndarray]


def _responses(tables: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Response of each filter of one width at each place: windows x places x filters."""
    places = windows.shape[1] - len(tables) + 1
    total = tables[0].take(windows[:, :places], axis=0)
    for k in range(1, len(tables)):
        total += tables[k].take(windows[:, k : k + places], axis=0)
    return total


def _softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(1, keepdims=True))
    return shifted / shifted.sum(1, keepdims=True)


def predict(model: Model, windows: np.ndarray) -> np.ndarray:
    """Chance of each class for each row of ``windows`` (bytes, ``WINDOW`` a row, zeros behind a short text)."""
    out = np.empty((len(windows), model["weights"].shape[1]), np.float32)
    for at in range(0, len(windows), BLOCK):
        block = windows[at : at + BLOCK]
        pooled = np.concatenate([_responses(t, block).max(1) for t in model["tables"]], axis=1)
        out[at : at + BLOCK] = _softmax(np.maximum(pooled, 0) @ model["weights"] + model["bias"])
    return out


def fit(windows: np.ndarray, classes: np.ndarray, count: int, epochs: int = 8, rate: float = 0.01, seed: int = 7) -> Model:
    """A network for ``count`` classes, fitted by gradient descent with running moments (Adam).

    Only the place of a filter's largest response has a gradient, so a step touches few
    weights. The same windows in the same order give the same network.
    """
    draw = np.random.default_rng(seed)
    tables = [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = draw.normal(0, 0.1, (FILTERS * len(WIDTHS), count)).astype(np.float32)
    bias = np.zeros(count, np.float32)
    values = [*tables, weights, bias]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(windows))
        for at in range(0, len(order), BLOCK):
            rows = order[at : at + BLOCK]
            block, wanted = windows[rows], classes[rows]
            each = np.arange(len(rows))
            tops, peaks = [], []
            for table in tables:
                response = _responses(table, block)
                peaks.append(response.argmax(1))
                tops.append(np.take_along_axis(response, peaks[-1][:, None, :], 1)[:, 0, :])
            pooled = np.concatenate(tops, axis=1)
            active = np.maximum(pooled, 0)
            error = _softmax(active @ weights + bias)
            error[each, wanted] -= 1
            error /= len(rows)
            back = (error @ weights.T) * (pooled > 0)
            slopes = []
            for number, table in enumerate(tables):
                slope = np.zeros_like(table)
                own = back[:, number * FILTERS : (number + 1) * FILTERS]
                for k in range(len(table)):
                    seen = block[each[:, None], peaks[number] + k]
                    np.add.at(slope[k], (seen, np.arange(FILTERS)[None, :]), own)
                slopes.append(slope)
            slopes += [active.T @ error, error.sum(0)]
            step += 1
            for value, slope, m, v in zip(values, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return {"tables": tables, "weights": weights, "bias": bias}


def cut(text: bytes) -> np.ndarray:
    """All of ``text`` as rows of ``WINDOW`` bytes, the last one filled up with zeros."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)
