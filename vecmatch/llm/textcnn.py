"""A small convolutional network over byte or character codes, trained and applied with NumPy.

Codes are embedded, filters of several widths slide over the sequence, each filter's
largest response is kept (max pooling), and a softmax layer turns these into class
probabilities.  Narrower filters are stored zero-padded to the widest one, so all filters
are one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROWS = 32  # sequences whose intermediate values fit the processor's cache


@dataclass
class TextCnn:
    embedding: np.ndarray  # codes x dim
    filters: np.ndarray  # (width * dim) x filters
    bias: np.ndarray
    dense: np.ndarray  # filters x classes
    dense_bias: np.ndarray
    temperature: float = 1.0

    @property
    def width(self) -> int:
        return self.filters.shape[0] // self.embedding.shape[1]

    def _patches(self, codes: np.ndarray) -> np.ndarray:
        n, length = codes.shape
        dim = self.embedding.shape[1]
        flat = self.embedding[codes].reshape(n, length * dim)
        steps = length - self.width + 1
        view = np.lib.stride_tricks.as_strided(
            flat, (n, steps, self.width * dim), (flat.strides[0], flat.itemsize * dim, flat.itemsize), writeable=False
        )
        return view.reshape(n * steps, self.width * dim)

    def pooled(self, codes: np.ndarray) -> np.ndarray:
        """Largest response of each filter: rows x filters."""
        steps, best = codes.shape[1] - self.width + 1, []
        for at in range(0, len(codes), _ROWS):
            # Positions come first, so that the maximum runs over long contiguous rows.
            embedded = self.embedding[codes[at : at + _ROWS].T]
            patches = np.concatenate([embedded[k : k + steps] for k in range(self.width)], axis=2)
            best.append((patches.reshape(-1, len(self.filters)) @ self.filters).reshape(steps, -1).max(axis=0))
        return np.maximum(np.concatenate(best).reshape(len(codes), -1) + self.bias, 0)

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return (self.pooled(codes) @ self.dense + self.dense_bias) / np.float32(self.temperature)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return softmax(self.logits(codes))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(
    codes: np.ndarray,
    labels: np.ndarray,
    classes: int,
    n_codes: int,
    dim: int = 8,
    widths: tuple[int, ...] = (2, 3, 4),
    per_width: int = 8,
    epochs: int = 6,
    batch: int = 128,
    rate: float = 0.01,
    seed: int = 0,
) -> TextCnn:
    """Fit by Adam on the cross entropy; a fixed seed gives a fixed model for fixed rows."""
    rng = np.random.default_rng(seed)
    widest, total = max(widths), per_width * len(widths)
    keep = np.zeros((widest * dim, total), np.float32)
    for k, w in enumerate(widths):
        keep[: w * dim, k * per_width : (k + 1) * per_width] = 1
    net = TextCnn(
        rng.normal(0, 0.5, (n_codes, dim)).astype(np.float32),
        (rng.normal(0, 0.3, keep.shape) * keep).astype(np.float32),
        np.zeros(total, np.float32),
        rng.normal(0, 0.3, (total, classes)).astype(np.float32),
        np.zeros(classes, np.float32),
    )
    names = ("embedding", "filters", "bias", "dense", "dense_bias")
    mean = {k: np.zeros_like(getattr(net, k)) for k in names}
    square = {k: np.zeros_like(getattr(net, k)) for k in names}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(codes))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            x, y = codes[rows], labels[rows]
            patches = net._patches(x)
            responses = (patches @ net.filters).reshape(len(x), -1, total)
            best = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, best[:, None], 1)[:, 0] + net.bias
            active = np.maximum(pooled, 0)
            error = softmax(active @ net.dense + net.dense_bias)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.dense.T) * (pooled > 0)
            chosen = patches.reshape(len(x), -1, widest * dim)[np.arange(len(x))[:, None], best]
            to_patch = back[:, :, None] * net.filters.T[None]
            to_codes = np.zeros_like(net.embedding)
            where = x[np.arange(len(x))[:, None, None], best[:, :, None] + np.arange(widest)]
            np.add.at(to_codes, where.ravel(), to_patch.reshape(-1, dim))
            slopes = {
                "embedding": to_codes,
                "filters": np.einsum("nfp,nf->pf", chosen, back) * keep,
                "bias": back.sum(0),
                "dense": active.T @ error,
                "dense_bias": error.sum(0),
            }
            step += 1
            for k in names:
                mean[k] = 0.9 * mean[k] + 0.1 * slopes[k]
                square[k] = 0.999 * square[k] + 0.001 * slopes[k] ** 2
                change = rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                setattr(net, k, (getattr(net, k) - change).astype(np.float32))
    return net


def calibrate(net: TextCnn, codes: np.ndarray, labels: np.ndarray) -> None:
    """Set the softmax temperature that makes held-out probabilities most likely."""
    if not len(codes):
        return
    net.temperature = 1.0
    raw = net.logits(codes)
    grid = np.geomspace(0.25, 8, 31)
    loss = [-np.log(softmax(raw / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    net.temperature = float(grid[int(np.argmin(loss))])
