"""A log-bilinear neural language model over word classes, in numpy.

The classes before a word are combined linearly into a predicted vector, whose
product with every class vector gives the next class's score.  Training is by
noise-contrastive estimation, which needs no normalisation; scoring normalises
with batched matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np

#: Positions scored at once; their scores for all classes fit a core's cache.
AT_ONCE = 1024


@dataclass
class LogBilinearModel:
    """Vectors of context classes (the last row pads the start) and of predicted classes, biases, weights by distance."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    distance: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray, width: int, reach: int, seed: int) -> LogBilinearModel:
        """Small random vectors; the biases alone give the classes' overall shares."""
        random = np.random.default_rng(seed)
        classes = len(shares)
        return cls(
            random.normal(0, 0.1, (classes + 1, width)).astype(np.float32),
            random.normal(0, 0.1, (classes, width)).astype(np.float32),
            np.log(shares).astype(np.float32),
            np.full((reach, width), 1.0 / reach, dtype=np.float32),
        )

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.target, self.bias, self.distance]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def from_flat(self, values: np.ndarray) -> LogBilinearModel:
        cuts = np.cumsum([p.size for p in self.parts()])[:-1]
        pieces = np.split(np.asarray(values, dtype=np.float32), cuts)
        return LogBilinearModel(*[v.reshape(p.shape) for v, p in zip(pieces, self.parts(), strict=True)])

    def padded(self, texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' classes in one array, each after padding, and the positions of the real ones."""
        reach, pad = len(self.distance), len(self.target)
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        starts = np.cumsum(sizes + reach) - sizes
        classes = np.full(int((sizes + reach).sum()), pad, dtype=np.int64)
        at = np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        classes[at] = np.fromiter(chain.from_iterable(texts), dtype=np.int64, count=len(at))
        return classes, at

    def log_chances(self, texts: list[list[int]]) -> np.ndarray:
        """Natural log of the normalised chance of every class given those before it, texts in a row.

        Positions stand in columns, so that numpy works along them.
        """
        classes, at = self.padded(texts)
        out = np.empty(len(at), dtype=np.float32)
        weighted = [self.context * w for w in self.distance]
        ones, room = np.ones(len(self.target), dtype=np.float32), np.empty(len(self.target) * AT_ONCE, dtype=np.float32)
        for start in range(0, len(at), AT_ONCE):
            now = at[start : start + AT_ONCE]
            predicted = weighted[0].take(classes[now - 1], axis=0)
            for i, context in enumerate(weighted[1:], 2):
                predicted += context.take(classes[now - i], axis=0)
            scores = room[: len(ones) * len(now)].reshape(len(ones), len(now))
            np.matmul(self.target, predicted.T, out=scores)
            scores += self.bias[:, None]
            wanted = scores[classes[now], np.arange(len(now))]
            top = scores.max(axis=0)
            scores -= top
            np.exp(scores, out=scores)
            out[start : start + len(now)] = wanted - top - np.log(ones @ scores)
        return out


class NoiseContrastiveTrainer:
    """Adagrad steps that tell each real class from noise drawn by the classes' overall shares."""

    def __init__(self, model: LogBilinearModel, shares: np.ndarray, rate: float = 0.1, noise: int = 32, seed: int = 1):
        self.model, self.rate, self.noise = model, rate, noise
        self.shares = shares / shares.sum()
        self.cumulative = np.cumsum(self.shares)
        self.expected = np.log(noise * self.shares).astype(np.float32)
        self.random = np.random.default_rng(seed)
        self.squares = [np.full(p.shape, 1e-2, dtype=np.float32) for p in model.parts()]
        self.seen = 0

    def learn(self, texts: list[list[int]]) -> None:
        """One pass over the texts that predicts every position.

        Steps take few positions at first and more later, so that a small corpus is learned from too.
        """
        classes, at = self.model.padded(texts)
        reach = len(self.model.distance)
        counted = np.zeros(len(classes), dtype=np.float32)
        counted[at] = 1
        start = reach
        while start < len(classes):
            end = start + min(1024, 16 + self.seen // 64)
            self._step(classes[start - reach : end], counted[start:end])
            self.seen += int(counted[start:end].sum())
            start = end

    def _step(self, classes: np.ndarray, counted: np.ndarray) -> None:
        """Learn a stretch of positions, given with the classes before it; padding is not ``counted``.

        Vectors stand in columns here, so that numpy works along the positions.
        """
        m, n, reach = self.model, len(counted), len(self.model.distance)
        if not counted.any():
            return
        width, real = m.target.shape[1], np.minimum(classes[reach:], len(m.target) - 1)
        drawn = np.minimum(np.searchsorted(self.cumulative, self.random.random(self.noise)), len(self.shares) - 1)
        # Both vectors of a class are fetched at once; padding is never wanted.
        vectors = np.zeros((len(m.context), 2 * width), dtype=np.float32)
        vectors[:, :width], vectors[:-1, width:] = m.context, m.target
        fetched = np.ascontiguousarray(vectors.take(classes, axis=0).T)
        before, wanted = fetched[:width], fetched[width:, reach:]
        noise, offset = m.target[drawn], m.bias - self.expected
        spans = [slice(reach - i - 1, reach - i - 1 + n) for i in range(reach)]
        hidden = before[:, spans[0]] * m.distance[0][:, None]
        for span, w in zip(spans[1:], m.distance[1:], strict=True):
            hidden += before[:, span] * w[:, None]
        # 1 / (1 + exp(x)) is (1 - tanh(x / 2)) / 2.
        good_off = (0.5 - 0.5 * np.tanh(0.5 * ((hidden * wanted).sum(axis=0) + offset[real]))) * counted
        bad_off = (0.5 * noise) @ hidden
        bad_off += 0.5 * offset[drawn][:, None]
        np.tanh(bad_off, out=bad_off)
        bad_off += 1
        bad_off *= -0.5 * counted
        back = good_off * wanted + noise.T @ bad_off
        steps = np.zeros((2 * width, n + reach), dtype=np.float32)
        distance = np.empty_like(m.distance)
        for i, (span, w) in enumerate(zip(spans, m.distance, strict=True)):
            steps[:width, span] += back * w[:, None]
            distance[i] = np.vecdot(back, before[:, span])
        np.multiply(hidden, good_off, out=steps[width:, reach:])
        summed = _summed(classes, steps, len(m.context))
        context, target = summed[:, :width], summed[:-1, width:]
        # A class may be drawn several times.
        of_class = (np.arange(len(m.target))[:, None] == drawn).astype(np.float32)
        target += of_class @ (bad_off @ hidden.T)
        bias = np.bincount(real, good_off, len(m.bias)) + of_class @ bad_off.sum(axis=1)
        for part, square, step in zip(m.parts(), self.squares, (context, target, bias, distance), strict=True):
            step = (step / counted.sum()).astype(np.float32)
            square += step * step
            part += self.rate * step / np.sqrt(square)


def _summed(classes: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
    """Sum the columns that go to the same class; one row for each class."""
    height = len(columns)
    flat = (np.arange(height)[:, None] * size + classes).ravel()
    return np.bincount(flat, columns.ravel(), height * size).reshape(height, size).T.astype(np.float32)
