"""Document quality by a small convolutional network over raw bytes, in numpy.

Overlapping windows cover the whole document.  Each byte enters as a learned vector and one
flag that says whether the four bytes from it on have just occurred; learned filters weigh
each window, the largest response of each filter over all windows is kept, and a logistic
unit combines these into one probability.

The network is fitted on a bounded sample of labelled documents (``DOCUMENTS_PER_CLASS``) and
scores every document whole, in blocks, so memory doesn't depend on a document's length.

Edge cases: null and empty texts get the score of an empty window; repeated rows get equal
scores; null keys and other columns pass through; an empty table gives no rows.  Without
labels of both classes, every score is the share of label 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quintal.llm.common import labelled_sample, log_odds_shift, predictions, read_table, with_score

DOCUMENTS_PER_CLASS = 1_500
THRESHOLD = 0.3
WINDOW, STEP, WIDTH, FILTERS = 16, 8, 6, 24
_BLOCK = STEP * 8192  # bytes scored at once
_REACH = 24  # how far back a repetition may lie


@dataclass
class ByteNetwork:
    """``bytes_``: a vector for each byte value; ``filters``: (window x channels, filters)."""

    bytes_: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    shift: float = 0.0

    @classmethod
    def start(cls, seed: int = 7) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        inputs = WINDOW * (WIDTH + 1)
        return cls(draw.normal(0, 0.5, (256, WIDTH)).astype("f4"), draw.normal(0, inputs**-0.5, (inputs, FILTERS)).astype("f4"),
                   np.zeros(FILTERS, "f4"), draw.normal(0, 0.1, FILTERS).astype("f4"))

    def windows(self, data: np.ndarray) -> np.ndarray:
        """One row for each window of ``data``; zero bytes fill the last."""
        count = max(1, -(-(len(data) - WINDOW) // STEP) + 1)
        padded = np.zeros((count - 1) * STEP + WINDOW, np.uint8)
        padded[:len(data)] = data
        channels = np.empty((len(padded), WIDTH + 1), "f4")
        channels[:, :WIDTH] = self.bytes_[padded]
        channels[:, WIDTH] = _repeated(padded)
        steps = np.lib.stride_tricks.sliding_window_view(channels.reshape(-1), inputs := WINDOW * (WIDTH + 1))
        return steps[::STEP * (WIDTH + 1)].reshape(-1, inputs)

    def strongest(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each filter over the whole text: the largest response, and the window and bytes it came from."""
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        best = np.full(FILTERS, -np.inf, "f4")
        inputs, raw = np.zeros((FILTERS, WINDOW * (WIDTH + 1)), "f4"), np.zeros((FILTERS, WINDOW), np.uint8)
        for at in range(0, max(1, len(data) - WINDOW + STEP), _BLOCK):
            part = data[at:at + _BLOCK + WINDOW - STEP]
            rows = self.windows(part)
            responses = rows @ self.filters
            top = responses.argmax(0)
            value = responses[top, np.arange(FILTERS)]
            for k in np.flatnonzero(value > best):
                piece = part[top[k] * STEP:top[k] * STEP + WINDOW]
                best[k], inputs[k], raw[k] = value[k], rows[top[k]], 0
                raw[k, :len(piece)] = piece
        return best + self.bias, inputs, raw

    def __call__(self, text: str) -> float:
        response = np.tanh(self.strongest(text)[0])
        return float(1 / (1 + np.exp(-(float(response @ self.weights) + self.shift))))


def _repeated(data: np.ndarray) -> np.ndarray:
    """1 where the four bytes from here on also start at one of the ``_REACH`` places before."""
    out = np.zeros(len(data), bool)
    if len(data) > 4:
        four = np.lib.stride_tricks.sliding_window_view(data, 4).copy().view("<u4")[:, 0]
        for back in range(2, min(_REACH, len(four) - 1) + 1):
            out[back:len(four)] |= four[back:] == four[:-back]
    return out


def fit(texts: list[str], y: np.ndarray, share: float, rounds: int = 6, rate: float = 0.01, batch: int = 32) -> ByteNetwork:
    """Fit by Adam; only the strongest window of each filter carries a gradient."""
    net = ByteNetwork.start()
    if len(set(y.tolist())) < 2:
        net.weights[:] = 0
        net.shift = log_odds_shift(np.array([0.5]), share)
        return net
    shift = np.zeros(1, "f4")
    values = [net.bytes_, net.filters, net.bias, net.weights, shift]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    draw = np.random.default_rng(3)
    rounds = max(rounds, -(-200 * batch // len(y)))  # small samples are seen more often
    for _ in range(rounds):
        order = draw.permutation(len(y))
        for at in range(0, len(order), batch):
            slopes = [np.zeros_like(v) for v in values]
            chosen = order[at:at + batch]
            for k in chosen.tolist():
                best, inputs, raw = net.strongest(texts[k])
                active = np.tanh(best)
                error = 1 / (1 + np.exp(-(active @ net.weights + shift[0]))) - y[k]
                slopes[3] += error * active
                slopes[4] += error
                back = error * net.weights * (1 - active**2)
                slopes[2] += back
                slopes[1] += inputs.T * back
                to_bytes = (net.filters * back).T.reshape(FILTERS, WINDOW, WIDTH + 1)[:, :, :WIDTH]
                np.add.at(slopes[0], raw, to_bytes)
            step += 1
            for v, g, m, s in zip(values, slopes, first, second):
                g /= len(chosen)
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    net.shift = float(shift[0]) + log_odds_shift(y, share)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Learn from the labelled documents outside the held-out fifth."""
    return fit(*labelled_sample(docs, labels, "quality", DOCUMENTS_PER_CLASS))


def keep_good(docs: DataFrame, model: ByteNetwork, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score ``threshold`` or more, with their columns unchanged."""
    scored = with_score(docs, model, column="quality score")
    return scored.where(scored["quality score"] >= threshold).drop("quality score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, folder, "documents")
    return predictions(docs, fit_quality(docs, read_table(spark, folder, "labels")), THRESHOLD)
