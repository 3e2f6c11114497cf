"""A fastText-style linear softmax classifier on averaged subword embeddings (Joulin et al., 2017)."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np

BUCKET_BITS = 18
MAX_SUBWORD_LENGTH = 4

_MULTIPLIER = np.uint32(0x9E3779B1)
_ROWS_PER_CHUNK = 1 << 16
# Grid search values for calibration.
_SHARPNESS_GRID = np.geomspace(0.25, 8, 21)
_HALF_WEIGHT_GRID = (0, 4, 8, 16, 32, 64, 128, 256)


class SubwordBag(NamedTuple):
    """The distinct subword hash buckets of a text and their counts."""

    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class SGDConfig:
    """Stochastic gradient descent hyperparameters. The learning rate decays linearly to zero."""

    dimensions: int = 16
    steps: int = 12_000
    rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """The trained parameters needed for inference.

    Averaging and the output layer are both linear, so their product is precomputed: ``logits`` has
    one row per bucket. Its last column is 1 for buckets seen during training. Calibration scales
    the logits of a text with n subwords by ``sharpness * n / (n + half_weight)``.
    """

    logits: np.ndarray
    sharpness: float = 1.0
    half_weight: float = 0.0

    @classmethod
    def train(
        cls,
        bags: Sequence[SubwordBag],
        labels: Sequence[int],
        n_classes: int,
        config: SGDConfig,
    ) -> SubwordModel:
        """Train a model by minimising cross-entropy with SGD, one example per step."""
        rng = np.random.default_rng(config.seed)
        # Initialise embeddings to zero so unseen subwords contribute nothing to any class.
        embeddings = np.zeros((1 << BUCKET_BITS, config.dimensions), np.float32)
        output_weights = rng.normal(size=(config.dimensions, n_classes)).astype(
            np.float32
        )
        seen = np.zeros((len(embeddings), 1), np.float32)
        epochs = min(max(config.steps // len(bags), 1), 200)
        order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
        for step, example_idx in enumerate(order):
            buckets, counts = bags[example_idx]
            frequencies = (counts / counts.sum()).astype(np.float32)
            bag_embeddings = embeddings.take(buckets, axis=0)
            hidden = frequencies @ bag_embeddings
            grad = softmax(hidden @ output_weights)
            grad[labels[example_idx]] -= 1
            grad *= config.rate * (1 - step / len(order))
            embeddings[buckets] = bag_embeddings - np.outer(
                frequencies, output_weights @ grad
            )
            output_weights -= np.outer(hidden, grad) / max(1, hidden @ hidden)
            seen[buckets] = 1
        return cls(np.hstack([embeddings @ output_weights, seen]))

    def calibrated(
        self, bags: Sequence[SubwordBag], labels: Sequence[int]
    ) -> SubwordModel:
        """Return a copy of the model calibrated to minimise the Brier score on these examples.

        Unlike log loss, the Brier score is not dominated by a few mislabeled examples. Targets are
        smoothed as in Platt scaling, so a few easy examples do not make the model overconfident.
        """
        sizes = np.array([[bag.counts.sum()] for bag in bags])
        mean_logits = (
            np.array([bag.counts @ self.logits[bag.buckets, :-1] for bag in bags])
            / sizes
        )
        n_classes = mean_logits.shape[1]
        targets = (np.eye(n_classes)[list(labels)] * len(bags) + 1) / (
            len(bags) + n_classes
        )

        def brier_loss(model: SubwordModel) -> float:
            return np.square(model._probabilities(mean_logits, sizes) - targets).sum()

        param_grid = product(_SHARPNESS_GRID.tolist(), _HALF_WEIGHT_GRID)
        return min(
            (replace(self, sharpness=s, half_weight=h) for s, h in param_grid),
            key=brier_loss,
        )

    def predict(self, buckets: np.ndarray) -> tuple[int, float, float]:
        """Return the top class, its probability and the fraction of subwords seen in training."""
        total = np.zeros(self.logits.shape[1])
        for start in range(0, len(buckets), _ROWS_PER_CHUNK):
            chunk_logits = self.logits.take(
                buckets[start : start + _ROWS_PER_CHUNK], axis=0
            )
            total += np.einsum("ij->j", chunk_logits)
        mean = total / len(buckets)
        probabilities = self._probabilities(mean[:-1], len(buckets))
        top_class = int(probabilities.argmax())
        return top_class, float(probabilities[top_class]), float(mean[-1])

    def _probabilities(
        self, mean_logits: np.ndarray, sizes: np.ndarray | int
    ) -> np.ndarray:
        return softmax(
            mean_logits * (self.sharpness * sizes / (sizes + self.half_weight))
        )


def hash_subwords(text: str) -> np.ndarray:
    """Return the hash bucket of every character 2- to 4-gram within each word.

    Words are lowercased runs of letters, and both word boundaries count as characters. A text with
    no letters has no subwords.
    """
    chars = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    chars = _lowercase_lookup_table().take(chars)
    is_letter = chars != 0
    hashes = chars * _MULTIPLIER
    ngram_hashes = []
    for size in range(2, MAX_SUBWORD_LENGTH + 1):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + chars[size - 1 :] + size
        ) * _MULTIPLIER
        if size == 2:
            in_word = is_letter[:-1] | is_letter[1:]
        else:
            in_word = in_word[:-1] & is_letter[size - 2 : -1]
        ngram_hashes.append(hashes[in_word])
    return np.concatenate(ngram_hashes) >> 32 - BUCKET_BITS


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@cache
def _lowercase_lookup_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lowercase and everything else to zero."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in chars), np.uint32
    )
