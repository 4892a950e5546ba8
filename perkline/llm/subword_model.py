"""A linear softmax text classifier over mean-pooled hashed subword embeddings (Joulin et al., 2017).

Subwords are character n-grams of length 1 to 4 from each lowercased word, including both word boundaries.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from perkline.llm.arrays import run_offsets

LONGEST_SUBWORD = 4

# Minimum confidence threshold: an accepted prediction must be more likely correct than incorrect.
EVEN_ODDS = 0.5

_CHARACTERS_PER_CHUNK = 1 << 16
_BOUNDARY = 1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for model size, gradient descent, and the target precision of accepted predictions."""

    hash_bits: int = 18
    dimensions: int = 8
    steps_per_label: int = 150
    batch_size: int = 32
    learning_rate: float = 1.0
    longest_snippet: int = 256
    calibration_snippets: int = 8000
    min_precision: float = 0.99
    seed: int = 42


@dataclass(frozen=True)
class SubwordModel:
    """A fitted classifier.

    Mean pooling discards how many subwords support a prediction, so the logits for ``n`` subwords are
    scaled by ``sharpness * n / (n + hesitation)``. Each entry in ``thresholds`` pairs a minimum subword
    count with the probability a prediction must exceed to be accepted.
    """

    labels: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    hesitation: float = 1.0
    thresholds: tuple[tuple[float, float], ...] = ((0, EVEN_ODDS),)

    def evidence(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw logits and subword count for each text."""
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts = np.zeros(len(texts))
        for text_indices, buckets in hash_subwords(texts, len(self.embeddings)):
            offsets = run_offsets(text_indices)
            unique_indices = text_indices[offsets[:-1]]
            sums[unique_indices] += np.add.reduceat(
                self.embeddings.take(buckets, axis=0), offsets[:-1]
            )
            counts[unique_indices] += np.diff(offsets)
        return sums / np.maximum(counts, 1)[:, None] @ self.weights, counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Convert the output of ``evidence`` to calibrated probabilities, one column per label."""
        return _softmax(
            logits * (self.sharpness * counts / (counts + self.hesitation))[:, None]
        )

    def rejects(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return a mask of scores at or below the rejection threshold for their subword count."""
        min_counts, thresholds = np.array(self.thresholds).T
        return (
            scores <= thresholds[np.searchsorted(min_counts[1:], counts, side="right")]
        )


def hash_subwords(
    texts: Sequence[str], n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every subword, in chunks that are each sorted by text index."""
    code_points = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), "<u4")
    normalization_table = _build_normalization_table(code_points)
    all_text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
    )
    shift = np.uint32(33 - n_buckets.bit_length())
    for start in range(0, len(all_text_indices), _CHARACTERS_PER_CHUNK):
        text_indices = all_text_indices[start : start + _CHARACTERS_PER_CHUNK]
        symbols = normalization_table.take(
            code_points[start : start + len(text_indices) + LONGEST_SUBWORD]
        )
        symbols = np.pad(symbols, (0, LONGEST_SUBWORD), constant_values=_BOUNDARY)
        in_word = symbols != _BOUNDARY
        hashes = np.zeros(len(text_indices), np.uint32)
        valid = in_word[: len(text_indices)]
        for offset in range(LONGEST_SUBWORD):
            hashes = (
                hashes + symbols[offset : offset + len(text_indices)]
            ) * _HASH_MULTIPLIER
            if offset == 1:
                valid = valid | in_word[1 : 1 + len(text_indices)]
            elif offset > 1:
                valid = valid & in_word[offset - 1 : offset - 1 + len(text_indices)]
            if len(positions := np.flatnonzero(valid)):
                yield text_indices.take(positions), hashes.take(positions) >> shift


def fit(
    texts: Sequence[str],
    labels: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train on 80% of each label's texts and calibrate on the held-out 20%.

    Labels with fewer than five texts are calibrated on their training data.
    """
    rng = np.random.default_rng(config.seed)
    texts_by_label = {label: [] for label in sorted(set(labels))}
    for text, label in zip(texts, labels, strict=True):
        texts_by_label[label].append(text)
    model = SubwordModel(
        tuple(texts_by_label),
        np.zeros((2**config.hash_bits, config.dimensions), np.float32),
        rng.normal(size=(config.dimensions, len(texts_by_label))).astype(np.float32),
    )
    if len(texts_by_label) < 2:
        return model
    _run_sgd(
        model,
        [group[len(group) // 5 :] for group in texts_by_label.values()],
        config,
        rng,
    )
    return _calibrate(
        model,
        [group[: len(group) // 5] or group for group in texts_by_label.values()],
        config,
        rng,
    )


def _build_normalization_table(code_points: np.ndarray) -> np.ndarray:
    """Build a lookup table that lowercases letters and marks and maps other code points to the word boundary."""
    table = np.zeros(int(code_points.max()) + 1, np.uint32)
    table[code_points] = _BOUNDARY
    for code_point in np.flatnonzero(table).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sample_snippets(
    texts_by_label: list[list[str]],
    n_samples: int,
    max_length: int,
    rng: np.random.Generator,
) -> tuple[list[str], np.ndarray]:
    """Sample snippets and their label ids. Labels are uniform; lengths are log-uniform, favoring short snippets."""
    label_ids = rng.integers(len(texts_by_label), size=n_samples)
    lengths = np.exp(
        rng.uniform(np.log(LONGEST_SUBWORD), np.log(max_length), n_samples)
    ).astype(int)
    snippets = []
    for label_id, length, (text_frac, start_frac) in zip(
        label_ids, lengths, rng.random((n_samples, 2)), strict=True
    ):
        text = texts_by_label[label_id][int(text_frac * len(texts_by_label[label_id]))]
        start = int(start_frac * max(len(text) - length + 1, 0))
        snippets.append(text[start : start + length])
    return snippets, label_ids


def _run_sgd(
    model: SubwordModel,
    texts_by_label: list[list[str]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train the model in place with SGD on cross-entropy loss, decaying the learning rate linearly to zero."""
    embeddings = model.embeddings
    weights = model.weights
    for lr in np.linspace(
        config.learning_rate,
        0,
        config.steps_per_label * len(texts_by_label),
        endpoint=False,
    ):
        texts, label_ids = _sample_snippets(
            texts_by_label, config.batch_size, config.longest_snippet, rng
        )
        if not (chunks := list(hash_subwords(texts, len(embeddings)))):
            continue
        text_indices, buckets = map(np.concatenate, zip(*chunks, strict=True))
        active_buckets, col_indices = np.unique(buckets, return_inverse=True)
        term_freqs = np.zeros((len(texts), len(active_buckets)), np.float32)
        np.add.at(term_freqs, (text_indices, col_indices), 1)
        term_freqs /= np.maximum(term_freqs.sum(axis=1, keepdims=True), 1)
        mean_embeddings = term_freqs @ embeddings[active_buckets]
        logit_grads = _softmax(mean_embeddings @ weights)
        logit_grads[np.arange(len(texts)), label_ids] -= 1
        embeddings[active_buckets] -= lr * term_freqs.T @ (logit_grads @ weights.T)
        weights -= lr / len(texts) * mean_embeddings.T @ logit_grads


def _calibrate(
    model: SubwordModel,
    texts_by_label: list[list[str]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> SubwordModel:
    """Fit temperature scaling (Guo et al., ICML 2017), then find the lowest thresholds meeting the precision target."""
    texts, label_ids = _sample_snippets(
        texts_by_label, config.calibration_snippets, config.longest_snippet, rng
    )
    logits_and_counts = model.evidence(texts)

    def log_likelihood(candidate: SubwordModel) -> float:
        return np.log(
            candidate.probabilities(*logits_and_counts)[
                np.arange(len(label_ids)), label_ids
            ]
            + 1e-6
        ).sum()

    grid = [
        (scale, smoothing)
        for scale in np.geomspace(0.25, 16, 13)
        for smoothing in np.geomspace(1, 1024, 11)
    ]
    model = max(
        (replace(model, sharpness=s, hesitation=h) for s, h in grid), key=log_likelihood
    )
    probabilities = model.probabilities(*logits_and_counts)
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == label_ids
    # Enforce the precision target per length bin, or long texts would mask errors on short ones.
    length_bins = np.array_split(np.argsort(logits_and_counts[1], kind="stable"), 3)
    thresholds = [
        (
            float(logits_and_counts[1][idx[0]]),
            _find_rejection_threshold(
                scores[idx], is_correct[idx], config.min_precision
            ),
        )
        for idx in length_bins
    ]
    return replace(model, thresholds=tuple(thresholds))


def _find_rejection_threshold(
    scores: np.ndarray, is_correct: np.ndarray, min_precision: float
) -> float:
    """Return the highest score that must be rejected for predictions above it to meet the precision target."""
    order = np.argsort(-scores, kind="stable")
    precision = is_correct[order].cumsum() / np.arange(1, len(order) + 1)
    # Label noise caps the observable precision, so the target is relative to the more confident half.
    n_accepted = (
        np.flatnonzero(precision >= min_precision * precision[len(order) // 2])[-1] + 1
    )
    return float(scores[order[n_accepted:]].max(initial=EVEN_ODDS))
