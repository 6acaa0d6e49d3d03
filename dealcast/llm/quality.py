"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over the statistics, with a covariance that is shrunk towards
the pooled covariance and then towards a diagonal matrix (Friedman 1989). Fitting needs only counts,
sums and cross products, so it uses every labelled document.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.llm.batches import Batches, ColumnBatch, map_batches, map_text

# Character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,",
    "symbols": string.punctuation.replace(".", "").replace(",", ""),
}
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    *CHARACTER_CLASSES,
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_pairs",
    "repeated_lines",
)
SHORT_WORD_BYTES = 3

_CHARACTER_CLASS_LOOKUP = np.array(
    [[chr(b) in chars for b in range(256)] for chars in CHARACTER_CLASSES.values()]
)


def statistics_of(text: bytes) -> list[float]:
    """Compute the :data:`STATISTICS` of a text. An empty text returns all zeros.

    Sizes are log-transformed and ratios use the arcsine square root transform, which makes both
    approximately normal.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    n_bytes = int(word_lengths.sum())

    sizes = (len(words), n_bytes / n_words, len(words) / n_lines)
    ratios = (
        *_CHARACTER_CLASS_LOOKUP @ byte_counts / max(n_bytes, 1),
        np.count_nonzero(word_lengths <= SHORT_WORD_BYTES) / n_words,
        len(word_counts) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (n_words - 1 - len(set(pairwise(words)))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    )
    return [*map(math.log1p, sizes), *(math.asin(math.sqrt(ratio)) for ratio in ratios)]


def text_statistics(text: str | Column) -> Column:
    """Return :func:`statistics_of` as an array column. Null text is treated as empty."""
    return map_text(text, "array<double>", statistics_of)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian with a precomputed Cholesky factor of its covariance."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to a constant shared by all classes.

        Mahalanobis distances are computed by forward substitution.
        """
        whitened = (features - self.mean).T.copy()
        for axis, row in enumerate(self.factor):
            whitened[axis] = (whitened[axis] - row[:axis] @ whitened[:axis]) / row[axis]
        return -0.5 * (whitened**2).sum(axis=0) - np.log(np.diag(self.factor)).sum()


@dataclass(frozen=True)
class DiscriminantModel:
    """A fitted classifier. ``classes`` holds the Gaussians for labels 0 and 1, or is empty."""

    prior_log_odds: float
    classes: tuple[Gaussian, ...] = ()

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            log_odds += self.classes[1].log_density(features) - self.classes[
                0
            ].log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, statistics: str | Column) -> Column:
        """Return the probability of label 1 for a column of statistics."""

        def score_batch(features: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_matrix(features)))

        return F.arrow_udf(score_batch, "double")(statistics)


def fit_discriminant(
    examples: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
    statistics_column: str = "statistics",
    label_column: str = "label",
) -> DiscriminantModel:
    """Fit the classifier on all rows labelled 0 or 1, including duplicates.

    Other rows and columns are ignored. ``pooling`` shrinks each class covariance towards the pooled
    covariance. ``shrinkage`` then shrinks it towards the diagonal matrix of overall variances,
    which keeps it invertible even with few or near-identical rows. If either label is missing,
    every text scores the smoothed fraction of positive labels, which is 0.5 for empty input.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    labelled = examples.filter(
        F.col(label_column).isin(0, 1) & F.col(statistics_column).isNotNull()
    )
    labelled = labelled.select(
        F.col(label_column).cast("int").alias("label"),
        F.col(statistics_column).alias("point"),
    )
    partial_sums = map_batches(
        labelled, _compute_moment_sums, "label int, cell int, value double"
    )
    totals = sorted(partial_sums.groupBy("label", "cell").sum("value").collect())
    moments = {}
    for label in {label for label, _, _ in totals}:
        flat_sums = np.array(
            [value for row_label, _, value in totals if row_label == label]
        )
        moments[label] = flat_sums.reshape(math.isqrt(len(flat_sums)), -1)
    return _fit_from_moments(moments, pooling, shrinkage)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_moment_sums(batches: Batches) -> Iterator[ColumnBatch]:
    """Sum the outer products of ``(1, *point)`` per label: the count, sums and second moments."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        labels = batch["label"].to_numpy()
        features = np.c_[np.ones(len(batch)), _to_matrix(batch["point"])]
        for label in np.unique(labels):
            class_features = features[labels == label]
            sums[label] = sums.get(label, 0) + class_features.T @ class_features
    for label, total in sums.items():
        flat_indices = np.arange(total.size)
        yield {
            "label": np.full_like(flat_indices, label),
            "cell": flat_indices,
            "value": total.ravel(),
        }


def _fit_from_moments(
    moments: Mapping[int, np.ndarray], pooling: float, shrinkage: float
) -> DiscriminantModel:
    def mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / sums[0, 0]
        return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    class_counts = [moments[label][0, 0] if label in moments else 0 for label in (0, 1)]
    prior_log_odds = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
    if not all(class_counts):
        return DiscriminantModel(prior_log_odds)

    means, covariances = zip(*(mean_and_covariance(moments[label]) for label in (0, 1)))
    pooled_cov = np.average(covariances, axis=0, weights=class_counts)
    variances = np.diag(mean_and_covariance(moments[0] + moments[1])[1])
    diagonal_cov = np.diag(np.where(variances > 1e-9, variances, 1.0))
    classes = []
    for mean, class_cov in zip(means, covariances):
        covariance = (1 - shrinkage) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        ) + shrinkage * diagonal_cov
        classes.append(Gaussian(mean, np.linalg.cholesky(covariance)))
    return DiscriminantModel(prior_log_odds, tuple(classes))
