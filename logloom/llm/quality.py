"""Classify text as prose or junk with a regularised quadratic discriminant over document statistics.

Each class is a Gaussian. Its covariance is shrunk towards the pooled covariance and then towards a diagonal, as in
Friedman, "Regularized discriminant analysis" (1989), to keep the fit stable with few labels or a constant statistic.
"""

import logging
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import offsets_to_segment_ids, segment_sums
from logloom.llm.words import (
    iter_text_chunks,
    byte_membership_mask,
    split_words,
    make_text_udf,
    utf8_bytes,
)

logger = logging.getLogger(__name__)

STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "capital_words",
    "symbol_words",
    "punctuated_words",
    "stuttered_words",
    "repeated_pairs",
)
# Characters that rarely end a word in ordinary prose.
_SYMBOLS = b"!#$%&*+/<=>@\\^_`{|}~"
_MOMENT_MATRIX_SIZE = len(STATISTICS) + 1
_MIN_VARIANCE = 1e-4


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, using log sizes and arcsine-root ratios to approximate normality."""
    words = split_words(texts, lower=False)
    word_ids, vocab = words.numbered()
    vocab_bytes, vocab_offsets = utf8_bytes(vocab)
    lengths = np.diff(vocab_offsets)
    n_words = np.diff(words.bounds)
    text_indices = offsets_to_segment_ids(words.bounds)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values[word_ids], words.bounds)

    def count_letters(alphabet: str) -> np.ndarray:
        return segment_sums(
            byte_membership_mask(vocab_bytes, alphabet.encode()), vocab_offsets
        )

    def ends_with_any(characters: bytes) -> np.ndarray:
        return byte_membership_mask(vocab_bytes, characters)[vocab_offsets[1:] - 1]

    is_same_text = text_indices[1:] == text_indices[:-1]
    text_indices = text_indices[1:][is_same_text]
    first = word_ids[:-1][is_same_text]
    second = word_ids[1:][is_same_text]
    bigrams = np.sort((text_indices * len(vocab) + first) * len(vocab) + second)
    counts = [
        sum_per_text(lengths <= 3),
        sum_per_text(
            (count_letters(string.ascii_uppercase) > 1)
            & (count_letters(string.ascii_lowercase) == 0)
        ),
        sum_per_text(ends_with_any(_SYMBOLS)),
        sum_per_text(ends_with_any(b".,;:?")),
        np.bincount(text_indices[first == second], minlength=len(texts)),
        np.bincount(
            bigrams[1:][bigrams[1:] == bigrams[:-1]] // len(vocab) ** 2,
            minlength=len(texts),
        ),
    ]
    # Smooth with pseudocounts so that one unusual word cannot dominate a very short text.
    ratios = [np.arcsin(np.sqrt(count / (n_words + 4))) for count in counts]
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log((sum_per_text(lengths) + 20) / (n_words + 4)),
            *ratios,
        ]
    )


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian with the precomputed Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        whitened = np.linalg.solve(self.cholesky, (statistics - self.mean).T)
        return (
            self.log_prior
            - np.log(np.diag(self.cholesky)).sum()
            - (whitened**2).sum(axis=0) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    junk: ClassDensity
    good: ClassDensity
    class_sizes: tuple[int, ...]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good, or 0 for a text without words."""
        statistics = compute_text_statistics(texts)
        log_odds = self.good.log_density(statistics) - self.junk.log_density(statistics)
        has_words = statistics[:, STATISTICS.index("words")] > 0
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)) * has_words)


def fit_quality_model(
    examples: DataFrame, pooling: float = 0.3, shrinkage: float = 0.05
) -> QualityModel:
    """Fit on ``text`` and ``label`` (1 for good, 0 for junk). Only per-class moments are collected to the driver.

    ``pooling`` is the weight of the pooled covariance, and ``shrinkage`` is the weight of the overall variances.
    A class without examples uses the other's density, so every text then scores the smoothed fraction of good
    examples, or 0.5 if the training set is empty.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    partial_moments = examples.select("text", "label").mapInArrow(
        _compute_moments, "cell long, amount double"
    )
    moments = np.zeros((2, _MOMENT_MATRIX_SIZE, _MOMENT_MATRIX_SIZE))
    for flat_index, total in (
        partial_moments.groupBy("cell").agg(F.sum("amount")).collect()
    ):
        moments.flat[flat_index] = total
    return _fit_discriminant(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the whole ``text`` is good.

    Rows are scored independently, so duplicates and null ids are preserved. A null, empty or blank text scores 0.
    """
    return docs.withColumn(output_col, make_text_udf(model.scores, "double")("text"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged.

    A model that lacks a class gives all texts the same score, which could filter out the whole corpus. In that
    case only texts without words are dropped, and a warning is logged.
    """
    score = make_text_udf(model.scores, "double")("text")
    if not all(model.class_sizes):
        logger.warning(
            "the quality model has not seen both good texts and junk, so every text with words stays"
        )
        return docs.filter(score > 0)
    return docs.filter(score >= threshold)


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the per-class sum of ``x x^T`` for ``x = (1, statistics)``, which also contains the count and sums."""
    moments = np.zeros((2, _MOMENT_MATRIX_SIZE, _MOMENT_MATRIX_SIZE))
    for batch in batches:
        statistics = np.vstack(
            [
                compute_text_statistics(chunk)
                for chunk in iter_text_chunks(batch["text"])
            ]
        )
        design_matrix = np.column_stack([np.ones(len(batch)), statistics])
        for label in (0, 1):
            class_rows = design_matrix[
                batch["label"].to_numpy(zero_copy_only=False) == label
            ]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "amount": moments.ravel()})


def _fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    def fit_gaussian(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        means = sums / max(sums[0, 0], 1)
        return means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])

    counts = moments[:, 0, 0]
    total_moments = moments.sum(axis=0)
    priors = (counts + 1) / (counts.sum() + 2)
    gaussians = [
        fit_gaussian(sums if sums[0, 0] else total_moments) for sums in moments
    ]
    pooled = sum(
        prior * covariance
        for prior, (_, covariance) in zip(priors, gaussians, strict=True)
    )
    diagonal = np.diag(np.diag(fit_gaussian(total_moments)[1]) + _MIN_VARIANCE)
    densities = []
    for prior, (mean, class_covariance) in zip(priors, gaussians, strict=True):
        covariance = (1 - shrinkage) * (
            (1 - pooling) * class_covariance + pooling * pooled
        ) + shrinkage * diagonal
        densities.append(
            ClassDensity(np.log(prior), mean, np.linalg.cholesky(covariance))
        )
    return QualityModel(*densities, class_sizes=tuple(map(int, counts)))
