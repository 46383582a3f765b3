"""Document quality classifier using regularised quadratic discriminant analysis (QDA).

High-quality prose clusters tightly in the feature space, while low-quality text is scattered around
it, so each class gets its own covariance matrix. Moments are aggregated in Spark over all labelled
rows. See Friedman, "Regularized discriminant analysis" (1989).
"""

import math
import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_prepend, arrow_udf, col

from cinderband.llm.arrays import (
    list_array,
    lists_to_matrix,
    parent_indices,
    concat_ranges,
    find_runs,
    struct_array,
)
from cinderband.llm.moments import gram_matrix
from cinderband.llm.text import (
    CharacterMap,
    Words,
    code_points,
    lower_alphanumeric,
    read_text,
    ngram_hashes,
    with_struct_fields,
)
from cinderband.storage.scratch import materialize

# To stabilise variance, sizes get a log transform and ratios an arcsine square root transform.
SIZE_FEATURES = ("words", "word_length", "line_words")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
)
STATISTICS = SIZE_FEATURES + RATIO_FEATURES

_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”„«»¿。、，"
_CHAR_CLASSES = _BLANK, _LINE_FEED, _SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = (
    range(7)
)
_SHORT_WORD_LENGTH = 3


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` column of transformed ``STATISTICS`` features (zeros for empty text).

    Texts are never truncated, and empty input returns an empty DataFrame. An existing
    ``statistics`` column is replaced; all other columns are preserved.
    """
    return with_struct_fields(
        docs, read_text(_TextStatistics, "statistics array<double>")
    )


@dataclass(frozen=True)
class ShrinkageConfig:
    """Covariance regularisation settings.

    Each class covariance is shrunk towards the pooled covariance with a pseudo-count of
    ``pooled_rows``, then towards its own diagonal with weight ``diagonal``. ``floor`` is added to
    every variance.
    """

    pooled_rows: float = 5.0
    diagonal: float = 0.02
    floor: float = 1e-3


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian density weighted by its class prior. ``whitening`` is the inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Self:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            math.log(prior) - np.log(factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        whitened = np.einsum("ij,kj->ik", features - self.mean, self.whitening)
        return self.log_scale - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Fitted densities of the low-quality and high-quality classes."""

    poor: ClassDensity
    good: ClassDensity


def fit_quality(
    docs: DataFrame, labels: DataFrame, shrinkage: ShrinkageConfig = ShrinkageConfig()
) -> QualityModel:
    """Fit the model on the ``statistics`` of labelled rows, using labels from ``binary_labels``.

    Duplicate rows are counted separately. If either class is missing, both share one density and
    every score equals the fraction of good rows with add-one smoothing (0.5 for empty input).
    """
    labelled = materialize(docs.select("doc_id", "statistics").join(labels, "doc_id"))
    augmented = array_prepend("statistics", 1.0)
    n_features = len(STATISTICS)
    grams = [
        gram_matrix(labelled.filter(col("label") == x), augmented, n_features + 1)
        for x in (0, 1)
    ]
    total_rows = sum(gram[0, 0] for gram in grams)
    priors = [(gram[0, 0] + 1) / (total_rows + 2) for gram in grams]
    if not all(gram[0, 0] for gram in grams):
        grams = [sum(grams)] * 2
    moments = [_central_moments(gram) for gram in grams]
    pooled = sum(scatter for _, _, scatter in moments) / sum(
        n_rows for n_rows, _, _ in moments
    )
    densities = []
    for (n_rows, mean, scatter), prior in zip(moments, priors, strict=True):
        covariance = (scatter + shrinkage.pooled_rows * pooled) / (
            n_rows + shrinkage.pooled_rows
        )
        variances = shrinkage.diagonal * covariance.diagonal() + shrinkage.floor
        covariance = (1 - shrinkage.diagonal) * covariance + np.diag(variances)
        densities.append(ClassDensity.of(mean, covariance, prior))
    return QualityModel(*densities)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the posterior probability of the good class given ``statistics``.

    The score depends only on the text, so duplicate rows and rows with a null id are scored
    normally. Null text is treated as empty.
    """

    def predict_proba(statistics: pa.Array) -> pa.Array:
        features = lists_to_matrix(statistics, len(STATISTICS))
        log_odds = model.good.log_density(features) - model.poor.log_density(features)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return docs.withColumn("score", arrow_udf(predict_proba, "double")("statistics"))


def _central_moments(gram: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the count, mean and scatter matrix from a Gram matrix of vectors with a leading 1."""
    n_rows = max(1.0, gram[0, 0])
    mean = gram[0, 1:] / n_rows
    return n_rows, mean, gram[1:, 1:] - n_rows * np.outer(mean, mean)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_FEED if character == "\n" else _BLANK
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _SMALL
    if character.isnumeric():
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _count_repeats(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's duplicate count and highest hash frequency, given the row ``lengths``."""
    row_ids = parent_indices(lengths)
    starts, frequencies = find_runs(
        np.sort(row_ids << 44 | (hashes >> 20).view(np.int64))
    )
    max_frequency = np.zeros(len(lengths), np.int64)
    np.maximum.at(max_frequency, row_ids[starts], frequencies)
    return lengths - np.bincount(row_ids[starts], minlength=len(lengths)), max_frequency


class _TextStatistics:
    def __init__(self):
        self._kinds = CharacterMap(_classify_character)
        self._fold = CharacterMap(lower_alphanumeric)

    def __call__(self, texts: pa.StringArray) -> pa.StructArray:
        ratios = {
            name: a / np.maximum(b, 1)
            for name, (a, b) in self._fractions(texts).items()
        }
        columns = [np.log1p(ratios[name]) for name in SIZE_FEATURES]
        columns += [np.arcsin(np.sqrt(ratios[name])) for name in RATIO_FEATURES]
        lengths = np.full(len(texts), len(STATISTICS))
        return struct_array(
            statistics=list_array(lengths, np.column_stack(columns).ravel())
        )

    def _fractions(self, texts: pa.StringArray) -> dict[str, tuple]:
        codes, offsets = code_points(texts)
        bins = parent_indices(np.diff(offsets)) * len(_CHAR_CLASSES) + self._kinds(
            codes
        )
        char_counts = (
            np.bincount(bins, minlength=len(texts) * len(_CHAR_CLASSES))
            .reshape(len(texts), -1)
            .T
        )
        n_visible = char_counts[_SMALL:].sum(axis=0)
        words = Words.split(self._fold(codes), offsets)
        hashes = words.hashes()
        n_words = words.counts
        text_ids = parent_indices(words.counts)
        n_repeated, max_frequency = _count_repeats(hashes, n_words)
        n_trigrams = np.maximum(n_words - 2, 0)
        trigram_hashes = ngram_hashes(hashes, 3)[
            concat_ranges(words.offsets[:-1], n_trigrams)
        ]
        return {
            "words": (n_words, 1),
            "word_length": (np.bincount(text_ids, words.lengths, len(texts)), n_words),
            "line_words": (n_words, char_counts[_LINE_FEED]),
            "capitals": (
                char_counts[_CAPITAL],
                char_counts[_CAPITAL] + char_counts[_SMALL],
            ),
            "digits": (char_counts[_DIGIT], n_visible),
            "punctuation": (char_counts[_PUNCTUATION], n_visible),
            "symbols": (char_counts[_SYMBOL], n_visible),
            "short_words": (
                np.bincount(text_ids, words.lengths <= _SHORT_WORD_LENGTH, len(texts)),
                n_words,
            ),
            "repeated_words": (n_repeated, n_words),
            "commonest_word": (max_frequency, n_words),
            "repeated_triples": (
                _count_repeats(trigram_hashes, n_trigrams)[0],
                n_trigrams,
            ),
        }
