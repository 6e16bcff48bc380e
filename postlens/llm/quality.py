"""Compression-based document quality classifier.

One Zstandard dictionary is trained on good text and one on bad text. A document's *compression
ratios* are its compressed size under each dictionary divided by its original size, and Platt
scaling converts their difference to a probability. Calibration fits a separate weight per ratio,
because highly repetitive text compresses to almost nothing under both dictionaries and the plain
difference would be uninformative.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.training import (
    SAMPLE_BYTES,
    SAMPLE_ROWS_PER_LABEL,
    Examples,
    sample_examples,
)

BAD, GOOD = 0, 1

DICTIONARY_BYTES = 64 << 10
COMPRESSION_LEVEL = 3

# Texts are compressed in chunks of up to this size. In a single long frame, back-references to the
# text itself would replace the dictionary, and all long documents would get similar scores.
CHUNK_BYTES = 512

# Calibration is out-of-fold: each example is compressed with dictionaries trained without it.
CALIBRATION_FOLDS = 4

# Sizes in bytes of the dictionary segments (k) and of the substrings used to score them (d).
_SEGMENT, _SUBSTRING = 16, 6

# Below this size there is too little data to train on, so the raw bytes are used as the dictionary.
_MIN_TRAINING_BYTES = 16 << 10


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) dictionaries, with log-odds coefficients for their ratios and an intercept."""

    dictionaries: tuple[bytes, bytes]
    calibration: tuple[float, float, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_label: int = SAMPLE_ROWS_PER_LABEL,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> "QualityModel":
        """Train on ``labels``, which has ``doc_id`` and ``quality`` (1 for good, 0 for bad).

        Samples at most ``rows_per_label`` distinct texts per class and ``sample_bytes`` in total,
        reweighted to the true class proportions. Other labels, null labels and null ids are ignored.
        With fewer than two classes, every text scores the smoothed fraction of good labels.
        """
        valid_labels = labels.filter(F.col("quality").isin(BAD, GOOD))
        sample = sample_examples(
            docs, "quality", valid_labels, rows_per_label, sample_bytes
        )
        examples_by_class = [
            sample.get(label, Examples([], 0)) for label in (BAD, GOOD)
        ]
        populations = np.array([examples.population for examples in examples_by_class])
        texts_by_class = [
            [text.encode() for text in examples.texts] for examples in examples_by_class
        ]
        if not all(texts_by_class):
            odds = (populations[GOOD] + 1) / (populations[BAD] + 1)
            return cls((b"", b""), (0.0, 0.0, float(np.log(odds))))
        # The calibration transfers to the final model only if all dictionaries are built the same way.
        folds = range(CALIBRATION_FOLDS)
        available_bytes = min(
            sum(map(len, texts))
            for fold in folds
            for texts in _exclude_fold(texts_by_class, fold)
        )
        calibration = _calibrate(
            _out_of_fold_ratios(texts_by_class, available_bytes), populations
        )
        return cls(_train_dictionaries(texts_by_class, available_bytes), calibration)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good, using the full text regardless of length.

        Null and empty texts have ratios of zero. Only the text is used, so equal texts score equally.
        """

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            ratios = _compression_ratios(
                self.dictionaries, (value.as_py() or b"" for value in texts)
            )
            return pa.array(
                _sigmoid((_add_intercept(ratios) * self.calibration).sum(axis=1))
            )

        return predict_quality(text.cast("binary"))


def _split_chunks(text: bytes) -> list[bytes]:
    count = -(-len(text) // CHUNK_BYTES)
    return [
        text[len(text) * n // count : len(text) * (n + 1) // count]
        for n in range(count)
    ]


def _exclude_fold(
    texts_by_class: Sequence[Sequence[bytes]], fold: int
) -> list[list[bytes]]:
    return [
        [t for n, t in enumerate(texts) if n % CALIBRATION_FOLDS != fold]
        for texts in texts_by_class
    ]


def _train_dictionaries(
    texts_by_class: Sequence[Sequence[bytes]], available_bytes: int
) -> tuple[bytes, ...]:
    """Train one dictionary per class, all with the same size derived from ``available_bytes``."""
    if available_bytes < _MIN_TRAINING_BYTES:
        return tuple(b"".join(texts)[:available_bytes] for texts in texts_by_class)
    size = min(DICTIONARY_BYTES, available_bytes // 4)
    samples = (
        [chunk for text in texts for chunk in _split_chunks(text)]
        for texts in texts_by_class
    )
    return tuple(
        zstandard.train_dictionary(
            size, chunks, k=_SEGMENT, d=_SUBSTRING, level=COMPRESSION_LEVEL
        ).as_bytes()
        for chunks in samples
    )


def _compression_ratios(
    dictionaries: Sequence[bytes], texts: Iterable[bytes]
) -> np.ndarray:
    """Return compression ratios, capped at 1, with shape (texts, dictionaries)."""
    compressors = [
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(content),
            write_dict_id=False,
        )
        for content in dictionaries
    ]
    ratios = []
    for text in texts:
        chunks = _split_chunks(text)
        compressed_sizes = (
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors
        )
        ratios += [min(size / max(len(text), 1), 1.0) for size in compressed_sizes]
    return np.reshape(ratios, (-1, len(dictionaries)))


def _out_of_fold_ratios(
    texts_by_class: Sequence[Sequence[bytes]], available_bytes: int
) -> list[np.ndarray]:
    """Return each text's ratios, grouped by class, using dictionaries trained on the other folds."""
    ratios = [[] for _ in texts_by_class]
    for fold in range(CALIBRATION_FOLDS):
        dictionaries = _train_dictionaries(
            _exclude_fold(texts_by_class, fold), available_bytes
        )
        for texts, class_ratios in zip(texts_by_class, ratios):
            class_ratios.append(
                _compression_ratios(dictionaries, texts[fold::CALIBRATION_FOLDS])
            )
    return [np.concatenate(class_ratios) for class_ratios in ratios]


def _calibrate(
    ratios: Sequence[np.ndarray], populations: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression on the compression ratios, using Platt's smoothed targets.

    Better compression under the good dictionary must never lower the score, and better compression
    under the bad one must never raise it. Ratios whose coefficients have the wrong sign are dropped.
    """
    counts = np.array([len(class_ratios) for class_ratios in ratios])
    targets = np.repeat([1, counts[GOOD] + 1] / (counts + 2), counts)
    weights = np.repeat(populations / populations.sum() / counts, counts)
    features = _add_intercept(np.concatenate(ratios))
    while True:
        coefficients = _fit_logistic_regression(
            features, targets, weights
        ) * features.any(axis=0)
        has_wrong_sign = coefficients * [1, -1, 0] < 0
        if not has_wrong_sign.any():
            return tuple(coefficients.tolist())
        features[:, has_wrong_sign] = 0


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression using damped Newton steps."""

    def loss(coefficients: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefficients)
            - targets * (features @ coefficients)
        )

    coefficients = np.zeros(features.shape[1])
    while True:
        probabilities = _sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features
        step = np.linalg.lstsq(
            hessian, features.T @ (weights * (targets - probabilities))
        )[0]
        candidate = min(
            (coefficients + step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(candidate) > loss(coefficients) - 1e-12:
            return coefficients
        coefficients = candidate


def _add_intercept(ratios: np.ndarray) -> np.ndarray:
    return np.column_stack([ratios, np.ones(len(ratios))])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
