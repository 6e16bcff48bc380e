"""Language identification using kernel ridge regression with a string kernel.

The kernel is a blended presence spectrum kernel: the cosine-normalised count of distinct character
n-grams, of every length up to ``MAX_GRAM``, that two texts share. The Nystroem approximation keeps
only the kernel columns of a few *landmark* texts, and a one-vs-rest regression is fitted on those
for each language. The landmark coefficients are then collapsed into per-n-gram weights, so scoring
a batch of texts takes a single sparse matrix product.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import slice_by_text_bytes
from postlens.llm.tables import with_struct_fields
from postlens.llm.training import SAMPLE_BYTES, SAMPLE_ROWS_PER_LABEL, sample_examples

UNDETERMINED = "und"

MAX_GRAM = 4
LANDMARKS = 256
RIDGE = 0.1

# N-gram hash width in bits. At this width the model takes one megabyte per language.
FEATURE_BITS = 18

# Scoring batch size in bytes. Also the chunk size used to hash longer texts.
STEP = 1 << 18

# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language classifier with one row of hashed n-gram weights per language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rows_per_language: int = SAMPLE_ROWS_PER_LABEL,
        sample_bytes: int = SAMPLE_BYTES,
        num_landmarks: int = LANDMARKS,
        ridge: float = RIDGE,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, ignoring null languages and texts with no letters.

        Samples at most ``rows_per_language`` distinct texts per language and ``sample_bytes`` in
        total. Each language gets an equal share of the landmarks and equal regression weight.
        """
        valid_docs = docs.filter(F.col("text").rlike(r"\p{L}"))
        sample = sample_examples(
            valid_docs, "lang", None, rows_per_language, sample_bytes
        )
        weights = np.zeros((len(sample), 1 << FEATURE_BITS), dtype=np.float32)
        if sample:
            spectra = [
                [spectrum(text) for text in examples.texts]
                for examples in sample.values()
            ]
            landmarks = [
                ngrams
                for group in spectra
                for ngrams in group[: -(-num_landmarks // len(sample))]
            ]
            for ngrams, coefficients in zip(
                landmarks, _fit_kernel_ridge(spectra, landmarks, ridge)
            ):
                weights[:, ngrams] += coefficients[:, None] / np.sqrt(len(ngrams))
        return cls(tuple(sample), weights)

    def identify(self, docs: DataFrame, passage_chars: int | None = None) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns, based only on each row's full ``text``.

        The score is the top language's share of the positive regression outputs. Ties go to the
        first language in code point order. Null texts and texts with no letters get ``und`` with
        score 0, as do all texts if the model has no languages. Rows are scored independently, so
        duplicates, null ids and empty input need no special handling. Other columns pass through.

        N-gram frequency is ignored, so a few foreign-language lines can weigh as much as the rest
        of a long text. Set ``passage_chars`` to score passages of up to that length instead,
        skipping those with no letters, and average their shares weighted by byte length.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            batches = (
                texts[rows].to_pylist() for rows in slice_by_text_bytes(texts, STEP)
            )
            return pa.concat_arrays(
                [
                    broadcast_model.value.predict(batch, passage_chars)
                    for batch in batches
                ]
            )

        return with_struct_fields(docs, predict_language("text"), "lang_pred", "score")

    def predict(
        self, texts: Sequence[str | None], passage_chars: int | None = None
    ) -> pa.StructArray:
        """Predict languages and scores for one batch within a task. See :meth:`identify`."""
        labels = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        valid_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text or ""))
        ]
        if valid_rows and self.languages:
            if passage_chars is None:
                outputs = self.outputs([spectrum(texts[row]) for row in valid_rows])
            else:
                outputs = self._bytes_by_language(
                    [texts[row] for row in valid_rows], passage_chars
                )
            clipped = np.maximum(outputs, np.finfo(float).tiny)
            labels[valid_rows] = np.array(self.languages, dtype=object)[
                outputs.argmax(axis=0)
            ]
            scores[valid_rows] = clipped.max(axis=0) / clipped.sum(axis=0)
        fields = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    def outputs(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Multiply the weights by the normalised presence matrix, giving shape (languages, texts)."""
        sizes = np.array([len(ngrams) for ngrams in spectra])
        indices = np.concatenate(spectra, dtype=np.intp)
        offsets = np.cumsum(sizes) - sizes
        sums = [
            np.add.reduceat(row.take(indices), offsets, dtype=float)
            for row in self.weights
        ]
        return np.array(sums) / np.sqrt(sizes)

    def _bytes_by_language(
        self, texts: Sequence[str], passage_chars: int
    ) -> np.ndarray:
        """Return the bytes attributed to each language, with shape (languages, texts).

        Each passage's bytes are allocated in proportion to its positive regression outputs.
        """
        totals = np.zeros((len(texts), len(self.languages)))
        row_passages = (
            (row, p)
            for row, text in enumerate(texts)
            for p in _split_passages(text, passage_chars)
        )
        for batch in batched(row_passages, -(-STEP // passage_chars)):
            rows, passages = zip(*batch)
            clipped = np.maximum(
                self.outputs([*map(spectrum, passages)]), np.finfo(float).tiny
            )
            sizes = [len(passage.encode()) for passage in passages]
            np.add.at(totals, list(rows), (clipped / clipped.sum(axis=0) * sizes).T)
        return totals.T


def spectrum(text: str) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the lower-cased, space-padded text."""
    text = f" {text.lower()} "
    ngrams = np.empty(0, dtype=np.uint32)
    for start in range(0, len(text), STEP):
        chunk = text[start : start + STEP + MAX_GRAM - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, dtype=np.uint32)
        ngram_arrays = [ngrams]
        for shift in range(MAX_GRAM):
            hashes = (hashes[:-1] + code_points[shift:]) * _HASH_MULTIPLIER
            ngram_arrays.append(hashes >> (32 - FEATURE_BITS))
        ngrams = np.sort(np.concatenate(ngram_arrays))
        ngrams = ngrams.compress(np.append(True, ngrams[1:] != ngrams[:-1]))
    return ngrams


def _split_passages(text: str, max_chars: int) -> Iterator[str]:
    """Split evenly into the fewest passages of up to ``max_chars``; skip those with no letters."""
    count = -(-len(text) // max_chars)
    passages = (
        text[n * len(text) // count : (n + 1) * len(text) // count]
        for n in range(count)
    )
    return (passage for passage in passages if any(map(str.isalpha, passage)))


def _fit_kernel_ridge(
    spectra: Sequence[Sequence[np.ndarray]],
    landmarks: Sequence[np.ndarray],
    ridge: float,
) -> np.ndarray:
    """Solve ``(K'WK + ridge * L) a = K'WY`` for ``a``, with shape (landmarks, languages).

    ``K`` is the kernel between examples and landmarks, ``L`` is the kernel between landmarks,
    ``W`` holds the sample weights and ``Y`` holds the one-hot language labels.
    """
    landmark_bitmap = np.zeros(
        (1 << FEATURE_BITS, -(-len(landmarks) // 8)), dtype=np.uint8
    )
    for index, ngrams in enumerate(landmarks):
        landmark_bitmap[ngrams, index // 8] |= 128 >> index % 8
    norms = np.sqrt([len(ngrams) for ngrams in landmarks])

    def compute_kernel_row(ngrams: np.ndarray) -> np.ndarray:
        matches = np.unpackbits(landmark_bitmap[ngrams], axis=1, count=len(landmarks))
        return matches.sum(axis=0, dtype=np.uint32) / norms / np.sqrt(len(ngrams))

    lhs = ridge * np.array([compute_kernel_row(ngrams) for ngrams in landmarks])
    rhs = []
    mean_count = np.mean([len(examples) for examples in spectra])
    for examples in spectra:
        kernel = np.array([compute_kernel_row(ngrams) for ngrams in examples])
        lhs += mean_count / len(examples) * kernel.T @ kernel
        rhs.append(mean_count * kernel.mean(axis=0))
    return np.linalg.lstsq(lhs, np.transpose(rhs))[0]
