"""A quality classifier: ordinal regression of graded ratings on hashed text features.

The features are a text's words, their first four bytes (a simple stem that groups inflected forms),
character-class bigrams, and repetition rates. Each value is the square root of a relative
frequency, which normalizes for text length. The model is fitted on a bounded sample of the rated
documents, and then scores every document in one pass.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.batches import (
    flatten_list_array,
    build_list_array,
    map_batches,
    python_values,
)
from starmill.llm.corpus import text_bytes, with_struct_fields
from starmill.llm.hashing import (
    run_start_mask,
    mix64,
    stretches,
    hash_windows,
    hash_words,
)
from starmill.llm.ordinal import TOLERANCE, CooMatrix, fit_cumulative_link, sigmoid

JUNK, TOXIC, CLEAN = range(3)
N_FEATURES = 1 << 20

_BYTES_AT_ONCE = 1 << 20
_FEATURES = "columns array<int>, values array<float>"
_PUNCTUATION = string.punctuation.encode()
_WITHOUT_PUNCTUATION = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
# Each entry is a character class. Lowercase letters and all other bytes share one extra class.
_CLASSES = (string.ascii_uppercase, string.digits, " \t", "\r\n", *string.punctuation)
_N_CLASSES = len(_CLASSES) + 1
_CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, chars in enumerate(_CLASSES, 1) if chr(byte) in chars),
        0,
    )
    for byte in range(256)
)
# Feature hashes for all character-class bigrams and the two repetition rates.
_SHAPE_HASHES = mix64(np.arange(1, _N_CLASSES**2 + 3, dtype=np.uint64))


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes % N_FEATURES).astype(np.int32)


def _hash_words_and_stems(stretch: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text chunk's word hashes, and the feature indices of its words and their stems."""
    words = stretch.lower().translate(_WITHOUT_PUNCTUATION).split()
    word_hashes = hash_words(words)
    stem_hashes = mix64(np.array(words, "S4").view(np.uint32))
    return word_hashes, _hash_to_feature_index(
        np.concatenate((word_hashes, stem_hashes))
    )


def _count_char_class_bigrams(content: bytes) -> np.ndarray:
    """Count each ordered pair of adjacent character classes."""
    counts = np.zeros(_N_CLASSES**2, np.int64)
    for start in range(0, len(content), _BYTES_AT_ONCE):
        chunk = content[start : start + _BYTES_AT_ONCE + 1].translate(_CLASS_OF_BYTE)
        classes = np.frombuffer(chunk, np.uint8).astype(np.intp)
        counts += np.bincount(
            classes[:-1] * _N_CLASSES + classes[1:], minlength=len(counts)
        )
    return counts


def text_features(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sparse feature indices and values. The indices may contain duplicates."""
    word_hashes, indices = map(
        np.concatenate, zip(*map(_hash_words_and_stems, stretches(content)))
    )
    indices, counts = np.unique(indices, return_counts=True)
    n_words = max(len(word_hashes), 1)

    bigram_counts = _count_char_class_bigrams(content)
    n_adjacent_repeats = np.count_nonzero(word_hashes[1:] == word_hashes[:-1])
    n_duplicate_trigrams = np.count_nonzero(
        ~run_start_mask(np.sort(hash_windows(word_hashes, 3)))
    )
    repetition_rates = [n_adjacent_repeats / n_words, n_duplicate_trigrams / n_words]
    shape_features = np.concatenate(
        (bigram_counts / max(len(content) - 1, 1), repetition_rates)
    )
    nonzero = shape_features.nonzero()[0]

    indices = np.concatenate((indices, _hash_to_feature_index(_SHAPE_HASHES[nonzero])))
    return indices, np.sqrt(
        np.concatenate((counts / n_words, shape_features[nonzero])), dtype=np.float32
    )


def _hashed_features(texts: pa.Array) -> pa.Array:
    indices, values = zip(*map(text_features, python_values(texts)))
    offsets = np.cumsum([0, *map(len, indices)])
    list_arrays = [
        build_list_array(np.concatenate(arrays), offsets)
        for arrays in (indices, values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _to_sparse_matrix(features: pa.StructArray) -> CooMatrix:
    columns, offsets = flatten_list_array(features.field("columns"))
    values, _ = flatten_list_array(features.field("values"))
    rows = np.repeat(np.arange(len(features), dtype=np.int32), np.diff(offsets))
    return CooMatrix(
        rows, columns.to_numpy(), values.to_numpy(), (len(features), N_FEATURES)
    )


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map the binary ``quality`` and ``toxic`` labels to a ``grade``: junk, toxic or clean.

    Low-quality text is junk regardless of toxicity. The grade is null if a label it needs is null.
    """
    quality, toxic = F.col("quality"), F.col("toxic")
    toxicity_grade = F.when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    grade = F.when(quality == 0, JUNK).when(quality == 1, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: nonzero ``weights``, their feature ``columns``, and grade ``thresholds``."""

    columns: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        n_grades: int = 3,
        max_examples: int = 8000,
        penalty: float = 0.05,
        tolerance: float = TOLERANCE,
    ) -> QualityModel:
        """Fit on ``ratings``, which map ``doc_id`` to a ``grade`` from 0 to ``n_grades`` - 1.

        The training sample is the ``max_examples`` rated documents with the lowest id hashes, and
        only its features are collected to the driver. Null, out-of-range and unmatched ratings are
        ignored. Ids are deduplicated, keeping the lowest grade and the first text in byte order.
        With no ratings there is no basis for rejecting a text, so every text gets the top grade.
        Training stops when the relative improvement of a pass is below ``tolerance``.
        """
        if n_grades < 2:
            raise ValueError(f"there must be at least two grades, not {n_grades}")
        sample = (
            ratings.filter(F.col("grade").between(0, n_grades - 1))
            .groupBy("doc_id")
            .agg(F.min("grade").cast("int").alias("grade"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        contents = docs.select("doc_id", text_bytes().alias("content"))
        rated = contents.join(F.broadcast(sample), "doc_id")
        texts = rated.groupBy("doc_id", "grade").agg(F.min("content").alias("content"))
        features = map_batches(F.col("content"), _hashed_features, _FEATURES)
        examples = texts.select("doc_id", "grade", features.alias("features")).toArrow()
        if not examples.num_rows:
            return cls(
                np.empty(0, np.intp), np.empty(0), np.full(n_grades - 1, -np.inf)
            )
        examples = examples.sort_by("doc_id")
        matrix = _to_sparse_matrix(examples["features"].combine_chunks())
        grades = examples["grade"].to_numpy()
        weights, thresholds = fit_cumulative_link(
            matrix, grades, n_grades, penalty, tolerance
        )
        return cls(np.flatnonzero(weights), weights[weights != 0], thresholds)

    def _judgement(self, min_grade: int | None, min_probability: float) -> Column:
        min_grade = len(self.thresholds) if min_grade is None else min_grade
        if not 1 <= min_grade <= len(self.thresholds):
            raise ValueError(
                f"min_grade must be from 1 to {len(self.thresholds)}, not {min_grade}"
            )

        def score_batch(texts: pa.Array) -> pa.Array:
            weights = np.zeros(N_FEATURES)
            weights[self.columns] = self.weights
            scores = _to_sparse_matrix(_hashed_features(texts)).times(weights)
            exceedance_probs = sigmoid(scores - self.thresholds[:, None])
            tail_prob = exceedance_probs[min_grade - 1]
            return pa.StructArray.from_arrays(
                [exceedance_probs.sum(axis=0), tail_prob, tail_prob >= min_probability],
                ["expected_grade", "tail_probability", "keep"],
            )

        result_type = "expected_grade double, tail_probability double, keep boolean"
        return map_batches(text_bytes(), score_batch, result_type)

    def score(
        self,
        docs: DataFrame,
        min_grade: int | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Add each document's ``expected_grade``, ``tail_probability`` and ``keep``.

        ``tail_probability`` is P(grade >= ``min_grade``), where ``min_grade`` defaults to the top
        grade. ``keep`` is true if that probability is at least ``min_probability``. Each row is
        scored independently on its full text. Null or empty text has no features, so its grade
        depends only on the thresholds. Existing columns with these names are overwritten, and empty
        input yields no rows.
        """
        return with_struct_fields(docs, self._judgement(min_grade, min_probability))

    def select(
        self,
        docs: DataFrame,
        min_grade: int | None = None,
        min_probability: float = 0.5,
    ) -> DataFrame:
        """Filter to the rows that ``score`` would mark ``keep``, without adding columns."""
        return docs.filter(self._judgement(min_grade, min_probability)["keep"])
