"""Tests for ordinal quality model fitting and its accuracy on held-out documents."""

import math
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from starmill.llm import jobs
from starmill.llm.corpus import read_corpus_table
from starmill.llm.hashing import mix64
from starmill.llm.ordinal import (
    CooMatrix,
    fit_cumulative_link,
    compute_loss_and_gradients,
    sigmoid,
)
from starmill.llm.quality import (
    CLEAN,
    JUNK,
    N_FEATURES,
    TOXIC,
    QualityModel,
    grades_from_labels,
)
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    assert_only_adds_columns,
    documents,
    prose,
    read_sample_rows,
)
from tests.support import assert_rows, create_df

RATINGS_SCHEMA = "doc_id bigint, grade int"


def _generate_text(doc_id):
    """Generate synthetic junk, toxic or clean text. "grumph" is a placeholder for an insult."""
    text = prose(doc_id, 60)
    return [text.upper().replace(" ", "!! "), f"grumph {text} grumph", text][doc_id % 3]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(doc_id, _generate_text(doc_id)) for doc_id in range(150)]
        + [(1, _generate_text(1))],
    )
    invalid_ratings = [(None, 0), (2, None), (2, 9), (2, -1), (999, 0)]
    ratings = create_df(
        spark,
        [(i, i % 3) for i in range(150)] + [(0, 2), *invalid_ratings],
        RATINGS_SCHEMA,
    )
    return QualityModel.fit(docs, ratings)


def test_gradients_match_finite_differences():
    scores = np.array([-1, 0.3, 2, 0.5])
    thresholds = np.array([-0.5, 0.2, 1])
    grades = np.arange(4)
    loss, score_grad, threshold_grad = compute_loss_and_gradients(
        scores, thresholds, grades
    )
    tail_probs = sigmoid(scores[:, None] - np.array([-np.inf, *thresholds, np.inf]))
    assert loss == pytest.approx(-np.log(-np.diff(tail_probs).diagonal()).sum())
    perturbed_losses = [
        compute_loss_and_gradients(scores + delta[:4], thresholds + delta[4:], grades)[
            0
        ]
        for delta in 1e-7 * np.eye(7)
    ]
    assert [*score_grad, *threshold_grad] == pytest.approx(
        (perturbed_losses - loss) / 1e-7, abs=1e-5
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-2.0, -0.5, 0.5, 3.0]
    dense = rng.normal(size=(8000, 3))
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    matrix = CooMatrix(*np.nonzero(dense), dense.ravel(), dense.shape)
    fitted = fit_cumulative_link(matrix, grades, 5, penalty=0.01)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.12)


@pytest.mark.parametrize("present", [[0], [1], [2], [0, 2]])
def test_fit_handles_grades_absent_from_training_data(present):
    grades = np.array(present * 20)
    matrix = CooMatrix(
        np.arange(len(grades)), grades, np.ones(len(grades)), (len(grades), 3)
    )
    weights, thresholds = fit_cumulative_link(matrix, grades, 3, penalty=0.05)
    assert thresholds[0] < thresholds[1]
    assert list(np.searchsorted(thresholds, matrix.times(weights))) == list(grades)


def test_predicts_grades_for_unseen_documents(spark, model):
    docs = documents(
        spark, [(doc_id, _generate_text(doc_id)) for doc_id in range(300, 360)]
    )
    for row in model.score(docs).collect():
        assert round(row.expected_grade) == row.doc_id % 3
        assert row.keep == (row.doc_id % 3 == CLEAN) == (row.tail_probability > 0.5)
    assert_rows(
        model.select(docs, min_grade=TOXIC), docs.where(f"doc_id % 3 != {JUNK}")
    )


def test_held_out_accuracy_on_sample_labels(spark, larger_dir):
    docs = read_corpus_table(spark, larger_dir)
    ratings = grades_from_labels(read_corpus_table(spark, larger_dir, "labels"))
    scored_df = QualityModel.fit(docs, ratings.where("doc_id % 4 > 0")).score(docs)
    held_out = (
        scored_df.join(ratings.where("doc_id % 4 = 0"), "doc_id")
        .toPandas()
        .groupby("grade")
    )
    keep_rate = held_out["keep"].mean()
    assert (
        keep_rate[JUNK] <= 0.1 and keep_rate[TOXIC] <= 0.25 and keep_rate[CLEAN] >= 0.97
    )
    assert held_out["expected_grade"].mean().is_monotonic_increasing


def _reference_features(text):
    """Yield (hash, relative frequency) for each text feature, using naive counting."""
    data = (text or "").encode()
    words = re.findall(
        rb"[^\s%s]+" % re.escape(string.punctuation.encode()), data.lower()
    )
    stems = np.array([int.from_bytes(word[:4], "little") for word in words], np.uint32)
    hashes = [*map(xxhash.xxh3_64_intdigest, words), *mix64(stems).tolist()]
    yield from (
        (bucket, n / len(words))
        for bucket, n in Counter(h % N_FEATURES for h in hashes).items()
    )

    classes = [
        "",
        string.ascii_uppercase,
        string.digits,
        " \t",
        "\r\n",
        *string.punctuation,
    ]
    class_by_byte = {
        ord(char): class_id for class_id, chars in enumerate(classes) for char in chars
    }
    shape_hashes = mix64(np.arange(1, len(classes) ** 2 + 3, dtype=np.uint64)).tolist()
    for (a, b), n in Counter(
        pairwise(class_by_byte.get(byte, 0) for byte in data)
    ).items():
        yield shape_hashes[a * len(classes) + b], n / (len(data) - 1)
    trigrams = list(zip(words, words[1:], words[2:]))
    yield shape_hashes[-2], sum(a == b for a, b in pairwise(words)) / max(len(words), 1)
    yield shape_hashes[-1], (len(trigrams) - len(set(trigrams))) / max(len(words), 1)


def test_job_matches_reference_scorer(spark, sample_dir):
    ratings = grades_from_labels(read_corpus_table(spark, sample_dir, "labels"))
    fitted = QualityModel.fit(read_corpus_table(spark, sample_dir), ratings)
    weights = dict(zip(fitted.columns.tolist(), fitted.weights.tolist()))

    def score_document(doc_id, text):
        score = sum(
            weights.get(h % N_FEATURES, 0) * freq**0.5
            for h, freq in _reference_features(text)
        )
        tail_probs = [
            (1 + math.tanh((score - threshold) / 2)) / 2
            for threshold in fitted.thresholds
        ]
        return doc_id, sum(tail_probs), tail_probs[-1], tail_probs[-1] >= 0.5

    expected = sorted(score_document(*row) for row in read_sample_rows(sample_dir))
    actual = sorted(jobs.quality_grades(spark, sample_dir).collect())
    assert np.array(actual, float) == pytest.approx(np.array(expected, float), abs=1e-4)


def test_edge_case_documents(spark, model):
    scored = model.score(documents(spark, EDGE_CASE_DOCUMENTS)).collect()
    assert_rows([row[:2] for row in scored], EDGE_CASE_DOCUMENTS)
    assert all(
        0 <= 2 * row.tail_probability <= row.expected_grade <= 2 for row in scored
    )
    predictions = {(row.text or "", *row[2:]) for row in scored}
    assert len(predictions) == len({text or "" for _, text in EDGE_CASE_DOCUMENTS})


def test_keeps_all_documents_when_no_ratings_match(spark):
    docs = documents(spark, [(1, None), (2, _generate_text(0))])
    assert_rows(
        QualityModel.fit(docs, create_df(spark, [(7, 0)], RATINGS_SCHEMA)).select(docs),
        docs,
    )


def test_grade_is_null_when_required_label_is_null(spark):
    labels = [(1, 0, None), (2, 0, 1), (3, 1, 1), (4, 1, 0), (5, 1, None), (6, None, 0)]
    grades = grades_from_labels(
        create_df(spark, labels, "doc_id bigint, quality int, toxic int")
    )
    assert_rows(grades, enumerate([JUNK, JUNK, TOXIC, CLEAN, None, None], 1))


def test_job_grades_all_documents_with_capped_training_sample(spark, sample_dir):
    graded_df = jobs.quality_grades(spark, sample_dir, max_examples=40)
    doc_ids = read_corpus_table(spark, sample_dir).select("doc_id")
    assert_rows(graded_df.dropna().select("doc_id"), doc_ids)


def test_conflicting_columns_and_empty_input(spark, model):
    assert_only_adds_columns(
        spark, model.score, ["expected_grade", "tail_probability", "keep"]
    )
