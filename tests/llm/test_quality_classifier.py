"""Test the quality classifier's components against NumPy and its accuracy on held-out labels."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtsight.llm.quality_classifier import (
    FourierFeatures,
    QualityModel,
    classify_quality,
    fit_isotonic,
)
from courtsight.llm.queries import quality_scores
from courtsight.llm.text_statistics import STATISTICS
from courtsight.runtime import create_small_dataframe
from tests.helpers import to_sorted_pandas, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    documents,
    read_input_docs,
    sort_rows,
    make_docs,
    random_text,
    words_of,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_text_statistics(text: str | None) -> list[float]:
    data = (text or "").encode()
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_bytes, n_words, n_lines = (max(len(parts), 1) for parts in (data, words, lines))
    byte_classes = (
        b"A-Z",
        b"0-9",
        rb"\s",
        rb".,;:?'\"()\-",
        rb"!#$%&*+/<=>@\[\\\]^_`{|}~",
        b"\x80-\xff",
    )
    return [
        *(
            len(re.findall(b"[%b]" % byte_class, data)) / n_bytes
            for byte_class in byte_classes
        ),
        sum(n / n_bytes * math.log2(n_bytes / n) for n in Counter(data).values()),
        *(
            math.log(1 + n)
            for n in (len(words), len(data) / n_words, len(words) / n_lines)
        ),
        len(set(words)) / n_words,
        sum(n - 1 for _, n in Counter(words).most_common(1)) / n_words,
        sum(n - 1 for n in Counter(zip(words, words[1:])).values()) / n_words,
        sum(n - 1 for n in Counter(lines).values()) / n_lines,
    ]


def reference_isotonic_fit(sums: np.ndarray, counts: np.ndarray) -> list[float]:
    n_bins = len(sums)
    return [
        max(
            min(
                sums[start:end].sum() / counts[start:end].sum()
                for end in range(n + 1, n_bins + 1)
            )
            for start in range(n + 1)
        )
        for n in range(n_bins)
    ]


def test_scores_match_leave_one_out_reference(spark):
    # Synthetic prose with increasing noise, and labels only loosely correlated with the noise level.
    texts = [random_text(n, 40 + 3 * n) + "\nBUY #1 now!" * (n % 10) for n in range(60)]
    docs = [*make_docs(texts), *EDGE_CASE_DOCS]
    labels = (np.arange(45) % 10 + np.random.default_rng(0).normal(0, 2, 45) < 5) * 1
    statistics = np.array([reference_text_statistics(doc.text) for doc in docs])
    mean = statistics[:45].mean(axis=0)
    std = statistics[:45].std(axis=0)
    frequencies = np.random.default_rng(0).normal(size=(len(STATISTICS), 192)) / 4
    angles = (statistics - mean) / np.where(std > 0, std, 1) @ frequencies
    features = np.c_[
        np.cos(angles) / 192**0.5, np.sin(angles) / 192**0.5, np.ones(len(docs))
    ]

    def fit_predict_ridge(train_indices: np.ndarray) -> np.ndarray:
        kernel = features @ features[train_indices].T
        return kernel @ np.linalg.solve(
            kernel[train_indices] + 0.03 * np.eye(len(train_indices)),
            labels[train_indices],
        )

    leave_one_out_scores = np.array(
        [fit_predict_ridge(np.delete(np.arange(45), n))[n] for n in range(45)]
    )
    bins = pd.DataFrame({"score": leave_one_out_scores, "label": labels}).groupby(
        np.ceil(leave_one_out_scores * 512)
    )
    calibration_curve = reference_isotonic_fit(
        bins.label.sum().to_numpy(), bins.size().to_numpy()
    )
    expected = np.interp(
        fit_predict_ridge(np.arange(45)), bins.score.mean(), calibration_curve
    )
    assert len(set(calibration_curve)) > 2

    labels_df = create_small_dataframe(spark, enumerate(labels.tolist()), LABELS_SCHEMA)
    actual = collect_sorted_rows(
        classify_quality(documents(spark, docs), labels_df), "doc_id", "score"
    )
    expected = [
        score for _, score in sort_rows(zip((doc.doc_id for doc in docs), expected))
    ]
    np.testing.assert_allclose([score for _, score in actual], expected, atol=1e-6)


def test_held_out_labels_are_predicted_without_leakage(spark, ten_leagues, tmp_path):
    scores = to_sorted_pandas(quality_scores(spark, ten_leagues), "doc_id")
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    labelled = scores.merge(pd.read_parquet(f"{ten_leagues}/labels.parquet"))
    positive_rates = labelled[labelled.held_out].groupby("quality").predicted.mean()
    assert positive_rates[1] >= 0.97 and positive_rates[0] <= 0.1

    flipped_labels = dict(
        zip(labelled.doc_id.tolist(), (labelled.quality ^ labelled.held_out) * 1)
    )
    rescored_df = quality_scores(
        spark, write_corpus(tmp_path, read_input_docs(ten_leagues), flipped_labels)
    )
    np.testing.assert_allclose(
        to_sorted_pandas(rescored_df, "doc_id").score, scores.score, atol=1e-6
    )


def test_distributed_fit_matches_ridge_solution_and_is_calibrated(spark):
    rng = np.random.default_rng(0)
    statistics = rng.normal(size=(4_000, len(STATISTICS)))
    probabilities = np.where(statistics[:, 0] > 0, 0.9, 0.2)
    labels = (rng.random(len(probabilities)) < probabilities).astype(float)
    training_df = spark.createDataFrame(
        pa.table({"statistics": statistics.tolist(), "label": labels})
    )
    model = QualityModel.fit(training_df.repartition(5), frequencies=40, penalty=0.5)

    features = model.features.of(statistics)
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(81), features.T @ labels
    )
    np.testing.assert_allclose(model.weights, expected, atol=1e-8)
    scored = to_sorted_pandas(
        training_df.withColumn("score", model.score(training_df.statistics))
    )
    for _, quartile in scored.groupby(pd.qcut(scored.score, 4), observed=True):
        assert quartile.label.mean() == pytest.approx(quartile.score.mean(), abs=0.05)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(10, 3))
    features = FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 20_000))
    ).of(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features[:, :-1] @ features[:, :-1].T, kernel, atol=0.03)


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 5)), min_size=1, max_size=9)
)
def test_isotonic_fit_matches_min_max_solution(bins):
    sums, counts = np.array(bins, dtype=float).T
    np.testing.assert_allclose(
        fit_isotonic(sums, counts), reference_isotonic_fit(sums, counts)
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    labels = [
        (907, 0),
        (908, 0),
        (-909, 0),
        (910, 1),
        (910, 1),
        (911, 1),
        (903, None),
        (None, 0),
    ]
    docs_df = documents(spark, EDGE_CASE_DOCS)
    scores = collect_sorted_rows(
        classify_quality(docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)),
        "doc_id",
        "score",
    )
    assert len(scores) == len(EDGE_CASE_DOCS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[900] == pytest.approx(dict(scores)[901])

    default_scores_df = classify_quality(
        docs_df, create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert set(collect_sorted_rows(default_scores_df, "score", "predicted")) == {
        (0.5, 1)
    }


def test_empty_table_returns_no_scores(spark):
    assert not collect_sorted_rows(
        classify_quality(
            documents(spark, []), create_small_dataframe(spark, [(1, 1)], LABELS_SCHEMA)
        )
    )
