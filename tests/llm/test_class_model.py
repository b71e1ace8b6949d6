"""Test class model scores against per-token sums and learned classes against known ones."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtsight.llm import bigrams as bigram_tables
from courtsight.llm.class_model import ClassModel
from courtsight.llm.exchange import (
    MoveScorer,
    count_class_bigrams,
    exchange_classes,
    refine_classes,
)
from courtsight.llm.queries import language_model_scores
from tests.helpers import to_sorted_pandas, collect_sorted_rows
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    documents,
    read_input_docs,
    sort_rows,
    make_docs,
    words_of,
)

END_TOKEN = " "
# A synthetic language whose sentences take one word from each class in turn.
WORD_CLASSES = [
    ["the", "a", "one"],
    ["cat", "dog", "owl", "fox"],
    ["runs", "sits", "naps"],
]


def reference_tokens(text: str | None) -> list[str]:
    return [*words_of(text, fold_case=True), END_TOKEN]


def reference_log_likelihood(
    bigrams: np.ndarray, labels: np.ndarray, num_classes: int
) -> float:
    counts = count_class_bigrams(bigrams, labels, num_classes)
    sizes = counts.sum(axis=0)
    return sum(n * math.log(n) for n in counts.ravel() if n) - 2 * sizes @ np.log(
        sizes.clip(1)
    )


def random_clustering(
    seed: int, num_tokens: int, num_classes: int
) -> tuple[np.ndarray, ...]:
    """Generate bigram counts, class labels and contexts for 12 units. Classes may be empty."""
    rng = np.random.default_rng(seed)
    sequence = rng.zipf(1.4, num_tokens) % 12
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (sequence, np.roll(sequence, -1)), 1)
    labels = np.append(0, rng.integers(1, num_classes, 11))
    off_diag = bigrams - np.diag(bigrams.diagonal())
    one_hot = np.eye(num_classes)[labels]
    contexts = np.column_stack(
        [off_diag @ one_hot, off_diag.T @ one_hot, bigrams.diagonal()]
    )
    return bigrams, labels, contexts


def reference_move_gains(
    bigrams: np.ndarray, labels: np.ndarray, num_classes: int
) -> np.ndarray:
    """Compute each [unit, class] move's gain by brute force; the boundary's gains are 0."""
    gains = np.zeros((len(bigrams), num_classes))
    baseline = reference_log_likelihood(bigrams, labels, num_classes)
    for unit, target in product(range(1, len(bigrams)), range(1, num_classes)):
        moved = np.where(np.arange(len(bigrams)) == unit, target, labels)
        gains[unit, target] = (
            reference_log_likelihood(bigrams, moved, num_classes) - baseline
        )
    return gains


def test_job_counts_exactly_and_beats_unigram_baseline_on_held_out_docs(
    spark, ten_leagues
):
    docs = read_input_docs(ten_leagues)
    held_out = [zlib.crc32(b"%d" % doc.doc_id) % 10 == 0 for doc in docs]
    texts = [reference_tokens(doc.text) for doc in docs]
    counts = Counter(
        token
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for token in text
    )
    total = counts.total() + 0.1 * (len(counts) + 1)

    actual = to_sorted_pandas(language_model_scores(spark, ten_leagues), "doc_id")
    assert list(actual.held_out) == held_out and set(actual.train_tokens) == {
        counts.total()
    }
    assert list(actual.n_tokens) == list(map(len, texts))
    assert list(actual.n_known) == [
        sum(token in counts for token in text) for text in texts
    ]
    baseline = [
        sum(math.log10((counts[token] + 0.1) / total) for token in text)
        for text in texts
    ]
    np.testing.assert_allclose(actual.base_score, baseline)
    assert (actual.score > actual.base_score)[actual.held_out].mean() > 0.9


def test_model_recovers_known_classes_and_is_sensitive_to_word_order(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(words) for words in WORD_CLASSES * 4) for _ in range(60)
    ]
    model = ClassModel.fit(documents(spark, make_docs(texts)), classes=4)
    actual = [
        set(model.classes[model.units.of(pa.array(words))]) for words in WORD_CLASSES
    ]
    assert sorted(map(tuple, actual)) == [(1,), (2,), (3,)]

    scored_df = model.score(
        documents(spark, make_docs(["The owl naps", "naps owl the"]))
    )
    (_, fluent_ppl), (_, reversed_ppl) = collect_sorted_rows(
        scored_df, "doc_id", "perplexity"
    )
    assert fluent_ppl < 4 and reversed_ppl > 100


def test_many_words_with_same_suffix_are_clustered_by_context(spark):
    # Two synthetic word groups that can only be distinguished by context.
    groups = [[f"{prefix}{i}ing" for i in range(800)] for prefix in "xy"]
    groups[0].append("long" * 10 + "ing")
    texts = [f"{word} helps" for word in groups[0]] + [
        f"we like {word}" for word in groups[1]
    ]
    model = ClassModel.fit(documents(spark, make_docs(texts * 2)), classes=7)
    first, second = (
        set(model.classes[model.units.of(pa.array(words))]) for words in groups
    )
    assert not first & second


def test_reassigning_any_repeated_word_does_not_improve_fitted_model(spark):
    sequences = np.random.default_rng(0).zipf(1.3, (20, 40)) % 30
    texts = [" ".join(f"w{n}" for n in seq) for seq in sequences]
    model = ClassModel.fit(
        documents(spark, make_docs(texts)), 4, frequent_words=3, tolerance=0
    )
    words = sorted({word for text in texts for word in text.split()})
    unit_ids = dict(zip(words, model.units.of(pa.array(words)))) | {END_TOKEN: 0}
    bigrams = np.zeros((model.units.size,) * 2)
    for text in texts:
        for previous, token in pairwise([END_TOKEN, *reference_tokens(text)]):
            bigrams[unit_ids[previous], unit_ids[token]] += 1
    for word in words:
        for target in range(1, 4):
            moved = np.where(
                np.arange(len(bigrams)) == unit_ids[word], target, model.classes
            )
            assert (
                reference_log_likelihood(bigrams, moved, 4)
                <= reference_log_likelihood(bigrams, model.classes, 4) + 1e-6
            )


def test_bucketed_bigrams_and_class_lookup_table_give_same_model(spark, monkeypatch):
    sequences = np.random.default_rng(1).zipf(1.2, (30, 30)) % 40
    docs_df = documents(
        spark, make_docs(" ".join(f"w{n}" for n in seq) for seq in sequences)
    )
    expected = ClassModel.fit(docs_df, 5, frequent_words=2, tolerance=0.01)
    monkeypatch.setattr(bigram_tables, "_PAIRS_PER_BUCKET", 150)
    actual = ClassModel.fit(
        docs_df, 5, frequent_words=2, tolerance=0.01, max_listed_units=12
    )
    assert len(actual.classes) == 12 + 5 < len(expected.classes)
    np.testing.assert_array_equal(actual.transitions, expected.transitions)
    assert collect_sorted_rows(actual.score(docs_df)) == collect_sorted_rows(
        expected.score(docs_df)
    )


def test_edge_case_scores_match_per_token_sums_for_any_bucket_size(spark):
    model = ClassModel.fit(
        documents(spark, EDGE_CASE_DOCS[:-2]), 5, frequent_words=20, endings=10
    )
    counts = Counter(
        token for doc in EDGE_CASE_DOCS[:-2] for token in reference_tokens(doc.text)
    )
    vocabulary = list(
        {word for doc in EDGE_CASE_DOCS for word in words_of(doc.text, fold_case=True)}
    )
    classes = dict(
        zip(vocabulary, model.classes[model.units.of(pa.array(vocabulary))])
    ) | {END_TOKEN: 0}

    transition_counts = np.zeros((5, 5))
    for doc in EDGE_CASE_DOCS[:-2]:
        for previous, token in pairwise([END_TOKEN, *reference_tokens(doc.text)]):
            transition_counts[classes[previous], classes[token]] += 1
    np.testing.assert_array_equal(model.transitions, transition_counts)
    transitions = model.transition_probabilities()
    totals = np.array([0, 0.1, 0.1, 0.1, 0.1])
    np.testing.assert_allclose(transitions.sum(axis=1), 1)
    for token, count in counts.items():
        totals[classes[token]] += count + 0.1

    def reference_score(text: str | None) -> float:
        return sum(
            math.log10(
                transitions[classes[a], classes[b]]
                * (counts[b] + 0.1)
                / totals[classes[b]]
            )
            for a, b in pairwise([END_TOKEN, *reference_tokens(text)])
        )

    expected = [
        value
        for _, value in sort_rows(
            (doc.doc_id, reference_score(doc.text)) for doc in EDGE_CASE_DOCS
        )
    ]
    for words_per_bucket in (1, 5_000):
        scored_df = model.score(documents(spark, EDGE_CASE_DOCS), words_per_bucket)
        assert [
            value for _, value in collect_sorted_rows(scored_df, "doc_id", "score")
        ] == pytest.approx(expected)


def test_exchange_converges_to_local_optimum():
    sequence = np.random.default_rng(0).zipf(1.5, 3_000) % 12
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (sequence, np.roll(sequence, -1)), 1)
    labels = exchange_classes(bigrams, 4)
    assert list(labels).count(0) == 1
    for unit in range(1, 12):
        for target in range(1, 4):
            moved = np.where(np.arange(12) == unit, target, labels)
            assert (
                reference_log_likelihood(bigrams, moved, 4)
                <= reference_log_likelihood(bigrams, labels, 4) + 1e-3
            )


@settings(deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([1, 5, 40, 3_000]), st.integers(2, 9))
def test_upper_bounds_never_prune_best_move(seed, num_tokens, num_classes):
    bigrams, labels, contexts = random_clustering(seed, num_tokens, num_classes)
    expected = reference_move_gains(bigrams, labels, num_classes)
    scorer = MoveScorer(count_class_bigrams(bigrams, labels, num_classes))
    assert (scorer.bounds(contexts, labels) >= expected - 1e-6)[1:, 1:].all()

    units, targets, gains = scorer.best(contexts, labels)
    np.testing.assert_allclose(gains, expected[units, targets], atol=1e-6)
    np.testing.assert_allclose(
        np.bincount(units, gains, 12), expected.max(axis=1), atol=1e-6
    )


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 10**6), st.sampled_from([5, 40, 3_000]), st.integers(2, 6))
def test_leading_units_converge_with_other_units_fixed(seed, num_tokens, num_classes):
    bigrams, labels, contexts = random_clustering(seed, num_tokens, num_classes)
    counts = count_class_bigrams(bigrams, labels, num_classes)
    refined = np.append(
        refine_classes(counts, contexts[:7], labels[:7], bigrams[:7, :7]), labels[7:]
    )
    assert list(refined).count(0) == 1
    assert (
        reference_log_likelihood(bigrams, refined, num_classes)
        >= reference_log_likelihood(bigrams, labels, num_classes) - 1e-6
    )
    assert reference_move_gains(bigrams, refined, num_classes)[:7].max() < 1e-6


def test_model_fitted_on_empty_corpus_gives_finite_scores(spark):
    scored_df = ClassModel.fit(documents(spark, [])).score(
        documents(spark, make_docs(["a b", None]))
    )
    assert collect_sorted_rows(scored_df, "n_tokens", "n_known") == [(1, 0), (3, 0)]
    assert all(
        math.isfinite(score) and score < 0
        for (score,) in collect_sorted_rows(scored_df, "score")
    )
