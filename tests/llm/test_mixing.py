"""Test raking (iterative proportional fitting) weights against their target marginals."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from courtsight.llm import mixing
from courtsight.llm.corpus import read_documents
from courtsight.llm.mixing import (
    DIMENSIONS,
    TargetsNotMet,
    balance_corpus,
    mix_to_targets,
    rake,
    tempered_targets,
)
from courtsight.llm.queries import source_mixture
from tests.helpers import to_sorted_pandas, collect_sorted_rows
from tests.llm.helpers import EDGE_CASE_DOCS, Doc, documents, make_docs, random_text

TWO_BY_TWO = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
HALVES = np.array([0.5, 0.5])


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with three correlated dimensions and half of its rows in one source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'hot', 's' || id % 7) AS source",
        "CASE WHEN id % 10 < 6 THEN 'en' WHEN id % 10 < 9 THEN 'de' END AS lang",
        "if(id % 3 = 0 OR id % 4 = 0, 'sport', 'news') AS topic",
        "if(id % 101 = 0, NULL, 10 + id % 13 + 5 * (id % 2)) AS n_tokens",
        "'theirs' AS probability",
    )


def test_sample_matches_all_three_target_marginals(corpus):
    targets = {
        "source": {"hot": 0.2, "s1": 0.2, "s2": 0.0},
        "lang": {"en": 0.5, "de": 0.35, None: 0.15},
        "topic": {"sport": 0.6},
    }
    mixed = to_sorted_pandas(
        mix_to_targets(corpus, targets, token_share=0.2), "doc_id"
    ).fillna({"lang": "None", "n_tokens": 0})
    for weights, tolerance in ((mixed.probability, 2e-4), (mixed.sampled, 0.015)):
        token_shares = mixed.n_tokens * weights / (0.2 * mixed.n_tokens.sum())
        for dimension, shares in targets.items():
            actual = token_shares.groupby(mixed[dimension]).sum()[
                list(map(str, shares))
            ]
            np.testing.assert_allclose(actual, list(shares.values()), atol=tolerance)

    repartitioned = to_sorted_pandas(
        mix_to_targets(corpus.repartition(5), targets, 0.2), "doc_id"
    )
    assert (repartitioned.sampled == mixed.sampled).all()


def test_tempered_targets_include_every_value(spark):
    docs_df = spark.range(250).selectExpr("id AS source", "id + 1 AS n_tokens")
    (shares,) = tempered_targets(docs_df, ["source"], exponent=0).values()
    assert shares == {str(source): 1 / 250 for source in range(250)}


def test_high_cardinality_sources_each_meet_their_target(spark):
    sources = ["hot"] * 500 + [f"s{i}" for i in range(999)]
    docs = [
        Doc(doc_id, "one text", source=source) for doc_id, source in enumerate(sources)
    ]
    mixed = to_sorted_pandas(
        balance_corpus(documents(spark, docs)).drop("document"), "doc_id"
    )
    rare_prob = len(docs) / 2 / (500**0.5 + 999)
    np.testing.assert_allclose(
        mixed.probability, [rare_prob / 500**0.5] * 500 + [rare_prob] * 999, 1e-3
    )


def test_distributed_raking_matches_driver_side_raking(corpus, monkeypatch):
    def compute_probabilities():
        targets = {"source": {"hot": 0.3, "s1": 0.4, "s2": 0.0}}
        mixed_df = mix_to_targets(corpus, targets, 0.2, tempered=["lang"], exponent=0.9)
        columns = ("doc_id", "probability", "target_shares.*", "reached_shares.*")
        return np.array(collect_sorted_rows(mixed_df, *columns))[:, 1:]

    expected = compute_probabilities()
    monkeypatch.setattr(mixing, "MAX_COLLECTED_CELLS", 0)
    np.testing.assert_allclose(compute_probabilities(), expected, rtol=1e-9)
    assert (expected.min(), expected.max()) == (0, 1)


def test_raking_preserves_odds_ratio_between_dimensions():
    tokens = np.array([700.0, 100, 150, 50])
    a, b, c, d = rake(TWO_BY_TWO, tokens, [HALVES, HALVES], budget=100, tolerance=1e-12)
    assert a * d == pytest.approx(b * c)
    assert (700 * a + 100 * b, 700 * a + 150 * c) == pytest.approx((50, 50))


def test_rare_value_weight_is_capped_and_remaining_budget_is_redistributed():
    shares = np.array([0.5, 0.3, 0.1, 0.1])
    weights = rake(
        np.array([[0], [1], [2]]), np.array([20.0, 500, 500]), [shares], budget=100
    )
    np.testing.assert_allclose(weights, [1, 60 / 500, 20 / 500])


def test_warns_on_conflicting_marginals():
    with pytest.warns(TargetsNotMet):
        rake(
            TWO_BY_TWO[[0, 3]],
            np.array([500.0, 500]),
            [HALVES, np.array([0.9, 0.1])],
            budget=100,
        )


def test_rejects_shares_summing_above_one(corpus):
    with pytest.raises(ValueError, match="lang"):
        mix_to_targets(corpus, {"lang": {"en": 0.7, "de": 0.4}})


def test_job_rebalances_every_dimension(spark, ten_leagues):
    mixed = to_sorted_pandas(source_mixture(spark, ten_leagues))
    weighted_tokens = mixed.n_tokens * mixed.probability
    assert len(mixed) == 1_000 and weighted_tokens.sum() == pytest.approx(
        mixed.n_tokens.sum() / 2, rel=1e-3
    )
    for dimension in DIMENSIONS:
        sqrt_totals = np.sqrt(mixed.groupby(dimension, dropna=False).n_tokens.sum())
        actual = weighted_tokens.groupby(mixed[dimension], dropna=False).sum()
        np.testing.assert_allclose(
            actual / weighted_tokens.sum(), sqrt_totals / sqrt_totals.sum(), atol=2e-3
        )


def test_explicit_share_overrides_tempered_target(spark, ten_leagues):
    docs_df = read_documents(spark, ten_leagues)
    mixed = to_sorted_pandas(
        balance_corpus(docs_df, {"source": {"src1": 0.2}}, token_share=0.1)
    )
    weighted_tokens = mixed.n_tokens * mixed.probability
    assert weighted_tokens[mixed.source == "src1"].sum() == pytest.approx(
        0.2 * weighted_tokens.sum(), rel=1e-3
    )


@pytest.mark.filterwarnings("ignore::courtsight.llm.mixing.TargetsNotMet")
def test_edge_case_docs_get_valid_probabilities(spark):
    mixed_df = balance_corpus(documents(spark, EDGE_CASE_DOCS))
    rows = collect_sorted_rows(mixed_df, "doc_id", "n_tokens", "probability", "sampled")
    assert len(rows) == len(EDGE_CASE_DOCS) and all(0 <= row[2] <= 1 for row in rows)
    assert [row[1] for row in rows if row[0] in (900, 901, 903)] == [0, 0, 1]
    assert len({row for row in rows if row[0] == 910}) == 1


def test_probabilities_match_per_document_raking(spark, corpus):
    docs_df = corpus.where("doc_id < 900").fillna(0, "n_tokens")
    rows = mix_to_targets(docs_df, {}, token_share=0.2, tempered=DIMENSIONS).collect()
    weights, budget = [1.0] * len(rows), 0.2 * sum(row.n_tokens for row in rows)
    for dimension in DIMENSIONS * 50:
        totals, weighted_totals = Counter(), Counter()
        for row, weight in zip(rows, weights):
            totals[row[dimension]] += row.n_tokens
            weighted_totals[row[dimension]] += row.n_tokens * weight
        scale = budget / sum(tokens**0.5 for tokens in totals.values())
        factors = {
            value: scale * totals[value] ** 0.5 / weighted_totals[value]
            for value in totals
        }
        weights = [
            weight * factors[row[dimension]] for row, weight in zip(rows, weights)
        ]
    np.testing.assert_allclose([row.probability for row in rows], weights, rtol=1e-3)


def test_one_language_per_source_stops_early_and_reports_deviation(spark, monkeypatch):
    columns = (
        "id doc_id",
        "id source",
        "least(id, 3) lang",
        "10000000 div (id + 1) n_tokens",
    )
    docs_df = spark.range(2_000).selectExpr(*columns)
    has_ended = mixing._has_ended
    calls = []
    monkeypatch.setattr(
        mixing, "_has_ended", lambda *args: calls.append(1) or has_ended(*args)
    )
    with pytest.warns(TargetsNotMet):
        mixed_df = mix_to_targets(docs_df, {}, tempered=["source", "lang"])
    (deviation,) = mixed_df.selectExpr(
        "sum(abs(target_shares.source - reached_shares.source))"
    ).first()
    assert len(calls) < 40 and deviation > 0.05


def test_known_topics_are_recovered_and_balanced(spark):
    # Four synthetic topics, each mixing its own vocabulary with a shared one.
    rng, (shared_words, *topic_words) = random.Random(0), (
        random_text(seed, 80).split() for seed in range(5)
    )
    topics = [0] * 120 + [1] * 40 + [2] * 20 + [3] * 20
    texts = [
        " ".join(rng.choices(shared_words * 2 + topic_words[topic], k=200))
        for topic in topics
    ]
    docs_df = documents(spark, make_docs([*texts, None, "1 2 3"]))
    mixed = to_sorted_pandas(
        balance_corpus(docs_df, token_share=0.2, exponent=0, topics=4), "doc_id"
    )
    assert mixed.topic[-2:].isna().all() and mixed.topic.nunique() == 4
    assert len(set(zip(topics, mixed.topic))) == 4
    weighted_tokens = (mixed.n_tokens * mixed.probability).groupby(mixed.topic).sum()
    np.testing.assert_allclose(weighted_tokens, weighted_tokens.mean(), rtol=1e-3)
