"""Tests comparing neighbor search and round-robin scoring with all-pairs brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from courtsight.ml import tree_nodes
from courtsight.ml.examples import Examples, Task
from courtsight.ml.forecaster import Forecaster
from courtsight.ml.search import fit_one
from courtsight.operators import cell_search
from courtsight.operators.cell_search import approximate_neighbors
from courtsight.operators.neighbors import METRICS, nearest_neighbors
from courtsight.operators.pruned_search import exact_neighbors
from courtsight.plans.classifiers import approx_nearest_teams
from tests.helpers import (
    to_sorted_pandas,
    run_reference_sql,
    override_skew_threshold,
    get_physical_plan,
    collect_sorted_rows,
)

SIDE_FEATURES = ["x_1", "y_1", "x_2", "y_2"]
MATCHUP_MODELS = {
    "forest": ("forest", "robust", {"trees": 3}),
    "groves": ("forest", "None", {"trees": 9, "depth": 9}),
    "boosting": ("boosting", "minmax", {"trees": 3}),
    "linear": ("ridge", "robust", {}),
    "unit": ("forest", "unit", {"trees": 3}),
    "kernel": ("kernel", "standard", {"landmarks": 8}),
    "neural": ("neural", "standard", {"hidden": [4], "epochs": 5}),
}


def fit_matchup_model(spark, name: str) -> Forecaster:
    """Fit a win-share model on a target with an interaction between the two teams' features.

    Training features are sampled from the same grid as the round-robin entrants.
    """
    games_pdf = pd.DataFrame(
        np.random.default_rng(3).integers(-3, 4, (400, 4)) / 2, columns=SIDE_FEATURES
    )
    games_pdf = games_pdf.assign(
        id=games_pdf.index,
        season=1,
        lgid="L",
        p=games_pdf.eval("x_1 * y_2 - x_2 + y_1"),
    )
    task = Task("games", "p", tuple(SIDE_FEATURES), ("season", "id"))
    examples = Examples.of(
        task, spark.createDataFrame(pa.table(games_pdf)), stored=True
    )
    model_name, scaler, params = MATCHUP_MODELS[name]
    return fit_one(examples, model_name, scaler, **params)


def make_points_df(spark, points: np.ndarray, id_col: str, leagues=None):
    leagues = np.zeros(len(points), int) if leagues is None else leagues
    return spark.createDataFrame(
        pa.table(
            {
                id_col: np.arange(len(points)),
                "league": leagues,
                "point": points.tolist(),
            }
        )
    )


@pytest.mark.parametrize("limit", [800, 1_000_000])
def test_nearest_neighbors_match_brute_force_with_many_ties(spark, limit):
    rng = np.random.default_rng(0)
    queries, references = (rng.integers(0, 3, (size, 3)) / 3 for size in (25, 70))
    query_leagues = np.array([0] * 20 + [1] * 3 + [2] * 2)
    reference_leagues = np.array([0] * 66 + [1] * 2 + [3] * 2)
    with override_skew_threshold(spark, limit):
        neighbors_df = nearest_neighbors(
            make_points_df(spark, queries, "query", query_leagues),
            make_points_df(spark, references, "other", reference_leagues),
            ["league"],
            4,
            list(METRICS),
        )
    expected = []
    for metric, norm in METRICS.items():
        for query_id, point in enumerate(queries):
            distances = np.linalg.norm(references - point, norm, axis=1).round(9)
            sorted_ids = np.argsort(distances, kind="stable")
            neighbor_ids = [
                n for n in sorted_ids if reference_leagues[n] == query_leagues[query_id]
            ]
            expected += [
                (metric, query_id, rank, neighbor_id)
                for rank, neighbor_id in enumerate(neighbor_ids[:4], 1)
            ]
    assert collect_sorted_rows(
        neighbors_df, "metric", "query", "neighbor_rank", "other"
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("size", "distinct"), [(1, 1), (3, 3), (400, 2), (3000, 100), (3000, 3000)]
)
def test_approximate_neighbors_meet_recall_target(spark, size, distinct):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(150, 12))
    references = rng.normal(size=(distinct, 12))[np.arange(size) % distinct]
    query_df = make_points_df(spark, queries, "query")
    reference_df = make_points_df(spark, references, "other")
    neighbors_pdf = to_sorted_pandas(
        approximate_neighbors(query_df.drop("league"), reference_df.drop("league"), 5)
    )

    distances = np.linalg.norm(queries[:, None] - references, axis=2)
    kth_distances = np.sort(distances)[:, min(size, 5) - 1]
    assert (
        neighbors_pdf.groupby("query").other.nunique() == min(size, 5)
    ).sum() == len(queries)
    np.testing.assert_allclose(
        neighbors_pdf.distance, distances[neighbors_pdf["query"], neighbors_pdf.other]
    )
    assert (
        neighbors_pdf.distance <= kth_distances[neighbors_pdf["query"]] + 1e-9
    ).mean() >= 0.95


def test_approximate_search_returns_k_neighbors_when_cells_are_sparse(
    spark, monkeypatch
):
    pair_counts = []

    def spy_nearest_neighbors(probe_df, indexed_df, join_keys, k):
        pair_counts.append(probe_df.join(indexed_df, join_keys).count())
        return nearest_neighbors(probe_df, indexed_df, join_keys, k)

    monkeypatch.setattr(cell_search, "nearest_neighbors", spy_nearest_neighbors)
    queries, references = np.split(np.random.default_rng(1).normal(size=(660, 4)), [60])
    query_df = make_points_df(spark, queries, "query")
    reference_df = make_points_df(spark, references, "other")
    query_df = query_df.drop("league")
    reference_df = reference_df.drop("league")
    neighbors_pdf = to_sorted_pandas(
        approximate_neighbors(query_df, reference_df, 5, recall=0.1, rows_per_cell=3)
    )
    assert (
        len(neighbors_pdf) == 300
        and (neighbors_pdf.groupby("query").other.nunique() == 5).all()
    )
    assert len(pair_counts) > 1 and sum(pair_counts) < 0.05 * len(queries) * len(
        references
    )


def test_approx_nearest_teams_has_high_recall(spark, messy):
    features_pdf = run_reference_sql(messy, "standardized_team_cells").to_pandas()
    points_pdf = features_pdf.pivot(
        index=["is_holdout", "tmid", "season"], columns="feature", values="x"
    )
    query_pdf = points_pdf.loc[True].droplevel("season")
    reference_pdf = points_pdf.loc[False]
    distances = np.linalg.norm(
        query_pdf.to_numpy()[:, None] - reference_pdf.to_numpy(), axis=2
    )
    kth_distances = pd.Series(np.sort(distances)[:, 4], query_pdf.index)

    neighbors_pdf = to_sorted_pandas(approx_nearest_teams(spark, messy))
    neighbor_points = reference_pdf.loc[
        list(zip(neighbors_pdf.neighbor_tmid, neighbors_pdf.neighbor_season))
    ].to_numpy()
    assert len(neighbors_pdf) == 5 * len(query_pdf)
    true_distances = np.linalg.norm(
        query_pdf.loc[neighbors_pdf.tmid] - neighbor_points, axis=1
    )
    np.testing.assert_allclose(neighbors_pdf.distance, true_distances)
    assert (
        neighbors_pdf.distance.to_numpy() <= kth_distances[neighbors_pdf.tmid] + 1e-9
    ).mean() >= 0.9


@pytest.mark.parametrize(
    ("model", "limit"),
    [
        ("forest", 1_000_000),
        ("unit", 1_000_000),
        *((name, 700) for name in MATCHUP_MODELS),
    ],
)
def test_round_robin_matches_scoring_all_pairs(spark, model, limit):
    forecaster = fit_matchup_model(spark, model)
    rng = np.random.default_rng(2)
    entrants_pdf = pd.DataFrame(rng.integers(-3, 4, (50, 2)) / 2, columns=["x", "y"])
    entrants_pdf = entrants_pdf.assign(
        team=range(50), league=["hot"] * 44 + ["small"] * 5 + ["alone"]
    )
    with override_skew_threshold(spark, limit):
        wins = forecaster.round_robin(
            spark.createDataFrame(pa.table(entrants_pdf)), ["league"], "xy"
        )
    assert model not in (
        "unit",
        "kernel",
        "neural",
    ) or "Python" not in get_physical_plan(wins)
    wins = to_sorted_pandas(wins, "team")

    pairs_pdf = entrants_pdf.merge(
        entrants_pdf, on="league", suffixes=("_1", "_2")
    ).query("team_1 != team_2")
    pairs_pdf = to_sorted_pandas(
        forecaster.score(spark.createDataFrame(pa.table(pairs_pdf)), "p")
    )
    expected = (
        pairs_pdf.groupby("team_1").p.sum()
        + (1 - pairs_pdf.p).groupby(pairs_pdf.team_2).sum()
    )
    assert list(wins.n_opponents) == [43] * 44 + [4] * 5
    np.testing.assert_allclose(wins.team_wins, expected, atol=1e-9)
    assert (
        wins.groupby([wins.league, entrants_pdf.x, entrants_pdf.y])
        .team_wins.nunique()
        .max()
        == 1
    )


def test_round_robin_rejects_forest_exceeding_node_limit(spark, monkeypatch):
    forecaster = fit_matchup_model(spark, "forest")
    monkeypatch.setattr(tree_nodes, "MAX_NODES", 5)
    with pytest.raises(ValueError, match="smaller trees"):
        forecaster.model.factors(spark, forecaster.scaling)


@pytest.mark.parametrize(("shape", "greatest_share"), [("ties", 1), ("clusters", 0.25)])
def test_pruned_search_matches_brute_force_and_skips_distant_cells(
    spark, shape, greatest_share
):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 3, (1_300, 4)) / 3
    if shape == "clusters":
        points = points + rng.normal(size=points.shape) / 20
    queries, references = np.split(points, [100])
    # Four search spaces: large, fewer than k references, queries only, and references only.
    query_spaces = np.array([0] * 95 + [1] * 3 + [2] * 2)
    reference_spaces = np.array([0] * 1196 + [1, 1, 3, 3])
    query_df = make_points_df(spark, queries, "query", query_spaces).withColumnRenamed(
        "league", "space"
    )
    reference_df = make_points_df(
        spark, references, "other", reference_spaces
    ).withColumnRenamed("league", "space")
    neighbors_df, stats_df = exact_neighbors(
        query_df, reference_df, 6, list(METRICS), rows_per_cell=8
    )

    expected = []
    for metric, norm in METRICS.items():
        for query_id, point in enumerate(queries):
            sorted_ids = np.argsort(
                np.linalg.norm(references - point, norm, axis=1).round(9), stable=True
            )
            neighbor_ids = sorted_ids[
                reference_spaces[sorted_ids] == query_spaces[query_id]
            ][:6]
            expected += [
                (metric, query_id, rank, neighbor_id)
                for rank, neighbor_id in enumerate(neighbor_ids, 1)
            ]
    assert collect_sorted_rows(
        neighbors_df, "metric", "query", "neighbor_rank", "other"
    ) == sorted(expected)
    compared_fractions = to_sorted_pandas(stats_df).eval("n_compared / n_pairs")
    assert (
        len(compared_fractions) == 3
        and 0 < compared_fractions.min()
        and compared_fractions.max() <= greatest_share
    )
