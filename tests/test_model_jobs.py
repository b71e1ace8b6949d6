"""Test the single-model and validation jobs against NumPy baselines built on reference SQL output."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from courtsight.ml.examples import Fold, sliding_folds
from courtsight.ml.store import ModelKey, ModelStore
from courtsight.plans import classifiers, scaling, series, validation
from courtsight.plans.tasks import EFFICIENCY, PLAYOFF_BY_FORM
from courtsight.sources.outputs import Outputs
from courtsight.sources.schemas import SERIES_KEY, STINT_KEY
from tests.helpers import to_sorted_pandas, run_reference_sql, fit_numpy_ridge, rmse

LAGS = list(EFFICIENCY.features)
TEAM_FEATURES = list(PLAYOFF_BY_FORM.features)


@pytest.fixture(scope="module")
def stints(messy) -> pd.DataFrame:
    return to_sorted_pandas(
        run_reference_sql(messy, "player_feature_table"), *STINT_KEY
    ).dropna(subset="eff")


@pytest.fixture(scope="module")
def teams(messy) -> pd.DataFrame:
    return to_sorted_pandas(
        run_reference_sql(messy, "team_feature_table"), "tmid", "season"
    ).dropna()


def split(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df[df.season < df.season.max()], df[df.season == df.season.max()]


def predict_numpy_ridge(
    train, test, alpha, features=LAGS, label="eff", standardize=False
) -> np.ndarray:
    scale = train[features].std(ddof=0).replace(0, 1) if standardize else 1
    coefficients, intercept = fit_numpy_ridge(
        train[features] / scale, train[label], alpha
    )
    return (test[features] / scale).to_numpy() @ coefficients + intercept


def r2(predicted, actual) -> float:
    return 1 - rmse(predicted, actual) ** 2 / np.var(actual)


def area_under_roc(scores, labels) -> float:
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    is_positive = np.asarray(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_ridge_penalty_is_tuned_on_all_folds(spark, messy, stints, tmp_path):
    train, holdout = split(stints)
    actual = to_sorted_pandas(
        validation.grid_search_ridge(spark, messy, tmp_path), "alpha"
    )
    for row in actual.itertuples():
        scores = []
        for fold in sliding_folds(set(train.season)):
            fold_train = train[train.season.between(*fold.training_span, "left")]
            fold_test = train[train.season == fold.test_season]
            scores.append(
                r2(
                    predict_numpy_ridge(
                        fold_train, fold_test, row.alpha, standardize=True
                    ),
                    fold_test.eff,
                )
            )
        assert (row.n_folds, row.mean_r2) == pytest.approx((25, np.mean(scores)))

    (best,) = actual[actual.is_best].itertuples()
    predicted = predict_numpy_ridge(train, holdout, best.alpha, standardize=True)
    assert best.mean_r2 == actual.mean_r2.max()
    assert list(actual.holdout_r2.dropna()) == [
        pytest.approx(r2(predicted, holdout.eff))
    ]
    best_model = ModelStore(Outputs(spark, tmp_path)).load(
        ModelKey.of(EFFICIENCY, "ridge", "standard")
    )
    scaled = best_model.scaling.transform(holdout[LAGS].to_numpy())
    np.testing.assert_allclose(best_model.model.predict(scaled), predicted, atol=1e-7)


def test_stored_fold_matches_reported_row_counts(spark, one_league, tmp_path):
    folds = to_sorted_pandas(validation.rolling_folds(spark, one_league, tmp_path))
    fold_summary = folds.query("width == 4 and start_season == 2").iloc[0]
    splits = validation.read_fold(Outputs(spark, tmp_path), Fold(4, 2, 6))
    assert [split_df.count() for split_df in splits] == [
        fold_summary.n_train,
        fold_summary.n_test,
    ]


def test_walk_forward_validation_matches_numpy(spark, messy, teams):
    actual = to_sorted_pandas(validation.walk_forward_playoffs(spark, messy), "season")
    assert list(actual.season) == list(range(2, 11))
    for row in actual.itertuples():
        train = teams[teams.season.between(row.season - 7, row.season - 1)]
        test = teams[teams.season == row.season]
        test = test.assign(
            score=predict_numpy_ridge(train, test, 1, TEAM_FEATURES, "playoff")
        )
        ranks = (
            test.score.round(6).groupby(test.lgid).rank(method="first", ascending=False)
        )
        is_correct = (ranks <= 8) == (test.playoff == 1)
        assert (row.n_train, row.n_test, row.n_correct) == (
            len(train),
            len(test),
            is_correct.sum(),
        )
        assert row.rmse == pytest.approx(rmse(test.score, test.playoff))
        assert row.accuracy == pytest.approx(is_correct.mean())


def test_reloaded_models_produce_identical_predictions(spark, messy, stints):
    train, holdout = split(stints)
    actual = to_sorted_pandas(
        validation.store_and_reload_models(spark, messy)
    ).set_index("scaler")
    assert len(actual) == 6 and not actual.n_changed.any()
    np.testing.assert_array_equal(actual.rmse_fitted, actual.rmse_loaded)
    for scaler in ("None", "standard"):
        predicted = predict_numpy_ridge(
            train, holdout, 1, standardize=scaler == "standard"
        )
        assert actual.rmse_loaded[scaler] == pytest.approx(rmse(predicted, holdout.eff))


def test_approx_robust_scaling_is_within_tolerance_stored_and_applied(
    spark, messy, tmp_path
):
    train, holdout = split(run_reference_sql(messy, "player_feature_table").to_pandas())
    actual = to_sorted_pandas(
        scaling.approx_scale_robust(spark, messy, tmp_path)
    ).set_index("feature")
    actual, values = actual.loc[LAGS], train[LAGS]
    for quantile, estimate in {
        0.25: actual.p25,
        0.5: actual.p50,
        0.75: actual.p75,
    }.items():
        assert (values < estimate - 1e-9).mean().max() <= quantile + 0.01
        assert (values <= estimate + 1e-9).mean().min() >= quantile - 0.01
    np.testing.assert_allclose(actual.divisor, (actual.p75 - actual.p25).replace(0, 1))
    scaled = (holdout[LAGS] - actual.p50) / actual.divisor
    np.testing.assert_allclose(actual.holdout_mean, scaled.mean())

    output_store = Outputs(spark, tmp_path)
    stored_scaling = ModelStore(output_store).load_scaling("players/approx_robust")
    np.testing.assert_array_equal(stored_scaling.center, actual.p50)
    assert output_store.read("scaled_player_features").count() == len(train) + len(
        holdout
    )


def test_matchups_include_features_of_both_teams(spark, messy):
    team_features = (
        run_reference_sql(messy, "team_feature_table")
        .to_pandas()
        .set_index(["season", "tmid"])
    )
    expected = to_sorted_pandas(series.orient_series(spark, messy), *SERIES_KEY)
    for side in ("team1", "team2"):
        side_features = team_features[TEAM_FEATURES].add_suffix(f"_{side}")
        expected = expected.join(side_features, on=["season", side], how="inner")
    actual = to_sorted_pandas(series.matchup_feature_table(spark, messy), *SERIES_KEY)
    pd.testing.assert_frame_equal(actual, expected.reset_index(drop=True))


@pytest.mark.parametrize(
    ("job", "score", "verdict", "threshold"),
    [
        (classifiers.fit_linear_svc, "margin", "predicted", 0),
        (classifiers.fit_kernel_classifier, "margin", "predicted", 0),
        (classifiers.fit_voting, "p_mean", "soft_vote", 0.5),
    ],
)
def test_classifier_auc_is_comparable_to_least_squares_baseline(
    spark, ten_leagues, job, score, verdict, threshold
):
    train, holdout = split(
        run_reference_sql(ten_leagues, "team_feature_table").to_pandas().dropna()
    )
    baseline_scores = predict_numpy_ridge(train, holdout, 0, TEAM_FEATURES, "playoff")
    actual = to_sorted_pandas(job(spark, ten_leagues))
    assert sorted(actual.tmid) == sorted(holdout.tmid)
    assert ((actual[score] > threshold) == actual[verdict]).all()
    baseline_auc = area_under_roc(baseline_scores, holdout.playoff)
    assert area_under_roc(actual[score], actual.playoff) >= baseline_auc - 0.1
    if job is classifiers.fit_voting:
        member_probs = actual[["p_logistic", "p_forest", "p_tree"]]
        np.testing.assert_allclose(actual.p_mean, member_probs.mean(axis=1))
        assert (actual.hard_vote == ((member_probs > 0.5).sum(axis=1) >= 2)).all()
        assert (actual.hard_vote != actual.soft_vote).any()
