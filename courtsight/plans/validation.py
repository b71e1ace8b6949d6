"""Time-series validation jobs that evaluate models only on seasons after their training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from courtsight.functions.basketball import PLAYOFF_PLACES
from courtsight.ml.examples import Examples, Fold, assign_to_folds, sliding_folds
from courtsight.ml.families import PENALTIES, build_param_grid
from courtsight.ml.grouped import score_per_group
from courtsight.ml.linear import ridge
from courtsight.ml.moments import SeasonMoments
from courtsight.ml.scaling import SCALERS
from courtsight.ml.search import (
    Pair,
    SearchSpace,
    Tuner,
    select_best_result,
    build_model_scaler_pairs,
)
from courtsight.ml.store import ModelKey, ModelStore, StoredModel
from courtsight.operators.metrics import error_measures
from courtsight.operators.panel import union_with_source_label
from courtsight.operators.ranking import add_row_number
from courtsight.plans.inputs import read_player_features, read_team_features
from courtsight.plans.standings import SCORE_DECIMALS
from courtsight.plans.tasks import EFFICIENCY, PLAYOFF_BY_FORM
from courtsight.runtime import materialize, create_small_dataframe
from courtsight.sources.outputs import Outputs

FOLD_EXAMPLES_TABLE = "fold_examples"
# Absolute tolerance for comparing the predictions of fitted and reloaded models.
RELOAD_TOLERANCE = 1e-9


def rolling_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return train and test row counts and mean efficiency for each sliding-window fold.

    Folds overlap heavily, so rows are written once, partitioned by season, for `read_fold` to filter.
    """
    labelled = EFFICIENCY.labelled(read_player_features(spark, data_dir))
    stored = Outputs(spark, output_dir).write(
        FOLD_EXAMPLES_TABLE, labelled, partition_by=["season"]
    )
    season_totals = stored.groupBy("season").agg(
        count("*").alias("n"), F.sum("eff").alias("total")
    )
    training_seasons = sorted(
        row.season for row in season_totals.select("season").collect()
    )[:-1]
    fold_assignments = assign_to_folds(season_totals, sliding_folds(training_seasons))
    return fold_assignments.groupBy(*Fold._fields).agg(
        expr("sum(if(is_test, 0, n)) AS n_train"),
        expr("sum(if(is_test, n, 0)) AS n_test"),
        expr("sum(if(is_test, 0, total)) / sum(if(is_test, 0, n)) AS train_mean_eff"),
        expr("sum(if(is_test, total, 0)) / sum(if(is_test, n, 0)) AS test_mean_eff"),
    )


def read_fold(outputs: Outputs, fold: Fold) -> tuple[DataFrame, DataFrame]:
    """Read the training and test rows of one of the `rolling_folds`, pruning other partitions."""
    df = outputs.read(FOLD_EXAMPLES_TABLE)
    season = col("season")
    training = df.filter(season.between(fold.start_season, fold.test_season - 1))
    return training, df.filter(season == fold.test_season)


def grid_search_ridge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alphas: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Tune ridge alpha over all sliding folds; save the best model and evaluate it on the holdout."""
    examples = Examples.of(EFFICIENCY, read_player_features(spark, data_dir))
    pair = Pair("ridge", "standard")
    tuner = Tuner(
        examples.training,
        [pair],
        SearchSpace({"ridge": build_param_grid(alpha=sorted(alphas))}),
    )
    trials = tuner.validate(pair.model_name, [pair.scaler])[pair.scaler]
    best = select_best_result(trials)
    best_model = tuner.fit(pair.model_name, [pair.scaler], best.setting)[pair.scaler]
    ModelStore(Outputs(spark, output_dir)).save(
        ModelKey.of(EFFICIENCY, *pair), StoredModel(best_model)
    )

    scored = best_model.score(examples.holdout.rows, "predicted")
    r2 = scored.agg(*error_measures("eff", "predicted")).first()["r2"]
    rows = [
        (
            trial.setting["alpha"],
            len(trial.scores),
            trial.mean,
            trial is best,
            r2 if trial is best else None,
        )
        for trial in trials
    ]
    schema = (
        "alpha double, n_folds long, mean_r2 double, is_best boolean, holdout_r2 double"
    )
    return create_small_dataframe(spark, rows, schema)


def walk_forward_playoffs(
    spark: SparkSession, data_dir: str, window: int = 7, alpha: float = 1.0
) -> DataFrame:
    """Backtest each season's playoff picks with a ridge model fit on the prior `window` seasons.

    One pass fits all seasons' models, and a second scores them.
    """
    task = replace(PLAYOFF_BY_FORM, group="season")
    labelled = materialize(
        PLAYOFF_BY_FORM.labelled(read_team_features(spark, data_dir)), "examples"
    )
    moments = SeasonMoments(task, labelled)
    fits = []
    for season in moments.seasons:
        if any(
            season - window <= prior_season < season for prior_season in moments.seasons
        ):
            training = moments.within((season - window, season))
            model = ridge(training, alpha)
            fits.append(
                (season, round(training.weight), model.intercept, model.coefficients)
            )
    schema = "season int, n_train long, intercept double, coefficients array<double>"
    scored = score_per_group(
        task, labelled, broadcast(create_small_dataframe(spark, fits, schema)), "score"
    )

    order_by = [F.round("score", SCORE_DECIMALS).desc(), "tmid"]
    scored = scored.select("lgid", "season", "tmid", "n_train", "playoff", "score")
    ranked = add_row_number(scored, ["lgid", "season"], order_by, sized_by=labelled)
    n_correct = expr(
        f"count_if((standing <= {PLAYOFF_PLACES}) = (playoff = 1)) AS n_correct"
    )
    return (
        ranked.groupBy("season", "n_train")
        .agg(count("*").alias("n_test"), n_correct, *error_measures("playoff", "score"))
        .withColumn("accuracy", expr("n_correct / n_test"))
        .select("season", "n_train", "n_test", "rmse", "n_correct", "accuracy")
    )


def store_and_reload_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = 1.0,
) -> DataFrame:
    """Save a ridge model for each scaler, and compare its predictions before and after reloading."""
    examples = Examples.of(EFFICIENCY, read_player_features(spark, data_dir))
    store = ModelStore(Outputs(spark, output_dir))
    params = {"alpha": alpha}
    tuner = Tuner(
        examples.training,
        build_model_scaler_pairs(["ridge"]),
        SearchSpace({"ridge": [params]}),
    )

    scored = {}
    for scaler, fitted in tuner.fit("ridge", SCALERS, params).items():
        key = ModelKey.of(EFFICIENCY, "ridge", scaler)
        store.save(key, StoredModel(fitted))
        predictions = store.load(key).score(
            fitted.score(examples.holdout.rows, "fitted"), "loaded"
        )
        scored[scaler] = predictions.select("eff", "fitted", "loaded")
    return (
        union_with_source_label(scored, "scaler")
        .groupBy("scaler")
        .agg(
            expr("count(*) AS n_test"),
            expr("sqrt(avg(pow(fitted - eff, 2))) AS rmse_fitted"),
            expr("sqrt(avg(pow(loaded - eff, 2))) AS rmse_loaded"),
            expr(f"count_if(abs(fitted - loaded) > {RELOAD_TOLERANCE}) AS n_changed"),
        )
    )
