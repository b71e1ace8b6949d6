"""One job per classifier family: train a playoff classifier and score the held-out latest season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from courtsight.ml.examples import Examples
from courtsight.ml.kernels import LANDMARKS
from courtsight.ml.newton import MAX_PASSES
from courtsight.ml.scaling import fit_scaling
from courtsight.ml.search import DEFAULT_SEED, fit_one
from courtsight.ml.votes import PROBABILITY_COLUMNS, vote_share
from courtsight.operators.cell_search import approximate_neighbors
from courtsight.operators.neighbors import METRICS
from courtsight.operators.summaries import as_vector
from courtsight.plans.inputs import read_team_features
from courtsight.plans.tasks import PLAYOFF_BY_FORM
from courtsight.sources.schemas import TEAM_KEY

_TEAM_COLUMNS = ("tmid", "season", "lgid", "playoff")


def fit_linear_svc(
    spark: SparkSession, data_dir: str, C: float = 1.0, penalty: str = "l2"
) -> DataFrame:
    """Fit a linear SVM on standardised features and return its holdout margins."""
    return _predict_margins(
        spark, data_dir, "linear_svc", DEFAULT_SEED, C=C, penalty=penalty
    )


def fit_kernel_classifier(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    kernel: str = "rbf",
    C: float = 1,
    landmarks: int = LANDMARKS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Fit a kernel SVM on standardised features and return its holdout margins."""
    limits = {"landmarks": landmarks, "max_passes": max_passes}
    return _predict_margins(
        spark, data_dir, "kernel_svc", seed, kernel=kernel, gamma="auto", C=C, **limits
    )


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes and return its holdout log-odds.

    The log-odds are null if either class is missing from the training data.
    """
    examples = _examples(spark, data_dir)
    scored = fit_one(examples.training, "bayes", "None").score(
        examples.holdout.rows, "log_odds"
    )
    return scored.selectExpr(
        *_TEAM_COLUMNS, "log_odds", "int(log_odds > 0) AS predicted"
    )


def fit_voting(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a voting ensemble and return its holdout probabilities with soft and hard votes.

    The ensemble combines a logistic regression, a random forest and a decision tree.
    """
    examples = _examples(spark, data_dir)
    forecaster = fit_one(examples.training, "voting", "standard", seed)
    probabilities = forecaster.model.probabilities(
        examples.holdout.rows, forecaster.scaling
    )
    votes = [
        (vote_share(voting) > 0.5).cast("int").alias(f"{voting}_vote")
        for voting in ("soft", "hard")
    ]
    return probabilities.select(
        *_TEAM_COLUMNS, *PROBABILITY_COLUMNS, vote_share("soft").alias("p_mean"), *votes
    )


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Classify each holdout team by a vote of the `k` nearest earlier team-seasons in its league."""
    examples = _examples(spark, data_dir)
    holdout = examples.holdout.rows
    forecaster = fit_one(examples.training, "neighbors", "standard", k=k)
    votes = forecaster.model.votes(
        holdout, {"standard": forecaster.scaling}, list(METRICS)
    )
    queries = holdout.withColumn("metric", explode(lit(list(METRICS))))
    return queries.join(votes, ["metric", *TEAM_KEY], "left").selectExpr(
        "metric",
        *_TEAM_COLUMNS,
        "coalesce(n_neighbors, 0) AS n_neighbors",
        "vote_share",
        "weighted_share",
        "int(vote_share > 0.5) AS predicted",
    )


def approx_nearest_teams(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, k: int = 5
) -> DataFrame:
    """Find each holdout team's approximate `k` nearest earlier team-seasons across all leagues."""
    examples = _examples(spark, data_dir)
    features = examples.task.features
    training = examples.training.rows
    scaling = fit_scaling(training, features, "standard")
    feature_vector = as_vector(features).alias("point")
    neighbor_cols = {name: f"neighbor_{name}" for name in ("tmid", "season", "playoff")}
    references = (
        scaling.apply(training)
        .select(*neighbor_cols, feature_vector)
        .withColumnsRenamed(neighbor_cols)
    )
    queries = scaling.apply(examples.holdout.rows).select("tmid", feature_vector)
    neighbors = approximate_neighbors(queries, references, k, seed=seed)
    return neighbors.select(
        "tmid", "neighbor_rank", *neighbor_cols.values(), "distance"
    )


def _examples(spark: SparkSession, data_dir: str) -> Examples:
    return Examples.of(PLAYOFF_BY_FORM, read_team_features(spark, data_dir))


def _predict_margins(
    spark: SparkSession, data_dir: str, model_name: str, seed: int, **setting
) -> DataFrame:
    examples = _examples(spark, data_dir)
    forecaster = fit_one(examples.training, model_name, "standard", seed, **setting)
    scored = forecaster.score(examples.holdout.rows, "margin")
    return scored.selectExpr(*_TEAM_COLUMNS, "margin", "int(margin > 0) AS predicted")
