"""A voting classifier that combines three models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, expr

from courtsight.ml.examples import Examples, Fold, Scores, Split
from courtsight.ml.forecaster import Model
from courtsight.ml.linear import LinearModel
from courtsight.ml.margins import LOGISTIC
from courtsight.ml.scaling import Scaling
from courtsight.ml.shared_scans import shared_scans
from courtsight.ml.trees import Trees, fit_forest, fit_tree
from courtsight.runtime import run_concurrently

PROBABILITY_COLUMNS = ("p_logistic", "p_forest", "p_tree")


@dataclass(frozen=True)
class Committee(Model):
    """An ensemble of a logistic regression, a random forest and a decision tree.

    An output above 0.5 predicts class 1. The output is the members' mean probability for 'soft'
    voting, and the fraction of members predicting class 1 for 'hard' voting.
    """

    logistic: LinearModel
    forest: Trees
    tree: Trees
    voting: str

    @property
    def members(self) -> tuple[Model, ...]:
        """The three member models, in `PROBABILITY_COLUMNS` order."""
        return self.logistic, self.forest, self.tree

    def probabilities(self, df: DataFrame, scaling: Scaling) -> DataFrame:
        """Add `PROBABILITY_COLUMNS`, holding each member's probability of class 1."""
        for col_name, member in zip(PROBABILITY_COLUMNS, self.members):
            df = member.score(df, scaling, col_name)
        return df.withColumn("p_logistic", expr("1 / (1 + exp(-p_logistic))"))

    def score(self, rows: DataFrame, scaling: Scaling, output: str) -> DataFrame:
        scored_df = self.probabilities(rows, scaling).withColumn(
            output, vote_share(self.voting)
        )
        return scored_df.drop(*PROBABILITY_COLUMNS)


def vote_formula(
    voting: str, probability_exprs: Sequence[str] = PROBABILITY_COLUMNS
) -> str:
    """Build the SQL expression for a 'soft' or 'hard' vote over class 1 probabilities."""
    template = {"soft": "{}", "hard": "double({} > 0.5)"}[voting]
    return f"({' + '.join(map(template.format, probability_exprs))}) / {len(probability_exprs)}"


def vote_share(voting: str) -> Column:
    """Return `vote_formula` as a Column."""
    return expr(vote_formula(voting))


def fit_voting(
    examples: Examples,
    scalings: Sequence[Scaling],
    seed: int,
    voting: str = "soft",
    **shape,
) -> list[Committee]:
    """Fit the three ensemble members concurrently.

    `shape` accepts `trees`, the forest size, and `depth`, the maximum depth of both tree-based
    models (None for no limit).
    """
    fitters = [LOGISTIC.fit, *_tree_member_fitters(**shape)]
    jobs = [partial(fitter, examples, scalings, seed) for fitter in fitters]
    fitted = run_concurrently(examples.rows.sparkSession, jobs)
    return [Committee(*models, voting) for models in zip(*fitted)]


def validate_voting(
    examples: Examples, splits: Sequence[Split], settings: Sequence[Mapping], seed: int
) -> Scores:
    """Compute accuracy per split for settings that differ only in their voting mode.

    All logistic regressions are fitted with shared scans. Splits with the same fold and effective
    scaling share their tree models.
    """
    voting_modes = [setting.get("voting", "soft") for setting in settings]
    tree_params = {
        name: value for name, value in settings[0].items() if name != "voting"
    }
    train_specs = [(fold.training_span, scaling) for fold, scaling in splits]
    with shared_scans(examples, len(train_specs)) as scans:
        logistic_models = LOGISTIC.fit_grid(scans, examples, train_specs, [{}], seed)

    def score_fold(fold: Fold, indices: list[int]) -> dict[int, list[float]]:
        train_set = examples.within(fold.training_span)
        test_df = examples.within(fold.test_span).rows
        tree_scaling = splits[indices[0]].scaling
        for col_name, fitter in zip(
            PROBABILITY_COLUMNS[1:], _tree_member_fitters(**tree_params)
        ):
            test_df = fitter(train_set, [tree_scaling], seed)[0].score(
                test_df, tree_scaling, col_name
            )
        accuracies = []
        for index in indices:
            test_df = logistic_models[index][0].score(
                test_df, splits[index].scaling, f"margin{index}"
            )
            probability_exprs = (
                f"1 / (1 + exp(-margin{index}))",
                *PROBABILITY_COLUMNS[1:],
            )
            predictions = (
                expr(vote_formula(mode, probability_exprs)) > 0.5
                for mode in voting_modes
            )
            matches = (
                prediction == (col(examples.task.label) == 1)
                for prediction in predictions
            )
            accuracies.append(
                array(*(avg(is_match.cast("double")) for is_match in matches))
            )
        return dict(zip(indices, test_df.agg(*accuracies).first()))

    split_groups = defaultdict(list)
    for index, (fold, scaling) in enumerate(splits):
        split_groups[fold, scaling.by_row].append(index)
    jobs = [
        partial(score_fold, fold, indices)
        for (fold, _), indices in split_groups.items()
    ]
    results = run_concurrently(examples.rows.sparkSession, jobs)
    return [
        scores
        for _, scores in sorted(pair for result in results for pair in result.items())
    ]


def _tree_member_fitters(
    trees: int = 100, depth: int | None = 5
) -> list[partial[list[Trees]]]:
    forest_fitter = partial(
        fit_forest, trees=trees, depth=depth, features_per_split="sqrt"
    )
    return [forest_fitter, partial(fit_tree, depth=depth, leaf=5)]
