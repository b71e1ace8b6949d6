"""A feed-forward regressor built on MLlib's multilayer perceptron, which can only classify.

The label is discretised into bins, the network learns each row's bin probabilities, and the
prediction is the probability-weighted average of the bin means (Torgo and Gama, 1996). Every step
uses the full-batch gradient, regardless of row count or partitioning.

For large datasets, `network_passes` computes the same steps in single precision, and MLlib is used
only to initialise the weights and to score with the trained ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, var_pop

from courtsight.functions.arithmetic import to_sql_double, stable_mean
from courtsight.ml.convergence import warn_not_converged
from courtsight.ml.estimators import MllibModel, build_training_vectors
from courtsight.ml.examples import MAX_PARTITION_ROWS, Examples
from courtsight.ml.lbfgs import minimize_lbfgs
from courtsight.ml.network_passes import PassResult, network_passes
from courtsight.ml.scaling import Scaling
from courtsight.operators.metrics import error_measures
from courtsight.runtime import cached, run_concurrently, create_small_dataframe

HIDDEN_LAYERS = (100,)
EPOCHS = 40
BINS = 10
BLOCK_ROWS = 128
# Row count at which faster arithmetic outweighs the cost of running every pass in Python workers.
MIN_PACKED_ROWS = 500_000
SCHEDULES = ("constant", "adaptive")

# A fitted network, or the result of the pass that evaluated its weights.
Network = MllibModel | PassResult
# Maps the previous network, if any, and a learning rate to the next network and its R-squared.
Step = Callable[[Network | None, float], tuple[Network, float | None]]


@dataclass(frozen=True)
class LabelBins:
    """The `edges` between the non-empty label bins, and the `means` of their labels."""

    edges: Sequence[float]
    means: Sequence[float] = ()

    @classmethod
    def of(cls, examples: Examples, bins: int) -> LabelBins:
        """Build up to `bins` bins at the quantiles of a normal distribution fitted to the label."""
        normal = NormalDist(*examples.label_scale())
        label = examples.task.label
        all_bins = cls([normal.inv_cdf(i / bins) for i in range(1, bins)])
        bin_means = (
            examples.rows.groupBy(all_bins.number(label))
            .agg(stable_mean(label))
            .collect()
        )
        indices, means = zip(*sorted(bin_means))
        edges = [all_bins.edges[i - 1] for i in indices[1:]]
        # A classifier needs two classes, even if the label is constant.
        return cls(edges, means if edges else means * 2)

    def number(self, label: str) -> Column:
        """Return an expression for the bin index of the `label` column."""
        indicators = [f"int({label} >= {to_sql_double(edge)})" for edge in self.edges]
        return expr(" + ".join(indicators) or "int(0)")


@dataclass(frozen=True)
class StoppingCriteria:
    """Early stopping criteria for gradient descent, evaluated on a held-out `share` of examples.

    An epoch counts as an improvement if its validation R-squared beats the best so far by at least
    `min_gain`. After `patience` consecutive epochs without one, the 'constant' schedule stops.
    'adaptive' instead divides the learning `rate` by `slowdown`, until it reaches `min_rate`.
    """

    rate: float = 0.5
    max_epochs: int = 200
    share: float = 0.1
    patience: int = 11
    min_gain: float = 1e-4
    slowdown: float = 5.0
    min_rate: float = 1e-6


class Epoch(NamedTuple):
    """One full-batch step: its 1-based number, learning rate and resulting validation R-squared."""

    number: int
    rate: float
    r2: float | None


class TrainingHistory(NamedTuple):
    """The `epochs` of one schedule, along with the best epoch (`kept`) and its `network`."""

    epochs: list[Epoch]
    kept: Epoch
    network: Network


def fit_neural(
    examples: Examples,
    scalings: Sequence[Scaling],
    seed: int,
    hidden: Sequence[int] = HIDDEN_LAYERS,
    epochs: int = EPOCHS,
    bins: int = BINS,
    block_rows: int = BLOCK_ROWS,
    schedule: str | None = None,
    **stopping,
) -> list[MllibModel]:
    """Fit one network per scaling, with sigmoid `hidden` layers and `epochs` L-BFGS iterations.

    The iteration limit is what prevents overfitting. If `schedule` is one of `SCHEDULES`, training
    uses early stopping instead, and `stopping` sets the fields of `StoppingCriteria`.

    MLlib averages the loss over blocks of `block_rows`, and the last block of a partition counts
    as a full one. Setting it to 1 is slower, but weights all rows equally.
    """
    if schedule not in (None, *SCHEDULES) or (stopping and not schedule):
        raise ValueError(f"early stopping needs one of the schedules {SCHEDULES}")
    label_bins = None if schedule else LabelBins.of(examples, bins)

    def train_model(scaling: Scaling) -> MllibModel:
        if schedule:
            trainer = EarlyStopping(
                examples, scaling, seed, hidden, bins, StoppingCriteria(**stopping)
            )
            return trainer.train([schedule])[schedule].network
        layers = [len(scaling.columns), *hidden]
        if examples.size < MIN_PACKED_ROWS:
            df = _build_binned_vectors(examples, scaling, seed, label_bins)
            return _fit(
                df, layers, label_bins, maxIter=epochs, blockSize=block_rows, seed=seed
            )
        df = _build_float32_vectors(examples, scaling, seed).withColumn(
            "label", label_bins.number("label")
        )
        build_model = partial(_build_mllib_model, spark, layers, label_bins, seed)
        with network_passes(df, layers, label_bins.means, block_rows) as passes:
            return build_model(
                minimize_lbfgs(passes.objective, _get_weights(build_model()), epochs)
            )

    spark = examples.rows.sparkSession
    return run_concurrently(
        spark, [partial(train_model, scaling) for scaling in scalings]
    )


def init_weights(
    spark: SparkSession, layers: Sequence[int], bins: LabelBins, seed: int
) -> np.ndarray:
    """Return random initial weights for a network of `layers` plus one output unit per bin."""
    return _get_weights(_build_mllib_model(spark, layers, bins, seed))


class EarlyStopping:
    """Trains with early stopping on a validation set determined by the row keys and the seed.

    If the split would leave no training rows, nothing is held out.
    """

    def __init__(
        self,
        examples: Examples,
        scaling: Scaling,
        seed: int,
        hidden: Sequence[int] = HIDDEN_LAYERS,
        bins: int = BINS,
        rule: StoppingCriteria = StoppingCriteria(),
    ):
        is_validation = examples.lot(seed + 1) < lit((2 * rule.share - 1) * 2.0**63)
        self.n_valid = examples.require_rows().rows.filter(is_validation).count()
        if self.n_valid == examples.size:
            is_validation, self.n_valid = lit(False), 0
        train_set = replace(examples, rows=examples.rows.filter(~is_validation))
        val_set = replace(examples, rows=examples.rows.filter(is_validation))
        self._bins = LabelBins.of(train_set, bins)
        self._is_packed = examples.size >= MIN_PACKED_ROWS
        if self._is_packed:
            classes = self._bins.number("label")
            partitions = self.n_valid // MAX_PARTITION_ROWS + 1
            self._learning = _build_float32_vectors(
                train_set, scaling, seed
            ).withColumn("label", classes)
            self._validating = _build_float32_vectors(
                val_set, scaling, seed, partitions
            )
        else:
            self._learning = _build_binned_vectors(train_set, scaling, seed, self._bins)
            self._validating = build_training_vectors(val_set, scaling, seed)
        self._layers = [len(scaling.columns), *hidden]
        self._seed = seed
        self._rule = rule

    def train(self, schedules: Sequence[str] = SCHEDULES) -> dict[str, TrainingHistory]:
        """Return each schedule's history. They match until one stops, so they share one run."""
        if self._is_packed:
            return self._train_packed(schedules)
        with cached(self._learning), cached(self._validating):
            return run_schedules(self._epoch, self._rule, schedules)

    def _train_packed(self, schedules: Sequence[str]) -> dict[str, TrainingHistory]:
        """Train with one pass per epoch, which both validates and computes the next gradient."""
        train_df = self._learning
        val_df = self._validating
        layers = self._layers
        build_model = partial(
            _build_mllib_model, train_df.sparkSession, layers, self._bins, self._seed
        )
        varies, variance = val_df.agg(
            F.min("label") < F.max("label"), var_pop("label")
        ).first()

        with network_passes(
            train_df, layers, self._bins.means, BLOCK_ROWS, val_df
        ) as passes:

            def run_epoch(
                prev: PassResult | None, rate: float
            ) -> tuple[PassResult, float | None]:
                prev = prev or passes.run(_get_weights(build_model()))
                result = passes.run(prev.weights - rate * prev.gradient)
                return result, 1 - result.mse / variance if varies else None

            histories = run_schedules(run_epoch, self._rule, schedules)
        return {
            schedule: history._replace(network=build_model(history.network.weights))
            for schedule, history in histories.items()
        }

    def _epoch(
        self, prev: MllibModel | None, rate: float
    ) -> tuple[MllibModel, float | None]:
        init_params = (
            {"initialWeights": prev.pipeline.stages[0].weights} if prev else {}
        )
        solver_params = {
            "solver": "gd",
            "maxIter": 1,
            "stepSize": rate,
            "seed": self._seed,
        }
        network = _fit(
            self._learning, self._layers, self._bins, **solver_params, **init_params
        )
        scored = network.score_vectors(self._validating, "output")
        return (
            network,
            scored.agg(*error_measures("label", "output")).collect()[0]["r2"],
        )


def run_schedules(
    step: Step, rule: StoppingCriteria, schedules: Iterable[str]
) -> dict[str, TrainingHistory]:
    """Call `step` repeatedly until all `schedules` have stopped, and return their histories.

    An epoch without an R-squared gets the worst possible score. Any schedule still running after
    `max_epochs` stops with a `NotConverged` warning.
    """
    running, histories = list(schedules), {}
    for history, stopped in _iter_epochs(step, rule):
        histories |= dict.fromkeys(running, history)
        if not (
            running := [schedule for schedule in running if schedule not in stopped]
        ):
            return histories
    warn_not_converged("the network", rule.max_epochs, "max_epochs")
    return histories


def _iter_epochs(
    step: Step, rule: StoppingCriteria
) -> Iterator[tuple[TrainingHistory, Sequence[str]]]:
    """Yield the adaptive schedule's history after each epoch, and the schedules that stop there."""
    network = None
    rate = rule.rate
    epochs = []
    stale_epochs = 0
    best_score = -math.inf
    for epoch in range(1, rule.max_epochs + 1):
        network, r2 = step(network, rate)
        epochs = [*epochs, Epoch(epoch, rate, r2)]
        score = -math.inf if r2 is None else r2
        stale_epochs = (
            0 if epoch == 1 or score - best_score >= rule.min_gain else stale_epochs + 1
        )
        if epoch == 1 or score > best_score:
            best_score = score
            best_checkpoint = (epochs[-1], network)
        stopped = ()
        if stale_epochs == rule.patience:
            stopped = SCHEDULES if rate <= rule.min_rate else ("constant",)
            rate, stale_epochs = rate / rule.slowdown, 0
        yield TrainingHistory(epochs, *best_checkpoint), stopped


def _build_binned_vectors(
    examples: Examples, scaling: Scaling, seed: int, bins: LabelBins
) -> DataFrame:
    return build_training_vectors(examples, scaling, seed).withColumn(
        "label", bins.number("label")
    )


def _build_float32_vectors(
    examples: Examples, scaling: Scaling, seed: int, partitions: int | None = None
) -> DataFrame:
    """Like `build_training_vectors`, but with the features as float32 arrays."""
    scaled = replace(examples, rows=scaling.apply(examples.rows))
    return scaled.shuffled(seed, partitions, "float")


def _build_mllib_model(
    spark: SparkSession,
    layers: Sequence[int],
    bins: LabelBins,
    seed: int,
    weights: np.ndarray | None = None,
) -> MllibModel:
    """Build an MLlib model with the given or random `weights` by fitting for zero iterations."""
    dummy_df = create_small_dataframe(
        spark, [([0.0] * layers[0], 0.0)], "features array<double>, label double"
    )
    dummy_df = dummy_df.withColumn("features", array_to_vector(col("features")))
    init_params = {} if weights is None else {"initialWeights": weights}
    return _fit(
        dummy_df, layers, bins, solver="gd", maxIter=0, seed=seed, **init_params
    )


def _get_weights(network: MllibModel) -> np.ndarray:
    return network.pipeline.stages[0].weights.toArray()


def _fit(
    rows: DataFrame, layers: Sequence[int], bins: LabelBins, **parameters
) -> MllibModel:
    perceptron = MultilayerPerceptronClassifier(
        layers=[*layers, len(bins.means)], **parameters
    )
    return MllibModel(Pipeline(stages=[perceptron]).fit(rows), bins.means)
