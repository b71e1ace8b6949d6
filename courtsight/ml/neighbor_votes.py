"""A k-nearest-neighbours (k-NN) voting classifier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, count, explode, expr, lit

from courtsight.ml.examples import Examples, Scores, Split, Task
from courtsight.ml.forecaster import Model
from courtsight.ml.scaling import Scaling, row_norm_sql
from courtsight.operators.neighbors import TIE_DECIMALS, nearest_neighbors
from courtsight.operators.panel import union_with_source_label, is_complete
from courtsight.operators.pruned_search import NeighborSearchResult, exact_neighbors
from courtsight.operators.summaries import as_vector
from courtsight.runtime import create_small_dataframe

# Maps each weighting scheme to the column that holds its class 1 vote share.
VOTE_SHARE_COLUMNS = {"uniform": "vote_share", "distance": "weighted_share"}
# Hyperparameters that may vary between settings that share one neighbour search.
SHARED_FIELDS = ("k", "metric", "weights")


@dataclass(frozen=True)
class Neighbors(Model):
    """Predicts the class 1 vote share among a row's `k` nearest training rows.

    The search is limited to the row's own group unless `everywhere` is set. The model consists of
    its training rows, so they stay in a DataFrame. `weights` is 'uniform' or 'distance'.
    """

    task: Task
    training: DataFrame
    k: int = 5
    metric: str = "euclidean"
    weights: str = "uniform"
    everywhere: bool = False

    def votes(
        self, df: DataFrame, scalings: Mapping[str, Scaling], metrics: Sequence[str]
    ) -> DataFrame:
        """Return `n_neighbors` and both class 1 vote shares per row, `scaler` and `metric`.

        Rows without neighbours are omitted. `weighted_share` uses inverse-distance weights, but if
        any neighbours are at distance 0, only those count. Distance ties are broken by key.
        """
        task = self.task
        point = as_vector(self.task.features)

        def build_points(source_df: DataFrame) -> DataFrame:
            scaled = dict(
                enumerate(scaling.apply(source_df) for scaling in scalings.values())
            )
            return union_with_source_label(scaled, "space").withColumn("point", point)

        queries = build_points(df.filter(is_complete(task.features)))
        neighbors = self.search(
            queries, build_points(self.training), self.k, metrics
        ).neighbors
        with_scaler = neighbors.withColumn("scaler", lit(list(scalings))[col("split")])
        return _aggregate_votes(with_scaler, "scaler", "metric", *task.key)

    def search(
        self,
        queries: DataFrame,
        train: DataFrame,
        k: int,
        metrics: Sequence[str],
        *extra_cols: str,
    ) -> NeighborSearchResult:
        """Find each query's neighbours in `train` within the same `space`, returned as `split`."""
        task = self.task
        join_cols = (
            ["space"] if self.everywhere else ["space", f"{task.group} AS _league"]
        )
        neighbor_keys = [f"{name} AS neighbor_{name}" for name in task.key]
        queries = queries.selectExpr(
            "space AS split", *task.key, *extra_cols, *join_cols, "point"
        )
        train = train.selectExpr(
            *neighbor_keys, f"{task.label} AS vote", *join_cols, "point"
        )
        if self.everywhere:
            return exact_neighbors(queries, train, k, metrics)
        return NeighborSearchResult(
            nearest_neighbors(queries, train, ["space", "_league"], k, metrics)
        )

    def score(self, df: DataFrame, scaling: Scaling, output: str) -> DataFrame:
        shares = self._shares(df, {scaling.kind: scaling}, output)
        return df.join(shares.drop("scaler"), list(self.task.key), "left")

    def outputs(self, df: DataFrame, scalings: Mapping[str, Scaling]) -> DataFrame:
        exploded = df.withColumn("scaler", explode(lit(list(scalings))))
        shares = self._shares(df, scalings, "output")
        return exploded.drop(*self.task.features).join(
            shares, ["scaler", *self.task.key], "left"
        )

    def _shares(
        self, df: DataFrame, scalings: Mapping[str, Scaling], output: str
    ) -> DataFrame:
        votes = self.votes(df, scalings, [self.metric])
        return votes.select(
            "scaler",
            *self.task.key,
            col(VOTE_SHARE_COLUMNS[self.weights]).alias(output),
        )


def fit_neighbors(
    examples: Examples, scalings: Sequence[Scaling], seed: int, **setting
) -> list[Neighbors]:
    """Store the training rows in a `Neighbors`. Scaling is deferred until search time."""
    return [Neighbors(examples.task, examples.rows, **setting)] * len(scalings)


def compute_split_votes(
    examples: Examples, splits: Sequence[Split], models: Sequence[Neighbors]
) -> tuple[DataFrame, NeighborSearchResult]:
    """Return both vote shares per test row, `split`, `metric` and `k`, and the search result.

    A single search with the largest `k` is reused for all models and splits.
    """
    task = examples.task
    k_values = sorted({model.k for model in models})
    metrics = list(dict.fromkeys(model.metric for model in models))
    points = _build_split_points(examples, splits)
    queries = points.filter("is_test")
    train = points.filter("NOT is_test")
    result = models[0].search(queries, train, k_values[-1], metrics, task.label)
    top_k = result.neighbors.withColumn("k", explode(lit(k_values))).filter(
        "neighbor_rank <= k"
    )
    return (
        _aggregate_votes(top_k, "split", "metric", "k", *task.key, task.label),
        result,
    )


def count_correct(
    votes: DataFrame, splits: int, models: Sequence[Neighbors]
) -> list[list[tuple[int, int]]]:
    """Return (correct, total) counts per split and model for votes from `compute_split_votes`."""
    label = models[0].task.label
    aggs = [
        expr(
            f"count_if((round({share_col}, {TIE_DECIMALS}) > 0.5) = ({label} = 1)) AS {weights}"
        )
        for weights, share_col in VOTE_SHARE_COLUMNS.items()
    ]
    rows = (
        votes.groupBy("split", "metric", "k")
        .agg(count("*").alias("n"), *aggs)
        .collect()
    )
    counts = {
        (*row[:3], weights): (row[weights], row.n)
        for row in rows
        for weights in VOTE_SHARE_COLUMNS
    }
    return [
        [
            counts.get((split, model.metric, model.k, model.weights), (0, 0))
            for model in models
        ]
        for split in range(splits)
    ]


def validate_neighbors(
    examples: Examples, splits: Sequence[Split], settings: Sequence[Mapping], seed: int
) -> Scores:
    """Return the accuracy of every setting on every split, over test rows that have a neighbour."""
    models = [
        Neighbors(examples.task, examples.rows, **setting) for setting in settings
    ]
    votes, _ = compute_split_votes(examples, splits, models)
    counts = count_correct(votes, len(splits), models)
    return [
        [correct / (total or 1) for correct, total in split_counts]
        for split_counts in counts
    ]


def _build_split_points(examples: Examples, splits: Sequence[Split]) -> DataFrame:
    """Build a scaled `point` for each example in every split (`space`) that uses its season."""
    lookup = [
        (
            space,
            season,
            season == fold.test_season,
            scaling.by_row,
            scaling.center,
            scaling.spread,
        )
        for space, (fold, scaling) in enumerate(splits)
        for season in examples.within((fold.start_season, fold.test_season + 1)).seasons
    ]
    scaling_fields = "_center array<double>, _spread array<double>"
    schema = (
        f"space int, season int, is_test boolean, _by_row boolean, {scaling_fields}"
    )
    df = examples.rows
    features = examples.task.features
    df = df.join(
        broadcast(create_small_dataframe(df.sparkSession, lookup, schema)), "season"
    )
    norm = expr(f"coalesce(if(_by_row, nullif({row_norm_sql(features)}, 0), NULL), 1D)")
    scaled = (
        f"({name} - _center[{i}]) / _spread[{i}] / _norm"
        for i, name in enumerate(features)
    )
    return df.withColumn("_norm", norm).withColumn("point", array(*map(expr, scaled)))


def _aggregate_votes(neighbors: DataFrame, *group_cols: str) -> DataFrame:
    exact_match_share = "avg(if(rounded_distance = 0, vote, NULL))"
    inverse_distance_share = (
        "sum(try_divide(vote, distance)) / sum(try_divide(1, distance))"
    )
    return neighbors.groupBy(*group_cols).agg(
        expr("int(count(*)) AS n_neighbors"),
        expr("avg(vote) AS vote_share"),
        expr(
            f"coalesce({exact_match_share}, {inverse_distance_share}) AS weighted_share"
        ),
    )
