"""Jobs that turn playoff series into training examples for the matchup model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtsight.features.series import (
    join_side_features,
    randomize_series_sides,
    compute_series_win_shares,
)
from courtsight.ml.search import DEFAULT_SEED
from courtsight.operators.encoding import build_dictionary, encode
from courtsight.plans.inputs import read_team_features
from courtsight.plans.tasks import PLAYOFF_BY_FORM
from courtsight.runtime import materialize, run_concurrently
from courtsight.sources.outputs import Outputs
from courtsight.sources.schemas import SERIES_KEY
from courtsight.sources.tables import read_table


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate playoff series, encode series letters and teams, and compute win/loss shares."""
    series = read_table(spark, data_dir, "series_post")
    series_dictionary, team_dictionary = run_concurrently(
        spark,
        [
            lambda: build_dictionary(series, "series"),
            lambda: build_dictionary(read_table(spark, data_dir, "teams"), "tmid"),
        ],
    )
    encoded = encode(
        compute_series_win_shares(series), series_dictionary, "series", "series_code"
    )
    encoded = encode(encoded, team_dictionary, "tmidwinner", "winner_code")
    encoded = encode(encoded, team_dictionary, "tmidloser", "loser_code")
    code_columns = ("series_code", "winner_code", "loser_code")
    return encoded.select(*SERIES_KEY, "rnd", *code_columns, "win_share", "loss_share")


def orient_series(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each playoff series' teams to sides uniformly at random, reproducibly for a `seed`."""
    return randomize_series_sides(read_table(spark, data_dir, "series_post"), seed)


def matchup_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build and write the matchup training table: each series with both sides' lags and form."""
    teams = materialize(read_team_features(spark, data_dir), "teams")
    table = join_side_features(
        orient_series(spark, data_dir, seed), teams, PLAYOFF_BY_FORM.features
    )
    return Outputs(spark, output_dir).write("matchup_features", table)
