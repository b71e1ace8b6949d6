"""Head-to-head training examples built from playoff series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from courtsight.functions.arithmetic import seeded_coin_flip, share
from courtsight.sources.schemas import SERIES_KEY

SIDES = ("team1", "team2")


def compute_series_win_shares(series: DataFrame) -> DataFrame:
    """Return distinct series with the fraction of games won by the winner and by the loser."""
    return series.select(
        col("lgidwinner").alias("lgid"),
        "season",
        "series",
        "rnd",
        "tmidwinner",
        "tmidloser",
        share("w", "l").alias("win_share"),
        share("l", "w").alias("loss_share"),
    ).distinct()


def randomize_series_sides(series: DataFrame, seed: int) -> DataFrame:
    """Randomize the team order in each series so a model can't learn that team 1 always wins."""
    winner_first = seeded_coin_flip(seed, *SERIES_KEY)

    def choose_column(if_winner_first: str, otherwise: str) -> Column:
        return when(winner_first, col(if_winner_first)).otherwise(col(otherwise))

    return compute_series_win_shares(series).select(
        *SERIES_KEY,
        "rnd",
        choose_column("tmidwinner", "tmidloser").alias("team1"),
        choose_column("tmidloser", "tmidwinner").alias("team2"),
        choose_column("win_share", "loss_share").alias("team1_share"),
        choose_column("loss_share", "win_share").alias("team2_share"),
    )


def side_columns(feature_cols: Sequence[str]) -> tuple[str, ...]:
    """Return the suffixed feature column names for team 1, followed by those for team 2."""
    return tuple(f"{name}_{side}" for side in SIDES for name in feature_cols)


def join_side_features(
    fixtures: DataFrame,
    teams: DataFrame,
    feature_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join both teams' features onto a DataFrame with `season`, `team1` and `team2` columns.

    Fixtures with a team missing from `teams` for that season are dropped unless `how` is 'left'.
    """
    joined_df = fixtures
    for side in SIDES:
        alias_exprs = [f"{name} AS {name}_{side}" for name in feature_cols]
        joined_df = joined_df.join(
            teams.selectExpr("season", f"tmid AS {side}", *alias_exprs),
            ["season", side],
            how,
        )
    return joined_df.select(*fixtures.columns, *side_columns(feature_cols))
