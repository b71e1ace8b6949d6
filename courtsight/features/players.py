"""Player biographical data, per-stint metrics and lag features."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from courtsight.functions import basketball
from courtsight.operators.lags import LagSpec, add_lags, build_next_period_rows
from courtsight.operators.panel import union_by_name, append_future
from courtsight.sources.schemas import STINT_KEY

PLAYER_METRICS = ("fg_pct", "ft_pct", "ppg", "eff", "dpr")
PLAYER_LAGS = LagSpec(
    "playerid",
    dict.fromkeys(PLAYER_METRICS, 0.0),
    depth=7,
    within_period=("stint", "tmid"),
)
STINT_ID_COLUMNS = (*STINT_KEY, "lgid")


def has_position() -> Column:
    """Check for a non-null position, which excludes coaches listed in the players table."""
    return col("pos").isNotNull()


def has_birthdate() -> Column:
    """Check that the birthdate is not the placeholder date. Null dates pass the check."""
    return ~col("birthdate").eqNullSafe(basketball.PLACEHOLDER_DATE)


def real_players(players: DataFrame) -> DataFrame:
    """Filter out coaches and placeholder records, and add each player's `birthyear`."""
    valid_df = players.filter(has_position() & has_birthdate())
    return valid_df.withColumn("birthyear", basketball.parse_year("birthdate"))


def add_award_counts(players: DataFrame, awards: DataFrame) -> DataFrame:
    """Add the career total `numawards`. It leaks future data, so it is not a model feature."""
    award_counts = awards.groupBy(col("playerid").alias("bioid")).agg(
        count("award").alias("numawards")
    )
    return players.join(award_counts, "bioid", "left").fillna({"numawards": 0})


def build_player_bios(players: DataFrame, awards: DataFrame | None = None) -> DataFrame:
    """Return `playerid` and `birthyear` per valid player, plus `numawards` if `awards` is given."""
    bios = real_players(players).select("bioid", "birthyear")
    if awards is not None:
        bios = add_award_counts(bios, awards)
    return bios.withColumnRenamed("bioid", "playerid")


def add_metrics(stints: DataFrame) -> DataFrame:
    """Add the five `PLAYER_METRICS` to raw stints."""
    ratings = {"eff": basketball.efficiency(), "dpr": basketball.defense_rating()}
    return stints.withColumns({**basketball.player_rates(), **ratings})


def compute_stint_metrics(stints: DataFrame, *kept: str) -> DataFrame:
    """Return IDs, metrics and `kept` columns for stints with defined rates, keeping duplicates."""
    stint_metrics = add_metrics(stints.filter(basketball.rates_defined()))
    return stint_metrics.select(*STINT_ID_COLUMNS, *kept, *PLAYER_METRICS)


def build_career_lags(
    bios: DataFrame, stint_metrics: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Deduplicate `stint_metrics` for the players in `bios`, and add bio columns and lags."""
    lagged_df = add_lags(stint_metrics, PLAYER_LAGS, entities=bios, sized_by=sized_by)
    return lagged_df.selectExpr(
        *dict.fromkeys([*STINT_ID_COLUMNS, *bios.columns, *lagged_df.columns])
    )


def player_features(bios: DataFrame, stints: DataFrame, *kept: str) -> DataFrame:
    """Build the player training table from raw stints, passing through the `kept` columns."""
    return build_career_lags(
        bios, compute_stint_metrics(stints, *kept), sized_by=stints
    )


def next_player_seasons(features: DataFrame) -> DataFrame:
    """Build a next-season row per player, using the first team of their latest season."""
    next_season_df = build_next_period_rows(
        features, PLAYER_LAGS, carried=["tmid", "lgid"]
    )
    return next_season_df.withColumn("stint", lit(0))


def with_next_player_seasons(features: DataFrame, *, active_only: bool) -> DataFrame:
    """Append `next_player_seasons` rows to the historical features. See `append_future`."""
    return append_future(features, next_player_seasons, active_only=active_only)


def build_roster_history(
    bios: DataFrame, stints: DataFrame, roster: DataFrame
) -> DataFrame:
    """Union the training history with an upcoming roster (flagged `on_roster`) and add lags."""
    history_df = compute_stint_metrics(stints).withColumn("on_roster", lit(False))
    upcoming_df = roster.select(*STINT_ID_COLUMNS, lit(True).alias("on_roster"))
    history_first_spec = replace(
        PLAYER_LAGS, within_period=(*PLAYER_LAGS.within_period, "on_roster")
    )
    return add_lags(
        union_by_name([history_df, upcoming_df]), history_first_spec, entities=bios
    )


def build_roster_features(
    bios: DataFrame, stints: DataFrame, roster: DataFrame
) -> DataFrame:
    """Build lag features for an upcoming season's roster."""
    lagged_df = build_roster_history(bios, stints, roster)
    return lagged_df.filter("on_roster").select(*STINT_ID_COLUMNS, *PLAYER_LAGS.columns)
