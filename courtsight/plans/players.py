"""Jobs that prepare player records for training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct

from courtsight.features import players
from courtsight.features.players import PLAYER_LAGS, PLAYER_METRICS, STINT_ID_COLUMNS
from courtsight.functions.basketball import rates_defined
from courtsight.operators.encoding import build_dictionary, encode
from courtsight.operators.panel import (
    union_with_source_label,
    is_complete,
    split_latest_period,
)
from courtsight.plans.inputs import read_biographies, read_player_features
from courtsight.runtime import materialize, make_partitioner, run_concurrently
from courtsight.sources.outputs import Outputs
from courtsight.sources.schemas import STINT_KEY
from courtsight.sources.tables import read_table

PLAYER_FEATURES_TABLE = "player_features"


def clean_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid players with encoded position and schools, birth year and award count.

    Both school columns share one dictionary. The dictionaries are written for decoding.
    """
    outputs = Outputs(spark, output_dir)
    valid_players = players.real_players(read_table(spark, data_dir, "players"))

    def write_dictionary(name: str, *columns: str) -> DataFrame:
        return outputs.write(name, build_dictionary(valid_players, *columns))

    positions, schools = run_concurrently(
        spark,
        [
            lambda: write_dictionary("position_codes", "pos"),
            lambda: write_dictionary("school_codes", "college", "collegeother"),
        ],
    )
    encoded = (
        players.add_award_counts(
            valid_players, read_table(spark, data_dir, "awards_players")
        )
        .transform(encode, positions, "pos", "pos_code")
        .transform(encode, schools, "college", "college_code")
        .transform(encode, schools, "collegeother", "collegeother_code")
    )
    code_columns = ("pos_code", "college_code", "collegeother_code")
    return encoded.select(
        "bioid", *code_columns, "birthyear", "height", "weight", "numawards"
    )


def player_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute efficiency, defense rating and scoring rates per stint, even if unfit for training."""
    stints = players.add_metrics(read_table(spark, data_dir, "players_teams"))
    metrics = (
        "eff",
        "dpr",
        "fg_pct",
        "ft_pct",
        "ppg",
        rates_defined().alias("rates_defined"),
    )
    return stints.select(*STINT_ID_COLUMNS, *metrics).distinct()


def player_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the player training table: biography, five metrics, seven lags of each."""
    features = read_player_features(spark, data_dir, awards=True)
    return Outputs(spark, output_dir).write(PLAYER_FEATURES_TABLE, features)


def merge_delivery(outputs: Outputs, bios: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert new, late-arriving or corrected raw stints into the player feature table.

    Lags are recomputed only for players in the batch, and only changed rows are replaced. The
    result is written as a new version, so an interrupted run leaves the previous one intact.
    Returns the full table, with `merge_action` marking each row inserted, updated or unchanged.

    Career history is read without its lag columns, so the wide stored rows are shuffled only once.
    """
    key = list(STINT_KEY)
    stored = outputs.read(PLAYER_FEATURES_TABLE)
    incoming = materialize(players.compute_stint_metrics(batch).distinct(), "delivery")
    affected = incoming.groupBy("playerid").agg(F.min("season").alias("_since"))
    history = stored.select(*incoming.columns).join(affected, "playerid", "left_semi")
    history = materialize(history, "careers")

    careers = history.join(incoming, key, "left_anti").unionByName(incoming)
    updates = players.build_career_lags(
        bios.join(affected, "playerid"), careers, history.union(incoming)
    )
    # Lags depend only on prior seasons, so rows before a player's first incoming season can't change.
    updates = updates.filter("(season < _since) IS NOT TRUE")
    value_columns = [name for name in stored.columns if name not in key]
    repartition_by_key = make_partitioner(stored, *key)
    old, new = (
        repartition_by_key(df).select(*key, struct(*value_columns).alias(side))
        for side, df in (("_old", stored), ("_new", updates))
    )

    def metrics_array_sql(side: str) -> str:
        names = (*PLAYER_METRICS, *PLAYER_LAGS.columns)
        return f"array({', '.join(f'{side}.{name}' for name in names)})"

    action = f"""CASE WHEN _old IS NULL THEN 'inserted'
                      WHEN _new IS NULL OR {metrics_array_sql("_old")} = {metrics_array_sql("_new")} THEN 'unchanged'
                      ELSE 'updated' END"""
    merged = (
        old.join(new, key, "full")
        .withColumn("merge_action", expr(action))
        .withColumn("_row", expr("if(merge_action = 'unchanged', _old, _new)"))
        .select(*key, "_row.*", "merge_action")
    )
    return outputs.write(PLAYER_FEATURES_TABLE, merged, remarks=["merge_action"])


def next_player_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a next-season scoring row per player, and write these rows along with the history."""
    features = read_player_features(spark, data_dir)
    extended = players.with_next_player_seasons(features, active_only=False)
    stored = Outputs(spark, output_dir).write("players_with_next_season", extended)
    id_columns = ("playerid", "season", "tmid", "lgid")
    return stored.filter("is_future").selectExpr(
        *id_columns, "active", *PLAYER_LAGS.columns
    )


def new_season_player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scoring features for the players on an upcoming season's actual rosters."""
    return players.build_roster_features(
        read_biographies(spark, data_dir),
        read_table(spark, data_dir, "players_teams"),
        read_table(spark, data_dir, "roster_players"),
    )


def split_latest_season(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write complete stints as a training set and a latest-season holdout, and summarize both."""
    stints = read_table(spark, data_dir, "players_teams")
    training, holdout = split_latest_period(stints.filter(is_complete(stints.columns)))
    stored = Outputs(spark, output_dir).write_all(
        {"train": training, "holdout": holdout}
    )
    return (
        union_with_source_label(stored, "split_name")
        .groupBy("split_name", "season", "lgid")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("playerid").alias("n_players"),
            F.sum("points").alias("points"),
        )
    )
