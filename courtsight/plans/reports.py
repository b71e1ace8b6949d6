"""Exploratory reports on the history tables. They are tables; charts are left to any BI tool."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, isnull

from courtsight.functions.arithmetic import share, stable_mean
from courtsight.functions.basketball import PLACEHOLDER_DATE, coach_ratios
from courtsight.operators import profiling
from courtsight.operators.correlation import correlations
from courtsight.operators.panel import union_with_source_label
from courtsight.operators.ranking import add_rank_by_count, top_rows
from courtsight.plans.result_log import metrics_by_scaler
from courtsight.runtime import run_concurrently, create_small_dataframe
from courtsight.sources.outputs import Outputs
from courtsight.sources.schemas import HISTORY_TABLES
from courtsight.sources.tables import validate_tables, read_table, read_tables

MEASURED_TABLES = ("coaches", "players_teams", "players", "teams")


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type and the null and filled counts of every column of the five main tables."""
    tables = read_tables(spark, data_dir, *MEASURED_TABLES, "awards_players")
    return profiling.column_overview(tables)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the main tables' numeric columns."""
    return profiling.describe(read_tables(spark, data_dir, *MEASURED_TABLES))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles of the main tables' numeric columns, usually from a single scan."""
    tables = read_tables(spark, data_dir, *MEASURED_TABLES)
    return profiling.quartiles(tables, profiling.QUANTILE_TOLERANCE)


def profile_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a full profile of every history column, in one folder per table."""
    profile = profiling.profile(read_tables(spark, data_dir, *HISTORY_TABLES))
    return Outputs(spark, output_dir).write(
        "reports/profile", profile, partition_by=["table_name"]
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sketched count of the distinct values of every history column, in a single scan."""
    return profiling.estimated_distinct_counts(
        read_tables(spark, data_dir, *HISTORY_TABLES)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations within the player statistics and the register, to spot redundant columns."""
    tables = read_tables(spark, data_dir, "players_teams", "players")
    matrices = run_concurrently(
        spark, [partial(correlations, rows) for rows in tables.values()]
    )
    return union_with_source_label(dict(zip(tables, matrices)), "table_name")


def sentinel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How rarely the death date is anything but its placeholder, which is why nothing uses it."""
    return read_table(spark, data_dir, "players").agg(
        count("*").alias("n_rows"),
        count_if(~col("deathdate").eqNullSafe(PLACEHOLDER_DATE)).alias(
            "n_not_sentinel"
        ),
        count_if(isnull("deathdate")).alias("n_null"),
    )


def coaches_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of different coaches of each team, under every name that it has had."""
    coaches = read_table(spark, data_dir, "coaches")
    counts = coaches.groupBy("tmid").agg(count_distinct("coachid").alias("n_coaches"))
    names = read_table(spark, data_dir, "teams").select("tmid", "tmname").distinct()
    return counts.join(names, "tmid", "left").select("tmid", "tmname", "n_coaches")


def top_coach_stints(spark: SparkSession, data_dir: str, limit: int = 35) -> DataFrame:
    """The coach stints with the best regular-season win ratio."""
    stints = read_table(spark, data_dir, "coaches").withColumns(coach_ratios())
    ids = ("coachid", "season", "tmid", "stint")
    best = top_rows(stints, [desc("wl_ratio"), *ids], limit)
    return best.select("place", *ids, "won", "lost", "wl_ratio")


def awards_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each award was given. Spellings are kept apart, so that they show."""
    awards = read_table(spark, data_dir, "awards_players").filter("award IS NOT NULL")
    return awards.groupBy("award").agg(count("*").alias("n_awards"))


def top_awarded(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The people with the most awards."""
    awards = read_table(spark, data_dir, "awards_players")
    counts = awards.groupBy("playerid").agg(count("award").alias("n_awards"))
    best = top_rows(counts, [desc("n_awards"), "playerid"], limit)
    return best.select("playerid", "place", "n_awards")


def playoff_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's number of seasons in the playoffs, and its place by that."""
    qualified = read_table(spark, data_dir, "teams").filter("playoff = 'Y'")
    counts = qualified.groupBy("tmid").agg(
        count_distinct("season").alias("appearances")
    )
    return add_rank_by_count(counts, "appearances")


def postseason_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's playoff win ratio per season, without the winless."""
    records = read_table(spark, data_dir, "teams_post").withColumn(
        "ratio", share("w", "l")
    )
    ratios = records.groupBy("tmid", "season").agg(
        stable_mean("ratio").alias("wl_ratio")
    )
    return ratios.filter("wl_ratio IS DISTINCT FROM 0")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each champion's number of titles, and its place by that."""
    finals = read_table(spark, data_dir, "series_post").filter("rnd = 'F'")
    counts = finals.groupBy(col("tmidwinner").alias("tmid")).agg(
        count_distinct("lgidwinner", "season", "series").alias("n_titles")
    )
    return add_rank_by_count(counts, "n_titles")


LEAGUE_REPORTS = (
    describe_numeric,
    correlation_matrix,
    column_info,
    sentinel_count,
    coaches_per_team,
    top_coach_stints,
    awards_by_type,
    top_awarded,
    playoff_appearances,
    postseason_ratio,
    titles,
    metrics_by_scaler,
)


def explore_league_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The analysis entry point: store every exploratory report, and list their sizes."""
    validate_tables(spark, data_dir, HISTORY_TABLES)
    outputs = Outputs(spark, output_dir)

    def store(report) -> tuple[str, int]:
        stored = outputs.write(f"reports/{report.__name__}", report(spark, data_dir))
        return report.__name__, stored.count()

    sizes = run_concurrently(
        spark, [partial(store, report) for report in LEAGUE_REPORTS]
    )
    return create_small_dataframe(spark, sizes, "report string, n_rows long")
