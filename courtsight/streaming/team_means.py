"""Streaming aggregation of team means, with running totals in Spark's state store."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from courtsight.functions.arithmetic import stable_mean
from courtsight.operators.skew import HeavyGroups, join_lookup
from courtsight.sources.outputs import Outputs
from courtsight.sources.schemas import STINT_KEY
from courtsight.streaming.runner import StreamSpec, LiveTable, Pace, run_streams


class TeamMeanSpec(NamedTuple):
    """Tables and column names for a team mean aggregation.

    `counted` stores the joined stints and `teams` stores the aggregates. `size` and `mean` name
    the output columns for the stint count and the mean of the `value` column.
    """

    counted: LiveTable
    teams: LiveTable
    size: str
    mean: str
    value: str


def join_players(batch: DataFrame, players: DataFrame) -> DataFrame:
    """Inner join a micro-batch to a player lookup table.

    Hot keys are detected per batch, so the join adapts as skew changes over time.
    """
    return join_lookup(
        batch, players, ["playerid"], HeavyGroups.find(batch, ["playerid"])
    )


def maintain_team_means(
    stints_df: DataFrame,
    players: DataFrame,
    spec: TeamMeanSpec,
    outputs: Outputs,
    pace: Pace,
) -> DataFrame:
    """Maintain and return the team means in `spec` over incoming stints that match `players`.

    The first stream joins players per micro-batch, which allows it to split hot keys. The second
    reads that output, deduplicates stints and maintains running totals. The totals are exact, so
    they do not depend on batch boundaries. Partial aggregation in each task limits team skew.
    """
    join_stream = StreamSpec(
        spec.counted, stints_df, partial(join_players, players=players)
    )
    deduped_df = (
        join_stream.begin(outputs).follow(outputs).dropDuplicates(list(STINT_KEY))
    )
    agg_exprs = (count("*").alias(spec.size), stable_mean(spec.value).alias(spec.mean))
    means_df = deduped_df.groupBy(*spec.teams.key).agg(*agg_exprs)
    return run_streams(outputs, pace, join_stream, StreamSpec(spec.teams, means_df))
