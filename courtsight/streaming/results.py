"""Streaming leaderboard of logged model search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from courtsight.plans.result_log import LOG_ORDER, tidy_results
from courtsight.sources.outputs import Outputs
from courtsight.sources.tables import stream_table
from courtsight.streaming.runner import StreamSpec, LiveTable, Pace, run_streams

RESULTS_BOARD = LiveTable("live/results_board", ("task", "model_name", "scaler"))


def stream_results_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the best scores and latest result for each task, model and scaler."""
    results_df = tidy_results(
        stream_table(spark, data_dir, "model_results", pace.files_per_batch)
    )
    deduped_df = results_df.select(
        *RESULTS_BOARD.key, *LOG_ORDER, "r2", "accuracy"
    ).dropDuplicates(["result_id"])
    leaderboard_df = deduped_df.groupBy(*RESULTS_BOARD.key).agg(
        count("*").alias("n_results"),
        max_by("result_id", struct(*LOG_ORDER)).alias("latest_result_id"),
        F.max("finished_at").alias("latest_finished_at"),
        F.max("r2").alias("best_r2"),
        F.max("accuracy").alias("best_accuracy"),
    )
    return run_streams(
        Outputs(spark, output_dir), pace, StreamSpec(RESULTS_BOARD, leaderboard_df)
    )
