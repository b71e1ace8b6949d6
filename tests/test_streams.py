"""Test that streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from courtsight.cli import discover_jobs
from courtsight.features.players import PLAYER_LAGS
from courtsight.sources.outputs import Outputs
from courtsight.sources.schemas import SCHEMAS
from courtsight.sources.tables import read_table
from courtsight.streaming import results, rosters, stints, team_means
from courtsight.streaming.runner import LiveTable, Pace
from courtsight.streaming.team_means import join_players
from tests.helpers import (
    make_arrow_table,
    to_sorted_pandas,
    assert_same_rows,
    run_reference_sql,
    override_skew_threshold,
    get_physical_plan,
    fit_numpy_ridge,
    collect_sorted_rows,
    run_sql,
    make_stint,
)

STREAMED_TABLES = {
    "stream_team_scores": "players_teams",
    "stream_player_form": "players_teams",
    "stream_roster_merge": "roster_files",
    "stream_results_board": "model_results",
    "stream_roster_scoring": "roster_players",
}


def run_with_a_crash(
    spark, job_name: str, source_dir: str, work_dir: Path, monkeypatch
):
    """Stream a table as three shuffled, overlapping files, failing once per sink after a write."""
    streamed_table = STREAMED_TABLES[job_name]
    input_dir = work_dir / "in"
    landing_dir = input_dir / f"{streamed_table}.parquet"
    landing_dir.mkdir(parents=True)
    for static_table in set(SCHEMAS) - {streamed_table}:
        (input_dir / f"{static_table}.parquet").symlink_to(
            f"{source_dir}/{static_table}.parquet"
        )
    rows = pq.read_table(f"{source_dir}/{streamed_table}.parquet")
    rows, chunk_size = (
        rows.take(np.random.default_rng(0).permutation(len(rows))),
        len(rows) // 3,
    )

    def run_job():
        return discover_jobs()[job_name](
            spark, str(input_dir), work_dir / "out", Pace(files_per_batch=1)
        )

    pq.write_table(rows[:chunk_size], landing_dir / "1.parquet")
    run_job()
    pq.write_table(rows[chunk_size // 2 : 2 * chunk_size], landing_dir / "2.parquet")
    pq.write_table(rows[2 * chunk_size :], landing_dir / "3.parquet")

    original_upsert = LiveTable.upsert

    def upsert_and_crash(table, *args):
        original_upsert(table, *args)
        if table.name not in crashed_tables:
            crashed_tables.add(table.name)
            raise OSError("lost before the batch was committed")

    crashed_tables = set()
    monkeypatch.setattr(LiveTable, "upsert", upsert_and_crash)
    for _ in (work_dir / "out/checkpoints/live").iterdir():
        with pytest.raises(StreamingQueryException):
            run_job()
    # Simulate hot keys appearing before the restart. This changes the plan but not the query state.
    with override_skew_threshold(spark, 100):
        return run_job()


@pytest.mark.parametrize(
    "name", ["stream_team_scores", "stream_player_form", "stream_results_board"]
)
def test_stream_recovers_from_crash(spark, messy, tmp_path, monkeypatch, name):
    result_df = run_with_a_crash(spark, name, messy, tmp_path, monkeypatch)
    assert_same_rows(result_df, run_reference_sql(messy, name))


def test_roster_merge_uses_latest_file_and_quarantines_lines_once(
    spark, messy, tmp_path, monkeypatch
):
    roster_df = run_with_a_crash(
        spark, "stream_roster_merge", messy, tmp_path, monkeypatch
    )
    assert_same_rows(roster_df, run_reference_sql(messy, "stream_roster_merge"))

    invalid_pdf = to_sorted_pandas(
        run_reference_sql(messy, "parse_roster_files"), *rosters.LINE_KEY
    ).query("not is_good")
    rejected_df = rosters.QUARANTINE.read(Outputs(spark, tmp_path / "out"))
    assert collect_sorted_rows(rejected_df, *rosters.LINE_KEY) == list(
        zip(invalid_pdf.file_id, invalid_pdf.line_no)
    )


def test_each_roster_entry_is_scored_once(spark, messy, tmp_path, monkeypatch):
    scores_df = run_with_a_crash(
        spark, "stream_roster_scoring", messy, tmp_path, monkeypatch
    )

    lag_columns = list(PLAYER_LAGS.columns)
    examples_pdf = (
        run_reference_sql(messy, "player_feature_table")
        .to_pandas()
        .dropna(subset="eff")
    )
    train_pdf = examples_pdf[examples_pdf.season < examples_pdf.season.max()]
    coefficients, intercept = fit_numpy_ridge(train_pdf[lag_columns], train_pdf.eff, 1)
    entries_pdf = run_sql(messy, "SELECT DISTINCT * FROM roster_players").to_pandas()
    entries_pdf = entries_pdf[
        entries_pdf.playerid.isin(
            run_reference_sql(messy, "real_players")["bioid"].to_pylist()
        )
    ]
    next_season_pdf = (
        run_reference_sql(messy, "next_player_rows")
        .to_pandas()
        .set_index("playerid")[lag_columns]
    )
    predictions = (
        next_season_pdf.reindex(entries_pdf.playerid, fill_value=0).to_numpy()
        @ coefficients
        + intercept
    )
    expected_pdf = (
        entries_pdf.assign(p=predictions)
        .groupby(["season", "tmid"])
        .p.agg(["size", "mean"])
    )

    actual_pdf = to_sorted_pandas(scores_df, "season", "tmid")
    np.testing.assert_allclose(
        actual_pdf[["n_players", "predicted_team_score"]], expected_pdf, rtol=1e-8
    )
    scored_entries_df = rosters.SCORED_ENTRIES.read(Outputs(spark, tmp_path / "out"))
    assert scored_entries_df.count() == len(entries_pdf)


def test_each_batch_salts_hot_keys_and_writes_only_changes(
    spark, tmp_path, monkeypatch
):
    player_records = [{"bioid": f"p{index}", "pos": "G"} for index in range(200)]
    pq.write_table(
        make_arrow_table("players", player_records), tmp_path / "players.parquet"
    )
    landing_dir = tmp_path / "players_teams.parquet"
    landing_dir.mkdir()
    batches = [
        [make_stint("p1", 1), make_stint("p1", 2)],
        [make_stint("p2", 1, n) for n in range(500)],
    ]
    for index, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table("players_teams", rows), landing_dir / f"{index}.parquet"
        )
        time.sleep(0.05)

    salted_by_batch = []

    def join_spy(batch_df, players):
        joined_df = join_players(batch_df, players)
        salted_by_batch.append("_salt" in get_physical_plan(joined_df))
        return joined_df

    monkeypatch.setattr(team_means, "join_players", join_spy)
    with override_skew_threshold(spark, 10):
        scores_df = stints.stream_team_scores(
            spark, str(tmp_path), tmp_path / "out", Pace(1)
        )
    assert salted_by_batch[-2:] == [False, True]
    assert collect_sorted_rows(scores_df) == [(1, "T", 501, 12.5), (2, "T", 1, 12.5)]

    changes_df = spark.read.parquet(f"{tmp_path}/out/{stints.TEAM_SCORES.name}")
    assert collect_sorted_rows(changes_df.where("n_stints = 501"), "season") == [(1,)]
    assert changes_df.where("season = 2").count() == 1
    state_df = spark.read.format("statestore").load(
        f"{tmp_path}/out/checkpoints/live/team_scores"
    )
    assert collect_sorted_rows(state_df, "key.*") == [(1, "T"), (2, "T")]


def test_live_table_returns_latest_row_per_key_despite_replays(spark, tmp_path):
    table = LiveTable("t", ["k"])
    outputs = Outputs(spark, tmp_path)
    expected = {}
    batches = {0: {1: "a", 2: "a"}, 2: {2: "b", 3: "b"}, 9: {}, 10: {3: None}}
    for batch_id in (0, 2, 2, 9, 10, 10):
        changes_df = spark.createDataFrame(
            list(batches[batch_id].items()), "k int, v string"
        )
        table.upsert(outputs, changes_df, batch_id)
        expected |= batches[batch_id]
        assert collect_sorted_rows(table.read(outputs)) == sorted(expected.items())


def test_running_stream_fails_on_corrupt_file(spark, one_league, tmp_path):
    for name in ("players", "players_teams"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{one_league}/{name}.parquet")
    # Synthetic test data: an input file that is not valid Parquet.
    (tmp_path / "roster_players.parquet").write_text("damaged in transit")
    with pytest.raises(StreamingQueryException):
        rosters.stream_roster_scoring(spark, str(tmp_path), pace=Pace(every="1 second"))
    assert not spark.streams.active


def test_running_stream_processes_each_new_input_version(spark, ten_leagues, tmp_path):
    results_df = read_table(spark, ten_leagues, "model_results")
    inputs = Outputs(spark, tmp_path / "in")
    outputs = Outputs(spark, tmp_path / "out")
    # A version superseded before the stream starts must be ignored.
    inputs.write(
        "model_results", results_df.withColumn("result_id", -1 - results_df.result_id)
    )
    initial_df = inputs.write("model_results", results_df.where("task = 'eff'"))

    def wait_until_processed(input_df) -> None:
        expected_count = input_df.distinct().count()
        deadline = time.monotonic() + 120
        while not (
            results.RESULTS_BOARD.exists(outputs)
            and results.RESULTS_BOARD.read(outputs)
            .groupBy()
            .sum("n_results")
            .first()[0]
            == expected_count
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.3)

    with ThreadPoolExecutor(1) as pool:
        paths = (inputs.folder.path, outputs.folder.path)
        stream_future = pool.submit(
            results.stream_results_board, spark, *paths, Pace(every="1 second")
        )
        try:
            wait_until_processed(initial_df)
            wait_until_processed(inputs.write("model_results", results_df))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        stream_future.result(), run_reference_sql(ten_leagues, "stream_results_board")
    )
