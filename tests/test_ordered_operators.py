"""Tests for lags, ranks and dictionary encoding on the default and skew-handling code paths."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, desc

from courtsight.operators import panel
from courtsight.operators.encoding import build_dictionary, decode, encode
from courtsight.operators.lags import LagSpec, add_lags, add_lags_as_of
from courtsight.operators.ranking import (
    add_rank_by_count,
    add_rank,
    add_row_number,
    top_rows,
)
from courtsight.operators.skew import HeavyGroups, add_distributed_row_index
from courtsight.runtime import create_small_dataframe
from tests.helpers import (
    override_skew_threshold,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

LAGS = LagSpec("who", {"x": 0.0}, depth=2, within_period=("stint",))
CAREER_SCHEMA = "who string, season int, stint int, x double"


@pytest.fixture
def many_ranges(spark):
    """Prevent AQE from coalescing small range partitions into one."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_lags_use_row_offsets_and_fill_nulls(spark):
    career = [
        ("a", 5, 0, 40.0),
        ("a", 2, 2, None),
        ("a", 1, 0, 10.0),
        ("a", 2, 1, 20.0),
    ]
    lagged_df = add_lags(create_small_dataframe(spark, career * 2, CAREER_SCHEMA), LAGS)
    assert [row[-2:] for row in collect_sorted_rows(lagged_df)] == [
        (0, 0),
        (10, 0),
        (20, 10),
        (0, 20),
    ]


def test_as_of_lags_use_only_earlier_periods(spark):
    career = [("a", season, 0, 10.0 * season) for season in (1, 2, 5)]
    lagged_df = add_lags(create_small_dataframe(spark, career, CAREER_SCHEMA), LAGS)
    query_df = create_small_dataframe(
        spark, [("a", 1), ("a", 5), ("a", 9), ("b", 9)], "who string, season int"
    )
    assert collect_sorted_rows(add_lags_as_of(query_df, lagged_df, LAGS)) == [
        ("a", 1, 0, 0),
        ("a", 5, 20, 10),
        ("a", 9, 50, 20),
        ("b", 9, 0, 0),
    ]


@pytest.mark.parametrize("limit", [10, 112])
def test_lags_for_skewed_key_cross_chunk_boundaries(spark, many_ranges, limit):
    careers = [("hot", n // 9, n % 9, float(n + 1)) for n in range(200)] + [
        ("cold", 1, 0, 1.0)
    ]
    with override_skew_threshold(spark, limit):
        lagged_df = add_lags(
            create_small_dataframe(spark, careers * 2, CAREER_SCHEMA), LAGS
        )
    assert "_stretch" in get_physical_plan(lagged_df)
    assert collect_sorted_rows(lagged_df) == sorted(
        (*r, max(r[3] - 1, 0), max(r[3] - 2, 0)) for r in careers
    )


def test_skew_detection_flags_only_large_groups(spark):
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, NULL, id % 1000) AS key")
    with override_skew_threshold(spark, 5000):
        skewed_groups = HeavyGroups.find(df, ["key"])
        assert collect_sorted_rows(skewed_groups.only(df).groupBy("key").count()) == [
            (None, 20_000)
        ]
        assert skewed_groups.without(df).count() == 40_000
        assert HeavyGroups.find(skewed_groups.without(df), ["key"]) is None


def test_row_index_is_contiguous_across_range_partitions(spark, many_ranges):
    df = spark.range(5000).selectExpr("if(id % 2 = 0, NULL, 'odd') AS kind", "id")
    indexed_df = add_distributed_row_index(df, ["kind"], [desc("id")], "number")
    assert indexed_df.filter("number = (4999 - id) div 2").count() == 5000


@pytest.mark.parametrize("limit", [10, 1_000_000])
def test_rank_preserves_ties_and_row_number_breaks_them(spark, many_ranges, limit):
    rng = random.Random(1)
    scores = [
        (rng.choice("hhhhhab"), n, rng.choice([1, 2, 2, 3, None])) for n in range(60)
    ]
    df = create_small_dataframe(spark, scores, "league string, team int, score int")
    with override_skew_threshold(spark, limit):
        ranked_df = add_rank(df, ["league"], col("score"))
        numbered_df = add_row_number(df, ["league"], [desc("score"), "team"])
    assert (
        ("_range" in get_physical_plan(ranked_df))
        == ("_range" in get_physical_plan(numbered_df))
        == (limit == 10)
    )

    def compute_rank(row, sort_key):
        return 1 + sum(
            other[0] == row[0] and sort_key(other) < sort_key(row) for other in scores
        )

    assert collect_sorted_rows(ranked_df) == sorted(
        (*r, compute_rank(r, lambda x: -(x[2] or 0))) for r in scores
    )
    expected_numbered = sorted(
        (*r, compute_rank(r, lambda x: (-(x[2] or 0), x[1]))) for r in scores
    )
    assert collect_sorted_rows(numbered_df) == expected_numbered


def test_rank_by_count_and_top_rows(spark):
    df = create_small_dataframe(
        spark, [("a", 9), ("b", 7), ("c", 7), ("d", 1)], "team string, wins long"
    )
    assert [row[2] for row in collect_sorted_rows(add_rank_by_count(df, "wins"))] == [
        1,
        2,
        2,
        4,
    ]
    assert collect_sorted_rows(top_rows(df, [desc("wins"), "team"], 2)) == [
        ("a", 9, 1),
        ("b", 7, 2),
    ]


def test_dictionary_encoding_uses_code_point_order_and_round_trips(spark, many_ranges):
    sorted_values = [
        None,
        "",
        " a",
        "Z",
        "a",
        "e\u0301",
        "\u00e9",
        "\uffee",
        "\U0001f3c0",
    ]
    df = create_small_dataframe(
        spark,
        zip(sorted_values[4:], sorted_values[4::-1]),
        "first string, second string",
    )
    dictionary_df = build_dictionary(df, "first", "second")
    assert collect_sorted_rows(dictionary_df, "code", "value") == list(
        enumerate(sorted_values)
    )

    names_df = create_small_dataframe(
        spark, [("Z",), ("Z",), ("unknown",)], "name string"
    )
    decoded_df = decode(
        encode(names_df, dictionary_df, "name", "code"), dictionary_df, "code", "again"
    )
    assert collect_sorted_rows(decoded_df) == [
        ("Z", 3, "Z"),
        ("Z", 3, "Z"),
        ("unknown", None, None),
    ]


def test_union_catalogs_unions_by_name_and_keeps_unmatched_tables(spark):
    history = {
        "both": create_small_dataframe(spark, [(1, "a")], "n int, s string"),
        "old": spark.range(1),
    }
    additions = {
        "both": create_small_dataframe(spark, [("b",)] * 2, "s string"),
        "new": spark.range(2),
    }
    combined = panel.union_catalogs(history, additions)
    assert {name: collect_sorted_rows(df) for name, df in combined.items()} == {
        "both": [(None, "b"), (None, "b"), (1, "a")],
        "old": [(0,)],
        "new": [(0,), (1,)],
    }


@pytest.mark.parametrize(
    ("seasons", "sizes"), [([1, 2, 3, 3], [2, 2]), ([4], [0, 1]), ([], [0, 0])]
)
def test_splits_off_latest_period(spark, seasons, sizes):
    df = create_small_dataframe(spark, zip(seasons), "season int")
    assert [split_df.count() for split_df in panel.split_latest_period(df)] == sizes
