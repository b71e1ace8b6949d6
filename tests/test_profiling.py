"""Test quantiles, correlations, profiles and metrics against NumPy, pandas and known values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from courtsight.operators import metrics, profiling, quantiles, summaries
from courtsight.operators.correlation import correlations
from courtsight.operators.statistics import unpivot_values
from courtsight.plans import reports
from courtsight.runtime import create_small_dataframe
from courtsight.sources.outputs import Outputs
from tests.helpers import (
    to_sorted_pandas,
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    rng, num_rows = np.random.default_rng(3), 6000
    return pd.DataFrame(
        {
            "season": rng.integers(1, 6, num_rows),
            "normal": rng.normal(size=num_rows),
            "mostly_zero": np.where(
                rng.random(num_rows) < 0.6, 0, rng.normal(size=num_rows)
            ),
            "clustered": 1.7e12 + rng.random(num_rows),
            "vast": rng.choice([-1, 1], num_rows)
            * 10.0 ** rng.uniform(-200, 200, num_rows),
            "gappy": np.where(
                rng.random(num_rows) < 0.5, np.nan, rng.integers(0, 4, num_rows)
            ),
            "constant": 3.7,
            "empty": np.nan,
        }
    )


def test_quantiles_are_exact_for_overlapping_season_ranges(spark, awkward):
    columns = list(awkward.columns[1:])
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    season_ranges = [(1, 3), (2, 6), (7, 9)]
    df = spark.createDataFrame(pa.table(awkward.to_dict("list"))).repartition(3)
    actual = quantiles.compute_quantiles(
        unpivot_values(df, columns, "season"), probabilities, season_ranges
    )

    expected = {}
    for series_id, column in enumerate(columns):
        for season_range in season_ranges:
            values = awkward[column][
                awkward.season.between(*season_range, "left")
            ].dropna()
            if len(values):
                expected[series_id, season_range] = pytest.approx(
                    np.quantile(values, probabilities), rel=1e-14, abs=0
                )
    assert {key: result.values for key, result in actual.items()} == expected


def test_quantile_search_terminates_with_infinite_values(spark):
    values = [-math.inf, 1e300, 2e300, 3e300, 4e300, math.inf, math.inf]
    unpivoted_df = unpivot_values(
        create_small_dataframe(spark, zip(values), "x double"), ["x"]
    )
    (actual,) = quantiles.compute_quantiles(unpivoted_df, [0, 0.5, 1]).values()
    assert actual == (7, [-math.inf, 3e300, math.inf])


def test_correlations_use_pairwise_complete_rows(spark, awkward, monkeypatch):
    monkeypatch.setattr(summaries, "MAX_COLLECTED", 2)
    input_pdf = awkward.drop(columns="vast").assign(
        follows=awkward.normal * 2 + awkward.gappy,
        constant_beside_gappy=np.where(awkward.gappy.isna(), awkward.normal, 0.1),
    )
    actual_pdf = to_sorted_pandas(
        correlations(spark.createDataFrame(pa.table(input_pdf)).repartition(5))
    )
    matrix = actual_pdf.pivot(index="column_a", columns="column_b")
    pearson, pair_counts = (
        matrix[name].loc[input_pdf.columns, input_pdf.columns]
        for name in ("pearson", "n")
    )
    non_null = input_pdf.notna().astype(int)
    np.testing.assert_array_equal(pair_counts, non_null.T @ non_null)
    np.testing.assert_allclose(
        pearson, (input_pdf - input_pdf.median()).corr(), atol=1e-5
    )
    assert math.isnan(pearson.loc["gappy", "constant_beside_gappy"])


def test_profile_treats_nan_as_null_and_breaks_ties_by_value(spark):
    large_int = 2**60
    records = [
        ("b", large_int, math.nan),
        ("", large_int + 1, 0.0),
        ("b", large_int, math.nan),
        ("", None, -0.0),
    ]
    df = create_small_dataframe(spark, records, "text string, whole long, real double")
    stat_columns = (
        "n_repeated_rows",
        "n_null",
        "n_distinct",
        "top_text",
        "top_count",
        "n_zero",
    )
    assert collect_sorted_rows(
        profiling.profile({"t": df}), "column_name", *stat_columns
    ) == [
        ("real", 1, 2, 1, None, 2, 2),
        ("text", 1, 0, 2, "", 2, None),
        ("whole", 1, 1, 2, None, 2, 0),
    ]


@pytest.mark.parametrize(
    ("summary", "count"),
    [
        (profiling.profile, "n_rows"),
        (profiling.describe, "n"),
        (profiling.quartiles, "n"),
        (profiling.estimated_distinct_counts, "approx_distinct"),
        (profiling.column_overview, "n_filled"),
    ],
)
def test_empty_table_summary_includes_columns(spark, summary, count):
    summary_df = summary({"t": create_small_dataframe(spark, [], "x double")})
    assert collect_sorted_rows(summary_df, "table_name", "column_name", count) == [
        ("t", "x", 0)
    ]


def test_approx_quartiles_have_at_most_one_percent_rank_error(spark, messy):
    estimates_pdf = to_sorted_pandas(reports.approx_quartiles(spark, messy))
    assert len(estimates_pdf) == run_reference_sql(messy, "describe_numeric").num_rows
    for table_name, table_stats in estimates_pdf.groupby("table_name"):
        source_pdf = run_sql(messy, f"FROM {table_name}").to_pandas()
        for stats in table_stats.itertuples():
            values = source_pdf[stats.column_name].dropna()
            assert (stats.n, stats.min_value) == (len(values), values.min())
            for probability, estimate in {
                0.25: stats.p25,
                0.5: stats.p50,
                0.75: stats.p75,
            }.items():
                assert (values < estimate).mean() <= probability + 0.01
                assert (values <= estimate).mean() >= probability - 0.01


def test_approx_distinct_counts_are_within_three_percent(spark, messy):
    estimates_pdf = to_sorted_pandas(
        reports.approx_distinct_profile(spark, messy), *profiling.COLUMN_KEY
    )
    exact_pdf = to_sorted_pandas(
        run_reference_sql(messy, "profile_tables"), *profiling.COLUMN_KEY
    )
    np.testing.assert_array_equal(
        estimates_pdf.n_filled, exact_pdf.n_rows - exact_pdf.n_null
    )
    np.testing.assert_allclose(
        estimates_pdf.approx_distinct, exact_pdf.n_distinct, rtol=0.03
    )


def test_report_job_writes_all_reports_and_overwrites_on_rerun(
    spark, one_league, tmp_path
):
    first_run = collect_sorted_rows(
        reports.explore_league_report(spark, one_league, tmp_path)
    )
    assert len(first_run) == 12
    assert (
        collect_sorted_rows(reports.explore_league_report(spark, one_league, tmp_path))
        == first_run
    )
    for name, row_count in first_run:
        expected = run_reference_sql(one_league, name)
        assert row_count == expected.num_rows
        assert_same_rows(Outputs(spark, tmp_path).read(f"reports/{name}"), expected)


def test_regression_metrics(spark):
    records = [
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 3, 5),
        ("flat", 0.1, 0.1),
        ("flat", 0.1, 2.1),
    ]
    df = create_small_dataframe(
        spark, records, "kind string, actual double, predicted double"
    )
    metrics_df = df.groupBy("kind").agg(*metrics.error_measures("actual", "predicted"))
    assert collect_sorted_rows(metrics_df) == [
        pytest.approx(("a", 2 / 3, 4 / 3, math.sqrt(4 / 3), -1)),
        pytest.approx(("flat", 1, 2, math.sqrt(2), None)),
    ]


def test_classification_metrics_and_empty_confusion_matrix_cells(spark):
    records = ["aYY"] * 7 + ["aNY", "aYN"] + ["aNN"] * 4 + ["bNN"]
    df = create_small_dataframe(
        spark, records, "league string, actual string, picked string"
    )
    metrics_df = df.groupBy("league").agg(
        *metrics.pick_measures("actual = 'Y'", "picked = 'Y'")
    )
    assert collect_sorted_rows(metrics_df) == [
        ("a", 11 / 13, 0.875, 0.875, 0.875),
        ("b", 1, 0, 0, 0),
    ]
    confusion_df = metrics.build_confusion_matrix(df, ["league"], "actual", "picked")
    assert [row[-1] for row in collect_sorted_rows(confusion_df)] == [
        4,
        1,
        1,
        7,
        1,
        0,
        0,
        0,
    ]
