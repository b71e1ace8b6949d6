"""Test that every job expressible in SQL matches its reference query."""

from __future__ import annotations

import pytest

from courtsight.cli import discover_jobs
from courtsight.reference_sql import reference_sql
from tests.helpers import assert_same_rows, run_reference_sql, override_skew_threshold

JOBS_WITH_REFERENCE_SQL = sorted(set(discover_jobs()) & set(reference_sql()))
SKEW_HANDLING_JOBS = (
    "player_feature_table",
    "new_season_player_features",
    "form_playoff_picks",
    "top_eight_labels",
)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql_on_messy_data(spark, messy, name):
    assert_same_rows(
        discover_jobs()[name](spark, messy), run_reference_sql(messy, name)
    )


@pytest.mark.parametrize("name", SKEW_HANDLING_JOBS)
def test_splitting_skewed_groups_preserves_results(spark, messy, name):
    with override_skew_threshold(spark, 25):
        assert_same_rows(
            discover_jobs()[name](spark, messy), run_reference_sql(messy, name)
        )


@pytest.mark.parametrize("name", ["expected_wins", "knn_classify"])
def test_partitioning_leagues_into_tiles_preserves_results(spark, messy, name):
    with override_skew_threshold(spark, 1000):
        assert_same_rows(
            discover_jobs()[name](spark, messy), run_reference_sql(messy, name)
        )
