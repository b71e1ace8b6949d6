"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from courtsight.cli import main
from courtsight.sources.outputs import Outputs


def test_report_is_printed_and_saved_with_options_applied(
    spark, one_league, tmp_path, capsys
):
    main(["top_awarded", one_league, str(tmp_path), "--limit", "3"])
    assert "n_awards" in capsys.readouterr().out
    assert Outputs(spark, tmp_path).read("top_awarded").count() == 3


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["score_new_season", str(tmp_path)])
    assert "roster_teams: nothing at" in capsys.readouterr().err
